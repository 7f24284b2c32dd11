"""Training-data jobs: row ids, time index and folds, class balance, imputation, encoding and
scaling of the joined rows, and the random baseline every model must beat.

Every fitted quantity (means, deviations, category order, class shares) comes from training
rows only and is applied unchanged to validation and holdout rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aloft.operators import evaluate, prepare, sampling, validation
from aloft.operators.clean import with_row_id
from aloft.operators.profile import long_rows
from aloft.operators.windows import time_index as index_rows
from aloft.plans import flightdata as fd
from aloft.plans.reports import weather_flag_columns
from aloft.sources.tables import scratch_table

LABEL = "DEP_DEL15"
SEED = 42

# Weather measures filled with their training mean, and those where missing means none (0).
MEAN_FILLED = [
    "ELEVATION", "HourlyAltimeterSetting", "HourlySeaLevelPressure", "HourlyStationPressure", "HourlyVisibility",
    "HourlyDewPointTemperature", "HourlyDryBulbTemperature", "HourlyWetBulbTemperature", "HourlyRelativeHumidity",
    "HourlyWindDirection",
]
ZERO_FILLED = ["HourlyPrecipitation", "HourlyWindSpeed", "HourlyWindGustSpeed"]

# Numeric inputs scaled by their training deviation.
SCALED_INPUTS = ["DISTANCE", "CRS_ELAPSED_TIME"] + fd.WEATHER_NUMERIC

# Time order of training rows, with a complete tiebreak.
TIME_ORDER = ["dep_utc", "OP_UNIQUE_CARRIER", "TAIL_NUM", "ORIGIN", "DEST", "CRS_DEP_TIME", "CRS_ARR_TIME"]

BASELINE_SCALARS = ["MONTH", "DAY_OF_MONTH", "DAY_OF_WEEK", "snow", "thunder", "cloudy"]


def with_ids(joined: DataFrame) -> DataFrame:
    """Joined rows with the clean flight's stable row id."""
    return with_row_id(joined, fd.CLEAN_FLIGHT_COLUMNS)


def joined_rows(spark: SparkSession, root: str) -> DataFrame:
    return fd.joined_frame(spark, root)


def train_rows(spark: SparkSession, root: str) -> DataFrame:
    return fd.training_rows(joined_rows(spark, root))


def time_order_columns():
    return [F.col(c).asc_nulls_first() if c == "TAIL_NUM" else F.col(c).asc() for c in TIME_ORDER]


def time_indexed(train: DataFrame) -> DataFrame:
    return index_rows(train, time_order_columns())


def time_index(spark: SparkSession, root: str) -> DataFrame:
    """Gapless 1-based index of the training rows in time order."""
    out = time_indexed(train_rows(spark, root))
    return out.select("idx", *TIME_ORDER, LABEL)


def blocked_folds_from(train: DataFrame, k: int = 5) -> DataFrame:
    return validation.blocked_folds(time_indexed(train), "idx", k)


def with_fold_parts(train: DataFrame, k: int = 5) -> DataFrame:
    """Rows with ids and the ``fold`` and ``role`` of :func:`blocked_folds_from`, equal times in order of
    the ids. Only the sort keys are moved: a row's part is the last one that starts at or before it."""
    order = [*TIME_ORDER, "row_id"]
    indexed = index_rows(train.select(*order), [*time_order_columns(), F.col("row_id").asc()])
    key = F.struct(*order)
    parts = validation.blocked_folds(indexed, "idx", k).groupBy("fold", "role").agg(F.min(key).alias("first"))
    starts = scratch_table(parts.agg(F.sort_array(F.collect_list(F.struct("first", "fold", "role"))).alias("_starts")), "starts")
    own = F.try_element_at(F.filter("_starts", lambda p: p["first"] <= key), F.lit(-1))
    return train.crossJoin(F.broadcast(starts)).withColumn("_own", own).select(*train.columns, "_own.fold", "_own.role")


def blocked_folds(spark: SparkSession, root: str) -> DataFrame:
    return blocked_folds_from(train_rows(spark, root)).select("idx", "fold", "role")


def expanding_folds(spark: SparkSession, root: str) -> DataFrame:
    members = validation.expanding_folds(train_rows(spark, root).select("YEAR"), "YEAR")
    return validation.fold_summary(members, "YEAR")


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    return sampling.class_weights(train_rows(spark, root), LABEL)


def undersample_negatives(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Training rows with every positive and a pos/neg share of negatives; holdout untouched."""
    train = scratch_table(with_ids(train_rows(spark, root)), "training-rows")  # counted first, then drawn from
    return sampling.undersample(train, LABEL, "row_id", seed).select(*fd.JOINED_COLUMNS)


def oversample_positives(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Training rows with negatives once and positives repeated Poisson(neg/pos) times."""
    train = scratch_table(with_ids(train_rows(spark, root)), "training-rows")  # counted first, then drawn from
    return sampling.oversample(train, LABEL, "row_id", seed).select(*fd.JOINED_COLUMNS)


def random_baseline_job(spark: SparkSession, root: str, seed: int = 7) -> DataFrame:
    """A fair coin scored by F1 on each blocked fold's validation rows and on the holdout."""
    joined = with_ids(joined_rows(spark, root))
    folds = blocked_folds_from(joined.where(F.col("split") == "train"))
    val = folds.where(F.col("role") == "val").select(F.concat(F.lit("fold_"), F.col("fold")).alias("split"), "row_id", LABEL)
    test = joined.where(F.col("split") == "test").select("split", "row_id", LABEL)
    rows = val.unionByName(test).withColumn("prediction", sampling.random_guess("row_id", seed))
    m = evaluate.classification_metrics(rows, LABEL, "prediction", by=["split"], beta=1.0, name="f1")
    return m.select("split", "n_rows", (F.col("tp") + F.col("fn")).alias("positives"),
                    (F.col("tp") + F.col("fp")).alias("predicted_positive"), "precision", "recall", "f1")


def impute_weather(spark: SparkSession, root: str) -> DataFrame:
    """Fill values fitted on training rows, and how many NULLs each split gets filled."""
    return prepare.impute_report(joined_rows(spark, root), "split", MEAN_FILLED, ZERO_FILLED)


def imputed(joined: DataFrame) -> DataFrame:
    """Joined rows with weather measures filled from training means or 0, and an empty tail
    number instead of NULL, applied to both splits alike."""
    means = prepare.fit_means(fd.training_rows(joined), MEAN_FILLED)
    return prepare.impute(joined, means, ZERO_FILLED, {"TAIL_NUM": ""})


def carrier_encoding_from(joined: DataFrame) -> DataFrame:
    train = fd.training_rows(joined)
    model = prepare.fit_category_encoder(train, "OP_CARRIER", "carrier_index", "_vec")
    carriers = joined.groupBy("OP_CARRIER").agg(F.count_if(F.col("split") == "train").alias("n_train"))
    encoded = model.transform(carriers)
    return encoded.select("OP_CARRIER", "carrier_index", prepare.as_array("_vec").alias("one_hot"), "n_train")


def carrier_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Carrier index by training frequency and its one-hot code (all zeros when unseen)."""
    return carrier_encoding_from(joined_rows(spark, root))


def baseline_feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Label and the basic feature vector (calendar, snow, thunder, cloudy, carrier one-hot)."""
    joined = joined_rows(spark, root)
    flags = weather_flag_columns()
    rows = joined.withColumns({k: flags[k].cast("double") for k in ["snow", "thunder", "cloudy"]})
    rows = rows.withColumns({c: F.col(c).cast("double") for c in ["MONTH", "DAY_OF_MONTH", "DAY_OF_WEEK"]})
    encoder = prepare.fit_category_encoder(fd.training_rows(rows), "OP_CARRIER", "_idx", "_carrier")
    vec = prepare.assembler(BASELINE_SCALARS + ["_carrier"], "_features").transform(encoder.transform(rows))
    return vec.select("split", "OP_CARRIER", "TAIL_NUM", "ORIGIN", "dep_utc", F.col(LABEL).alias("label"),
                      prepare.as_array("_features").alias("features"))


def feature_scaling(spark: SparkSession, root: str) -> DataFrame:
    """Training deviation of each scaled input and the mean of its scaled training values;
    the same scale is applied to holdout rows."""
    rows = imputed(joined_rows(spark, root))
    sds = prepare.stddevs(fd.training_rows(rows), SCALED_INPUTS)
    scaled = prepare.scale_by_stddev(rows.select("split", *SCALED_INPUTS), sds)
    means = fd.training_rows(scaled).agg(*[F.avg(c).alias(c) for c in SCALED_INPUTS])
    return long_rows(
        means, [[F.lit(c), F.lit(sds[c]).cast("double"), F.coalesce(F.col(c), F.lit(0.0))] for c in SCALED_INPUTS],
        ["column_name", "train_stddev", "train_scaled_mean"],
    )
