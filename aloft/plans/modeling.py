"""Feature table, model input, tuning, final fits, scoring and model reports.

The feature table is one chain of column-adding steps over the joined rows, each keyed by the
flight's stable row id, so training and holdout rows share one code path and every feature
uses only what is known at the row's cutoff: the carrier rate over settled outcomes, the
previous leg's outcome once known, daily rates from two days earlier, PageRank of the
training years' routes and forecasts fitted before the holdout.

Models are stock MLlib estimators fitted on training rows only; every threshold choice
reuses one fitted probability column.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from aloft.functions.timeops import day_from_text
from aloft.operators import evaluate, graph, prepare, sampling, validation
from aloft.operators.forecast import attach_forecast as attach_forecast_values
from aloft.operators.joins import join_lagged
from aloft.operators.logistic import LogisticModel, fit_logistics, fit_parts, packed, probabilities, summed
from aloft.operators.trees import contributions, read_trees, staged_probabilities
from aloft.operators.windows import trailing_rate
from aloft.plans import features, training
from aloft.plans import flightdata as fd
from aloft.plans.reports import daily_airport_stats_from, holiday_days, weather_flag_columns
from aloft.sources.tables import bounded_broadcast, scratch_table, sized_shuffles, stage_path, table, table_rows, write_stage

LABEL = "DEP_DEL15"

WEATHER_FLAGS = ["rain", "snow", "thunder", "fog", "blowing", "cloudy"]

# Scalar model inputs, in vector order; the carrier one-hot follows them.
FEATURES = (
    ["MONTH", "DAY_OF_MONTH", "DAY_OF_WEEK", "DISTANCE", "CRS_ELAPSED_TIME"] + fd.WEATHER_NUMERIC + WEATHER_FLAGS
    + ["holiday", "carrier_rate_known", "prev_flight_delayed_known", "origin_percent_delayed", "dest_percent_delayed",
       "pagerank", "origin_trend", "dest_trend", "origin_yhat", "dest_yhat"]
)
# Missing values of these are 0, of all other features the mean of the training rows. An airport
# without any route in the training years has no score.
ZERO_FILLED = training.ZERO_FILLED + ["pagerank"]


def feature_table_from(spark: SparkSession, root: str) -> DataFrame:
    """Joined rows with every model feature. The clean flights are stored once, and the small tables of
    rates, scores and forecasts are derived from them. Rows move only to meet their aircraft's previous
    leg, while they are narrow, and their weather; everything else is looked up where they are."""
    lookup, bound = scratch_table(fd.station_lookup_frame(spark, root), "lookup"), fd.lookup_bound(spark, root)
    clean = scratch_table(fd.clean_flights_from(fd.read(spark, root, "flights"), lookup, bound), "clean-flights")
    daily = scratch_table(daily_airport_stats_from(clean), "daily-stats")
    scores = features.route_pagerank_frame(clean)
    forecasts = scratch_table(features.forecast_frame(spark, root, clean), "forecasts")

    rated = trailing_rate(clean, "OP_UNIQUE_CARRIER", "cutoff_utc", LABEL, "carrier_rate_known",
                          features.DAY_SECONDS, features.SETTLED_GAP_SECONDS, lookup_rows=fd.LOOKUP_ROWS)
    legs = features.previous_legs(rated).select(
        *rated.columns, features.carried_over_known().alias("prev_flight_delayed_known"))
    joined = training.with_ids(fd.join_weather(legs, fd.hourly_weather_frame(spark, root, lookup), lookup, bound))
    flags = weather_flag_columns()
    f = joined.select("*", *[flags[k].alias(k) for k in WEATHER_FLAGS], day_from_text("FL_DATE").alias("day"))
    named = holiday_days(fd.read(spark, root, "holidays")).withColumn("holiday", F.lit(1))
    f = f.join(bounded_broadcast(named, fd.LOOKUP_ROWS), "day", "left").fillna({"holiday": 0})
    for prefix, role, col in [("origin_", "origin", "ORIGIN"), ("dest_", "dest", "DEST")]:
        side = bounded_broadcast(features.daily_by_role(daily, role), fd.LOOKUP_ROWS)
        f = join_lagged(f, side, col, "day", "airport", "day", ["percent_delayed"], prefix, features.LAG_DAYS)
    f = graph.attach_node_score(f, scores, "ORIGIN", "airport", "pagerank")
    return attach_forecast_values(f, bounded_broadcast(forecasts, fd.LOOKUP_ROWS), "ORIGIN", {"origin_": "ORIGIN", "dest_": "DEST"}, "day")


_BUILT: set[tuple[str, str]] = set()


def build_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The model feature table, written partitioned by split.

    Written once per application and inputs, then reused by the model jobs, so a job never
    replaces files that another job's plan is still reading; a new application rebuilds it.
    """
    path = stage_path(spark, root, "features")
    key = (spark.sparkContext.applicationId, path)
    if key not in _BUILT:
        with sized_shuffles(spark, table_rows(spark, table(root, "flights"))):
            feature_table_from(spark, root).write.mode("overwrite").partitionBy("split").parquet(path)
        _BUILT.add(key)
    return spark.read.parquet(path)


def build_folds(spark: SparkSession, root: str) -> DataFrame:
    """What model inputs need of the training rows, stored by time fold and role so that each part is
    read alone; written once like the feature table."""
    path = stage_path(spark, root, "folds")
    key = (spark.sparkContext.applicationId, path)
    if key not in _BUILT:
        train = build_feature_table(spark, root).where("split = 'train'")
        needed = dict.fromkeys(["row_id", "split", LABEL, "OP_CARRIER", *training.TIME_ORDER, *FEATURES, "fold", "role"])
        with sized_shuffles(spark, train.count()):
            training.with_fold_parts(train).select(*needed).write.mode("overwrite").partitionBy("fold", "role").parquet(path)
        _BUILT.add(key)
    return spark.read.parquet(path)


def input_pipeline(train: DataFrame) -> tuple[object, dict]:
    """Fit imputation means, carrier encoding, assembly and scaling on training rows."""
    means = prepare.fit_means(train, [c for c in FEATURES if c not in ZERO_FILLED])
    means = {c: m or 0.0 for c, m in means.items()}  # no training row may have a forecast
    filled = prepare.impute(train, means, ZERO_FILLED)
    pipe = Pipeline(stages=[
        *prepare.category_encoder("OP_CARRIER", "_carrier_idx", "_carrier").getStages(),
        prepare.assembler(FEATURES + ["_carrier"], "_raw_features"),
        prepare.vector_scaler("_raw_features", "features"),
    ])
    return pipe.fit(filled.withColumn("label", F.col(LABEL))), means


def model_input(train: DataFrame, other: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(training input, other input): label and scaled feature vector, fitted on ``train``."""
    model, means = input_pipeline(train)

    def apply(df: DataFrame) -> DataFrame:
        filled = prepare.impute(df, means, ZERO_FILLED).withColumn("label", F.col(LABEL))
        out = model.transform(filled)
        # The scaler keeps the slots' order but not their names. Carry only the names over: scaled
        # one-hot slots are no longer binary.
        slots = [{"idx": i, "name": n} for i, n in enumerate(slot_names(out, "_raw_features"))]
        names = {"ml_attr": {"attrs": {"numeric": slots}, "num_attrs": len(slots)}}
        return out.select("row_id", "split", "label", F.col("features").alias("features", metadata=names))

    return apply(train), apply(other)


def model_input_job(spark: SparkSession, root: str) -> DataFrame:
    """Label and feature vector of every row, for each time fold and for the holdout.

    ``role`` is ``train`` or ``val`` in the blocked folds, numbered by ``fold``. Without a fold it is
    ``train`` for all training rows and ``test`` for the holdout. Fill values, carrier slots and
    scales are fitted on the training rows of each part alone.
    """
    table = build_feature_table(spark, root)
    train = table.where("split = 'train'")
    folds = build_folds(spark, root)
    parts = [(None, "test", train, table.where("split = 'test'"))]
    for fold in range(5):
        own = folds.where(F.col("fold") == fold)
        parts.append((fold, "val", own.where("role = 'train'"), own.where("role = 'val'")))
    inputs = [rows.select("row_id", F.lit(fold).cast("int").alias("fold"), F.lit(role).alias("role"), "label",
                          vector_to_array("features").alias("features"))
              for fold, other, *both in parts for role, rows in zip(("train", other), model_input(*both), strict=True)]
    return reduce(DataFrame.unionByName, inputs)


def estimator(family: str, **params):
    if family == "logistic":
        return LogisticRegression(featuresCol="features", labelCol="label", **params)
    if family == "forest":
        return RandomForestClassifier(featuresCol="features", labelCol="label", seed=7, **params)
    if family == "gbt":
        return GBTClassifier(featuresCol="features", labelCol="label", seed=7, **params)
    if family == "mlp":
        return MultilayerPerceptronClassifier(featuresCol="features", labelCol="label", seed=7, **params)
    raise ValueError(family)


def with_mlp_layers(train_input: DataFrame, params: dict) -> dict:
    """Fill in the network's input and output widths from the feature vector."""
    if "hidden" not in params:
        return params
    width = train_input.first()["features"].size
    out = {k: v for k, v in params.items() if k != "hidden"}
    out["layers"] = [width, *params["hidden"], 2]
    return out


def scored(model, df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """row_id, label, probability of class 1 and the thresholded prediction."""
    p1 = vector_to_array("probability")[1]
    return model.transform(df).select("row_id", "label", p1.alias("probability"),
                                      F.when(p1 >= threshold, 1.0).otherwise(0.0).alias("prediction"))


# Every combination of these values is searched. Thresholds share one fit.
SEARCH_GRIDS = {
    "logistic": {"threshold": [0.3, 0.5, 0.8], "regParam": [0.01, 0.1, 0.5, 1.0, 2.0],
                 "elasticNetParam": [0.0, 0.25, 0.5, 0.75, 1.0], "maxIter": [1, 5, 10, 20, 50]},
    "forest": {"maxDepth": [5, 10], "numTrees": [32, 64, 128]},
    "gbt": {"maxDepth": [5, 10], "minInfoGain": [0.0, 0.2, 0.4], "maxBins": [32, 64]},
    "mlp": {"maxIter": [50, 100, 200], "hidden": [[26], [26, 26]], "blockSize": [32, 64], "solver": ["gd", "l-bfgs"]},
}
# Most labelled rows of a fold that a search fits on; the choice is refitted on all of them.
SEARCH_ROWS = 5_000
# Rows in a partition of what models are fitted on.
PART_ROWS = 100_000
FINAL_PARAMS = {
    "logistic": {"regParam": 0.01, "elasticNetParam": 1.0, "maxIter": 5, "threshold": 0.3},
    "forest": {"maxDepth": 10, "numTrees": 32},
    "gbt": {"maxDepth": 5, "minInfoGain": 0.0, "maxBins": 64, "maxIter": 20},
    "mlp": {"hidden": [26], "blockSize": 64, "solver": "l-bfgs", "maxIter": 50},
}


def fold_input(folds: DataFrame, fold: int, undersample: bool, max_rows: int) -> tuple[DataFrame, DataFrame]:
    """Stored model input of one fold: training rows, at most about ``max_rows`` of them, drawn
    by row id, and all validation rows."""
    part = folds.where(F.col("fold") == fold)
    train, val = part.where(F.col("role") == "train"), part.where(F.col("role") == "val")
    if undersample:
        train = sampling.undersample(train, LABEL, "row_id", training.SEED)
    rows = train.count()
    share = max_rows / max(rows, 1)
    if share < 1:
        train = train.where(sampling.uniform("row_id", training.SEED, "search") < share)
    train = train.repartition(1 + min(rows, max_rows) // PART_ROWS).sortWithinPartitions(*training.time_order_columns(), "row_id")
    own, other = model_input(scratch_table(train, "search-rows"), val.repartition(4 + val.count() // PART_ROWS))
    return scratch_table(own, "search-train"), scratch_table(other, "search-val")


_INPUTS: dict[tuple, dict[int, tuple[DataFrame, DataFrame]]] = {}


def search_inputs(spark: SparkSession, root: str, undersample: bool, max_rows: int) -> dict[int, tuple[DataFrame, DataFrame]]:
    """:func:`fold_input` of all folds, prepared side by side and once for all searches of an application.
    Only the few training rows stay in memory; validation rows are read where they are stored."""
    folds = build_folds(spark, root)
    key = (spark.sparkContext.applicationId, stage_path(spark, root, "folds"), undersample, max_rows)
    if key not in _INPUTS:
        with validation.fit_threads(spark, 5) as pool:
            found = pool.map(lambda f: fold_input(folds, f, undersample, max_rows), range(5))
            _INPUTS[key] = {f: (own.cache(), other) for f, (own, other) in enumerate(found)}
    return _INPUTS[key]


def probability_scores(rows: DataFrame, probabilities: list, thresholds: list[float]) -> list[float]:
    """F0.5 on class 1 of each probability column at its threshold, from one pass over the rows."""
    late = F.col("label") == 1
    sums = [F.struct(*[F.count_if(x).alias(n) for n, x in (
        ("tp", late & (p >= t)), ("fp", ~late & (p >= t)), ("fn", late & (p < t)))])
        for p, t in zip(probabilities, thresholds, strict=True)]
    return [validation.f_half(*s) for s in rows.agg(F.array(*sums).alias("s")).first()["s"]]


def run_logistics_together(inputs: dict[int, tuple[DataFrame, DataFrame]], combos: list[dict]) -> dict[int, list[float]]:
    """All logistic combinations on all folds: one fit, whose steps give the iteration counts."""
    train, val = (packed(reduce(DataFrame.unionByName, [
        both[i].select(F.lit(fold).alias("part"), "features", "label") for fold, both in inputs.items()])) for i in (0, 1))
    penalties = sorted({(c["regParam"], c["elasticNetParam"]) for c in combos})
    stops = sorted({c["maxIter"] for c in combos})
    train = train.cache()
    fitted = fit_parts(train, penalties, stops)
    train.unpersist()
    if len(fitted) < len(inputs):
        raise ValueError("a fold has no rows to fit")
    models = {fold: np.stack([own[stops.index(c["maxIter"]), :, penalties.index((c["regParam"], c["elasticNetParam"]))]
                              for c in combos], axis=1) for fold, own in fitted.items()}
    thresholds = np.array([c["threshold"] for c in combos])

    def counts(fold: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        chosen, late = probabilities(x, models[fold]) >= thresholds, y[:, None] == 1
        return np.stack([(chosen & late).sum(0), (chosen & ~late).sum(0), (~chosen & late).sum(0)])

    return {fold: [validation.f_half(*c) for c in own.reshape(3, -1).T] for fold, own in summed(val, counts).items()}


def run_logistics(train: DataFrame, val: DataFrame, combos: list[dict]) -> list[float]:
    """:func:`run_logistics_together` on a single fold."""
    return run_logistics_together({0: (train, val)}, combos)[0]


def run_forests(train: DataFrame, val: DataFrame, combos: list[dict]) -> list[float]:
    """All forest combinations: smaller and shallower forests are parts of the largest and deepest."""
    stages = [(c["maxDepth"], c["numTrees"]) for c in combos]
    depth, size = map(max, zip(*stages, strict=True))
    model = estimator("forest", maxDepth=depth, numTrees=size).fit(train)
    rows = val.select("label", staged_probabilities(read_trees(train.sparkSession, model), stages).alias("p"))
    return probability_scores(rows, [F.col("p")[i] for i in range(len(combos))], [0.5] * len(combos))


def run_boosted(train: DataFrame, val: DataFrame, combos: list[dict]) -> list[float]:
    """One combination of boosted trees."""
    late = vector_to_array("probability")[1]
    return [probability_scores(estimator("gbt", **c).fit(train).transform(val), [late], [0.5])[0] for c in combos]


def run_networks(train: DataFrame, val: DataFrame, combos: list[dict]) -> list[float]:
    """Combinations that differ in iterations and block size. The block size changes the speed of a
    fit, not its result, and a fit that ended early is the same with more iterations allowed."""
    late, found, ended = vector_to_array("probability")[1], {}, None
    for stop in sorted({c["maxIter"] for c in combos}):
        if ended is None:
            model = estimator("mlp", **with_mlp_layers(train, combos[0] | {"maxIter": stop})).fit(train)
            found[stop] = probability_scores(model.transform(val), [late], [0.5])[0]
            ended = stop if model.summary().totalIterations < stop else None
        else:
            found[stop] = found[ended]
    return [found[c["maxIter"]] for c in combos]


# How each family's combinations are scored, and which parameters share a fit. Logistic models of all
# folds share one too.
SEARCHES = {
    "logistic": (run_logistics_together, ("threshold", "regParam", "elasticNetParam", "maxIter")),
    "forest": (run_forests, ("maxDepth", "numTrees")),
    "gbt": (run_boosted, ()),
    "mlp": (run_networks, ("maxIter", "blockSize")),
}


def tune(spark: SparkSession, root: str, family: str, undersample: bool = False,
         max_rows: int = SEARCH_ROWS) -> DataFrame:
    """Grid search over the five blocked time folds of the training rows, by F0.5 on class 1.

    Stored as a stage table; a search runs once per application and inputs, since the final fits
    ask for its choice again.
    """
    path = stage_path(spark, root, f"search_{family}{'_undersampled' * undersample}_{max_rows}")
    key = (spark.sparkContext.applicationId, path)
    if key not in _BUILT:
        run, shared = SEARCHES[family]
        found = validation.grid_search(spark, search_inputs(spark, root, undersample, max_rows), run, SEARCH_GRIDS[family],
                                       shared, together=family == "logistic")
        found = found.withColumns({"family": F.lit(family), "undersampled": F.lit(undersample)})
        found.write.mode("overwrite").parquet(path)
        _BUILT.add(key)
    return spark.read.parquet(path)


def chosen_params(spark: SparkSession, root: str, family: str, undersample: bool) -> dict:
    """The combination that the search likes best. Only logistic models, whose threshold depends on
    the balance of the classes, are searched both with and without undersampling."""
    undersample = {"logistic": undersample, "mlp": True}.get(family, False)
    return validation.param_grid(SEARCH_GRIDS[family])[validation.select_best(tune(spark, root, family, undersample))]


def tune_logistic(spark: SparkSession, root: str) -> DataFrame:
    return tune(spark, root, "logistic").unionByName(tune(spark, root, "logistic", undersample=True))


def tune_forest(spark: SparkSession, root: str) -> DataFrame:
    return tune(spark, root, "forest")


def tune_gbt(spark: SparkSession, root: str) -> DataFrame:
    return tune(spark, root, "gbt")


def tune_mlp(spark: SparkSession, root: str) -> DataFrame:
    return tune(spark, root, "mlp", undersample=True)


def fit_chosen(family: str, params: dict, train_in: DataFrame):
    """Fit a search's choice, logistic models by the steps that the search took."""
    if family == "logistic":
        penalty = (params["regParam"], params["elasticNetParam"])
        weights = fit_logistics(packed(train_in).cache(), [penalty], [params["maxIter"]])[0, :, 0]
        return LogisticModel(weights[:-1], float(weights[-1]))
    return estimator(family, **with_mlp_layers(train_in, params)).fit(train_in)


def kept_rows(rows: DataFrame) -> DataFrame:
    """``rows`` kept on disk for a fit that passes over them many times, so that vectors are assembled once.
    Where partitions have more than about :data:`PART_ROWS` rows, smaller ones are made."""
    parts = 1 + rows.count() // PART_ROWS
    if parts > rows.rdd.getNumPartitions():
        rows = rows.repartition(parts, "row_id").sortWithinPartitions("row_id")
    return rows.persist(StorageLevel.DISK_ONLY)


def final_models(spark: SparkSession, root: str, families: tuple[str, ...] = ("logistic", "forest", "gbt", "mlp"),
                 search: bool = False):
    """Fit every family on all training rows, with and without undersampling; yield (name, model,
    holdout input, threshold, training input). Parameters are those of :data:`FINAL_PARAMS`, or
    with ``search`` those that a search over the folds picks. Two fits run side by side."""
    table = build_feature_table(spark, root)
    train, test = table.where("split = 'train'"), table.where("split = 'test'")
    tasks = [(family, under, chosen_params(spark, root, family, under) if search else dict(FINAL_PARAMS[family]))
             for family in families for under in (False, True)]
    inputs = [model_input(rows, test) for rows in (train, sampling.undersample(train, LABEL, "row_id", training.SEED))]
    inputs = [(kept_rows(own), other) for own, other in inputs]

    def fit(task: tuple[str, bool, dict]):
        family, under, params = task
        params = {k: v for k, v in params.items() if k != "threshold"}
        train_in = inputs[under][0]
        return fit_chosen(family, params, train_in) if search else estimator(
            family, **with_mlp_layers(train_in, params)).fit(train_in)

    with validation.fit_threads(spark, 2) as pool:
        for (family, under, params), model in zip(tasks, pool.map(fit, tasks), strict=True):
            threshold = 0.5 if under and not search else params.get("threshold", 0.5)
            train_in, test_in = inputs[under]
            yield (f"{family}_undersampled" if under else family), model, test_in, threshold, train_in
    for train_in, _ in inputs:
        train_in.unpersist()


def fit_final_models(spark: SparkSession, root: str) -> DataFrame:
    """Holdout F0.5 of the eight final models."""
    parts = []
    for name, model, test_in, threshold, _ in final_models(spark, root):
        m = evaluate.classification_metrics(scored(model, test_in, threshold))
        parts.append(m.select(F.lit(name).alias("model"), "n_rows", "tp", "fp", "fn", "precision", "recall", "f05"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fitted_logistic(spark: SparkSession, root: str):
    table = build_feature_table(spark, root)
    train, test = table.where("split = 'train'"), table.where("split = 'test'")
    params = dict(FINAL_PARAMS["logistic"])
    threshold = params.pop("threshold")
    train_in, test_in = model_input(train, test)
    return estimator("logistic", **params).fit(train_in), train_in, test_in, threshold


def score_flights(spark: SparkSession, root: str) -> DataFrame:
    """Holdout predictions of the final logistic model, for the ensemble."""
    model, _, test_in, threshold = fitted_logistic(spark, root)
    return scored(model, test_in, threshold)


def slot_names(df: DataFrame, col: str = "features") -> list[str]:
    """Names of the vector slots from the column's attribute metadata."""
    meta = df.schema[col].metadata.get("ml_attr", {}).get("attrs", {})
    slots = {}
    for group in meta.values():
        for a in group:
            slots[a["idx"]] = a["name"]
    return [slots.get(i, f"slot_{i}") for i in range(max(slots) + 1)] if slots else []


def logistic_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """One row per named feature slot with its weight, plus the intercept."""
    model, train_in, _, _ = fitted_logistic(spark, root)
    names = slot_names(train_in.select("features"), "features") or [f"slot_{i}" for i in range(model.numFeatures)]
    rows = [(n, float(w)) for n, w in zip(names, model.coefficients.toArray())] + [("intercept", float(model.intercept))]
    return spark.createDataFrame(rows, "feature string, weight double")


def feature_importance_report(spark: SparkSession, root: str, minimum: float = 0.01) -> DataFrame:
    """Importances of the tree models' features of at least ``minimum``, largest first."""
    rows = []
    for name, model, _, _, train_in in final_models(spark, root, ("forest", "gbt")):
        names = slot_names(train_in.select("features"), "features")
        for i, v in enumerate(model.featureImportances.toArray()):
            if v >= minimum:
                rows.append((name, names[i] if i < len(names) else f"slot_{i}", float(v)))
    return spark.createDataFrame(rows, "model string, feature string, importance double").orderBy(
        F.col("model"), F.col("importance").desc())


def train_and_evaluate(spark: SparkSession, root: str) -> DataFrame:
    """Search each family over the time folds, refit the choices on all training rows, with and
    without undersampling, and score all eight models and the four voting rules on the holdout."""
    from aloft.plans import ensemble

    scores = None
    for name, model, test_in, threshold, _ in final_models(spark, root, search=True):
        s = scored(model, test_in, threshold).select("row_id", "label", F.lit(name).alias("model"), "prediction",
                                                      "probability")
        scores = s if scores is None else scores.unionByName(s)
    aligned = evaluate.align_predictions(scores, ensemble.MODELS, id_col="row_id")
    voted = ensemble.with_votes(aligned.select("row_id", "label", *ensemble.PRED))
    names = ensemble.MODELS + list(ensemble.VOTES)
    cols = ensemble.PRED + list(ensemble.VOTES)
    long = voted.select("label", F.inline(F.array(*[
        F.struct(F.lit(n).alias("experiment"), F.col(c).alias("prediction")) for n, c in zip(names, cols)])))
    return evaluate.classification_metrics(long, by=["experiment"]).select(
        "experiment", "n_rows", "precision", "recall", "f05")


def gbt_explanations(spark: SparkSession, root: str) -> DataFrame:
    """Why the boosted trees call a holdout flight late: Shapley contributions of every feature, which
    add up to the raw score from the common ``base``, and the largest of them in either direction.
    The carriers' slots count as one feature."""
    table = build_feature_table(spark, root)
    train_in, test_in = model_input(table.where("split = 'train'"), table.where("split = 'test'"))
    kept = kept_rows(train_in)
    model = estimator("gbt", **FINAL_PARAMS["gbt"]).fit(kept)
    kept.unpersist()
    names = ["OP_CARRIER" if n.startswith("_carrier") else n for n in slot_names(train_in)]
    raw = vector_to_array("rawPrediction")[1].alias("raw_score")
    found = contributions(model.transform(test_in).select("row_id", "label", raw, "features"), read_trees(spark, model), names)
    largest = largest_contributions()
    return found.select("row_id", "label", "base", "raw_score", "contributions", *[c.alias(n) for n, c in largest.items()])


def largest_contributions(k: int = 5, minimum: float = 0.1) -> dict[str, Column]:
    """The k largest positive and k largest negative of a row's ``contributions``, (feature, value)
    structs, of size at least ``minimum``, largest first."""
    def ordered(kept: Column, sign: int) -> Column:
        size = lambda c: sign * c["value"]
        return F.slice(F.array_sort(kept, lambda a, b: F.when(size(a) > size(b), -1).when(size(a) < size(b), 1)
                                    .otherwise(0)), 1, k)

    return {"top_positive": ordered(F.filter("contributions", lambda c: c["value"] >= minimum), 1),
            "top_negative": ordered(F.filter("contributions", lambda c: c["value"] <= -minimum), -1)}


def top_contributions(spark: SparkSession, root: str) -> DataFrame:
    """The largest saved feature contributions of every scored row, for reporting."""
    saved = fd.read(spark, root, "feature_contributions").where("contribution is not null and not isnan(contribution)")
    once = saved.groupBy("row_id", "feature").agg(F.max("contribution").alias("value"))
    rows = once.groupBy("row_id").agg(F.array_sort(F.collect_list(F.struct("feature", "value"))).alias("contributions"))
    return rows.select("row_id", *[c.alias(n) for n, c in largest_contributions().items()])


def write_scores(spark: SparkSession, root: str) -> DataFrame:
    return write_stage(score_flights(spark, root), stage_path(spark, root, "scores_logistic"))
