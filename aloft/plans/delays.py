"""Reports on how delays spread along an aircraft's day and on which columns give them away."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from aloft.functions.timeops import day_from_text
from aloft.operators.clean import keep_labelled
from aloft.operators.joins import join_lagged
from aloft.operators.separation import feature_values, separation
from aloft.operators.windows import running_total, trailing_rate
from aloft.plans import features
from aloft.plans import flightdata as fd
from aloft.plans.reports import daily_airport_stats_from
from aloft.sources.tables import bounded_broadcast, scratch_table

#: Legs of one aircraft that share times and airports stand by their outcome.
CASCADE_ORDER = [*features.LEG_ORDER, "DEP_DEL15", "ARR_DELAY"]


def delay_cascades_from(clean: DataFrame) -> DataFrame:
    """Chains of late legs, each carried over from the aircraft's leg before.

    A late leg whose previous leg handed its delay on continues that leg's cascade, every other
    late leg starts one. Late legs without a tail number are cascades of their own.
    """
    legs = features.previous_legs(clean, CASCADE_ORDER)
    late = legs.where(F.col("DEP_DEL15") == 1).withColumn("starts", 1 - features.carried_over())
    late = scratch_table(late.select("TAIL_NUM", *CASCADE_ORDER, "starts"), "late-legs")
    numbered = running_total(late.where("TAIL_NUM is not null"), "TAIL_NUM", CASCADE_ORDER,
                             features.leg_span(), "starts", "cascade")
    leg = F.struct(*CASCADE_ORDER)
    chains = numbered.groupBy("TAIL_NUM", "cascade").agg(
        F.min(leg).alias("first"), F.max(leg).alias("last"), F.count(F.lit(1)).alias("n_legs"))
    single = late.where("TAIL_NUM is null").select(
        "TAIL_NUM", leg.alias("first"), leg.alias("last"), F.lit(1).cast("long").alias("n_legs"))
    return chains.drop("cascade").unionByName(single).select(
        "TAIL_NUM", F.col("first.ORIGIN").alias("start_airport"), F.col("first.dep_utc").alias("start_utc"),
        F.col("last.DEST").alias("end_airport"), F.col("last.arr_utc").alias("end_utc"), "n_legs")


def delay_cascades(spark: SparkSession, root: str) -> DataFrame:
    """Where each chain of carried-over delays starts, how many legs it reaches, where it ends."""
    return delay_cascades_from(fd.clean_flights_frame(spark, root))


DERIVED = ["prev_flight_delayed", "prev_flight_delayed_known", "carrier_rate_24h", "carrier_rate_known",
           "origin_percent_delayed", "dest_percent_delayed"]


def derived_features(clean: DataFrame) -> DataFrame:
    """The label and the features that the library derives from past flights, per clean flight. The
    flights are stored once; rates and daily statistics are small tables, looked up where the rows are."""
    clean = scratch_table(clean, "clean-flights")
    daily = scratch_table(daily_airport_stats_from(clean), "daily-stats")
    rates = {"carrier_rate_24h": 0, "carrier_rate_known": features.SETTLED_GAP_SECONDS}
    rated = clean
    for name, gap in rates.items():
        rated = trailing_rate(rated, "OP_UNIQUE_CARRIER", "cutoff_utc", "DEP_DEL15", name, features.DAY_SECONDS, gap,
                              lookup_rows=fd.LOOKUP_ROWS)
    df = features.previous_legs(rated).select(
        "ORIGIN", "DEST", "DEP_DEL15", day_from_text("FL_DATE").alias("day"), *rates,
        features.carried_over().alias("prev_flight_delayed"), features.carried_over_known().alias("prev_flight_delayed_known"))
    for role, col in [("origin", "ORIGIN"), ("dest", "DEST")]:
        side = bounded_broadcast(features.daily_by_role(daily, role), fd.LOOKUP_ROWS)
        df = join_lagged(df, side, col, "day", "airport", "day",
                         ["percent_delayed"], f"{role}_", features.LAG_DAYS)
    return df


def feature_leakage_scan(spark: SparkSession, root: str) -> DataFrame:
    """How well each column alone separates late from punctual flights.

    A column close to 0 or 1 gives the label away and must not become a model input. Covers every
    numeric column of the raw flights and the features derived from past flights.
    """
    raw = keep_labelled(fd.read(spark, root, "flights")).dropDuplicates()
    numeric = [f.name for f in raw.schema if isinstance(f.dataType, NumericType) and f.name != "DEP_DEL15"]
    values = feature_values(raw, numeric, "DEP_DEL15").unionByName(
        feature_values(derived_features(fd.clean_flights_frame(spark, root)), DERIVED, "DEP_DEL15"))
    found = separation(values)
    names = spark.createDataFrame([(n,) for n in numeric + DERIVED], "feature string")
    return names.join(found, "feature", "left").fillna({"n_rows": 0, "n_late": 0})
