"""Feature jobs: carrier trailing rates, previous legs, lagged daily statistics and route PageRank.

Each feature is computed over both years together from the clean flights, so training and
holdout rows share one code path, and each uses only what is settled at the row's decision
cutoff unless a job says it keeps the window as originally coded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aloft.functions.timeops import clock_minute, day_from_text, shift_seconds
from aloft.operators import graph, profile
from aloft.operators.joins import join_lagged
from aloft.operators.windows import previous_values, trailing_rate, upstream_delay_flag
from aloft.plans import flightdata as fd
from aloft.plans.reports import daily_airport_stats_from
from aloft.sources.tables import stage_path, write_stage

DAY_SECONDS = 86400

# Labels become known 15 minutes after the scheduled departure, and the departure hour is
# floored, so a window must end 3 hours before the cutoff to see only settled outcomes.
SETTLED_GAP_SECONDS = 3 * 3600

RATE_COLUMNS = ["YEAR", "OP_UNIQUE_CARRIER", "TAIL_NUM", "ORIGIN", "DEST", "dep_utc", "cutoff_utc", "DEP_DEL15"]


def carrier_trailing_rate_from(clean: DataFrame, gap_seconds: int = 0, name: str = "carrier_rate_24h") -> DataFrame:
    return trailing_rate(
        clean.select(*RATE_COLUMNS), "OP_UNIQUE_CARRIER", "cutoff_utc", "DEP_DEL15", name, DAY_SECONDS, gap_seconds
    ).select(*RATE_COLUMNS, name)


def carrier_trailing_rate(spark: SparkSession, root: str) -> DataFrame:
    """Carrier delay rate over the 24 hours before each flight's cutoff, as originally coded:
    other flights are placed by their own cutoff, so some depart after this cutoff."""
    return carrier_trailing_rate_from(fd.clean_flights_frame(spark, root))


def carrier_rate_known_at_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Carrier 24-hour delay rate over flights whose outcome is settled before the cutoff."""
    return carrier_trailing_rate_from(fd.clean_flights_frame(spark, root), SETTLED_GAP_SECONDS, "carrier_rate_known")


def carrier_delay_weighted_share(spark: SparkSession, root: str) -> DataFrame:
    rates = carrier_trailing_rate(spark, root).where(F.col("YEAR") < fd.HOLDOUT_YEAR)
    return profile.positive_weighted_share(rates, "OP_UNIQUE_CARRIER", "carrier_rate_24h")


# ------------------------------------------------------------------------------ previous leg

LEG_ORDER = ["dep_utc", "arr_utc", "ORIGIN", "DEST"]
# Legs of one aircraft that share times and airports stand in this order.
LEG_TIES = ["CRS_DEP_TIME", "CRS_ARR_TIME", "DEP_DEL15", "ARR_DELAY"]


def leg_span() -> Column:
    """Number of the 30-day span that a leg departs in."""
    return F.floor(F.unix_seconds("dep_utc") / (30 * DAY_SECONDS))


def previous_legs(clean: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Each flight with its aircraft's previous leg and the turnaround gap in minutes."""
    exact_dep = fd.flight_time_columns(grain="minute")["dep_utc"]
    exact_arr = shift_seconds("arr_utc", clock_minute("CRS_ARR_TIME") * 60)
    prev = previous_values(clean, "TAIL_NUM", order or LEG_ORDER + LEG_TIES, {
        "prev_origin": "ORIGIN", "prev_dest": "DEST", "prev_cutoff_utc": "cutoff_utc",
        "prev_dep_del15": "DEP_DEL15", "prev_arr_delay": "ARR_DELAY", "_prev_arr": "arr_utc",
        "_prev_exact_dep": exact_dep, "_prev_exact_arr": exact_arr,
    }, leg_span())
    gap = F.floor((F.unix_seconds("dep_utc") - F.unix_seconds("_prev_arr")) / 60).cast("long")
    return prev.withColumn("gap_minutes", gap)


def carried_over() -> Column:
    """1 when the previous leg of :func:`previous_legs` handed its delay on, else 0."""
    return upstream_delay_flag(F.col("_has_prev"), F.col("prev_dep_del15"), F.col("prev_dest"), F.col("ORIGIN"),
                               F.col("gap_minutes"), F.col("prev_arr_delay"))


def carried_over_known() -> Column:
    """The same using only what is known at the cutoff: the previous label once its exact
    departure plus 15 minutes has passed, its arrival delay once it has landed."""
    cutoff = F.unix_seconds("cutoff_utc")
    label = F.when(F.unix_seconds("_prev_exact_dep") + 15 * 60 <= cutoff, F.col("prev_dep_del15")).otherwise(0.0)
    delay = F.when(F.unix_seconds("_prev_exact_arr") + F.col("prev_arr_delay") * 60 <= cutoff,
                   F.col("prev_arr_delay")).otherwise(0.0)
    return upstream_delay_flag(F.col("_has_prev"), label, F.col("prev_dest"), F.col("ORIGIN"), F.col("gap_minutes"), delay)


def previous_leg_frame(clean: DataFrame) -> DataFrame:
    return previous_legs(clean).select(
        "TAIL_NUM", "ORIGIN", "DEST", "dep_utc", "cutoff_utc", "DEP_DEL15", "prev_origin", "prev_dest",
        "prev_cutoff_utc", "prev_dep_del15", "prev_arr_delay", "gap_minutes", carried_over().alias("prev_flight_delayed"),
    )


def previous_leg_job(spark: SparkSession, root: str) -> DataFrame:
    """Previous leg and carry-over flag per clean flight, written as a feature table keyed
    for a join back on (tail, origin, cutoff) and clustered by that key within files."""
    out = previous_leg_frame(fd.clean_flights_frame(spark, root))
    return write_stage(out.sortWithinPartitions("TAIL_NUM", "ORIGIN", "cutoff_utc"), stage_path(spark, root, "previous_leg"))


def upstream_delay_flag_known_from(clean: DataFrame) -> DataFrame:
    return previous_legs(clean).select("TAIL_NUM", "ORIGIN", "dep_utc", "cutoff_utc",
                                       carried_over_known().alias("prev_flight_delayed_known"))


def upstream_delay_flag_known(spark: SparkSession, root: str) -> DataFrame:
    return upstream_delay_flag_known_from(fd.clean_flights_frame(spark, root))


def prev_leg_label_correlation(spark: SparkSession, root: str) -> DataFrame:
    legs = previous_leg_frame(fd.clean_flights_frame(spark, root))
    return legs.agg(F.count(F.lit(1)).alias("n_rows"), profile.pearson("prev_flight_delayed", "DEP_DEL15").alias("pearson"))


# ----------------------------------------------------------------------- lagged daily stats

LAG_DAYS = 2
DAILY_COLUMNS = ["flight_per_day", "delays_per_day", "percent_delayed"]


def daily_by_role(daily: DataFrame, role: str) -> DataFrame:
    return daily.where(F.col("role") == role).select("airport", "day", *DAILY_COLUMNS)


def daily_stats_frame(clean: DataFrame, lag_days: int = LAG_DAYS) -> tuple[DataFrame, DataFrame]:
    """(per-flight lagged statistics, daily origin series).

    Each flight gets its origin's departure statistics and its destination's arrival
    statistics from exactly ``lag_days`` earlier (NULL when that day had no flights). The
    daily tables hold one row per airport and day, so they stay small however many flights
    there are.
    """
    daily = daily_airport_stats_from(clean)
    flights = clean.select(
        "ORIGIN", "DEST", "OP_UNIQUE_CARRIER", "TAIL_NUM", day_from_text("FL_DATE").alias("day"), "dep_utc", "DEP_DEL15"
    )
    origin, dest = daily_by_role(daily, "origin"), daily_by_role(daily, "dest")
    out = join_lagged(flights, origin, "ORIGIN", "day", "airport", "day", DAILY_COLUMNS, "origin_", lag_days)
    out = join_lagged(out, dest, "DEST", "day", "airport", "day", DAILY_COLUMNS, "dest_", lag_days)
    series = join_lagged(
        origin.select(F.col("airport").alias("ORIGIN"), "day"), origin, "ORIGIN", "day", "airport", "day",
        ["percent_delayed"], "origin_", lag_days,
    )
    return out, series


def daily_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Lagged origin and destination statistics per flight; writes the per-flight table and
    the daily origin series used for forecasting."""
    per_flight, series = daily_stats_frame(fd.clean_flights_frame(spark, root))
    write_stage(series, stage_path(spark, root, "daily_origin_series"))
    return write_stage(per_flight, stage_path(spark, root, "daily_stats"))


def daily_series_from(clean: DataFrame) -> DataFrame:
    _, series = daily_stats_frame(clean)
    return series.select("ORIGIN", F.col("day").alias("ds"), F.col("origin_percent_delayed").alias("y"))


def daily_series(spark: SparkSession, root: str) -> DataFrame:
    """(ORIGIN, ds, y): per origin and day with departures, the delay rate of two days before."""
    return daily_series_from(fd.clean_flights_frame(spark, root))


def series_coverage_from(series: DataFrame, before: str = fd.HOLDOUT_START, min_points: int = 2) -> DataFrame:
    """Per key: days and non-NULL points before ``before``, and whether a fit is possible."""
    hist = series.where(F.col("ds") < F.lit(before).cast("date"))
    counts = hist.groupBy("ORIGIN").agg(F.count(F.lit(1)).alias("n_days"), F.count("y").alias("n_points"))
    keys = series.select("ORIGIN").distinct()
    out = keys.join(counts, "ORIGIN", "left").fillna({"n_days": 0, "n_points": 0})
    return out.withColumn("usable", F.when(F.col("n_points") >= min_points, 1).otherwise(0).cast("int"))


def series_coverage(spark: SparkSession, root: str) -> DataFrame:
    return series_coverage_from(daily_series(spark, root))


def origin_lagged_rate_top20(spark: SparkSession, root: str) -> DataFrame:
    per_flight, _ = daily_stats_frame(fd.clean_flights_frame(spark, root))
    hist = per_flight.where(F.col("day") < F.lit(fd.HOLDOUT_START).cast("date"))
    shares = profile.positive_weighted_share(hist, "ORIGIN", "origin_percent_delayed")
    return profile.top_k(shares, "share", 20, ["ORIGIN"]).select("rank", "ORIGIN", "n_rows", "share")


# ------------------------------------------------------------------------------- route graph

PAGERANK_ALPHA = 0.15
PAGERANK_ROUNDS = 20


def route_edges_from(clean: DataFrame) -> DataFrame:
    train = clean.where(F.col("YEAR") < fd.HOLDOUT_YEAR)
    return graph.weighted_edges(train, "ORIGIN", "DEST")


def route_edges(spark: SparkSession, root: str) -> DataFrame:
    return route_edges_from(fd.clean_flights_frame(spark, root))


def graph_nodes(spark: SparkSession, root: str) -> DataFrame:
    return graph.graph_nodes(route_edges(spark, root), "ORIGIN", "DEST")


def route_pagerank_frame(clean: DataFrame) -> DataFrame:
    return graph.pagerank(route_edges_from(clean), "ORIGIN", "DEST", alpha=PAGERANK_ALPHA, iterations=PAGERANK_ROUNDS)


def route_pagerank_job(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of airports on the training years' routes; writes the node scores and the
    training and holdout flights with their origin's score (NULL for origins new in the
    holdout, rows kept)."""
    clean = fd.clean_flights_frame(spark, root)
    scores = write_stage(route_pagerank_frame(clean), stage_path(spark, root, "route_pagerank"))
    flights = fd.with_split(clean)
    attached = graph.attach_node_score(flights, scores, "ORIGIN", "airport", "pagerank")
    attached.write.mode("overwrite").partitionBy("split").parquet(stage_path(spark, root, "pagerank_flights"))
    return scores


def pagerank_top40(spark: SparkSession, root: str) -> DataFrame:
    scores = route_pagerank_frame(fd.clean_flights_frame(spark, root))
    return profile.top_k(scores, "pagerank", 40, ["airport"]).select("rank", "airport", "pagerank")


# ------------------------------------------------------------------------------ forecasts

FORECAST_HORIZON_DAYS = 200


def forecast_frame(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """Per-origin additive forecasts of the lagged daily delay rate, fitted before the holdout.
    ``clean`` saves cleaning the flights again where they are stored."""
    from aloft.operators import forecast
    from aloft.plans.reports import calendar_days_from

    series = daily_series_from(clean if clean is not None else fd.clean_flights_frame(spark, root))
    calendar = calendar_days_from(fd.read(spark, root, "holidays"))
    return forecast.forecast_by_key(series, "ORIGIN", calendar, fd.HOLDOUT_START, FORECAST_HORIZON_DAYS)


def forecast_by_airport(spark: SparkSession, root: str) -> DataFrame:
    """Trend and prediction per airport and day, for history and horizon."""
    return forecast_frame(spark, root).select("ORIGIN", "ds", "trend", "yhat", "fitted")


def forecast_components(spark: SparkSession, root: str) -> DataFrame:
    """Trend, weekly, yearly and holiday parts per airport and day; they sum to yhat."""
    return forecast_frame(spark, root).select("ORIGIN", "ds", "trend", "weekly", "yearly", "holidays", "yhat")


def airport_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    """Fit and write the per-airport forecasts for history and a 200-day horizon."""
    return write_stage(forecast_frame(spark, root), stage_path(spark, root, "airport_forecast"))


def attach_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each clean flight with origin and destination forecast trend and prediction for its
    day, both read from the airport's departure series."""
    from aloft.operators import forecast

    flights = fd.clean_flights_frame(spark, root).withColumn("day", day_from_text("FL_DATE"))
    fc = forecast_frame(spark, root)
    return forecast.attach_forecast(flights, fc, "ORIGIN", {"origin_": "ORIGIN", "dest_": "DEST"}, "day")
