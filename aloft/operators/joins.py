"""Join operators: lookups, role joins, semi/anti joins, extreme row per key, as-of by bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aloft.operators.clean import dedupe_by_key
from aloft.sources.tables import bounded_broadcast

# Lookups above this many rows are joined with a shuffle instead of a broadcast.
LOOKUP_BROADCAST_ROWS = 2_000_000


def join_lookup(df: DataFrame, dim: DataFrame, on, how: str = "inner", max_rows: int = LOOKUP_BROADCAST_ROWS) -> DataFrame:
    """Join a bounded lookup; it is broadcast after its row count is checked."""
    return df.join(bounded_broadcast(dim, max_rows), on, how)


def join_roles(
    df: DataFrame, dim: DataFrame, dim_key: str, roles: dict[str, str], columns: list[str],
    max_rows: int = LOOKUP_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join one lookup once per role: ``roles = {prefix: fact_key}``.

    ``columns`` of the lookup come out as ``<prefix><column>``. The lookup must be unique on
    ``dim_key`` for the row count to be kept.
    """
    small = bounded_broadcast(dim.select(dim_key, *columns), max_rows)
    out = df
    for prefix, fact_key in roles.items():
        side = small.select(
            F.col(dim_key).alias(f"_{prefix}key"), *[F.col(c).alias(f"{prefix}{c}") for c in columns]
        )
        out = out.join(side, out[fact_key] == side[f"_{prefix}key"], "left").drop(f"_{prefix}key")
    return out


def restrict_to_keys(df: DataFrame, other: DataFrame, on) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``other`` (left semi join; no driver-side sets)."""
    return df.join(other, on, "left_semi")


def unmatched_keys(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """Rows of ``left`` whose key has no match in ``right`` (left anti join)."""
    return left.join(right, on, "left_anti")


def nearest_per_key(df: DataFrame, key: str, distance: str, tiebreak: list[str], ties: str = "one") -> DataFrame:
    """Row with the smallest ``distance`` per key; NULL distances are ignored.

    ``ties="one"`` keeps one row, broken by ``tiebreak``; ``ties="all"`` keeps every row at the
    minimum distance.
    """
    known = df.where(F.col(distance).isNotNull())
    if ties == "all":
        best = known.groupBy(key).agg(F.min(distance).alias("_best"))
        return known.join(best, key).where(F.col(distance) == F.col("_best")).drop("_best")
    return dedupe_by_key(known, [key], [F.col(distance).asc(), *[F.col(c).asc_nulls_last() for c in tiebreak]])


def latest_per_bucket(df: DataFrame, keys: list[str], order: list[str], payload: list[str]) -> DataFrame:
    """One row per ``keys``: the one with the largest ``order`` tuple, carrying ``payload``.

    Written as ``max(struct(order..., payload...))`` so Spark aggregates partially before the
    shuffle: several reports of one station and hour collapse map-side. NULL order values sort
    lowest, so a non-NULL value wins a tie-break over NULL.
    """
    fields = list(dict.fromkeys([*order, *payload]))
    agg = df.groupBy(*keys).agg(F.max(F.struct(*[F.col(c) for c in fields])).alias("_best"))
    return agg.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload])


def point_in_time_join(
    events: DataFrame, obs: DataFrame, event_keys: list[str], obs_keys: list[str], how: str = "left"
) -> DataFrame:
    """As-of join on pre-bucketed times: each event meets the observation whose bucket equals
    its cutoff (the last report in the hour before it), else NULLs. No carry-forward."""
    cond = [events[a] == obs[b] for a, b in zip(event_keys, obs_keys)]
    return events.join(obs, cond, how)


def attach_features(df: DataFrame, features: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Left-join a feature table on a composite key; helper keys are dropped from the result."""
    return df.join(features, keys, how)


def join_lagged(
    df: DataFrame, daily: DataFrame, fact_key: str, fact_date: str, daily_key: str, daily_date: str,
    columns: list[str], prefix: str, lag_days: int = 2,
) -> DataFrame:
    """Attach a key's daily statistics from exactly ``lag_days`` earlier; a missing day is NULL."""
    side = daily.select(
        F.col(daily_key).alias("_lk"),
        F.date_add(F.col(daily_date), lag_days).alias("_ld"),
        *[F.col(c).alias(f"{prefix}{c}") for c in columns],
    )
    out = df.join(side, (df[fact_key] == side["_lk"]) & (df[fact_date] == side["_ld"]), "left")
    return out.drop("_lk", "_ld")
