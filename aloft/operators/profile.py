"""Profiling and aggregation operators: counts, shares, rates, NULL profiles, correlations, top-k.

All are single-pass grouped or global aggregates that Spark plans as partial aggregation
before the shuffle, so a hot group (one hub airport, one large carrier) is combined map-side
and only one partial row per task and group moves. Results that are naturally long (one row
per column or per column pair) are produced by exploding one aggregated row, never by one
query per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def long_rows(df: DataFrame, rows: list[list[Column]], names: list[str]) -> DataFrame:
    """Turn one wide row into many: each entry of ``rows`` gives the values of one output row."""
    structs = [F.struct(*[v.alias(n) for v, n in zip(vals, names)]) for vals in rows]
    return df.select(F.inline(F.array(*structs)))


def stage_counts(stages: list[tuple[str, DataFrame, int]]) -> DataFrame:
    """(stage, n_rows, n_columns) for named frames; one union of single-row aggregates."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("stage"), "n_rows", F.lit(width).cast("int").alias("n_columns")
        )
        for name, df, width in stages
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def partition_counts(df: DataFrame, col: str, name: str = "n_rows") -> DataFrame:
    """Rows per value of ``col`` plus a total row whose ``col`` is NULL (a rollup)."""
    return df.rollup(col).agg(F.count(F.lit(1)).alias(name))


def group_counts(df: DataFrame, keys: list[str], name: str = "n_rows") -> DataFrame:
    """Rows per combination of ``keys`` that occurs; NULL is a value of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def distinct_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, n_distinct): exact distinct values per column, NULL counting as one value."""
    aggs = []
    for c in cols:
        aggs.append(F.count_distinct(c).alias(f"_d_{c}"))
        aggs.append(F.max(F.col(c).isNull().cast("int")).alias(f"_n_{c}"))
    wide = df.agg(*aggs)
    return long_rows(
        wide,
        [[F.lit(c), (F.col(f"_d_{c}") + F.coalesce(F.col(f"_n_{c}"), F.lit(0))).cast("long")] for c in cols],
        ["column_name", "n_distinct"],
    )


def share_of_total(df: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, n_rows, percent): count per group and 100 × its share of all rows.

    The total comes from a window over the grouped table, whose size is the number of groups.
    """
    g = group_counts(df, keys)
    return g.withColumn("percent", 100.0 * F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy()))


def rate_by_group(df: DataFrame, keys: list[str], label: str = "DEP_DEL15") -> DataFrame:
    """(keys, on_time, delayed, total, rate): every group is kept, one-class groups included."""
    y = F.col(label)
    return df.groupBy(*keys).agg(
        F.count_if(y == 0).alias("on_time"),
        F.count_if(y == 1).alias("delayed"),
        F.count(F.lit(1)).alias("total"),
    ).withColumn("rate", F.col("delayed") / F.col("total"))


def volume_and_rate(df: DataFrame, keys: list[str], label: str = "DEP_DEL15") -> DataFrame:
    """(keys, flights, delayed, rate) per group."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(F.col(label) == 1).alias("delayed")
    ).withColumn("rate", F.col("delayed") / F.col("flights"))


def positive_weighted_share(df: DataFrame, key: str, value: str, label: str = "DEP_DEL15") -> DataFrame:
    """(key, n_rows, share): 100 × sum of ``value`` over positive rows ÷ all rows of the group.

    NULL values are ignored and an empty sum counts as 0.
    """
    s = F.coalesce(F.sum(F.when(F.col(label) == 1, F.col(value))), F.lit(0.0))
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"), s.alias("_s")).select(
        key, "n_rows", (100.0 * F.col("_s") / F.col("n_rows")).alias("share")
    )


def null_profile(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """(column_name, n_null, n_nan): NULLs per column and NaNs for floating columns (else 0)."""
    cols = cols or df.columns
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    aggs = []
    for c in cols:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_null_{c}"))
        if isinstance(types[c], DoubleType | FloatType):
            aggs.append(F.count_if(F.isnan(c)).alias(f"_nan_{c}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"_nan_{c}"))
    wide = df.agg(*aggs)
    return long_rows(wide, [[F.lit(c), F.col(f"_null_{c}"), F.col(f"_nan_{c}")] for c in cols],
                     ["column_name", "n_null", "n_nan"])


def null_share(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """(column_name, n_rows, n_null, null_share) per column."""
    cols = cols or df.columns
    wide = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in cols])
    out = long_rows(wide, [[F.lit(c), F.col("_n"), F.col(f"_null_{c}")] for c in cols],
                    ["column_name", "n_rows", "n_null"])
    return out.withColumn("null_share", F.col("n_null") / F.col("n_rows"))


def value_range(df: DataFrame, col: str, by: list[str] | None = None, prefix: str = "") -> DataFrame:
    """Row count with the earliest and latest value, overall or per group."""
    aggs = [F.count(F.lit(1)).alias("n_rows"), F.min(col).alias(f"first_{prefix}"), F.max(col).alias(f"last_{prefix}")]
    return df.groupBy(*(by or [])).agg(*aggs)


def daily_stats(df: DataFrame, key: str, day: str, label: str = "DEP_DEL15") -> DataFrame:
    """(key, day, flights, delays, percent): events, positives and their ratio per key and day."""
    return df.groupBy(key, day).agg(
        F.count(F.lit(1)).alias("flights"), F.sum(label).alias("delays")
    ).withColumn("percent", F.try_divide(F.col("delays"), F.col("flights")))


def pearson(x: Column | str, y: Column | str) -> Column:
    """Sample Pearson correlation; NULL when either side has zero variance or too few rows."""
    x, y = _c(x), _c(y)
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    r = F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))
    return F.when(varies & ~F.isnan(r), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """(col_a, col_b, n_rows, r) for every ordered pair, diagonal included.

    Rows missing any of the columns (NULL or NaN) are skipped entirely. Two passes of plain
    sums: the column means (one row of k numbers to the driver), then the centred sums of
    squares and cross products, from which r = Sxy / sqrt(Sxx·Syy). Centring keeps the sums
    numerically stable on large tables, and simple sums keep the aggregate inside generated
    code, where k·(k+1)/2 correlation aggregates would not fit. The diagonal is 1 unless the
    column has zero variance, where it is NULL like every pair involving that column.
    """
    complete = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    for c in cols:
        complete = complete.where(F.col(c).isNotNull() & ~F.isnan(c))
    first = complete.agg(F.count(F.lit(1)).alias("_n"), *[F.avg(c).alias(c) for c in cols],
                         *[(F.min(c) < F.max(c)).alias(f"_varies_{c}") for c in cols]).first()
    n = first["_n"]
    means = {c: first[c] if first[c] is not None else 0.0 for c in cols}
    centred = complete.select(*[(F.col(c) - F.lit(means[c])).alias(c) for c in cols])
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    sums = centred.agg(*[F.sum(F.col(a) * F.col(b)).alias(f"_s{i}") for i, (a, b) in enumerate(pairs)])
    slot = {p: f"_s{i}" for i, p in enumerate(pairs)}

    def s(a: str, b: str) -> Column:
        return F.col(slot[(a, b)] if (a, b) in slot else slot[(b, a)])

    def r_of(a: str, b: str) -> Column:
        # a constant column can have a tiny sum of squares, from rounding in its mean
        ok = (s(a, a) > 0) & (s(b, b) > 0) & F.lit(bool(first[f"_varies_{a}"] and first[f"_varies_{b}"]))
        value = F.lit(1.0) if a == b else F.least(F.greatest(s(a, b) / F.sqrt(s(a, a) * s(b, b)), F.lit(-1.0)), F.lit(1.0))
        return F.when(ok, value)

    rows = [[F.lit(a), F.lit(b), F.lit(n).cast("long"), r_of(a, b)] for a in cols for b in cols]
    return long_rows(sums, rows, ["col_a", "col_b", "n_rows", "r"])


def numeric_profile(df: DataFrame, cols: list[str], bins: int = 10) -> DataFrame:
    """Distribution summary and equal-width histogram per numeric column.

    (column_name, n_rows, n_null, zero_share, mean, stddev, min, max, histogram). Value v
    falls in bin floor(bins·(v − min)/(max − min)), the maximum in the last bin, everything in
    the first bin when min = max; no value gives all-zero counts. Two passes: one aggregate
    for the summaries, then one grouped count of (column, bin) over the unpivoted values,
    which the bounded per-column summary row is broadcast against.
    """
    long = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols]))
    )
    stats = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("v").isNull()).alias("n_null"),
        F.count_if(F.col("v") == 0).alias("_zeros"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("stddev"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    width = F.col("max") - F.col("min")
    binned = long.where(F.col("v").isNotNull()).join(F.broadcast(stats.select("column_name", "min", "max")), "column_name")
    binned = binned.withColumn(
        "bin",
        F.when(width == 0, F.lit(0)).otherwise(
            F.least(F.floor(bins * (F.col("v") - F.col("min")) / width).cast("int"), F.lit(bins - 1))
        ),
    )
    counts = binned.groupBy("column_name").agg(
        *[F.count_if(F.col("bin") == i).alias(f"_b{i}") for i in range(bins)]
    )
    out = stats.join(counts, "column_name", "left")
    hist = F.array(*[F.coalesce(F.col(f"_b{i}"), F.lit(0)).cast("long") for i in range(bins)])
    return out.select(
        "column_name", "n_rows", "n_null", (F.col("_zeros") / F.col("n_rows")).alias("zero_share"),
        "mean", "stddev", "min", "max", hist.alias("histogram"),
    )


def top_k(df: DataFrame, by: str, k: int, tiebreak: list[str], rank: str = "rank") -> DataFrame:
    """The k rows with the largest ``by`` (ties by ``tiebreak`` ascending), ranked 1 to k.

    ``orderBy().limit()`` is planned as a per-partition top-k followed by a merge of at most
    k rows per partition; the rank is then numbered over those k rows only.
    """
    order = [F.col(by).desc(), *[F.col(c).asc() for c in tiebreak]]
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def key_universe(df: DataFrame, cols: list[str], name: str) -> DataFrame:
    """Distinct values found in any of ``cols``, as one column."""
    return df.select(F.explode(F.array(*[F.col(c) for c in cols])).alias(name)).distinct()


def stack(*dfs: DataFrame) -> DataFrame:
    """Union by column name that keeps duplicates."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out
