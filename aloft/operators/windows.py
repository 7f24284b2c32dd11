"""Window operators: a global time index, trailing rates, and an entity's previous event.

None of them runs a window over the whole table in one task:

* the time index range-partitions the rows by the full sort key and numbers them per
  partition, with partition offsets from a table that has one row per partition;
* trailing rates first aggregate to one row per (key, time) — their size is set by the
  number of distinct times, not by the number of events — and run the range frame there;
* previous-event columns and running totals use a window per entity and span of time (one
  aircraft's legs of a month) and carry values over from span to span; rows without an entity are
  spread by hash instead of forming one giant NULL group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aloft.sources.tables import bounded_broadcast, scratch_table


def time_index(df: DataFrame, order: list[Column], name: str = "idx", partitions: int | None = None) -> DataFrame:
    """Gapless 1-based row number of ``df`` in ``order`` over the whole table.

    The rows are range-partitioned on the complete sort key (so a busy day is split across
    tasks), sorted within each partition, tagged with their position, and materialised with
    a reliable checkpoint so that the partition sizes and the positions come from the same
    rows. Each row's number is its partition's offset (a running sum over a table of one row
    per partition, broadcast) plus its position. Rows equal in the whole key may take their
    numbers in either order.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    tagged = tagged.withColumns({
        "_pid": F.shiftright(F.col("_mid"), 33),
        "_pos": F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)),
    })
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna({"_offset": 0})
    out = tagged.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, (F.col("_offset") + F.col("_pos") + 1).cast("long")).drop(
        "_mid", "_pid", "_pos", "_offset"
    )


def trailing_rate(
    df: DataFrame, key: str, time: str, label: str, name: str, window_seconds: int = 86400, gap_seconds: int = 0,
    events: DataFrame | None = None, lookup_rows: int = 0,
) -> DataFrame:
    """Mean ``label`` of the same key's rows with time in [t − gap − window, t − gap − 1 s].

    With ``gap_seconds=0`` rows sharing the time t are excluded; an empty frame gives NULL.
    The frame runs over one row per (key, time) holding the label sum and count, and the
    result is joined back on (key, time), so the row count is kept and a hot key costs one
    row per distinct time rather than one per event. With ``events`` the rates count the rows of
    that frame instead, and ``df`` needs no label. With ``lookup_rows`` the rates are stored first and,
    if there are no more than that, broadcast, so the rows of ``df`` stay where they are.
    """
    t = F.unix_seconds(F.col(time))
    rows = df if events is None else events.select(key, time, label).unionByName(
        df.select(key, time).distinct().withColumn(label, F.lit(None).cast("double")))
    per_time = rows.groupBy(key, t.alias("_t")).agg(F.sum(label).alias("_s"), F.count(label).alias("_n"))
    w = Window.partitionBy(key).orderBy("_t").rangeBetween(-gap_seconds - window_seconds, -gap_seconds - 1)
    rates = per_time.select(
        F.col(key).alias("_k"), "_t",
        F.try_divide(F.sum("_s").over(w), F.sum("_n").over(w)).alias(name),
    )
    if lookup_rows:
        rates = bounded_broadcast(scratch_table(rates, name), lookup_rows)
    out = df.join(rates, (df[key] == rates["_k"]) & (t == rates["_t"]), "left")
    return out.drop("_k", "_t")


def previous_values(
    df: DataFrame, entity: str, order: list[str], cols: dict[str, str | Column], span: Column, exists: str = "_has_prev",
) -> DataFrame:
    """Add the previous row's values per entity: ``cols = {new_name: source column or expression}``.

    ``exists`` is 1 when a previous row exists. ``span`` never falls as the rows advance in
    ``order`` (a month's number, say): each entity is split by it, so one that holds a large share
    of all rows still spreads over many tasks. The first row of a span takes its values from the
    entity's last row before it. Rows with a NULL entity have no previous row and are spread by hash.

    Rows move once, and the values are only copied after that. The last rows of the spans come from an
    aggregate that combines before the shuffle.
    """
    values = F.struct(*[(F.col(src) if isinstance(src, str) else src).alias(new) for new, src in cols.items()],
                      F.lit(1).alias(exists))
    known = F.col(entity).isNotNull()
    spans = df.withColumn("_span", F.when(known, span.cast("long")).otherwise(F.xxhash64(*order)))
    w = Window.partitionBy(entity, "_span").orderBy(*order)
    rows = spans.repartition(entity, "_span").withColumn("_before", F.when(known, F.lag(values, 1).over(w)))
    lasts = spans.where(known).groupBy(entity, "_span").agg(
        F.max(F.struct(F.struct(*order).alias("_at"), values.alias("_last")))["_last"].alias("_last"))
    carried = lasts.select(F.col(entity).alias("_entity"), F.col("_span").alias("_in"),
                           F.lag("_last", 1).over(Window.partitionBy(entity).orderBy("_span")).alias("_carried"))
    out = rows.join(carried, (F.col(entity) == F.col("_entity")) & (F.col("_span") == F.col("_in")), "left")
    before = F.coalesce("_before", "_carried")
    return out.withColumns({new: before[new] for new in [*cols, exists]}).drop(
        "_span", "_before", "_entity", "_in", "_carried")


def latest_before(times: DataFrame, events: DataFrame, entity: str, time: str, span: Column, name: str) -> DataFrame:
    """For each distinct (``entity``, ``time``) of ``times``: the entity's latest time in ``events``
    that is strictly earlier, or NULL.

    Both kinds of times form one ordered stream for each entity, split by ``span`` as in
    :func:`previous_values`; the latest event of earlier spans is carried over.
    """
    stream = times.select(entity, time, F.lit(0).alias("_event")).unionByName(
        events.select(entity, time, F.lit(1).alias("_event"))).where(F.col(entity).isNotNull())
    stream = stream.groupBy(entity, time).agg(F.max("_event").alias("_event"), F.min("_event").alias("_asked"))
    stream = stream.withColumns({"_span": span.cast("long"), "_at": F.when(F.col("_event") == 1, F.col(time))})
    before = lambda order: Window.partitionBy(*order[:-1]).orderBy(order[-1]).rowsBetween(Window.unboundedPreceding, -1)
    carried = stream.groupBy(entity, "_span").agg(F.max("_at").alias("_last")).select(
        entity, "_span", F.max("_last").over(before([entity, "_span"])).alias("_carried"))
    own = stream.withColumn("_own", F.max("_at").over(before([entity, "_span", time]))).where("_asked = 0")
    return own.join(carried, [entity, "_span"]).select(entity, time, F.coalesce("_own", "_carried").alias(name))


def running_total(
    df: DataFrame, entity: str, order: list[str], span: Column, value: str, name: str,
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the entity's rows up to and including this one.

    Entities are split by ``span`` as in :func:`previous_values`; totals of earlier spans come from a
    table with one row per entity and span. ``df`` is read twice, so pass a stored table.
    """
    spans = df.withColumn("_span", span.cast("long"))
    earlier = Window.partitionBy(entity).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    starts = spans.groupBy(entity, "_span").agg(F.sum(value).alias("_sum")).select(
        entity, "_span", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    own = Window.partitionBy(entity, "_span").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = spans.withColumn(name, F.sum(value).over(own)).join(starts, [entity, "_span"])
    return out.withColumn(name, F.col(name) + F.col("_start")).drop("_span", "_start")


def upstream_delay_flag(
    exists: Column, prev_label: Column, prev_dest: Column, origin: Column, gap_minutes: Column,
    prev_arr_delay: Column, buffer_minutes: int = 90,
) -> Column:
    """1 when the previous leg exists, left late, ended at this origin and the turnaround gap
    lies in [0, previous arrival delay (NULL as 0) + buffer]; otherwise 0."""
    cond = (
        (exists == 1) & (prev_label == 1) & (prev_dest == origin) & (gap_minutes >= 0)
        & (gap_minutes <= F.coalesce(prev_arr_delay, F.lit(0.0)) + buffer_minutes)
    )
    return F.when(cond, 1).otherwise(0).cast("int")
