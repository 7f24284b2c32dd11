"""How far the vocabulary of each source lies from that of the other sources of its language, and
which terms set it apart.

An Arrow pipeline counts terms inside the tasks: lower-casing, splitting, dictionary encoding and
grouping all run on columns, and only counts leave a task. Spark merges the counts. The terms that
a language keeps are then dealt into shards, each a dense matrix of sources by terms, and every
shard adds up its part of each divergence.

The share of a term in a group is an integer in billionths, smoothed by two occurrences:
``p = 1 + floor(10**9 * (count + 2) / (total + 2 * terms))``. Two shares p and q of a term differ by
``floor((p - q)**2 / (p + q))``; summed over all terms that is the divergence of two groups. All of it
is exact, so results don't depend on how rows are spread.

Odd input: null texts, languages and sources count as empty ones. A group without terms still takes
part, as does a language that keeps no term, whose divergences are 0. Repeated rows count each time.
Very long texts need memory in proportion to their length. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aloft.sources.tables import bounded_broadcast, read_table, scratch_table, table

#: What separates terms: all ASCII characters but letters.
SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Bytes of text whose terms a task splits at once, unless a single text is longer.
SLICE_BYTES = 16_000_000
#: Numbers in the matrix of one shard, about. With many sources a shard has more: five times as many
#: terms as sources, so that it returns less than it reads.
SHARD_CELLS = 100_000
#: Most languages for which the table of shard numbers is broadcast.
BROADCAST_LANGUAGES = 100_000

SOURCE_DIVERGENCE_SQL = r"""
with docs as (
  select row_number() over () as doc, coalesce(lang, '') as lang, coalesce(source, '') as source,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as text
  from documents),
terms as (select doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) as term from docs),
kept as (select lang, term, count(*) as n from terms group by all having count(distinct doc) >= 10),
vocabulary as (select l.lang, count(term) as v, coalesce(sum(n), 0) as total
               from (select distinct lang from docs) l left join kept using (lang) group by all),
sources as (select distinct lang, source from docs),
found as (select lang, source, term, count(*) as n from terms join (select lang, term from kept) using (lang, term) group by all),
grid as (select s.lang, s.source, k.term, k.n as lang_n, coalesce(f.n, 0) as n
         from sources s join kept k using (lang) left join found f using (lang, source, term)),
totals as (select lang, source, sum(n) as total from grid group by all),
shares as (
  select g.lang, g.source, g.term, g.n,
         1 + (1000000000::hugeint * (g.n + 2)) // (t.total + 2 * v.v) as p,
         1 + (1000000000::hugeint * (g.lang_n + 2)) // (v.total + 2 * v.v) as q
  from grid g join totals t using (lang, source) join vocabulary v using (lang)),
pairs as (
  select a.lang, a.source, b.source as item, coalesce(sum(((x.p - y.p) * (x.p - y.p)) // (x.p + y.p)), 0) as value
  from sources a join sources b on a.lang = b.lang and a.source <> b.source
  left join shares x on x.lang = a.lang and x.source = a.source
  left join shares y on y.lang = b.lang and y.source = b.source and y.term = x.term
  group by all),
parts as (
  select lang, source, 'pair' as part, item, value from pairs
  union all
  select lang, source, 'term', term, ((p - q) * (p - q)) // (p + q) from shares where n > 0 and p > q),
ranked as (select *, row_number() over (partition by lang, source, part order by value desc, item) as rank from parts)
select lang, source, part, item, value::bigint as value, rank::int as rank from ranked where part = 'pair' or rank <= 10
"""


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose texts take about :data:`SLICE_BYTES` or are a single one."""
    ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(int(np.searchsorted(ends, before + SLICE_BYTES, "right")), start + 1)
        yield batch.slice(start, stop - start)
        start = stop


def count_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Occurrences ``n`` of each term in each (lang, source), and the number ``docs`` of rows that
    have it. Every (lang, source) also has a row with an empty term and no occurrences."""
    lang, source = batch["lang"].dictionary_encode(), batch["source"].dictionary_encode()
    width = max(len(source.dictionary), 1)
    places = pc.add(pc.multiply(lang.indices.cast("int64"), width), source.indices.cast("int64"))
    parts = pc.split_pattern_regex(pc.ascii_lower(batch["text"]), SEPARATORS)
    terms = pc.list_flatten(parts).dictionary_encode()
    rows = pa.table({"doc": pc.list_parent_indices(parts), "term": terms.indices})
    blank = pc.index(terms.dictionary, "").as_py()
    rows = rows.filter(pc.not_equal(rows["term"], blank)) if blank >= 0 else rows
    in_docs = rows.group_by(["doc", "term"], use_threads=False).aggregate([([], "count_all")])
    in_docs = in_docs.append_column("place", places.take(in_docs["doc"].combine_chunks()))
    found = in_docs.group_by(["place", "term"], use_threads=False).aggregate([("count_all", "sum"), ("count_all", "count")])
    every = places.unique()
    none = pa.array(np.zeros(len(every), np.int64))
    place = np.concatenate([found["place"].to_numpy(), every.to_numpy()])
    return pa.record_batch({
        "lang": lang.dictionary.take(pa.array(place // width)), "source": source.dictionary.take(pa.array(place % width)),
        "term": pa.concat_arrays([terms.dictionary.take(found["term"].combine_chunks()), pa.array([""] * len(every), terms.dictionary.type)]),
        "n": pa.concat_arrays([found["count_all_sum"].combine_chunks(), none]),
        "docs": pa.concat_arrays([found["count_all_count"].combine_chunks(), none])})


def term_counts(docs: DataFrame) -> DataFrame:
    """:func:`count_terms` over all of ``docs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(count_terms, slices(batch))

    texts = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    partial = texts.mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return partial.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """``1 + floor(10**9 * counts / totals)``, by long division, so that no product overflows."""
    left, out = counts, np.zeros_like(counts)
    for _ in range(3):
        digit, left = np.divmod(left * 1000, totals)
        out = out * 1000 + digit
    return out + 1


def shard_divergences(rows: pa.Table, top: int) -> pa.Table:
    """One shard's part of the divergence of all pairs of sources of a language, and for each
    source the ``top`` terms that set it apart from the language.

    Rows without a term hold what to divide the counts of a source by; without a source, those of
    the whole language.
    """
    no_term = rows["term"].is_null()
    heads, rows = rows.filter(no_term), rows.filter(pc.invert(no_term))
    lang_total = heads.filter(heads["source"].is_null())["n"].to_numpy()
    heads = heads.filter(heads["source"].is_valid()).sort_by("source")
    names, totals = heads["source"].combine_chunks(), heads["n"].to_numpy()[:, None]
    terms = rows["term"].unique()
    terms = terms.take(pc.sort_indices(terms))
    counts = np.zeros((len(names), len(terms)), np.int64)
    counts[pc.index_in(rows["source"], names).to_numpy(), pc.index_in(rows["term"], terms).to_numpy()] = rows["n"].to_numpy()
    own = shares(counts + 2, totals) if len(terms) else counts
    whole = shares(counts.sum(0) + 2, lang_total) if len(terms) else counts.sum(0)
    first, second, value, chosen = [], [], [], []
    for i in range(len(names)):
        gap, both = own[i + 1 :] - own[i], own[i + 1 :] + own[i]
        first.append(np.full(len(gap), i))
        second.append(np.arange(i + 1, len(names)))
        value.append((gap * gap // both).sum(1))
        over = np.flatnonzero((counts[i] > 0) & (own[i] > whole))
        gain = (own[i] - whole)[over] ** 2 // (own[i] + whole)[over]
        best = np.lexsort((over, -gain))[:top]
        chosen.append((np.full(len(best), i), over[best], gain[best]))
    a, b, v = map(np.concatenate, (first, second, value))
    source, item, gain = map(np.concatenate, zip(*chosen, strict=True))
    return pa.table({
        "lang": pa.repeat(heads["lang"][0], 2 * len(v) + len(gain)),
        "source": names.take(pa.array(np.concatenate([a, b, source]))),
        "part": pa.array(["pair"] * (2 * len(v)) + ["term"] * len(gain), pa.string()),
        "item": pa.chunked_array([names.take(pa.array(np.concatenate([b, a]))), terms.take(pa.array(item))]),
        "value": np.concatenate([v, v, gain])})


def divergences(docs: DataFrame, min_docs: int = 10, top: int = 10, shard_cells: int = SHARD_CELLS) -> DataFrame:
    """Divergences of the (lang, source) groups of ``docs``, over the terms in at least
    ``min_docs`` documents of the language.

    Part ``pair`` has the divergence from every other source of the language, part ``term`` the
    ``top`` terms more frequent than in the language as a whole. ``rank`` counts from 1 in each
    part, largest first, ties in UTF-8 order.
    """
    per_term = Window.partitionBy("lang", "term")
    merged = term_counts(docs).withColumns({
        "in_docs": F.sum("docs").over(per_term), "first": F.min("source").over(per_term) == F.col("source")})
    kept = scratch_table(merged.where((F.col("in_docs") >= min_docs) | (F.col("term") == ""))
                         .select("lang", "source", "term", "n", "first"), "kept-terms")
    sizes = scratch_table(kept.groupBy("lang", "source").agg(
        F.sum("n").alias("n"), F.count_if(F.col("first") & (F.col("term") != "")).alias("terms")), "group-sizes")
    sources = F.count(F.lit(1))
    langs = sizes.groupBy("lang").agg(
        F.sum("n").alias("lang_n"), F.sum("terms").alias("terms"),
        F.greatest(F.lit(1), F.ceil(F.sum("terms") / F.greatest(shard_cells / sources, 5 * sources))).cast("int").alias("shards"))
    langs = bounded_broadcast(scratch_table(langs, "languages"), BROADCAST_LANGUAGES)
    every_shard = F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard")
    no_term = F.lit(None).cast("string")
    rows = (
        kept.where("term <> ''").join(langs, "lang").select(
            "lang", F.pmod(F.xxhash64("term"), F.col("shards")).cast("int").alias("shard"), "source", "term", "n")
        .unionByName(sizes.drop("terms").join(langs, "lang").select(
            "lang", every_shard, "source", no_term.alias("term"), (F.col("n") + 2 * F.col("terms")).alias("n")))
        .unionByName(langs.select("lang", every_shard, no_term.alias("source"), no_term.alias("term"),
                                  (F.col("lang_n") + 2 * F.col("terms")).alias("n"))))

    def shard(own: pa.Table) -> pa.Table:
        return shard_divergences(own, top)

    parts = rows.groupBy("lang", "shard").applyInArrow(shard, "lang string, source string, part string, item string, value long")
    place = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")
    return (parts.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
            .withColumn("rank", F.row_number().over(place)).where((F.col("part") == "pair") | (F.col("rank") <= top)))


def source_vocabularies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Divergences between the sources of each language of ``documents``."""
    return divergences(read_table(spark, table(sf_dir, "documents"), ["lang", "source", "text"]))
