"""Remove boilerplate lines that many sites share.

Each line becomes a hash with a HyperLogLog sketch of the sites it stands on; sketches merge in
the aggregation, so a line on every page of the web costs no more memory than a rare one. The
sketches only pick the common lines; the verdict on these rests on exact counts.

Copies of whole documents also put a line on many sites. They are another operator's business,
and stripping their lines would leave torn texts behind. So the sites of a line are counted over
one document for each fingerprint of its surroundings, and copies, however many, count once. The
fingerprint of a line's surroundings is a hash of another line of the document: a common one if the
common lines alone would make two such documents near copies (three quarters of all five-word
shingles), and else one of the document's own. So neither several boilerplate lines on one page nor
a page that has little else hide each other.

The first document with such a line, by id, keeps it; all others lose it.

Odd input: null or empty texts stay as they are; a null site counts as one site; rows that repeat
one id and text count as one document; blank lines are never removed. Input columns whose names
clash with those of the result are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aloft.sources.tables import read_table, scratch_table, table

#: Sites from which a line counts as boilerplate.
MIN_SITES = 10
#: Sketch precision: 2**10 registers, a relative standard error of 3.3 %.
SKETCH_BITS = 10
#: Words in a shingle, and how many shared shingles there are to each one of its own in a document
#: that shares three quarters of the union with another of its kind.
SHINGLE, SHARED_TO_OWN = 5, 6
#: Lines count as common from this relative distance below the threshold (four errors).
NEAR = 0.13


def _trimmed_lines(text: Column) -> Column:
    return F.transform(F.split(text, "\n"), lambda x: F.trim(F.regexp_replace(x, r"^[\t\r]+|[\t\r]+$", "")))


def line_table(docs: DataFrame, text_col: str, site_col: str, id_col: str) -> DataFrame:
    """One row for each line with text: document id and text hash, site, position, two independent
    hashes of the line, and its number of words."""
    hashes = F.transform(_trimmed_lines(F.col(text_col)), lambda x, i: F.struct(
        i.alias("at"), F.when(x != "", F.xxhash64(x)).alias("line"), F.hash(x).alias("line_2"), F.size(F.split(x, r"\s+")).alias("words")))
    own = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
        F.coalesce(F.col(site_col).cast("string"), F.lit("")).alias("site"), hashes.alias("lines"),
    )
    return own.select("id", "text_hash", "site", F.inline("lines")).where("line is not null")


def surroundings(lines: DataFrame, common: DataFrame) -> DataFrame:
    """One row for each document and each of its ``common`` lines: both hashes of the line, site,
    and ``family``, the fingerprint of the document's other lines."""
    marked = lines.join(common.select("line", "line_2", F.lit(True).alias("common")), ["line", "line_2"], "left")
    parts = marked.groupBy(
        "id", "text_hash", F.when(F.col("common"), F.col("line")).alias("shared"),
        F.when(F.col("common"), F.col("line_2")).alias("line_2"),
    ).agg(F.min("line").alias("least"), F.sum("words").alias("words"), F.count(F.lit(1)).alias("n"), F.min("site").alias("site"))
    document, shared = Window.partitionBy("id", "text_hash"), F.col("shared")
    # Every word starts a shingle, and a line of one's own also changes those that run into it.
    own_shingles = F.coalesce(F.sum(F.when(shared.isNull(), F.col("words") + (SHINGLE - 1) * F.col("n"))).over(document), F.lit(0))
    shared_shingles = F.sum("words").over(document) - (SHINGLE - 1) - own_shingles
    near_copy = (own_shingles == 0) | (shared_shingles >= SHARED_TO_OWN * own_shingles)
    first, last = F.min("shared").over(document), F.max("shared").over(document)
    other = F.when(first != shared, first).when(last != shared, last)
    own = F.min(F.when(shared.isNull(), F.col("least"))).over(document)
    family = F.coalesce(F.when(near_copy, other), own, F.lit(0))
    return parts.select(shared.alias("line"), "line_2", "site", family.alias("family")).where("line is not null")


def boilerplate_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """The boilerplate among ``lines`` (of :func:`line_table`), each with the id that keeps it."""
    key = ["line", "line_2"]
    common = scratch_table(lines.groupBy(*key).agg(
        F.min("id").alias("keeper"),
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"),
    ).where(F.col("sites") >= min_sites * (1 - NEAR)), "common")
    # The site that stands for a family is drawn by hash, so families on the same sites spread over them.
    drawn = F.min(F.struct(F.xxhash64("family", "site").alias("draw"), "site"))["site"]
    sites = surroundings(lines, common).groupBy(*key, "family").agg(drawn.alias("site")).select(*key, "site").distinct()
    spread = sites.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_sites)
    return common.join(spread, key, "left_semi").select(*key, "keeper")


def remove_boilerplate(docs: DataFrame, text_col: str = "text", site_col: str = "source", id_col: str = "doc_id",
                       min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` with boilerplate lines taken out of the text, plus ``n_lines`` and
    ``n_removed_lines``."""
    lines = scratch_table(line_table(docs, text_col, site_col, id_col), "lines")
    common = scratch_table(boilerplate_lines(lines, min_sites), "boilerplate")
    removed = (
        lines.join(common, ["line", "line_2"]).where(~F.col("id").eqNullSafe(F.col("keeper")))
        .groupBy("id", "text_hash").agg(F.collect_set("at").alias("_removed"))
    )
    kept_columns = [c for c in docs.columns if c not in ("n_lines", "n_removed_lines")]
    own = docs.select(*kept_columns)
    joined = own.join(
        removed, own[id_col].eqNullSafe(removed["id"]) & (F.xxhash64(own[text_col]) == removed["text_hash"]), "left")
    parts = F.split(F.col(text_col), "\n")
    rest = F.array_join(F.filter(parts, lambda x, i: ~F.array_contains("_removed", i)), "\n")
    changed = F.col("_removed").isNotNull()
    return joined.select(
        *[F.when(changed, rest).otherwise(F.col(c)).alias(c) if c == text_col else own[c] for c in kept_columns],
        F.coalesce(F.size(parts), F.lit(0)).alias("n_lines"),
        F.when(changed, F.size("_removed")).otherwise(0).alias("n_removed_lines"),
    )


def documents_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without the lines that many sites share."""
    docs = read_table(spark, table(sf_dir, "documents"), ["doc_id", "source", "text"])
    return remove_boilerplate(docs).select("doc_id", "source", "n_lines", "n_removed_lines", "text")


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` without boilerplate lines, ``n_chars`` brought up to date. A document that held
    nothing else is dropped."""
    clean = remove_boilerplate(docs)
    emptied = (F.col("n_removed_lines") > 0) & (F.trim("text") == "")
    lengths = {"n_chars": F.when(F.col("n_removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))}
    return clean.where(~emptied).withColumns(
        {k: v.cast(docs.schema[k].dataType) for k, v in lengths.items()}).select(*docs.columns)
