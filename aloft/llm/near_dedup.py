"""Near-duplicate documents by a chosen-path similarity join over minwise tokens.

A document is the set of its five-word shingles; two are linked if they share at least three
quarters of their union. Documents with equal sets form a class, and only one of each class goes
on. Every tree of the join starts from another minwise token: documents that share it meet in one
node. Linked documents share a token with probability 0.75 or more, so :data:`TREES` independent
trees leave one link in 65,000 unseen.

Nodes are searched without ever listing all their pairs:

1. Each node's first document is compared with the others. Groups of copies, however large, fall
   into one component here, at a cost in proportion to their size.
2. Nodes whose documents are all in one component have nothing left to add. In the others,
   documents outside the largest component are compared with all the rest, in blocks: signatures
   tell which documents have a look-alike in another component, and the full shingle sets of
   these are intersected. A block returns only as many links as join its components, never all.
3. Where too many lie outside, as under a passage that thousands of unrelated documents quote,
   documents first branch into child nodes by further minwise tokens. Tokens that most of the node
   shares, such as those of the passage, would not split it and are left out. The others are drawn
   so that linked documents are expected to meet in :data:`MEETINGS` children, which leaves one link
   in 40,000 unseen, while unrelated ones part ways. Documents that are linked by the passage alone
   are also linked with the one that has the least besides it, so each is compared with that one.

Signatures only find candidates. Every link is confirmed on the full shingle sets.

Odd input: a null or empty text has an empty set and is linked with nothing; a text of fewer than
five words is one shingle; repeated rows are copies of each other; rows without an id link others
no less, and get the component of their copies. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, IntegerType

from aloft.llm.components import connected_components
from aloft.sources.tables import bounded_broadcast, read_table, scratch_table, table

#: Words in a shingle, and the least share of the union that linked sets have in common.
SHINGLE, SIMILARITY = 5, 0.75
#: Minwise tokens of a signature, and how many of them start a tree. Those that start trees are kept
#: whole. To compare signatures, the last byte of every token is enough.
TOKENS, TREES = 256, 8
#: Share of equal tokens below which a pair is no candidate: five standard errors under 0.75.
#: Documents that merely quote the same long passage mostly lie below it.
LEAST_ESTIMATE = 0.61
#: Most documents outside a node's largest component that are compared without branching, and
#: rows of the blocks they are compared with.
SMALL_NODE, BLOCK = 4000, 4000
#: Expected number of child nodes in which two linked documents of a node meet again.
MEETINGS = 4.0
#: Shingles whose occurrences a block counts at a time.
COLUMNS = 4096
#: Most rows of a list of ids that is sent to every executor.
BROADCAST_IDS = 2_000_000

_LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))
_RNG = np.random.default_rng(20)
_FACTORS = _RNG.integers(0, 2**32, (TOKENS, 1), np.uint32) | np.uint32(1)
_OFFSETS = _RNG.integers(0, 2**32, (TOKENS, 1), np.uint32)


class _WordHashes(dict):
    """64-bit hashes of words, kept for words seen before."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: bytes | None, hashes: dict[bytes, int] | None = None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a text in UTF-8."""
    words = (text or b"").translate(_LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map((_WordHashes() if hashes is None else hashes).__getitem__, words), np.uint64, len(words))
    size = min(SHINGLE, len(words))
    out = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        out = _mixed(out * np.uint64(0x9E3779B97F4A7C15) + hashed[i : len(words) - size + 1 + i])
    return np.unique(out)


def signature(found: np.ndarray) -> np.ndarray:
    """Smallest value of the set under each of :data:`TOKENS` orders."""
    low, best = _mixed(found).astype(np.uint32), np.full(TOKENS, 2**32 - 1, np.uint32)
    for i in range(0, len(low), 512):
        best = np.minimum(best, (low[i : i + 512] * _FACTORS + _OFFSETS).min(1))
    return best


def document_sketches(docs: DataFrame, text_col: str, id_col: str) -> DataFrame:
    """``id``, ``n_shingles``, ``set_key`` (equal for equal sets), ``starts`` (the tokens that start
    trees) and ``tokens`` (the last byte of every token) of each document; the latter three are
    null for empty sets."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = _WordHashes()
        for batch in batches:
            sets = [shingles(t, hashes) for t in batch["text"]]
            tokens = [signature(s) if len(s) else None for s in sets]
            yield pd.DataFrame({
                "id": batch["id"], "n_shingles": [len(s) for s in sets],
                "set_key": [xxhash.xxh128_digest(s.tobytes()) if len(s) else None for s in sets],
                "starts": [None if t is None else t[:TREES].tobytes() for t in tokens],
                "tokens": [None if t is None else t.astype(np.uint8).tobytes() for t in tokens]})

    return texts.mapInPandas(sketch, f"id {kind}, n_shingles long, set_key binary, starts binary, tokens binary")


@F.pandas_udf(BooleanType())
def _alike(a: pd.Series, b: pd.Series) -> pd.Series:
    """Whether two signatures agree often enough for a candidate pair."""
    if not len(a):
        return pd.Series(dtype="bool")
    x, y = (np.frombuffer(b"".join(s), np.uint8).reshape(len(a), TOKENS) for s in (a, b))
    return pd.Series(np.count_nonzero(x == y, axis=1) >= LEAST_ESTIMATE * TOKENS)


@F.pandas_udf(BooleanType())
def _linked(a: pd.Series, b: pd.Series) -> pd.Series:
    """Whether two full shingle sets share enough of their union."""
    def test(x: bytes, y: bytes) -> bool:
        p, q = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
        if min(len(p), len(q)) < SIMILARITY * max(len(p), len(q)):
            return False
        both = np.concatenate([p, q])
        both.sort()
        common = int((both[1:] == both[:-1]).sum())
        return 100 * common >= round(100 * SIMILARITY) * (len(p) + len(q) - common)

    return pd.Series([test(x, y) for x, y in zip(a, b, strict=True)], dtype="bool")


def confirmed_links(pairs: DataFrame, docs: DataFrame, text_col: str, id_col: str) -> DataFrame:
    """Those of the distinct ``pairs`` (a, b) of document ids that are linked on full sets."""
    pairs = scratch_table(pairs.distinct(), "pairs")
    sets = full_sets(pairs.select(F.col("a").alias("id")).union(pairs.select("b")), docs, text_col, id_col)
    both = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    return scratch_table(both.where(_linked("set_a", "set_b")).select("a", "b").distinct(), "confirmed")


def full_sets(ids: DataFrame, docs: DataFrame, text_col: str, id_col: str) -> DataFrame:
    """``id`` and ``found`` (the whole shingle set) of the documents in ``ids``."""
    ids = scratch_table(ids.distinct(), "ids")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = _WordHashes()
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "found": [shingles(t, hashes).tobytes() for t in batch["text"]]})

    texts = texts.join(bounded_broadcast(ids, BROADCAST_IDS), "id", "left_semi").dropDuplicates(["id"])
    return scratch_table(texts.mapInPandas(hashed, f"id {kind}, found binary"), "sets")


def common_tokens(rows: DataFrame) -> DataFrame:
    """For each ``path`` in ``rows`` (path, tokens) the tokens that most of its documents have, as
    ``common``. Every bit is put to the vote on its own, so counts stay small and can be added up. A
    token without a majority gets some value that few documents have."""
    def votes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, own in batch.groupby("path")["tokens"]:
                bits = np.unpackbits(np.frombuffer(b"".join(own), np.uint8).reshape(len(own), TOKENS), axis=1)
                yield pd.DataFrame({"path": path, "place": np.arange(8 * TOKENS, dtype=np.int32),
                                    "lead": 2 * bits.sum(0, dtype=np.int64) - len(own)})

    def packed(places: pd.Series) -> pd.Series:
        bits = np.zeros((len(places), 8 * TOKENS), np.uint8)
        for own, at in zip(bits, places, strict=True):
            own[at] = 1
        return pd.Series([x.tobytes() for x in np.packbits(bits, axis=1)], dtype=object)

    leads = rows.select("path", "tokens").mapInPandas(votes, "path long, place int, lead long").groupBy("path", "place").agg(
        F.sum("lead").alias("lead"))
    return leads.groupBy("path").agg(F.collect_list(F.when(F.col("lead") > 0, F.col("place"))).alias("places")).select(
        "path", F.pandas_udf(packed, BinaryType())("places").alias("common"))


@F.pandas_udf(IntegerType())
def _agreement(a: pd.Series, b: pd.Series) -> pd.Series:
    """Number of equal tokens of two signatures."""
    if not len(a):
        return pd.Series(dtype="int32")
    x, y = (np.frombuffer(b"".join(s), np.uint8).reshape(len(a), TOKENS) for s in (a, b))
    return pd.Series(np.count_nonzero(x == y, axis=1).astype(np.int32))


def chosen_paths(rows: DataFrame) -> DataFrame:
    """The child nodes of each document in ``rows`` (path, id, component, tokens, common, agreed), as
    ``path, id, component``.

    A token is drawn by its value and the node, so documents that share it take the same turn. The
    more of a document is common to its node, the fewer other tokens it can share with a linked one,
    and the more of them it follows: of two documents the lower share counts."""
    kind = rows.schema["id"].dataType.simpleString()
    union = 2 / (1 + SIMILARITY)  # of two sets of equal size, against one of them

    def branch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.iloc[start : start + 1000]
                tokens, common = (np.frombuffer(b"".join(part[c]), np.uint8).reshape(-1, TOKENS) for c in ("tokens", "common"))
                places = np.arange(TOKENS, dtype=np.uint64) * np.uint64(256) + tokens + np.uint64(1)
                draws = _mixed(_mixed(part["path"].to_numpy(np.int64).view(np.uint64))[:, None] + places)
                shared = np.maximum(SIMILARITY * TOKENS - part["agreed"].to_numpy() / union, 1)
                row, token = np.nonzero((draws / 2.0**64 < (MEETINGS / shared)[:, None]) & (tokens != common))
                yield pd.DataFrame({"path": _mixed(draws[row, token] + np.uint64(1)).view(np.int64),
                                    "id": part["id"].to_numpy()[row], "component": part["component"].to_numpy()[row]})

    return rows.select("path", "id", "component", "tokens", "common", "agreed").mapInPandas(
        branch, f"path long, id {kind}, component {kind}")


def leaf_blocks(nodes: DataFrame, labels: DataFrame, reps: DataFrame) -> tuple[DataFrame | None, DataFrame | None]:
    """The leaves below ``nodes`` (path, id) whose documents are in different components so far, cut
    into blocks: ``path, block, id, tokens, outside``, and ``here`` where the document belongs to
    the block. Documents outside the main component visit every block. Also the candidate pairs
    (a, b) of each large node's most common document with others. None where there are none."""
    rows = nodes.join(labels, "id", "left").select("path", "id", F.coalesce("component", "id").alias("component"))
    found, stars, depth = [], [], 0
    while True:
        rows = scratch_table(rows, f"depth-{depth}")
        sizes = rows.groupBy("path", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("path").agg(
            F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("main"))
        # where only two documents started from a node, its first one has met the other already
        mixed = scratch_table(sizes.select(
            "path", "n", F.col("main.component").alias("main"), (F.col("n") - F.col("main.n")).alias("n_outside"),
            F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
            .where("n_outside > 0").where("true" if depth else "n > 2"), "mixed")
        if mixed.isEmpty():
            break
        rows = rows.join(mixed.drop("n"), "path").join(reps.select("id", "tokens"), "id")
        own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
        small = rows.where(F.col("n_outside") <= SMALL_NODE).select(
            "path", "id", "tokens", "blocks", (F.col("component") != F.col("main")).alias("outside"), own.alias("own"))
        visited = F.when(F.col("outside"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("own"))
        found.append(scratch_table(small.withColumn("block", F.explode(visited)).select(
            "path", "block", "id", "tokens", "outside", (F.col("own") == F.col("block")).alias("here")), "leaves"))
        if mixed.where(F.col("n_outside") > SMALL_NODE).isEmpty():
            break
        large = scratch_table(rows.where(F.col("n_outside") > SMALL_NODE).select("path", "id", "component", "tokens"), "large")
        large = large.join(scratch_table(common_tokens(large), "common"), "path")
        large = scratch_table(large.withColumn("agreed", _agreement("tokens", "common")), "agreed")
        centres = large.groupBy("path").agg(F.max(F.struct("agreed", "id", "tokens")).alias("centre"))
        stars.append(scratch_table(large.join(centres, "path").where("id != centre.id").where(
            _alike("tokens", "centre.tokens")).select(F.col("centre.id").alias("a"), F.col("id").alias("b")).distinct(), "stars"))
        rows, depth = chosen_paths(large).distinct(), depth + 1
    return (reduce(DataFrame.union, x) if x else None for x in (found, stars))


def look_alikes(leaves: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``leaves`` whose documents have a similar signature in another component, as
    ``path, block, id, component, outside, here``."""
    kind = leaves.schema["id"].dataType.simpleString()

    def similar(group: pd.DataFrame) -> pd.DataFrame:
        tokens = np.frombuffer(b"".join(group["tokens"]), np.uint8).reshape(len(group), TOKENS)
        component, here = group["component"].to_numpy(), group["here"].to_numpy(bool)
        keep = np.zeros(len(group), bool)
        for i in np.flatnonzero(group["outside"]):
            alike = here & (component != component[i])
            alike[alike] = np.count_nonzero(tokens[alike] == tokens[i], axis=1) >= LEAST_ESTIMATE * TOKENS
            keep |= alike
            keep[i] |= alike.any()
        return group.loc[keep, ["path", "block", "id", "component", "outside", "here"]]

    rows = leaves.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    return rows.groupBy("path", "block").applyInPandas(
        similar, f"path long, block int, id {kind}, component {kind}, outside boolean, here boolean")


def common_shingles(sets: list[np.ndarray], rows: np.ndarray) -> np.ndarray:
    """How many elements the sets at ``rows`` share with each of ``sets``."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = owner[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(rows), len(sets)))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        part = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        has = np.zeros((len(sets), min(COLUMNS, int(column[-1]) + 1 - start)), np.float32)
        has[owner[part], column[part] - start] = 1
        common += has[rows] @ has.T
    return common


def joining_links(suspects: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) on full sets that join the components within each block of ``suspects``."""
    kind = suspects.schema["id"].dataType.simpleString()

    def join(group: pd.DataFrame) -> pd.DataFrame:
        found = [np.frombuffer(x, np.uint64) for x in group["found"]]
        ids, here, component = group["id"].to_numpy(), group["here"].to_numpy(bool), group["component"].to_numpy().copy()
        sizes, rows, links = np.array([len(x) for x in found]), np.flatnonzero(group["outside"]), []
        for i, common in zip(rows, common_shingles(found, rows), strict=True):
            linked = here & (100 * common >= round(100 * SIMILARITY) * (sizes[i] + sizes - common))
            while (others := np.flatnonzero(linked & (component != component[i]))).size:
                links.append((ids[i], ids[others[0]]))
                component[component == component[others[0]]] = component[i]
        return pd.DataFrame(links, columns=["a", "b"])

    return suspects.join(sets, "id").groupBy("path", "block").applyInPandas(join, f"a {kind}, b {kind}")


def merged_components(labels: DataFrame, links: DataFrame) -> DataFrame:
    """The components ``labels`` (id, component) after ``links`` (a, b) have joined some of them."""
    of = lambda end: F.coalesce(f"component_{end}", end)
    ends = links.join(labels.toDF("a", "component_a"), "a", "left").join(labels.toDF("b", "component_b"), "b", "left")
    joined = scratch_table(connected_components(ends.select(of("a"), of("b"))).toDF("component", "to"), "joined")
    known = labels.join(joined, "component", "left").select("id", F.coalesce("to", "component").alias("component"))
    fresh = joined.toDF("id", "component").join(labels, "id", "left_anti").select("id", "component")
    return scratch_table(known.union(fresh), "labels")


def near_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """For each document its id, ``n_shingles`` and ``component_id``, the smallest id it is
    linked with over any number of links, itself included."""
    sketches = scratch_table(document_sketches(docs, text_col, id_col), "sketches")
    reps = scratch_table(
        sketches.where("set_key is not null and id is not null").groupBy("set_key")
        .agg(F.min(F.struct("id", "starts", "tokens")).alias("first")).select("set_key", "first.*"), "classes")

    trees = F.array(*[F.xxhash64(F.lit(i), F.col("starts").substr(4 * i + 1, 4)) for i in range(TREES)])
    nodes = reps.select("id", F.explode(trees).alias("path"))
    shared = nodes.groupBy("path").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    nodes = scratch_table(nodes.join(shared.drop("n"), "path"), "nodes")
    tokens = reps.select("id", "tokens")
    stars = nodes.where("id != first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    stars = stars.join(tokens.toDF("a", "tokens_a"), "a").join(tokens.toDF("b", "tokens_b"), "b")
    links = confirmed_links(stars.where(_alike("tokens_a", "tokens_b")).select("a", "b"), docs, text_col, id_col)
    labels = scratch_table(connected_components(links).withColumnRenamed("node", "id"), "labels")

    leaves, stars = leaf_blocks(nodes.select("path", "id"), labels, reps)
    if stars is not None:
        labels = merged_components(labels, confirmed_links(stars, docs, text_col, id_col))
    if leaves is not None:
        suspects = scratch_table(look_alikes(leaves, labels), "suspects")
        sets = full_sets(suspects.select("id"), docs, text_col, id_col)
        labels = merged_components(labels, scratch_table(joining_links(suspects, sets).distinct(), "joining"))
    classes = reps.join(labels, "id", "left").select("set_key", F.coalesce("component", "id").alias("component"))
    return sketches.join(classes, "set_key", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one to keep."""
    docs = read_table(spark, table(sf_dir, "documents"), ["doc_id", "text"])
    return near_duplicates(docs).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group, with all columns. Rows are numbered for
    this, so it holds for rows that repeat an id or have none, too."""
    rows = scratch_table(docs.select(F.monotonically_increasing_id().alias("_row"), *docs.columns), "rows")
    dropped = near_duplicates(rows, id_col="_row").where("_row != component_id").select("_row")
    return rows.join(bounded_broadcast(scratch_table(dropped, "dropped"), BROADCAST_IDS), "_row", "left_anti").select(*docs.columns)
