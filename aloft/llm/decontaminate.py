"""Find passages of benchmark texts inside documents by Wu-Manber multi-pattern search.

Patterns are windows of words. A shift table over pairs of words says how far the search may jump
when a pair ends no window; at a pair that does, a bucket chosen by the last words holds the few
windows to compare word for word. The search hence looks at about one word in nine and its cost
does not depend on how many documents share a passage.

Benchmark texts are a stated query set: they are read to the driver in blocks of bounded size and
every document is searched for each block.

Odd input: a null text has no words; an item without words has no window; an item shorter than a
window is one window as a whole; items without an id mark words but are not listed. Documents may
repeat or have null ids, each row is searched for itself. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aloft.sources.tables import read_table, table

#: Words in a window.
WINDOW = 10
#: Most characters of benchmark text searched for at once.
BLOCK_CHARS = 50_000_000

#: Maps A-Z to lower case and every other byte that is no digit, a-z or part of a character
#: outside ASCII to a space.
_WORD_BYTES = bytes(
    b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 0x20
    for b in range(256))

RESULT = "n_words long, spans array<struct<start:int,end:int>>, items array<string>"


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased words of a text in UTF-8."""
    return (text or b"").translate(_WORD_BYTES).split()


class PatternSet:
    """Search tables for windows of one length."""

    def __init__(self, length: int) -> None:
        self.length, self.block = length, min(2, length)
        self.jump = length - self.block + 1
        self.shift: dict = {}
        self.buckets: dict[int, dict[tuple, set]] = {}

    def add(self, window: tuple[bytes, ...], item: str | None) -> None:
        for end in range(self.block, self.length + 1):
            pair = window[end - self.block : end]
            self.shift[pair] = min(self.shift.get(pair, self.jump), self.length - end)
        self.buckets.setdefault(hash(window[-4:]), {}).setdefault(window, set()).add(item)

    def search(self, words: list[bytes]) -> Iterator[tuple[int, int, set]]:
        """Start, end and items of every window found in ``words``."""
        at, n, size, block, jump = self.length, len(words), self.length, self.block, self.jump
        shift, buckets = self.shift.get, self.buckets
        while at <= n:
            step = shift(tuple(words[at - block : at]), jump)
            if step:
                at += step
                continue
            bucket = buckets.get(hash(tuple(words[max(at - 4, at - size) : at])))
            items = bucket and bucket.get(tuple(words[at - size : at]))
            if items:
                yield at - size, at, items
            at += 1


def pattern_sets(items: Iterable[tuple[str | None, bytes | None]], window: int = WINDOW) -> list[PatternSet]:
    """Tables for all windows of the given (id, text) items, one for each window length."""
    sets: dict[int, PatternSet] = {}
    for item, text in items:
        words = words_of(text)
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            sets.setdefault(size, PatternSet(size)).add(tuple(words[i : i + size]), item)
    return list(sets.values())


def search_text(text: bytes | None, sets: list[PatternSet]) -> tuple[int, list[tuple[int, int]], list[str]]:
    """Number of words, merged spans of words inside found windows, and the items found."""
    words, found, items = words_of(text), [], set()
    for patterns in sets:
        for start, end, own in patterns.search(words):
            found.append((start, end))
            items |= own
    return len(words), merge_spans(found), sorted(items - {None})


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Union of half-open spans, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def benchmark_blocks(benchmark: DataFrame, text_col: str, item_col: str, block_chars: int) -> list[list[tuple]]:
    """The benchmark's (id, text) pairs, read in blocks of about ``block_chars`` characters."""
    own = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).cast("binary").alias("text"))
    total = own.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = total // block_chars + 1
    block = F.pmod(F.xxhash64("item", "text"), F.lit(parts))
    return [[(r.item, bytes(r.text or b"")) for r in own.where(block == i).toLocalIterator()] for i in range(parts)]


def find_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                  item_col: str = "item_id", window: int = WINDOW, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """For each document its id, number of words, spans of words found in the benchmark, and the
    ids of the items they come from."""
    found = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"), F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<struct<start:int,end:int>>").alias("spans"), F.array().cast("array<string>").alias("items"))
    kind = found.schema["id"].dataType.simpleString()
    blocks = benchmark_blocks(benchmark, text_col, item_col, block_chars)
    for i, block in enumerate(blocks):
        last = i == len(blocks) - 1
        found = found.mapInPandas(
            _searcher(block, window, last), f"id {kind}, {'' if last else 'text binary, '}{RESULT}")
    return found.withColumnRenamed("id", id_col)


def _searcher(block: list[tuple], window: int, last: bool) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Adds what one block of items finds to what earlier blocks found. Only a further block
    needs the texts again."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sets = pattern_sets(block, window)
        for batch in batches:
            rows = []
            for text, spans, items in zip(batch["text"], batch["spans"], batch["items"], strict=True):
                n_words, own_spans, own_items = search_text(text, sets)
                both = merge_spans([*((s["start"], s["end"]) for s in spans), *own_spans]) if len(spans) else own_spans
                rows.append((n_words, [{"start": s, "end": e} for s, e in both], sorted({*items, *own_items})))
            out = {k: [r[i] for r in rows] for i, k in enumerate(("n_words", "spans", "items"))}
            yield pd.DataFrame({"id": batch["id"]} | ({} if last else {"text": batch["text"]}) | out)

    return search


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document stand in benchmark passages, and in which items."""
    docs = read_table(spark, table(sf_dir, "documents"), ["doc_id", "text"])
    found = find_passages(docs, read_table(spark, table(sf_dir, "benchmark")))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def has_passage(block: list[tuple], window: int = WINDOW) -> Callable[..., Column]:
    """A function of a text column that tells which texts hold a passage of the given items."""

    @F.pandas_udf("boolean")
    def found(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        sets = pattern_sets(block, window)
        for batch in texts:
            yield pd.Series([bool(search_text(t, sets)[1]) for t in batch], dtype="bool")

    return lambda text: found(text.cast("binary"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The rows of ``docs`` without any benchmark passage, with all their columns."""
    for block in benchmark_blocks(read_table(spark, table(sf_dir, "benchmark")), "text", "item_id", BLOCK_CHARS):
        docs = docs.where(~has_passage(block)(F.col("text")))
    return docs
