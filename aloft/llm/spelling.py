"""Group spelling variants: words one letter apart, with the frequent form that each stands for.

Two words are near if one letter inserted, deleted or replaced turns one into the other. Then both
share what stands before that letter and what stands after it. So the words are put into two tries,
one of their beginnings and one of their reversed endings, whose nodes are numbered. A word with a
letter skipped is a pair of numbers, and so is a whole word cut in two. Words with equal pairs are
near, and no others: two that skip a letter differ in that letter, and one that skips a letter is
the cut word with the letter inserted. A pair is shared by at most one word for each letter of the
alphabet and one cut word, so no group grows with the data, and no text is compared.

Odd input: null texts have no words. Repeated documents count each time. Words may be of any length;
memory and time grow in proportion to it. Ties go to the word that is first in code-point order.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aloft.sources.tables import read_table, scratch_table, table

#: Letters that words consist of, after lower-casing A to Z.
LETTERS = "a-zÀ-ÿ"
#: Fewest letters and occurrences of a word.
MIN_CHARS, MIN_COUNT = 6, 5
#: A near word is the form of another if it is so many times as frequent.
FORM_RATIO = 5
#: Number of the node that both tries start from.
ROOT = -1


def word_counts(docs: DataFrame, text_col: str = "text", min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """Words of all texts with their number ``n`` of occurrences."""
    word = re.compile(f"[{LETTERS}]{{{min_chars},}}")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: Counter[str] = Counter()
            for text in batch["text"]:
                found.update(word.findall(text.lower().decode()))
            yield pd.DataFrame({"word": pd.Series(list(found), dtype=object), "n": pd.Series(list(found.values()), dtype="int64")})

    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(text_col).cast("binary").alias("text"))
    return texts.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(
        F.col("n") >= min_count)


def shared_start(a: str, b: str) -> int:
    """Number of characters that two words have in common from the start."""
    n = 0
    for x, y in zip(a, b, strict=False):
        if x != y:
            break
        n += 1
    return n


def trie_nodes(words: DataFrame, word_col: str) -> DataFrame:
    """Distinct ``words`` with ``nodes``: the numbers of the trie nodes on the path to each, one
    for each letter. Equal beginnings have equal numbers, and the last number grows with the word.

    Each task walks through a range of the sorted words, where a word adds nodes only for what it
    doesn't share with the one before. What a range shares with the ranges before it is known from
    the first and the last word of each, one row for each task.
    """
    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, before, path, free = TaskContext.get().partitionId(), "", [], 0
        for batch in batches:
            paths = []
            for word in batch["word"]:
                path = path[: shared_start(before, word)]
                added = len(word) - len(path)
                path += range(free, free + added)
                free, before = free + added, word
                paths.append(np.array(path, np.int64))
            yield pd.DataFrame({"part": part, "word": batch["word"], "nodes": pd.Series(paths, dtype=object)})

    ordered = words.select(F.col(word_col).alias("word")).repartitionByRange("word").sortWithinPartitions("word")
    own = scratch_table(ordered.mapInPandas(number, "part int, word string, nodes array<long>"), "trie-paths")
    ends = own.groupBy("part").agg(F.min("word").alias("first"), F.max(F.struct("word", "nodes")).alias("last"))
    shifts, before, path, offset = [], "", np.zeros(0, np.int64), 0
    for end in sorted(ends.collect(), key=lambda r: r["part"]):
        head = path[: shared_start(before, end["first"])]
        shifts.append((end["part"], head.tolist(), offset))
        before, nodes = end["last"]["word"], np.array(end["last"]["nodes"], np.int64)
        path = nodes + offset
        path[nodes < len(head)] = head[nodes[nodes < len(head)]]
        offset += int(nodes[-1]) + 1
    shifted = words.sparkSession.createDataFrame(shifts, "part int, head array<long>, offset long")
    return own.join(F.broadcast(shifted), "part").select("word", F.transform("nodes", lambda x: F.when(
        x < F.size("head"), F.get("head", x.cast("int"))).otherwise(x + F.col("offset"))).alias("nodes"))


def letter_pairs(words: DataFrame) -> DataFrame:
    """For each word of (id, n, letters, starts, ends), with its paths in both tries, all its pairs
    of nodes. ``kind`` is 2 for the word cut in two, else 1 for a skipped letter, or 0 where the
    letter before is the same, as skipping either gives the same word."""
    length, i, at = F.size("letters"), F.col("i"), F.expr("i div 2").cast("int")
    again = (i > 1) & (F.get("letters", at) == F.get("letters", at - 1))
    return words.select("*", F.explode(F.sequence(F.lit(0), 2 * length)).alias("i")).select(
        "id", "n", F.get("starts", at).alias("start"), F.get("ends", length - F.expr("(i + 1) div 2").cast("int")).alias("end"),
        F.when(i % 2 == 0, 2).when(again, 0).otherwise(1).alias("kind"))


def near_words(words: DataFrame) -> DataFrame:
    """For each word of (id, n, letters, starts, ends) that has near words: their number ``n_near``,
    and the count ``near_n`` and id ``near_id`` of the most frequent of them."""
    sharing = F.count(F.lit(1)).over(Window.partitionBy("start", "end"))
    members = (letter_pairs(words).withColumn("sharing", sharing).where("sharing > 1")
               .groupBy("start", "end").agg(F.collect_list(F.struct("n", "id", "kind")).alias("members")))
    one = members.select("members", F.explode("members").alias("own"))
    # Both skip a letter, or one does and the other is cut there.
    others = F.filter("members", lambda x: (x["id"] != F.col("own.id")) & F.when(
        F.greatest(x["kind"], F.col("own.kind")) == 2, F.least(x["kind"], F.col("own.kind")) == 1).otherwise(True))
    best = F.array_max(F.transform("others", lambda x: F.struct(x["n"].alias("n"), (-x["id"]).alias("minus_id"))))
    found = one.withColumn("others", others).where(F.size("others") > 0).select(
        "own.id", F.size("others").alias("n_near"), best.alias("best"))
    return found.groupBy("id").agg(F.sum("n_near").alias("n_near"), F.max("best").alias("best")).select(
        "id", "n_near", F.col("best.n").alias("near_n"), (-F.col("best.minus_id")).alias("near_id"))


def spelling_variants(counts: DataFrame, form_ratio: int = FORM_RATIO) -> DataFrame:
    """For each row of ``counts`` (distinct ``word``, count ``n`` of at least 1): ``n_near``, the
    number of near words; ``form``, the most frequent of them if it is ``form_ratio`` times as
    frequent as the word, with its count ``form_n``; and ``root``, where following the forms ends."""
    if form_ratio < 2:
        raise ValueError("form_ratio must be 2 or more, or forms could go in circles")
    counts = scratch_table(counts.select("word", "n"), "word-counts")
    ends = trie_nodes(counts.select(F.reverse("word").alias("word")), "word")
    both = trie_nodes(counts, "word").join(ends.select(F.reverse("word").alias("word"), F.col("nodes").alias("ends")), "word")
    root = F.array(F.lit(ROOT).cast("long"))
    words = scratch_table(both.join(counts, "word").select(
        F.element_at("nodes", -1).alias("id"), "word", "n", F.split("word", "").alias("letters"),
        F.concat(root, "nodes").alias("starts"), F.concat(root, "ends").alias("ends")), "trie-words")
    near = scratch_table(near_words(words).join(words.select("id", "n"), "id").withColumn(
        "form_id", F.when(F.col("near_n") >= form_ratio * F.col("n"), F.col("near_id"))).drop("n"), "near-words")

    # Each form is form_ratio times as frequent as the word before it, which bounds the steps to a
    # root. Every turn doubles the steps taken.
    roots = near.where("form_id is not null").select("id", F.col("form_id").alias("root_id"))
    most, steps = counts.agg(F.max("n")).first()[0] or 1, 1
    while form_ratio ** (steps + 1) <= most:
        further = roots.select(F.col("id").alias("root_id"), F.col("root_id").alias("next_id"))
        roots = scratch_table(roots.join(further, "root_id", "left").select(
            "id", F.coalesce("next_id", "root_id").alias("root_id")), "roots")
        steps *= 2
    name = lambda key: words.select(F.col("id").alias(f"{key}_id"), F.col("word").alias(key))
    forms = near.join(roots, "id").join(name("form"), "form_id").join(name("root"), "root_id")
    return (words.select("id", "word", "n").join(near.select("id", "n_near"), "id", "left")
            .join(forms.select("id", "form", "root", F.col("near_n").alias("form_n")), "id", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))


def document_spellings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Spelling variants among the words of ``documents``."""
    return spelling_variants(word_counts(read_table(spark, table(sf_dir, "documents"), ["text"])))
