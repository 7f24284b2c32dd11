"""Reject documents by plain text rules and by n-gram perplexity.

For each language Spark counts in how many documents each run of four characters occurs, so that a
text that repeats itself does not make itself likely. From these counts comes a modified Kneser-Ney
model, stored as sorted arrays of hashed runs and their log-probabilities. It grows with the corpus
as far as the language has new runs to offer. A document passes if its
perplexity, of a character as well as of a word, lies in the bands of its language, around the
medians. Noise lies above a band, and endless repetition below. The bands are as wide as gives the
fewest wrong verdicts on documents of the language whose quality is known.

Odd input: a null or empty text has no words and fails; documents without a language form a
language of their own; rows may repeat or lack an id; very long texts are read whole. Other columns
are ignored.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aloft.llm.quality import held_out
from aloft.sources.tables import bounded_broadcast, literal_table, read_table, scratch_table, table

#: Characters in the longest run the model knows, and bits of the hash of one. Most scripts
#: lie below 2**15 and keep all their letters apart.
ORDER, BITS = 4, 15
SYMBOLS = 1 << BITS
#: Runs that are counted at a time.
COUNTED = 4_000_000
#: Half the width of a band where no document's quality is known, in robust standard deviations of
#: the log-perplexity.
BAND = 6.0
#: Widths tried are multiples of the first number, up to the second.
STEP, WIDEST = 0.25, 20.0
#: Languages are scored in so many turns that the models of one take about this many bytes.
TURN_BYTES = 64_000_000
#: Fewest words of a document that passes, and most percent of them in repeated windows.
MIN_WORDS, MAX_REPEATED = 50, 50

_NOT_IN_WORDS = b" \t\n\r\v\f" + bytes(range(0x80, 0xC0))  # with the bytes that continue a character
#: What the bands are for: log-perplexity of a character, and of a word.
MEASURES = ("log_perplexity", "word_log_perplexity")
RULES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def text_rules(text: bytes | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, signs of markup, repeated lines, and words in repeated windows
    of three, for one text in UTF-8."""
    text = text or b""
    words = text.split()
    lines = [x for x in text.split(b"\n") if x.strip()]
    windows = list(zip(words, words[1:], words[2:], strict=False))
    repeated = 0
    if len(set(windows)) < len(windows):
        seen, end = Counter(windows), 0
        for i, window in enumerate(windows):
            if seen[window] > 1:
                repeated += i + 3 - max(end, i)
                end = i + 3
    return (len(words), len(text.translate(None, _NOT_IN_WORDS)), len(text) - len(text.translate(None, b"#*$%&|<>")),
            len(lines) - len(set(lines)), repeated)


def character_runs(text: bytes | None) -> np.ndarray:
    """Each character of a text in UTF-8 with those before it, :data:`ORDER` in all, hashed one by one
    and packed into an integer, the first one highest."""
    points = np.frombuffer((text or b"").decode("utf-8", "replace").encode("utf-32-le"), np.uint32).astype(np.int64)
    hashed = np.concatenate([np.zeros(ORDER - 1, np.int64), (points + (points >> BITS) * 1237) & (SYMBOLS - 1)])
    out = hashed[: len(points)].copy()
    for i in range(1, ORDER):
        out <<= BITS
        out |= hashed[i : i + len(points)]
    return out


def run_counts(texts: DataFrame) -> DataFrame:
    """``run`` and the number ``n`` of ``texts`` that have it, for each ``lang``."""
    def counted(lang: str | None, found: list[np.ndarray]) -> pd.DataFrame:
        seen, n = np.unique(np.concatenate(found), return_counts=True)
        return pd.DataFrame({"lang": None if pd.isna(lang) else lang, "run": seen, "n": n})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, own in batch.groupby("lang", dropna=False)["text"]:
                found, size = [], 0
                for text in own:
                    found.append(np.unique(character_runs(text)))
                    size += len(found[-1])
                    if size > COUNTED:
                        yield counted(lang, found)
                        found, size = [], 0
                if size:
                    yield counted(lang, found)

    return texts.select("lang", "text").mapInPandas(count, "lang string, run long, n long").groupBy("lang", "run").agg(
        F.sum("n").alias("n"))


@dataclass
class KneserNey:
    """Log-probabilities of the last character of each seen run, and for each context the weight of
    the next shorter run, per order: pairs of a sorted array of packed runs and of values."""

    runs: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]

    def log_probabilities(self, found: np.ndarray) -> np.ndarray:
        """Log-probability of the last character of each run of :data:`ORDER` characters."""
        out, left = np.zeros(len(found), np.float32), np.arange(len(found))
        for order in range(ORDER, 0, -1):
            keys, values = self.runs[order - 1]
            at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
            known = keys[at] == found
            out[left[known]] += values[at[known]]
            left, found = left[~known], found[~known]
            if not len(left):
                return out
            keys, values = self.contexts[order - 1]
            context = found >> BITS
            at = np.minimum(np.searchsorted(keys, context), len(keys) - 1)
            out[left] += np.where(keys[at] == context, values[at], 0)
            found = found & ((1 << BITS * (order - 1)) - 1)
        out[left] -= np.log(SYMBOLS)
        return out


def kneser_ney(seen: np.ndarray, counts: np.ndarray) -> KneserNey:
    """The model for packed runs and their counts. Lower orders count in how many different
    contexts a run occurs; the discounts of each order come from its rarest runs."""
    order = np.argsort(seen)
    levels = [(seen[order].astype(np.int64), counts[order])]
    for size in range(ORDER - 1, 0, -1):
        levels.insert(0, np.unique(levels[0][0] & ((1 << BITS * size) - 1), return_counts=True))
    own_runs, contexts, shorter, lower = [], [], np.zeros(1, np.int64), np.full(1, 1 / SYMBOLS)
    for size, (keys, times) in enumerate(levels):
        n = [max(float((times == k).sum()), 1.0) for k in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1])
        discount = np.clip([0, *(k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3))], [0, 0.1, 0.1, 0.1], [0, 0.95, 1.9, 2.8])
        taken = discount[np.minimum(times, 3)]
        context, first, of = np.unique(keys >> BITS, return_index=True, return_inverse=True)
        total = np.add.reduceat(times, first).astype(float)
        weight = np.add.reduceat(taken, first) / total
        lower = (times - taken) / total[of] + weight[of] * lower[np.searchsorted(shorter, keys & ((1 << BITS * size) - 1))]
        shorter = keys
        own_runs.append((keys, np.log(lower).astype(np.float32)))
        contexts.append((context, np.log(weight).astype(np.float32)))
    return KneserNey(own_runs, contexts)


def fit_models(texts: DataFrame) -> DataFrame:
    """The pickled ``model`` of each ``lang`` in ``texts`` that has any text."""
    def fit(counts: pd.DataFrame) -> pd.DataFrame:
        model = kneser_ney(counts["run"].to_numpy(), counts["n"].to_numpy())
        return pd.DataFrame({"lang": counts["lang"].iloc[:1], "model": [pickle.dumps(model)]})

    return run_counts(texts).groupBy("lang").applyInPandas(fit, "lang string, model binary")


def score_texts(texts: DataFrame, models: DataFrame) -> DataFrame:
    """Id, language, counts of :func:`text_rules` and the :data:`MEASURES` under the model of its
    language, for each of ``texts``."""
    size = models.agg(F.sum(F.length("model"))).first()[0] or 0
    turns, out = 1 + size // TURN_BYTES, None
    for turn in range(turns):
        mine = F.pmod(F.xxhash64("lang"), F.lit(turns)) == turn
        known = {r["lang"]: bytes(r["model"]) for r in models.where(mine).collect()}

        def score(batches: Iterator[pd.DataFrame], known: dict = known) -> Iterator[pd.DataFrame]:
            own = {lang: pickle.loads(model) for lang, model in known.items()}
            for batch in batches:
                found = pd.DataFrame([text_rules(t) for t in batch["text"]], columns=[x.split()[0] for x in RULES.split(", ")])
                found.insert(0, "id", batch["id"])
                found.insert(1, "lang", batch["lang"])
                logs = [own[None if pd.isna(lang) else lang].log_probabilities(character_runs(t)) if t else np.empty(0)
                        for lang, t in zip(batch["lang"], batch["text"], strict=True)]
                total = -np.array([x.sum(dtype=float) for x in logs])
                for measure, n in zip(MEASURES, (np.array([len(x) for x in logs]), found["n_words"].to_numpy()), strict=True):
                    found[measure] = np.where(n > 0, total / np.maximum(n, 1), None).astype(object)
                yield found

        scored = texts.where(mine).mapInPandas(
            score, f"id {texts.schema['id'].dataType.simpleString()}, lang string, {RULES}, {', '.join(f'{m} double' for m in MEASURES)}")
        out = scored if out is None else out.unionByName(scored)
    return out


def apply_rules(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", lang_col: str = "lang",
                labels: DataFrame | None = None) -> DataFrame:
    """For each document its id, the counts of :func:`text_rules`, ``base_failed``, ``kept``, and the
    :data:`MEASURES`, each with the band ``low_*`` to ``high_*`` of its language.

    ``labels`` has the ``quality`` (1 good, 0 bad) of some ids, to choose the width of the bands."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"),
                        F.col(text_col).cast("binary").alias("text"))
    scored = scratch_table(
        score_texts(texts, scratch_table(fit_models(texts), "models"))
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
            100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))), "perplexity")
    judged = scored.where("not base_failed")
    bands = scratch_table(language_bands(judged), "spreads")
    widths, other = {}, (BAND, BAND)
    if labels is not None:
        widths, other = band_widths(judged.join(labels.select(F.col(id_col).alias("id"), "quality"), "id"), bands)
    chosen = literal_table(docs.sparkSession, [(lang, *own) for lang, own in widths.items()],
                           "width_lang string, " + ", ".join(f"width_{m} double" for m in MEASURES))
    bands = bands.join(chosen, bands["band_lang"].eqNullSafe(chosen["width_lang"]), "left")
    edges = []
    for measure, own in zip(MEASURES, other, strict=True):
        width = F.coalesce(f"width_{measure}", F.lit(own)) * F.col(f"spread_{measure}")
        edges += [(F.col(f"middle_{measure}") - width).alias(f"low_{measure}"), (F.col(f"middle_{measure}") + width).alias(f"high_{measure}")]
    bands = bounded_broadcast(scratch_table(bands.select("band_lang", *edges), "bands"), 100_000)
    inside = reduce(and_, (F.col(m).between(F.col(f"low_{m}"), F.col(f"high_{m}")) for m in MEASURES))
    return scored.join(bands, scored["lang"].eqNullSafe(bands["band_lang"]), "left").select(
        F.col("id").alias(id_col), *[x.split()[0] for x in RULES.split(", ")], "base_failed",
        (~F.col("base_failed") & F.coalesce(inside, F.lit(False))).alias("kept"),
        *[c for m in MEASURES for c in (m, f"low_{m}", f"high_{m}")])


def language_bands(scored: DataFrame) -> DataFrame:
    """``middle_*`` and ``spread_*`` of the :data:`MEASURES` for each language: the median and a robust
    standard deviation, from the middle half of the documents."""
    places = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    quartiles = scored.groupBy(F.col("lang").alias("band_lang")).agg(
        *[F.percentile_approx(m, places, F.lit(10_000)).alias(m) for m in MEASURES])
    return quartiles.select("band_lang", *[c for m in MEASURES for c in (
        F.col(m)[1].alias(f"middle_{m}"), F.greatest((F.col(m)[2] - F.col(m)[0]) / 1.349, F.lit(0.01)).alias(f"spread_{m}"))])


def band_widths(labelled: DataFrame, bands: DataFrame) -> tuple[dict[str | None, tuple[float, ...]], tuple[float, ...]]:
    """Half the widths of the bands for each language with good and bad documents in ``labelled``, and
    those for all other languages, chosen over all documents."""
    away = [F.abs(F.col(m) - F.col(f"middle_{m}")) / F.col(f"spread_{m}") for m in MEASURES]
    counts = (
        labelled.join(bands, labelled["lang"].eqNullSafe(bands["band_lang"]))
        .groupBy("lang", *[F.least(F.ceil(x / STEP), F.lit(int(WIDEST / STEP) + 1)).cast("int").alias(m)
                           for x, m in zip(away, MEASURES, strict=True)])
        .agg(F.sum((F.col("quality") == 1).cast("long")).alias("good"), F.sum((F.col("quality") == 0).cast("long")).alias("bad"))
        .toPandas()
    )
    both = {None if pd.isna(lang) else lang: best_widths(own) for lang, own in counts.groupby("lang", dropna=False)
            if own["good"].sum() and own["bad"].sum()}
    return both, best_widths(counts) if both else (BAND, BAND)


def best_widths(counts: pd.DataFrame) -> tuple[float, float]:
    """The widths with the fewest good documents outside and bad ones inside; of equal ones the
    widest. ``counts`` has the documents by their distances from both medians in steps."""
    steps = int(WIDEST / STEP) + 2
    wrong = np.full((steps, steps), counts["good"].sum(), float)
    for column, sign in (("bad", 1), ("good", -1)):
        inside = np.zeros((steps, steps))
        np.add.at(inside, tuple(counts[m] for m in MEASURES), counts[column])
        wrong += sign * inside.cumsum(0).cumsum(1)
    best = np.argwhere(wrong[1:-1, 1:-1] == wrong[1:-1, 1:-1].min()) + 1
    return tuple(float(STEP * x) for x in best[best.sum(1).argmax()])


def document_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text rules and perplexity verdict of every document. A fifth of the labelled documents has no
    part in the choice of the bands, so that errors can be measured on it."""
    labels = read_table(spark, table(sf_dir, "labels"), ["doc_id", "quality"]).where(~held_out(F.col("doc_id")))
    return apply_rules(read_table(spark, table(sf_dir, "documents"), ["doc_id", "lang", "text"]), labels=labels)
