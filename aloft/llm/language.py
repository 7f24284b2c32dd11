"""Tell the language of a text with a string kernel.

Two texts are alike by how many runs of one to three characters occur in both, each counted once,
relative to how many each has. Training compares a sample of texts with a few landmarks (the Nyström
method) and solves a ridge regression for each language against the rest. The kernel is a product of
presence vectors, so landmarks and weights fold into one table of runs by languages, and a batch of
texts is scored by one matrix product.

Odd input: a text that is null or has no letter gets the language ``und`` and score 0, and so does
every text if nothing was learned. Rows may repeat or lack an id. Other columns are ignored. Very
long texts take time in proportion to the length, and memory too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aloft.sources.tables import bounded_broadcast, read_table, table

#: Characters of the longest run that counts.
LONGEST = 3
#: Most texts that train, and those among them that are landmarks; all languages have equal parts,
#: of one text at least.
TRAIN_TEXTS, LANDMARKS = 4_000, 200
#: Strength of the ridge.
RIDGE = 1e-3
#: Numbers of the presence vectors that are in memory at once, about.
PRODUCT_CELLS = 4_000_000
#: Most languages for which the table of their sizes is broadcast.
BROADCAST_LANGUAGES = 100_000
UNKNOWN = "und"

_LETTER = re.compile(r"[^\W\d_]")


def text_runs(text: str) -> np.ndarray:
    """Distinct runs of one to :data:`LONGEST` characters, case ignored, as sorted numbers: 21 bits
    for each character, which is never 0."""
    chars = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32).astype(np.uint64) + np.uint64(1)
    runs, every = chars, [chars]
    for size in range(1, min(LONGEST, len(chars))):
        runs = (runs[:-1] << np.uint64(21)) | chars[size:]
        every.append(runs)
    return np.unique(np.concatenate(every))


@dataclass
class LanguageModel:
    """Weights of each run of the landmarks for each language, and what every text starts with."""

    languages: list[str]
    runs: np.ndarray
    weights: np.ndarray
    start: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        """One row for each text, with about 1 for its language and 0 for the others."""
        out, width = np.zeros((len(texts), len(self.languages)), np.float32), max(PRODUCT_CELLS // len(self.runs), 1)
        for start in range(0, len(texts), width):
            own = [text_runs(t) for t in texts[start : start + width]]
            out[start : start + len(own)] = presence(own, self.runs) @ self.weights + self.start
        return out

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and score between 0 and 1 of each text."""
        names, sure = [UNKNOWN] * len(texts), np.zeros(len(texts))
        known = [i for i, t in enumerate(texts) if t and _LETTER.search(t)]
        if known and self.languages:
            found = self.scores([texts[i] for i in known])
            for i, best, score in zip(known, found.argmax(1), found.max(1), strict=True):
                names[i], sure[i] = self.languages[best], min(max(float(score), 0.0), 1.0)
        return names, sure


def presence(found: list[np.ndarray], runs: np.ndarray) -> np.ndarray:
    """Which of the sorted ``runs`` each text has, scaled to length 1 over all the text's runs."""
    out = np.zeros((len(found), len(runs)), np.float32)
    for row, own in zip(out, found, strict=True):
        at = np.searchsorted(runs, own)
        at[at == len(runs)] = 0
        row[at[runs[at] == own]] = 1 / np.sqrt(max(len(own), 1))
    return out


def fit_languages(texts: list[str], languages: list[str], landmarks: int = LANDMARKS, ridge: float = RIDGE,
                  seed: int = 7) -> LanguageModel:
    """Fit on texts of known language. The model is spanned by ``landmarks`` of them."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros(0, np.uint64), np.zeros((0, 0)), np.zeros(0))
    of, rng = np.array([names.index(x) for x in languages]), np.random.default_rng(seed)
    each = max(landmarks // len(names), 1)
    marks = np.concatenate([rng.permutation(np.flatnonzero(of == k))[:each] for k in range(len(names))])
    found = [text_runs(t) for t in texts]
    runs = np.unique(np.concatenate([found[i] for i in marks]))
    base = presence([found[i] for i in marks], runs)
    value, vector = np.linalg.eigh((base @ base.T).astype(np.float64))
    kept = value > 1e-6 * value.max()
    root = vector[:, kept] / np.sqrt(value[kept])  # turns kernel values into coordinates
    width = max(PRODUCT_CELLS // len(runs), 1)
    near = np.concatenate([presence(found[i : i + width], runs) @ base.T for i in range(0, len(found), width)])
    x = np.hstack([near @ root, np.ones((len(near), 1))])
    share = 1 / np.bincount(of)[of]  # languages weigh the same
    gram = (x * share[:, None]).T @ x + ridge * np.diag([1.0] * (x.shape[1] - 1) + [0.0])
    solved = np.linalg.solve(gram, (x * share[:, None]).T @ np.eye(len(names))[of])
    weights = base.T @ (root @ solved[:-1])
    return LanguageModel(names, runs, weights.astype(np.float32), solved[-1].astype(np.float32))


def fit_on_documents(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                     rows: int = TRAIN_TEXTS) -> LanguageModel:
    """Fit on a sample of ``docs``, at most ``rows`` texts or one of each language, the same ones in
    every run. Rows without a language or a text are left out."""
    known = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"),
                        F.xxhash64(F.col(id_col)).alias("key")).where("text is not null and lang is not null")
    sizes = known.groupBy("lang").count()
    languages = sizes.count()
    each = max(rows // max(languages, 1), 1)
    # About three times as many rows as needed, and only those are ranked.
    wanted = known.join(bounded_broadcast(sizes, BROADCAST_LANGUAGES, languages), "lang").where(F.pmod("key", F.lit(1_000_000)) * F.col("count") < 3_000_000 * each)
    place = Window.partitionBy("lang").orderBy("key", F.xxhash64("text"))
    chosen = wanted.withColumn("place", F.row_number().over(place)).where(F.col("place") <= each).select("text", "lang").toPandas()
    chosen = chosen.sort_values(["lang", "text"])
    return fit_languages(chosen["text"].tolist(), chosen["lang"].tolist())


def predicted_language(text: Column, model: LanguageModel) -> Column:
    """Column with ``lang_pred`` and ``score`` of each text."""
    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            names, sure = model.predict(texts.tolist())
            yield pd.DataFrame({"lang_pred": pd.Series(names, dtype=object), "score": sure})

    return predict(text)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document. A quarter of the ids is held out from training."""
    docs = read_table(spark, table(sf_dir, "documents"), ["doc_id", "text", "lang"])
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = fit_on_documents(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), predicted_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
