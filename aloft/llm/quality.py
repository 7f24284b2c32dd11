"""Text quality scores learned from trusted good texts and unlabelled text.

Negative examples are not needed: the model minimises the non-negative unbiased risk of
positive-unlabelled learning, with a class prior estimated from the same two samples. Spark
computes the features of every text; only a bounded sample of feature rows trains the model.

Odd input: a null text scores as an empty one; ids may repeat or be null, each row is scored for
itself; columns other than the id and the text are ignored, so their names cannot clash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aloft.sources.tables import read_table, table

#: Most rows of each kind, trusted positives and unlabelled, that train the model.
SAMPLE_ROWS = 12_000
#: Score from which a text counts as good.
GOOD_FROM = 0.3

#: Character classes whose shares are features, in order; bytes outside ASCII come last.
CLASSES = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\f\v",
           b"\n", b".,;:'\"?-()", b"!", b"#*$%&|<>", b"=+/\\~^_@{}[]`")
_CLASS_OF = np.full(256, len(CLASSES), np.uint8)
for _i, _chars in enumerate(CLASSES):
    _CLASS_OF[list(_chars)] = _i


def text_features(text: bytes | None) -> np.ndarray:
    """Shape of one text in UTF-8: character class shares, length, word and line repetition."""
    text = text or b""
    words, lines = text.split(), [x for x in text.split(b"\n") if x.strip()]
    shares = np.bincount(_CLASS_OF[np.frombuffer(text, np.uint8)], minlength=len(CLASSES) + 1)
    n, w = max(len(text), 1), max(len(words), 1)
    shouted = sum(map(bytes.isupper, words)) / w
    again = sum(a == b for a, b in zip(words, words[1:], strict=False)) / w
    return np.concatenate([
        np.sqrt(shares / n),
        [np.log1p(len(words)) / 5, np.log1p(n / w), len(set(words)) / w / (1 + np.log1p(w)) * 5,
         shouted, again, len(set(lines)) / max(len(lines), 1), np.log1p(w / max(len(lines), 1)) / 3,
         float(not words)],
    ]).astype(np.float32)


@dataclass
class QualityModel:
    """A network of one hidden layer over standardised text features."""

    mean: np.ndarray
    spread: np.ndarray
    weights: list[np.ndarray]
    prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability, for each row of features, that the text is good."""
        a, b, c, d = self.weights
        hidden = np.tanh(np.clip((features - self.mean) / self.spread, -8, 8) @ a + b)
        return 1 / (1 + np.exp(-np.clip(hidden @ c + d, -30, 30)))


def _train(x: np.ndarray, positive: np.ndarray, prior: float | None, seed: int, steps: int = 1500,
           hidden: int = 16) -> list[np.ndarray]:
    """Gradient steps on the logistic loss. With a ``prior``, on the non-negative risk
    ``prior * E+[loss(+)] + max(0, Eu[loss(-)] - prior * E+[loss(-)])``: where the second part
    turns negative the network has begun to fit the sample, and the step undoes that. Without
    one, the network learns to tell positives from unlabelled rows."""
    rng = np.random.default_rng(seed)
    w = [rng.normal(0, 0.3, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, 0.3, hidden), np.zeros(())]
    moment, scale = [np.zeros_like(v) for v in w], [np.zeros_like(v) for v in w]
    p_rows, u_rows = np.flatnonzero(positive), np.flatnonzero(~positive)
    for step in range(1, steps + 1):
        p, u = rng.choice(p_rows, 256), rng.choice(u_rows, 256)
        rows = np.concatenate([p, u])
        h = np.tanh(x[rows] @ w[0] + w[1])
        g = np.clip(h @ w[2] + w[3], -30, 30)
        prob, is_p = 1 / (1 + np.exp(-g)), np.arange(512) < 256
        # d loss(+)/dg = prob - 1 and d loss(-)/dg = prob, each as a mean over its sample
        if prior is None:
            slope = np.where(is_p, prob - 1, prob) / 256
        else:
            negative = np.log1p(np.exp(g))
            if negative[~is_p].mean() - prior * negative[is_p].mean() >= 0:
                slope = np.where(is_p, prior * (prob - 1) - prior * prob, prob) / 256
            else:
                slope = np.where(is_p, prior * prob, -prob) / 256
        back = np.outer(slope, w[2]) * (1 - h * h)
        grads = [x[rows].T @ back + 1e-4 * w[0], back.sum(0), h.T @ slope + 1e-4 * w[2], slope.sum()]
        for i, grad in enumerate(grads):
            moment[i] = 0.9 * moment[i] + 0.1 * grad
            scale[i] = 0.99 * scale[i] + 0.01 * grad * grad
            rate = 0.02 * (1 - step / (steps + 1))
            w[i] = w[i] - rate * moment[i] / (1 - 0.9**step) / (np.sqrt(scale[i] / (1 - 0.99**step)) + 1e-8)
    return w


def estimate_prior(positive_scores: np.ndarray, unlabelled_scores: np.ndarray) -> float:
    """Share of good texts among the unlabelled: where the scores are best, every unlabelled row
    is good, so the share of unlabelled rows there over the share of positives is that prior.
    Takes the smallest such ratio, with the sampling error of each added."""
    cuts = np.quantile(positive_scores, np.linspace(0.05, 0.9, 35))
    above = lambda s: (s[None, :] >= cuts[:, None]).mean(1)
    p, u = above(positive_scores), above(unlabelled_scores)
    error = np.sqrt(np.log(40) / 2 / len(positive_scores)) + np.sqrt(np.log(40) / 2 / len(unlabelled_scores))
    best = np.argmin((u + error) / np.maximum(p, 1e-9))
    return float(np.clip(u[best] / max(p[best], 1e-9), 0.05, 0.98))


def fit_quality(positives: np.ndarray, unlabelled: np.ndarray, seed: int = 7) -> QualityModel:
    """Fit on feature rows of trusted good texts and of unlabelled ones."""
    x = np.concatenate([positives, unlabelled]).astype(np.float64)
    mean, spread = x.mean(0), x.std(0) + 1e-3
    z, positive = np.clip((x - mean) / spread, -8, 8), np.arange(len(x)) < len(positives)
    half = np.random.default_rng(seed).random(len(x)) < 0.5
    apart = np.empty(len(x))
    for own in (half, ~half):  # scores of rows that the network hasn't seen
        apart[own] = QualityModel(np.zeros(1), np.ones(1), _train(z[~own], positive[~own], None, seed), 0.5).score(z[own])
    prior = estimate_prior(apart[positive], apart[~positive])
    return QualityModel(mean, spread, _train(z, positive, prior, seed + 1), prior)


def sample_features(docs: DataFrame, ids: DataFrame, text_col: str, id_col: str, rows: int) -> np.ndarray:
    """Feature rows of at most ``rows`` of the texts in ``docs`` whose ids are in ``ids``, the
    same ones in every run."""
    chosen = ids.select(id_col).distinct().orderBy(F.xxhash64(id_col), id_col).limit(rows)
    texts = docs.select(id_col, F.col(text_col).cast("binary").alias("text"))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"features": [text_features(t).tobytes() for t in batch["text"]]})

    found = texts.join(F.broadcast(chosen), id_col, "left_semi").select("text")
    got = found.mapInPandas(features, "features binary").limit(rows).toPandas()["features"]
    return np.frombuffer(b"".join(got), np.float32).reshape(len(got), -1)


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> Column:
    """Column with the quality score of each text, between 0 and 1."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series(dtype="float64")
        return pd.Series(model.score(np.stack([text_features(t) for t in texts])))

    return score(docs[text_col].cast("binary"))


def held_out(doc_id: Column) -> Column:
    """Marks the fifth of the ids whose labels never train a model."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_on_tables(spark: SparkSession, docs: DataFrame, sf_dir: str) -> QualityModel | None:
    """Fit on the texts that ``labels`` calls good, held-out ids left out, against texts without
    a label. None where either kind is missing."""
    labels = read_table(spark, table(sf_dir, "labels"), ["doc_id", "quality"])
    good = labels.where((F.col("quality") == 1) & ~held_out(F.col("doc_id")))
    ids = docs.select("doc_id").where("doc_id is not null")
    positives = sample_features(docs, ids.join(good, "doc_id", "left_semi"), "text", "doc_id", SAMPLE_ROWS)
    unlabelled = sample_features(docs, ids.join(labels, "doc_id", "left_anti"), "text", "doc_id", SAMPLE_ROWS)
    return fit_quality(positives, unlabelled) if len(positives) and len(unlabelled) else None


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, and whether it counts as good.

    Without any trusted or any unlabelled text there is nothing to learn from: every score is
    then 0.5.
    """
    docs = read_table(spark, table(sf_dir, "documents"), ["doc_id", "text"])
    model = fit_on_tables(spark, docs, sf_dir)
    score = F.lit(0.5) if model is None else score_quality(docs, model)
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The rows of ``docs`` that the quality model calls good, with all their columns."""
    model = fit_on_tables(spark, docs, sf_dir)
    return docs if model is None else docs.where(score_quality(docs, model) >= GOOD_FROM)
