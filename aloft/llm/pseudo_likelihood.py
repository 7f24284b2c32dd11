"""Score documents by masked pseudo-likelihood.

A small network sees two tokens on either side of a masked one and predicts it. The sum of the
log-probabilities of all tokens of a document, each given its surroundings, is the document's
pseudo-log-likelihood.

Tokens are words, signs, and single characters of scripts that write no spaces. A hash deals them to
:data:`SLOTS` slots, whatever their language; the network reads and predicts slots. Every position of
every text is masked once for training. Each task trains a copy of the network on its texts with numpy,
and Spark averages the copies, each weighted by its tokens. Only the average reaches the driver.

Odd input: a null, empty or blank text has no tokens, a sum of 0 and no mean; rows may repeat or lack an
id; without any text to learn from all slots count as equally likely. Very long texts are read in
pieces. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aloft.sources.tables import read_table, table

#: Slots for tokens: so many groups of so many. Slot 0 stands for the edge of a text.
GROUPS = 64
SLOTS = GROUPS * GROUPS
#: Tokens seen on either side, and units of the hidden layer.
SIDE, HIDDEN = 2, 16
#: Size of the training steps.
RATE = 0.05
#: Rounds of averaging; every text takes part in one of them.
ROUNDS = 2
#: Positions of one training step and of one scoring step, those whose group is predicted at a time, and bytes
#: of texts that are split at a time.
STEP, SCORE_STEP, CACHED, PIECE = 16384, 65536, 1024, 1 << 18

#: Weights: of the seen tokens, the hidden layer's bias, of the groups, and of the slots within each group.
_SHAPES = ((2 * SIDE, SLOTS, HIDDEN), (HIDDEN,), (HIDDEN + 1, GROUPS), (GROUPS, HIDDEN + 1, GROUPS))
_SIZES = [int(np.prod(s)) for s in _SHAPES]

#: Kind of a character by its first byte in UTF-8: 0 blank, 1 part of a word, 2 a token by itself. Further
#: bytes have kind 3. Characters of words have two bytes at most.
_KIND = np.full(256, 2, np.uint8)
_KIND[:0x21] = _KIND[0x7F] = 0
_KIND[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xE0)]] = 1
#: Values of the bytes, nothing for blanks, and factors for them by their place in the token.
_VALUES = np.where(_KIND == 0, 0, np.arange(256)).astype(np.uint32)
_FACTORS = np.random.default_rng(3).integers(1, 1 << 32, 64, np.uint32) | 1
_KIND[0x80:0xC0] = 3


def token_slots(text: bytes | None) -> np.ndarray:
    """Slots of the tokens of a text in UTF-8."""
    found, at, text = [np.empty(0, np.uint16)], 0, text or b""
    while at < len(text):
        end = at + PIECE
        if end < len(text):
            end = text.rfind(b" ", at, end) + 1 or end
        found.append(_piece_slots(text[at:end])[0])
        at = end
    return np.concatenate(found)


def slots_of_texts(texts: Iterable[bytes | None]) -> list[np.ndarray]:
    """:func:`token_slots` of each text. Short texts are split together, with blanks between them."""
    found, short, size = [], [], 0

    def split() -> None:
        slots, starts = _piece_slots(b" ".join(short))
        ends = np.cumsum([len(t) + 1 for t in short])
        found.extend(np.split(slots, np.searchsorted(starts, ends))[:-1])
        short.clear()

    for text in texts:
        text = text or b""
        if short and size + len(text) >= PIECE:
            split()
            size = 0
        if len(text) >= PIECE:
            found.append(token_slots(text))
        else:
            short.append(text)
            size += len(text) + 1
    if short:
        split()
    return found


def _piece_slots(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the tokens of a text, and where they start."""
    piece = np.frombuffer(text, np.uint8)
    kinds = _KIND[piece]
    word = kinds == 1
    inside = word.copy()
    inside[1:] |= (kinds[1:] == 3) & word[:-1]
    starts_here = word | (kinds == 2)
    starts_here[1:] &= ~(word[1:] & inside[:-1])
    starts = np.flatnonzero(starts_here)
    if not len(starts):
        return np.empty(0, np.uint16), starts
    piece = piece[starts[0]:]
    own = starts - starts[0]
    # Only the last bits of a place choose its factor, so that small numbers will do.
    place = np.arange(len(piece)).astype(np.uint8) - np.repeat(own.astype(np.uint8), np.diff(own, append=len(piece)))
    sums = np.add.reduceat(_VALUES[piece] * _FACTORS[place & 63], own, dtype=np.uint32)
    sums = (sums ^ sums >> 15) * np.uint32(0x9E3779B1)
    return np.maximum(sums >> 20, 1).astype(np.uint16), starts


def joined_texts(slots: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array with edges between them, and the positions of their tokens."""
    edge = np.zeros(SIDE, np.uint16)
    stream = np.concatenate([edge, *(part for text in slots for part in (text, edge))])
    return stream, np.flatnonzero(stream)


def unpacked(weights: np.ndarray) -> list[np.ndarray]:
    """Weights of all layers, from one flat array."""
    return [w.reshape(s) for w, s in zip(np.split(weights, np.cumsum(_SIZES)[:-1]), _SHAPES, strict=True)]


def first_weights(seed: int = 11) -> np.ndarray:
    """Random weights to start from."""
    rng = np.random.default_rng(seed)
    return np.concatenate([rng.normal(0, 0.1, _SIZES[0]), np.zeros(sum(_SIZES[1:]))]).astype(np.float32)


def _parts(n: int) -> Iterator[slice]:
    """Slices of ``n`` rows that a processor's cache can hold."""
    return (slice(i, min(i + CACHED, n)) for i in range(0, n, CACHED))


def _hidden(stream: np.ndarray, at: np.ndarray, seen: np.ndarray, bias: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Slots around each position, and the hidden layer with a constant unit at its end."""
    around = [stream[at + k] for k in range(-SIDE, SIDE + 1) if k]
    total = (seen[0] + bias).take(around[0], axis=0)
    for k, slots in enumerate(around[1:], 1):
        total += seen[k].take(slots, axis=0)
    units = np.ones((len(at), HIDDEN + 1), np.float32)
    units[:, :-1] = np.tanh(total, out=total)
    return around, units


def _sorted_by_group(stream: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """Order of positions that brings the slots of one group together, and where each group then lies."""
    groups = (stream[at] // GROUPS).astype(np.uint8)
    ends = np.cumsum(np.bincount(groups, minlength=GROUPS)).tolist()
    return np.argsort(groups, kind="stable"), [(g, slice(i, j)) for g, (i, j) in enumerate(zip([0, *ends], ends)) if i < j]


_ONES = np.ones(GROUPS, np.float32)
#: Places of the pairs of weights that each slot has.
_PAIRS = np.arange(SLOTS * HIDDEN // 2).reshape(SLOTS, -1)


def _far(*layers: np.ndarray) -> bool:
    """Whether sums of a layer may be so large that exponentials need bounds. Units are 1 at most."""
    return any(np.abs(layer).sum(-2).max() > 60 for layer in layers)


def _powers(x: np.ndarray, far: bool) -> tuple[np.ndarray, np.ndarray]:
    """Exponentials and their sums by row; both stay finite."""
    np.exp(np.clip(x, -60, 60, out=x) if far else x, out=x)
    return x, x @ _ONES


def _slopes(units: np.ndarray, layer: np.ndarray, own: np.ndarray, far: bool) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the loss by the units and by the weights of a layer that predicts ``own``: the predicted
    probabilities less the truth, passed back. Rows are scaled where they are narrow."""
    miss, total = _powers(units @ layer, far)
    miss.reshape(-1)[np.arange(0, miss.size, GROUPS) + own] -= total
    share = (1 / total)[:, None]
    return miss @ layer.T * share, (units * share).T @ miss


def train_on(slots: list[np.ndarray], weights: np.ndarray, rate: float, rng: np.random.Generator) -> None:
    """One pass over all positions of some texts in random order; changes ``weights``. A weight moves by
    the sum of its slopes over the root of the number of positions that use it."""
    seen, bias, groups, members = unpacked(weights)
    stream, at = joined_texts(slots)
    rng.shuffle(at)
    for start in range(0, len(at), STEP):
        rows = at[start : start + STEP]
        order, members_at = _sorted_by_group(stream, rows)
        rows = rows[order]
        own = stream[rows]
        around, units = _hidden(stream, rows, seen, bias)
        own_group, own_member = np.divmod(own.astype(np.int64), GROUPS)
        back, change, far = np.empty_like(units), np.zeros_like(groups), _far(groups, members)
        for those in _parts(len(rows)):
            back[those], slope = _slopes(units[those], groups, own_group[those], far)
            change += slope
        groups -= rate / len(rows) ** 0.5 * change
        for group, those in members_at:
            more, slope = _slopes(units[those], members[group], own_member[those], far)
            back[those] += more
            members[group] -= rate / len(more) ** 0.5 * slope
        back *= 1 - units * units
        slope = np.ascontiguousarray(back[:, :-1])
        bias -= rate / len(rows) ** 0.5 * slope.sum(0)
        for k, slots_there in enumerate(around):
            uses, change = np.bincount(slots_there, minlength=SLOTS), np.zeros_like(seen[k])
            # Two weights at a time, as the parts of a complex number.
            np.add.at(change.reshape(-1).view(np.complex64), _PAIRS.take(slots_there, axis=0).reshape(-1), slope.reshape(-1).view(np.complex64))
            seen[k] -= change * (rate / np.sqrt(np.maximum(uses, 1))).astype(np.float32)[:, None]


def fit_network(docs: DataFrame, text_col: str = "text", rounds: int = ROUNDS) -> np.ndarray:
    """Weights of a network trained on all texts in ``docs``."""
    texts, weights, learned = docs.select(F.col(text_col).cast("binary").alias("text")), first_weights(), False
    for turn in range(rounds):

        def train(batches: Iterator[pd.DataFrame], start: np.ndarray = weights, turn: int = turn) -> Iterator[pd.DataFrame]:
            own, total, rng = start.copy(), 0, np.random.default_rng(turn)
            for batch in batches:
                slots = slots_of_texts(batch["text"])
                train_on(slots, own, RATE / (1 + turn), rng)
                total += sum(map(len, slots))
            if total:
                yield pd.DataFrame({"i": np.arange(len(own), dtype=np.int32), "part": own.astype(float) * total, "total": total})

        share = texts.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == turn)
        copies = share.mapInPandas(train, "i int, part double, total long")
        mean = copies.groupBy("i").agg((F.sum("part") / F.sum("total")).alias("w")).toPandas().sort_values("i")
        if len(mean):
            weights, learned = mean["w"].to_numpy(np.float32), True
    return weights if learned else np.zeros_like(weights)


def _chances(units: np.ndarray, layer: np.ndarray, own: np.ndarray, far: bool) -> np.ndarray:
    """Probabilities of ``own`` by a layer."""
    powers, total = _powers(units @ layer, far)
    return powers.reshape(-1)[np.arange(0, powers.size, GROUPS) + own] / total


class Scorer:
    """The trained network."""

    def __init__(self, weights: np.ndarray) -> None:
        self.seen, self.bias, self.groups, self.members = unpacked(weights.astype(np.float32))
        self.far = _far(self.groups, self.members)

    def log_likelihoods(self, slots: list[np.ndarray]) -> np.ndarray:
        """For each text the sum over its tokens of their log-probability, given their surroundings."""
        stream, at = joined_texts(slots)
        found = np.zeros(len(at) + 1)
        for start in range(0, len(at), SCORE_STEP):
            rows = at[start : start + SCORE_STEP]
            order, members_at = _sorted_by_group(stream, rows)
            rows = rows[order]
            own = stream[rows]
            _, units = _hidden(stream, rows, self.seen, self.bias)
            own_group, own_member = np.divmod(own.astype(np.int64), GROUPS)
            chance = np.empty(len(rows), np.float32)
            for those in _parts(len(rows)):
                chance[those] = _chances(units[those], self.groups, own_group[those], self.far)
            for group, those in members_at:
                chance[those] *= _chances(units[those], self.members[group], own_member[those], self.far)
            found[start + 1 + order] = np.log(np.maximum(chance, 1e-30))
        return np.diff(np.cumsum(found)[np.cumsum([0, *map(len, slots)])])


def score_documents(docs: DataFrame, weights: np.ndarray, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """For each document its id, ``n_tokens``, the sum ``log_likelihood`` and ``mean_log_likelihood``."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(weights)
        for batch in batches:
            slots = slots_of_texts(batch["text"])
            yield pd.DataFrame({"id": batch["id"], "n_tokens": list(map(len, slots)), "log_likelihood": scorer.log_likelihoods(slots)})

    return texts.mapInPandas(score, f"id {kind}, n_tokens long, log_likelihood double").select(
        F.col("id").alias(id_col), "n_tokens", "log_likelihood",
        F.when(F.col("n_tokens") > 0, F.col("log_likelihood") / F.col("n_tokens")).alias("mean_log_likelihood"))


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pseudo-log-likelihood of every document under a network trained on all of them."""
    docs = read_table(spark, table(sf_dir, "documents"), ["doc_id", "text"])
    return score_documents(docs, fit_network(docs))
