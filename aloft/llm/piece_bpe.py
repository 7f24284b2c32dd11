"""Encode and decode texts with a merge-type SentencePiece model, in time linear in the text.

Merging pairs by priority looks at a long word again and again. Instead, a table holds for each
prefix of the text the last token of that prefix's encoding, which is unique. An automaton gives
the vocabulary's tokens that end at a position; the right one is the token that is compatible with
the last token of the prefix before it, that is, the pair encodes to itself. Following the table
backwards from the end recovers all tokens.

Where no token crosses from a letter to a following space or over a line break, texts are encoded
word by word, and the tokens of frequent words are remembered. Characters outside the vocabulary become byte tokens.

Odd input: a null text encodes like an empty one, to no ids, and null ids decode to an empty text.
Very long texts take time in proportion to their length.
"""

from __future__ import annotations

import codecs
import os
import re
from array import array
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aloft.sources.tables import read_table, table

#: The mark that stands for a space in tokens.
SPACE = "▁"
#: Words whose tokens a worker remembers at most, twice over: about 35 MB.
REMEMBERED = 80_000
#: Pairs of tokens whose compatibility a worker remembers at most: about 25 MB.
REMEMBERED_PAIRS = 200_000
#: Texts of a batch whose results are sent on together.
PIECE_ROWS = 500


class _Remembered(dict):
    """Packed ids of words, worked out when first asked for. Very long words are not kept. When
    full, it starts anew and takes over what is asked for again, so frequent words stay."""

    def __init__(self, find: Callable[[str], bytes]) -> None:
        super().__init__()
        self.find = find
        self.before: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self.before.get(word)
        if ids is None:
            ids = self.find(word)
            if len(word) >= 64:
                return ids
        if len(self) >= REMEMBERED:
            self.before = dict(self)
            self.clear()
        self[word] = ids
        return ids


class _Followers(dict):
    """Whether a token may follow the one that this belongs to, worked out when first asked for."""

    def __init__(self, stay: Callable[[str, str], bool], left: str) -> None:
        super().__init__()
        self.stay, self.left = stay, left

    def __missing__(self, right: str) -> bool:
        found = self[right] = self.stay(self.left, right)
        return found


def _bytewise(error: UnicodeError) -> tuple[str, int]:
    return "\ufffd", error.start + 1


codecs.register_error("bytewise", _bytewise)


class PieceEncoder:
    """Encoder for one model file: a merge-type vocabulary with byte tokens and without text
    normalisation. Other kinds of model are refused."""

    def __init__(self, model: bytes) -> None:
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        plain = [i for i in range(size) if not (library.is_byte(i) or library.is_control(i)
                                                or library.is_unknown(i) or library.is_unused(i))]
        self.ids = {library.id_to_piece(i): i for i in plain}
        order = {score: i for i, score in enumerate(sorted({library.get_score(i) for i in plain}, reverse=True))}
        self.rank = {piece: order[library.get_score(i)] for piece, i in self.ids.items()}
        self.byte_ids = {int(library.id_to_piece(i)[1:-1], 16): i for i in range(size) if library.is_byte(i)}
        if len(self.byte_ids) != 256 or library.encode("① a", out_type=str)[-1] != SPACE + "a":
            raise ValueError("the model must be of the merge type, with byte tokens and no normalisation")
        self.bytes_of = [b""] * size
        for piece, i in self.ids.items():
            self.bytes_of[i] = piece.replace(SPACE, " ").encode()
        for value, i in self.byte_ids.items():
            self.bytes_of[i] = bytes([value])
        self.whole = any(re.search(f"[^{SPACE}]{SPACE}|\n", piece) for piece in self.ids)
        self.words = re.compile("(?s).+" if self.whole else f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
        self.splits: dict[str, tuple[str, str]] = {}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            parts, last = self.merged(piece)
            if len(parts) == 1:  # other tokens never appear
                self.automaton.add_word(piece, (len(piece), piece))
                self.splits[piece] = last or (piece, "")
        self.automaton.make_automaton()
        self.followers: dict[str, _Followers] = {}
        self.n_pairs = 0
        self.known = _Remembered(self.word_ids)

    def merged(self, text: str) -> tuple[list[str], tuple[str, str] | None]:
        """Tokens of a short text by merging the best pair again and again, leftmost first, and
        the two parts that were merged last."""
        parts, last = list(text), None
        while len(parts) > 1:
            ranked = [(self.rank[p], i) for i in range(len(parts) - 1) if (p := parts[i] + parts[i + 1]) in self.rank]
            if not ranked:
                break
            i = min(ranked)[1]
            last = parts[i], parts[i + 1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts, last

    def compatible(self, left: str, right: str) -> bool:
        """Whether two neighbouring tokens stay as they are: undoing their merges, latest first,
        must never show two neighbours that would have merged earlier."""
        self.n_pairs += 1
        if SPACE * 2 in left + right:  # runs of spaces share one priority
            return self.merged(left + right)[0] == [left, right]
        rank, splits, before = self.rank.get, self.splits, len(self.rank)
        while True:
            if rank(left + right, before) < before:
                return False
            undo_left = rank(left) if len(left) > 1 else -1
            undo_right = rank(right) if len(right) > 1 else -1
            if undo_left > undo_right:
                left, before = splits[left][1], undo_left
            elif undo_right >= 0:
                right, before = splits[right][0], undo_right + 1
            else:
                return True

    def word_ids(self, word: str) -> bytes:
        """Ids of one word as packed 32-bit numbers, by the table of last tokens."""
        if word in self.splits:
            return array("i", [self.ids[word]]).tobytes()
        if self.n_pairs >= REMEMBERED_PAIRS:
            self.followers, self.n_pairs = {}, 0
        last: list[str | None] = [None] * (len(word) + 1)  # of the prefix that ends here; None: unknown character
        after: list[_Followers | None] = [None] * (len(word) + 1)  # what may come after that token
        followers = self.followers
        for end, (size, piece) in self.automaton.iter(word):
            end += 1
            if last[end] is None:
                left = after[end - size]
                if left is None or left[piece]:
                    last[end] = piece
                    if piece not in followers:
                        followers[piece] = _Followers(self.compatible, piece)
                    after[end] = followers[piece]
        out, at = [], len(word)
        while at:
            piece = last[at]
            if piece is None:
                out += [self.byte_ids[b] for b in reversed(word[at - 1].encode())]
                at -= 1
            else:
                out.append(self.ids[piece])
                at -= len(piece)
        return array("i", reversed(out)).tobytes()

    def split(self, text: str) -> list[str]:
        """Parts of a text that no token crosses: words with the spaces before them, line breaks."""
        if self.whole or text[0] == " " or "  " in text or SPACE in text:
            return self.words.findall(SPACE + text.replace(" ", SPACE))
        return (SPACE + text.replace(" ", " " + SPACE).replace("\n", " \n ")).split(" ")

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a text, without begin or end ids."""
        return np.frombuffer(b"".join(map(self.known.__getitem__, self.split(text))) if text else b"", np.int32)

    def decode(self, ids: np.ndarray | list[int] | None) -> str:
        """Text of any ids, without the space that :meth:`encode` puts in front."""
        if ids is None or not len(ids):
            return ""
        text = b"".join(map(self.bytes_of.__getitem__, np.asarray(ids).tolist()))
        return text[text[:1] == b" ":].decode("utf-8", "bytewise")


_ENCODERS: dict[str, PieceEncoder] = {}


def encoder(name: str) -> PieceEncoder:
    """The encoder for a model file sent with :func:`share_model`, built once in each worker."""
    if name not in _ENCODERS:
        with open(SparkFiles.get(name), "rb") as file:
            _ENCODERS[name] = PieceEncoder(file.read())
    return _ENCODERS[name]


def share_model(spark: SparkSession, model_path: str) -> str:
    """Send a model file to every executor; returns the name that :func:`encoder` takes."""
    spark.sparkContext.addFile(model_path)
    return os.path.basename(model_path)


def encode_texts(docs: DataFrame, model_path: str, text_col: str = "text", ids_col: str = "ids",
                 decoded_col: str | None = None) -> DataFrame:
    """``docs`` with the token ids of each text in ``ids_col`` and, if asked for, the text that
    these ids decode to in ``decoded_col``. Columns of these names are replaced."""
    name = share_model(docs.sparkSession, model_path)
    kind = "ids array<int>" + ", decoded string" * bool(decoded_col)

    @F.pandas_udf(f"struct<{kind}>")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = encoder(name)
        for batch in texts:
            for start in range(0, max(len(batch), 1), PIECE_ROWS):
                ids = [own.encode(t) for t in batch.iloc[start : start + PIECE_ROWS]]
                out = pd.DataFrame({"ids": pd.Series(ids, dtype=object)})
                if decoded_col:
                    out["decoded"] = pd.Series([own.decode(x) for x in ids], dtype=object)
                yield out

    out = docs.withColumn("_encoded", encode(F.col(text_col)))
    new = {ids_col: F.col("_encoded.ids")} | ({decoded_col: F.col("_encoded.decoded")} if decoded_col else {})
    return out.withColumns(new).drop("_encoded")


def decode_ids(docs: DataFrame, model_path: str, ids_col: str = "ids", decoded_col: str = "decoded") -> DataFrame:
    """``docs`` with the text of each row's token ids in ``decoded_col``; null ids give an empty text."""
    name = share_model(docs.sparkSession, model_path)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = encoder(name)
        for batch in batches:
            for start in range(0, max(len(batch), 1), PIECE_ROWS):
                yield pd.Series([own.decode(x) for x in batch.iloc[start : start + PIECE_ROWS]], dtype=object)

    return docs.withColumn(decoded_col, decode(F.col(ids_col)))


def default_model() -> str:
    """The merge-type model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the decoded text."""
    docs = read_table(spark, table(sf_dir, "documents"), ["doc_id", "text"])
    coded = encode_texts(docs, default_model(), decoded_col="decoded")
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def tokenize_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` with the token ids of each text, and the text that they decode to."""
    return encode_texts(docs, default_model(), decoded_col="decoded")
