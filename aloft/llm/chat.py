"""Format chat records of mixed layouts as training texts with a loss mask.

Datasets store conversations as messages, as prompt and completion, or as instruction and output,
under various field names. The hash of a record's nested field paths selects the declarative
:class:`Layout` that turns it into canonical turns of role and text. Fields that no layout knows,
such as ids or sources, don't count.

In the text, control strings mark the turns. Where a role or text holds such a string itself, a
backslash goes behind its first character, which :func:`read_turns` takes out again. The loss mask
covers the assistant's texts.

Odd input: null records, malformed ones and unknown layouts give null results; null or missing
texts and roles are empty; other JSON values count as their JSON text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain, combinations
from typing import Any

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"
#: Starts of control strings: those above, and those that common tokenizers and templates use.
_CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"
_ESCAPE = re.compile(r"([<\[]\\*)" + _CONTROL)
_UNESCAPE = re.compile(r"([<\[]\\*)\\" + _CONTROL)
_TURNS = re.compile(re.escape(TURN) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END), re.S)

Turn = tuple[str, str]


@dataclass(frozen=True)
class Layout:
    """Where a record has its turns: either a list ``each`` with a role and a text field, or
    ``fixed`` fields, each with its role. Fields of one role that follow each other make one turn.
    ``optional`` paths may be missing."""

    name: str
    each: str = ""
    role: str = ""
    text: str = ""
    fixed: tuple[Turn, ...] = ()
    optional: tuple[str, ...] = ()
    roles: dict[str, str] = field(default_factory=dict, hash=False)

    def paths(self) -> set[str]:
        """Field paths of a complete record."""
        return {f"{self.each}[].{self.role}", f"{self.each}[].{self.text}"} if self.each else {p for _, p in self.fixed}

    def turns(self, record: dict) -> list[Turn]:
        """Canonical turns of a record."""
        if self.each:
            found = [(self.roles.get(r := as_text(x.get(self.role)), r), x) for x in record.get(self.each) or []]
            return [(role, "".join(as_text(v) for v in values_at(x, self.text))) for role, x in found]
        out: list[Turn] = []
        for role, path in self.fixed:
            if path in record:
                text = as_text(record[path])
                if out and out[-1][0] == role:
                    out[-1] = role, f"{out[-1][1]}\n\n{text}" if text else out[-1][1]
                else:
                    out.append((role, text))
        return out


LAYOUTS = (
    Layout("messages", "messages", "role", "content", optional=("messages[].role", "messages[].content")),
    Layout("message parts", "messages", "role", "content[].text", optional=("messages[].role",)),
    Layout("conversations", "conversations", "from", "value", optional=("conversations[].from", "conversations[].value"),
           roles={"human": "user", "gpt": "assistant"}),
    Layout("prompt", fixed=(("system", "system"), ("user", "prompt"), ("assistant", "completion")), optional=("system",)),
    Layout("instruction", fixed=(("user", "instruction"), ("user", "input"), ("assistant", "output")), optional=("input",)),
)


def as_text(value: Any) -> str:
    """A JSON value as text."""
    return value if isinstance(value, str) else "" if value is None else json.dumps(value, ensure_ascii=False)


def values_at(value: Any, path: str) -> Iterator[Any]:
    """All values under a path such as ``content[].text``."""
    name, _, rest = path.partition(".")
    if not isinstance(value, dict):
        return
    value = value.get(name.removesuffix("[]"))
    for x in (value or []) if name.endswith("[]") else [value]:
        if rest:
            yield from values_at(x, rest)
        else:
            yield x


def field_paths(value: Any, above: str = "") -> set[str]:
    """Nested field paths of a JSON value; ``[]`` stands for the entries of a list."""
    if isinstance(value, dict):
        return set(chain.from_iterable(field_paths(v, f"{above}.{k}" if above else k) for k, v in value.items()))
    if isinstance(value, list) and any(isinstance(x, dict | list) for x in value):
        return set(chain.from_iterable(field_paths(x, f"{above}[]") for x in value))
    return {above}


def fingerprint(paths: set[str]) -> int:
    """Hash of a set of field paths."""
    return xxhash.xxh64_intdigest("\n".join(sorted(paths)))


def layout_index(layouts: tuple[Layout, ...] = LAYOUTS) -> tuple[dict[int, Layout], set[str]]:
    """Layout of each fingerprint, with and without optional fields, and all paths they know."""
    index: dict[int, Layout] = {}
    for layout in layouts:
        for n in range(len(layout.optional) + 1):
            for missing in combinations(layout.optional, n):
                paths = layout.paths() - set(missing)
                index.setdefault(fingerprint(paths or {layout.each}), layout)
    return index, set(chain.from_iterable(x.paths() | {x.each} for x in layouts)) - {""}


def escaped(text: str) -> str:
    """A text without control strings."""
    return _ESCAPE.sub(r"\1\\", text)


def unescaped(text: str) -> str:
    """What :func:`escaped` was given."""
    return _UNESCAPE.sub(r"\1", text)


def format_turns(turns: list[Turn], trained: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The training text, and the spans of code points that count for the loss."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escaped(role)}{TEXT}", escaped(text)
        if role == trained:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[Turn]:
    """The turns that :func:`format_turns` was given."""
    return [(unescaped(role), unescaped(text)) for role, text in _TURNS.findall(formatted)]


def format_records(records: DataFrame, record_col: str = "record") -> DataFrame:
    """``records`` (JSON texts in ``record_col``) with the ``layout`` found, the ``formatted`` text
    and its ``loss_spans``. Columns of these names are replaced."""

    @F.pandas_udf("struct<layout:string,formatted:string,loss_spans:array<struct<start:int,end:int>>>")
    def convert(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        index, known = layout_index()
        for batch in texts:
            rows = []
            for text in batch:
                try:
                    record = json.loads(text or "null")
                except ValueError:
                    record = None
                layout = index.get(fingerprint(field_paths(record) & known)) if isinstance(record, dict) else None
                if layout is None:
                    rows.append((None, None, None))
                else:
                    formatted, spans = format_turns(layout.turns(record))
                    rows.append((layout.name, formatted, [{"start": a, "end": b} for a, b in spans]))
            yield pd.DataFrame(rows, columns=["layout", "formatted", "loss_spans"])

    done = records.withColumn("_done", convert(F.col(record_col)))
    return done.withColumns({c: F.col(f"_done.{c}") for c in ("layout", "formatted", "loss_spans")}).drop("_done")


_READ = StructType([
    StructField("turns", ArrayType(StructType([StructField("role", StringType()), StructField("text", StringType())]))),
    StructField("loss_text", StringType())])


@F.pandas_udf(_READ)
def read_formatted(formatted: pd.Series, spans: pd.Series) -> pd.DataFrame:
    """The turns of formatted texts, and all text under their loss masks."""
    rows = []
    for text, marks in zip(formatted, spans, strict=True):
        text, marks = text or "", [] if marks is None else marks
        rows.append(([{"role": r, "text": t} for r, t in read_turns(text)],
                     "".join(unescaped(text[m["start"] : m["end"]]) for m in marks)))
    return pd.DataFrame(rows, columns=["turns", "loss_text"])


def formatted_digests(records: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """For each record its number of turns, and lengths and digests of its turns, of the text under
    the loss mask and of the formatted text, all read back from the formatted text."""
    done = format_records(records).withColumn("_read", read_formatted("formatted", "loss_spans"))
    told = F.array_join(F.transform("_read.turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select(
        id_col, F.size("_read.turns").cast("long").alias("n_turns"), F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.length("_read.loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("_read.loss_text").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "layout")
