"""Allow and block URLs by rules on host and path, as a sort-merge range join.

Written backwards (``www.example.com`` as ``com.example.www.``), a host starts with the domain it
belongs to. A rule for a domain hence covers one interval of sorted hosts, and intervals nest. The
URLs are range-partitioned and sorted once. A sweep over each partition keeps the rules whose
intervals hold the current host on a stack, and among these picks the longest whose path fits.
The sort key ends with a hash of the URL, so one host with a third of all pages still spreads over
many partitions.

Odd input: a null URL, or one without ``://``, has an empty host and path, which fit no rule;
repeated rows are judged each; input columns named like those of the result are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aloft.sources.tables import read_table, table


class Rule(NamedTuple):
    """``verdict`` for all pages of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


#: Rules that :func:`page_verdicts` applies.
RULES = (
    Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"), Rule("block", "net", "/fr/"),
)
#: Verdict where no rule fits.
DEFAULT = "allow"
#: Most characters of rules that one sweep holds; longer lists take several sweeps.
SWEEP_CHARS = 50_000_000


def url_host(url: Column) -> Column:
    """Lower-cased host (A-Z only) of a URL; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """Path of a URL, without query and fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def reversed_host(host: str) -> str:
    """Sort key of a host: its labels backwards, each closed by a dot."""
    return ".".join(reversed(host.split("."))) + "."


class RuleSweep:
    """Walks along sorted host keys with a stack of the rule hosts that hold the current one."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        by_host: dict[str, list[Rule]] = {}
        for rule in rules:
            by_host.setdefault(reversed_host(rule.host), []).append(rule)
        self.hosts = sorted(by_host.items())
        self.next, self.stack = 0, []

    def find(self, key: str, path: str) -> Rule | None:
        """The longest rule for a page. Keys must come in ascending order."""
        while self.stack and not key.startswith(self.stack[-1][0]):
            self.stack.pop()
        while self.next < len(self.hosts) and self.hosts[self.next][0] <= key:
            if key.startswith(self.hosts[self.next][0]):
                self.stack.append(self.hosts[self.next])
            self.next += 1
        fitting = [r for _, rules in self.stack for r in rules if path.startswith(r.path)]
        return max(fitting, key=lambda r: (len(r.host) + len(r.path), len(r.host)), default=None)


def rule_blocks(rules: Sequence[Rule], chars: int = SWEEP_CHARS) -> list[list[Rule]]:
    """The rules in lists of at most about ``chars`` characters."""
    blocks, size = [[]], 0
    for rule in rules:
        size += len(rule.host) + len(rule.path)
        if size > chars:
            blocks, size = [*blocks, []], 0
        blocks[-1].append(rule)
    return blocks


def judge_urls(pages: DataFrame, rules: Sequence[Rule], url_col: str = "url", default: str = DEFAULT,
               sweep_chars: int = SWEEP_CHARS) -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that fits best (host and path; null if none)
    and its ``verdict``, or ``default``."""
    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    url = F.col(url_col)
    backwards = F.concat(F.array_join(F.reverse(F.split("host", r"\.")), "."), F.lit("."))
    keyed = (
        pages.select(*own, url_host(url).alias("host"), url_path(url).alias("path"))
        .withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default), "_key": backwards})
        .withColumn("_spread", F.xxhash64(url_col, *[c for c in own if c != url_col]))
        .repartitionByRange("_key", "_spread").sortWithinPartitions("_key")
    )
    for block in rule_blocks(rules, sweep_chars):

        def sweep(batches: Iterator[pd.DataFrame], block: list[Rule] = block) -> Iterator[pd.DataFrame]:
            along = RuleSweep(block)
            for batch in batches:
                found = [along.find(k, p) for k, p in zip(batch["_key"], batch["path"], strict=True)]
                longer = [f is not None and (r is None or r != r or len(f.host + f.path) > len(r))
                          for f, r in zip(found, batch["rule"], strict=True)]
                for column, value in (("rule", lambda f: f.host + f.path), ("verdict", lambda f: f.verdict)):
                    batch[column] = [value(f) if new else old for f, new, old in
                                     zip(found, longer, batch[column], strict=True)]
                yield batch

        keyed = keyed.mapInPandas(sweep, keyed.schema)
    return keyed.drop("_key", "_spread")


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict of :data:`RULES` on every page."""
    return judge_urls(read_table(spark, table(sf_dir, "pages"), ["page_id", "url"]), RULES).drop("url")
