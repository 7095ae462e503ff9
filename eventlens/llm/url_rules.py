"""Allowing and blocking URLs by many wildcard rules at once.

All rules are packed into one automaton. Each has a bit for every number of its
characters matched so far. Reading a character shifts all bits by one and keeps those
whose next character it is; a wildcard keeps its own bit alive. One pass over a URL
so tests every rule, and a batch of URLs advances together, character by character.

Rules match the canonical URL, host in lower case followed by the path. ``*`` stands for
any run of characters without a slash and ``**`` for any run.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.words import utf8


@dataclass(frozen=True)
class UrlRule:
    """What to do with URLs that one of ``globs`` matches. Of several rules the one with the highest ``rank`` wins, then the first."""

    name: str | None
    verdict: str
    globs: tuple[str, ...]
    rank: int = 0


def site_rule(verdict: str, host: str, path: str = "/") -> UrlRule:
    """A rule for a host, its subdomains and every path that starts with ``path``; longer ones win."""
    name = f"{host}{path}"
    return UrlRule(name, verdict, (f"{name}**", f"*.{name}**"), 1 + len(name))


SITE_RULES = (
    site_rule("allow", "com"),
    site_rule("block", "example.com", "/en/"),
    site_rule("allow", "www.example.com", "/en/"),
    site_rule("block", "net", "/es/"),
    site_rule("block", "net", "/fr/"),
)
# Words that mark advertising and adult sites, log-in pages and search results.
SPAM_RULES = tuple(
    UrlRule(None, "block", (f"**{word}**",))
    for word in ("casino", "pills", "viagra", "porn", "xxx", "payday-loan", "betting", "/login", "/signin", "/search/")
)


class GlobAutomaton:
    """Tests many globs on many texts; bit i of a rule stands for i characters matched."""

    def __init__(self, globs: Sequence[str]):
        steps: list[int] = [0]  # bit -> the byte that leads to it; 0 for a glob's first bit
        loops: dict[int, bool] = {}  # bit -> whether its wildcard also takes slashes
        self.first, self.last = [], []
        for glob in globs:
            self.first.append(len(steps))
            steps.append(-1)
            k, raw = 0, glob.encode()
            while k < len(raw):
                if raw[k : k + 1] == b"*":
                    any_ = raw[k : k + 2] == b"**"
                    loops[len(steps) - 1] = loops.get(len(steps) - 1, False) or any_
                    k += 1 + any_
                else:
                    steps.append(raw[k])
                    k += 1
            self.last.append(len(steps) - 1)
        self.width = len(steps) // 64 + 1
        self.enter = np.zeros((256, self.width), np.uint64)
        self.stay = np.zeros((256, self.width), np.uint64)
        self.start = np.zeros(self.width, np.uint64)
        for bit, byte in enumerate(steps):
            if byte > 0:
                self.enter[byte, bit // 64] |= np.uint64(1 << bit % 64)
        for bit, any_ in loops.items():
            self.stay[:, bit // 64] |= np.uint64(1 << bit % 64)
            if not any_:
                self.stay[ord("/"), bit // 64] &= ~np.uint64(1 << bit % 64)
        for bit in self.first:
            self.start[bit // 64] |= np.uint64(1 << bit % 64)

    def run(self, texts: pa.Array) -> np.ndarray:
        """For each text, the bits alive at its end."""
        data, offsets = utf8(texts)
        alive = np.tile(self.start, (len(texts), 1))
        size = np.diff(offsets)
        order = np.argsort(-size, kind="stable")
        open_ = len(texts)
        for k in range(int(size.max(initial=0))):
            while size[order[open_ - 1]] <= k:
                open_ -= 1
            rows = order[:open_]
            char = data[offsets[rows] + k]
            now = alive[rows]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            alive[rows] = (moved & self.enter[char]) | (now & self.stay[char])
        return alive

    def matched(self, alive: np.ndarray, glob: int) -> np.ndarray:
        bit = self.last[glob]
        return (alive[:, bit // 64] >> np.uint64(bit % 64)) & np.uint64(1) == 1


def judge(urls: DataFrame, rules: Sequence[UrlRule], column: str = "url", default: str = "allow") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to every URL, replacing columns of these names.

    A URL that is null or has no ``://`` has an empty host and path. ``rule`` is null where no
    named rule matches, and ``verdict`` is ``default`` where none does.
    """
    globs = [(r, glob) for r, rule in enumerate(rules) for glob in rule.globs]
    by_rank = sorted(range(len(globs)), key=lambda g: (rules[globs[g][0]].rank, -globs[g][0]))
    names = pa.array([r.name for r in rules] + [None], pa.string())
    verdicts = pa.array([r.verdict for r in rules] + [default], pa.string())

    def decide(urls: pa.Array) -> pa.Array:
        automaton = GlobAutomaton([glob for _, glob in globs])
        alive = automaton.run(urls)
        best = np.full(len(urls), len(rules))
        for g in by_rank:
            best[automaton.matched(alive, g)] = globs[g][0]
        at = pa.array(best)
        return pa.StructArray.from_arrays([names.take(at), verdicts.take(at)], ["rule", "verdict"])

    rest = F.coalesce(F.regexp_extract(F.col(column).cast("string"), r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    out = F.arrow_udf(decide, "rule string, verdict string")(F.concat(lower, path))
    return urls.withColumns({"host": lower, "path": path, "rule": out["rule"], "verdict": out["verdict"]})


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each crawled page's URL is allowed, with its host, path and the site rule that decided."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    return judge(pages, (*SITE_RULES, *SPAM_RULES)).select("page_id", "host", "path", "rule", "verdict")
