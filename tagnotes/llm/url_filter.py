"""URL filtering with glob rules that all run at once as one bit-parallel automaton.

A rule is a glob over the canonical address ``.host/path``: ``*`` stands for any run of characters
but ``/``, ``**`` for any run at all. Every literal character of every rule owns one bit of a
state that spans several 64-bit words. Reading one character moves all rules on together: bits
shift by one and stay where that rule accepts the character, and bits in front of a wildcard also
stay where they are. A batch of addresses advances side by side, so the number of rules costs
words of state and not passes over the text.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagnotes.sources.tables import read_table

BATCH_CELLS = 1 << 22  # addresses times their longest length, handled together

_ADDRESS = re.compile(r"://([^/?#]*)([^?#]*)")
_ASCII_LOWER = {c: c + 32 for c in range(65, 91)}
_ONE = np.uint64(1)
_TOP = np.uint64(63)


@dataclass(frozen=True)
class SiteRule:
    """Allow or block a host with its subdomains where the path starts as given.

    ``site`` reads ``host/path-start``, such as ``example.org/en/``.
    """

    site: str
    verdict: str

    @property
    def glob(self) -> str:
        return f"*.{self.site}**"


SITE_RULES = (
    SiteRule("org/", "allow"),
    SiteRule("example.org/es/", "block"),
    SiteRule("example.org/en/1", "block"),
    SiteRule("com/fr/", "allow"),
    SiteRule("com/de/", "block"),
)

# Addresses of unwanted kinds of sites; they decide where no site rule fits.
UNWANTED = (
    "*.*spam*.*",
    "*.*spam*.*/**",
    "*.adult*.*",
    "*.adult*.*/**",
    "*.*porn*.*",
    "*.*porn*.*/**",
    "*.*casino*.*",
    "*.*casino*.*/**",
    "*.*malware*.*",
    "*.*malware*.*/**",
    "**.exe",
    "**/wp-login**",
)


class GlobAutomaton:
    """Matches many globs against many texts at once; a glob must cover the whole text."""

    def __init__(self, globs: Sequence[str]):
        literals: list[int] = []  # the byte that each state waits for; -1 starts a rule
        loops: list[int] = []  # after the state: 0 no wildcard, 1 any but a slash, 2 any
        ends: list[int] = []
        for glob in globs:
            literals.append(-1)
            loops.append(0)
            for part in re.findall(r"\*+|[^*]+", glob):
                if part[0] == "*":
                    loops[-1] = max(loops[-1], min(len(part), 2))
                else:
                    literals.extend(part.encode())
                    loops.extend([0] * len(part.encode()))
            ends.append(len(literals) - 1)
        self.words = -(-len(literals) // 64)
        states = np.array(literals)
        loop = np.array(loops)
        self.start = self._pack(states == -1)
        self.step = np.stack([self._pack(states == c) for c in range(256)])
        self.stay = np.stack([self._pack(loop >= (2 if c == ord("/") else 1)) for c in range(256)])
        self.ends = np.array(ends)

    def _pack(self, bits: np.ndarray) -> np.ndarray:
        padded = np.zeros(self.words * 64, dtype=np.uint8)
        padded[: len(bits)] = bits
        return np.packbits(padded, bitorder="little").view("<u8").astype(np.uint64)

    def _run(self, texts: list[bytes], lengths: np.ndarray) -> np.ndarray:
        """States after each text; ``texts`` come longest first."""
        width = int(lengths[0]) if len(texts) else 0
        cells = np.frombuffer(b"".join(t.ljust(width, b"\0") for t in texts), dtype=np.uint8)
        cells = cells.reshape(len(texts), width)
        state = np.tile(self.start, (len(texts), 1))
        for i in range(width):
            live = int(np.searchsorted(-lengths, -i, side="left"))  # texts longer than i
            now, read = state[:live], cells[:live, i]
            moved = now << _ONE
            moved[:, 1:] |= now[:, :-1] >> _TOP
            state[:live] = (moved & self.step[read]) | (now & self.stay[read])
        return state

    def match(self, texts: Sequence[str]) -> np.ndarray:
        """A row per text and a column per glob: whether the glob matches the whole text."""
        data = [t.encode("utf-8", "surrogatepass") for t in texts]
        lengths = np.array([len(t) for t in data], dtype=np.int64)
        order = np.argsort(-lengths, kind="stable")
        found = np.zeros((len(data), len(self.ends)), dtype=bool)
        at = 0
        while at < len(order):
            count = max(1, BATCH_CELLS // max(1, int(lengths[order[at]])))
            rows = order[at : at + count]
            state = self._run([data[r] for r in rows], lengths[rows])
            found[rows] = (state[:, self.ends // 64] >> (self.ends % 64).astype(np.uint64)) & _ONE
            at += count
        return found


def split_address(url: str | None) -> tuple[str, str]:
    """Host (``A-Z`` lower-cased) and path of an address; both empty without ``://``."""
    found = _ADDRESS.search(url or "")
    return (found[1].translate(_ASCII_LOWER), found[2]) if found else ("", "")


def judge(url: Column, rules: Sequence[SiteRule] = SITE_RULES,
          unwanted: Sequence[str] = UNWANTED) -> Column:
    """Struct of host, path, the longest fitting site rule (or null), verdict and fitting glob.

    Without a fitting site rule, an address is blocked if it has no host or fits one of the
    ``unwanted`` globs (named in ``pattern``), and allowed otherwise.
    """
    ranked = sorted(rules, key=lambda r: -len(r.site))
    globs = [r.glob for r in ranked] + list(unwanted)

    @F.pandas_udf("host string, path string, rule string, verdict string, pattern string")
    def run(urls: pd.Series) -> pd.DataFrame:
        parts = [split_address(u) for u in urls]
        found = GlobAutomaton(globs).match([f".{host}{path}" if host else "" for host, path in parts])
        by_rule, by_glob = found[:, : len(ranked)], found[:, len(ranked) :]
        rows = []
        for (host, path), fits, bad in zip(parts, by_rule, by_glob):
            rule = ranked[int(fits.argmax())] if fits.any() else None
            pattern = unwanted[int(bad.argmax())] if bad.any() else None
            verdict = rule.verdict if rule else "block" if pattern or not host else "allow"
            rows.append((host, path, rule and rule.site, verdict, pattern))
        return pd.DataFrame(rows, columns=["host", "path", "rule", "verdict", "pattern"], dtype=object)

    return run(url)


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the address of every page: keep it in the crawl (allow) or not (block)."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return pages.select("page_id", judge(F.col("url")).alias("j")).select("page_id", "j.*")
