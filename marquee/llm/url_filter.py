"""URL filtering by host rules and a Bloom filter cascade.

A cascade answers exactly whether a key of a known universe is on a list, from
a few bits per key and without a join.  Its first filter encodes the listed
keys; the second one those other keys of the universe that the first wrongly
lets pass; the third the listed keys that the second wrongly holds; and so on,
until no mistake is left.  The level that first rejects a key tells its side.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import checkpoint_dir

# A cascade beyond this size is not sent to the executors; the listed keys are joined instead.
LARGEST_CASCADE = 64_000_000


@dataclass(frozen=True)
class Cascade:
    """Bit arrays (64-bit words) of the levels, and the number of hashes per key."""

    levels: tuple[np.ndarray, ...]
    hashes: int

    def contains(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether keys with hashes ``a`` and ``b`` are listed."""
        listed = np.full(len(a), len(self.levels) % 2 == 1)
        open_ = np.ones(len(a), bool)
        for i, level in enumerate(self.levels):
            passed = in_level(level, self.hashes, i, a, b)
            listed[open_ & ~passed] = i % 2 == 1
            open_ &= passed
        return listed


def _position(level: int, k: int, bits, a, b):
    """Bit of the ``k``-th hash of a key in a level, for Spark columns and numpy arrays alike."""
    return ((a % bits) + (k + 1) * (level + 1) * (b % bits)) % bits


def in_level(words: np.ndarray, hashes: int, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    passed = np.ones(len(a), bool)
    for k in range(hashes):
        at = _position(level, k, len(words) * 64, a, b)
        passed &= (words[at >> 6] >> (at & 63)) & 1 == 1
    return passed


def _hashed(key: Column) -> tuple[Column, Column]:
    """Two hashes of a key, not negative and small enough to be multiplied safely."""
    return tuple(F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 53)) for seed in (1, 2))


def build_cascade(universe: DataFrame, key: str = "key", listed: str = "listed", bits_per_key: int = 8,
                  hashes: int = 4) -> Cascade:
    """Cascade for the keys whose ``listed`` is true; it is exact for every key of ``universe``.

    Keys are distinct; a null key is a key like any other.  Without listed keys
    the cascade has no levels and holds nothing.  Filters are built by Spark as
    grouped bitwise sums; the driver receives their words only.
    """
    checkpoint_dir(universe.sparkSession)
    a, b = _hashed(F.col(key))
    keys = universe.select(a.alias("a"), b.alias("b"), F.col(listed).alias("listed")).distinct().checkpoint()
    inside, outside, levels = keys.filter("listed"), keys.filter("not listed"), []
    while count := inside.count():
        size = math.ceil(count * bits_per_key / 64) + len(levels) + 1  # a new size tells stubborn keys apart
        at = F.explode(F.array(*(_position(len(levels), k, F.lit(size * 64), F.col("a"), F.col("b"))
                                 for k in range(hashes)))).alias("at")
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("at") % 64).cast("int"))
        found = (inside.select(at).groupBy((F.col("at") / 64).cast("long").alias("word"))
                 .agg(F.bit_or(bit).alias("bits")).toArrow())
        words = np.zeros(size, np.int64)
        words[found["word"].to_numpy()] = found["bits"].to_numpy()
        wrong = outside.mapInPandas(partial(_passing, words=words, hashes=hashes, level=len(levels)), outside.schema)
        levels.append(words)
        inside, outside = wrong.checkpoint(), inside
    return Cascade(tuple(levels), hashes)


def _passing(frames: Iterator[pd.DataFrame], words: np.ndarray, hashes: int, level: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        yield frame[in_level(words, hashes, level, frame["a"].to_numpy(), frame["b"].to_numpy())]


def is_listed(docs: DataFrame, key: str, cascade: Cascade, out: str = "listed") -> DataFrame:
    """Add whether ``key`` is listed; keys must be of the cascade's universe."""
    @F.pandas_udf("boolean")
    def contains(a, b):
        return pd.Series(cascade.contains(a.to_numpy(), b.to_numpy()))

    return docs.withColumn(out, contains(*_hashed(F.col(key))))


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case;
    empty for a null url or one without ``://``."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where the host's rule says so."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """Verdict and text (``example.org/es/``) of the longest rule that fits, null if none does.

    Rules are pairs of a verdict and a host with the start of a path.  A rule
    fits its host and all subdomains if the path starts with the rule's.
    """
    verdict = name = F.lit(None).cast("string")
    for said, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | F.endswith(host, F.lit("." + domain))) & F.startswith(path, F.lit(slash + start))
        verdict, name = F.when(fits, said).otherwise(verdict), F.when(fits, rule).otherwise(name)
    return verdict, name


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], page_id: str = "page_id", url: str = "url") -> DataFrame:
    """Allow or block each page by its url.

    The longest rule that fits decides.  Urls that no rule fits go by their host:
    hosts with more pages that rules block than pages that rules allow are
    listed, and a cascade over all hosts of the pages holds that list.  Columns:
    page_id, host, path, rule, verdict.  Repeated pages are judged each, and
    count each for their host.
    """
    rows = pages.select(F.col(page_id).alias("page_id"), host(F.col(url)).alias("host"), path(F.col(url)).alias("path"))
    verdict, rule = longest_rule(F.col("host"), F.col("path"), rules)
    rows = rows.withColumns({"rule": rule, "ruled": verdict})
    checkpoint_dir(pages.sparkSession)
    balance = F.sum(F.when(F.col("ruled") == "block", 1).when(F.col("ruled") == "allow", -1).otherwise(0))
    hosts = rows.groupBy("host").agg((balance > 0).alias("listed")).checkpoint()
    cascade = build_cascade(hosts, "host")
    if sum(level.nbytes for level in cascade.levels) <= LARGEST_CASCADE:
        rows = is_listed(rows, "host", cascade)
    else:
        rows = rows.join(hosts, "host")
    own = F.when(F.col("listed"), "block").otherwise("allow")
    return rows.select("page_id", "host", "path", "rule", F.coalesce("ruled", own).alias("verdict"))
