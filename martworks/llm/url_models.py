"""URL filter by two character models.

Smoothed Markov models of variable order are counted from the letters of
accepted and of rejected URLs.  A URL is judged by the difference of its
log-likelihoods under both, divided by its length; the least balanced error
over all labelled URLs sets the threshold.  Host rules can overrule the models.

Counts are summed on the executors first.  The models have a fixed size (one
number for each group of four characters of a small alphabet), whatever the
number of URLs, so they can be broadcast.

Results in odd cases: a null URL has an empty host and path, no letters, and
a difference of 0; without accepted or without rejected examples nothing is
blocked by the models; repeated URLs count again; an empty table gives an
empty one; other columns pass through, and output columns replace input
columns of their names.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.sources.tables import read_table

#: Characters that the models tell apart; all others count as one more.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789.-/"
_SIZE = len(ALPHABET) + 2  # with the start of a URL as 0 and other characters as the last
_SYMBOL = np.full(256, _SIZE - 1, dtype=np.int64)
for _i, _c in enumerate(ALPHABET):
    _SYMBOL[[ord(_c), ord(_c.upper())]] = _i + 1
_ORDER = 3

#: Words in a host name that mark a URL as a rejected example.
REJECTED_HOSTS = ("(^|[.-])(spam|casino|poker|jackpot|lottery|bets?|betting|pills?|pharma|viagra|porn|xxx|adult|sex|"
                  "loans?|replica)([.-]|$)")


@dataclass(frozen=True)
class HostRule:
    """``verdict`` for a host with its subdomains, and paths that start with ``path``."""

    host: str
    path: str
    verdict: str


RULES = (HostRule("net", "/", "block"), HostRule("example.net", "/en/", "allow"),
         HostRule("example.com", "/de/", "block"), HostRule("org", "/fr/", "allow"))


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z in small letters."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _groups(urls: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """A number for each character with the three before it, and the lengths."""
    raw = [x.encode("utf-8", "surrogatepass") if isinstance(x, str) else b"" for x in urls]
    lengths = np.array([len(x) for x in raw], dtype=np.int64)
    joined = np.frombuffer(b"".join(b"\0" * _ORDER + x for x in raw), dtype=np.uint8)
    symbols = _SYMBOL[joined]
    starts = np.cumsum(lengths + _ORDER) - lengths - _ORDER
    ahead = (starts[:, None] + np.arange(_ORDER)).ravel()
    symbols[ahead] = 0
    code = symbols.copy()
    for back in range(1, _ORDER + 1):
        code[back:] += symbols[:-back] * _SIZE ** back
    real = np.ones(len(code), dtype=bool)
    real[ahead] = False
    return code[real], lengths


def _log_likelihoods(counts: np.ndarray, least: int, weight: float) -> np.ndarray:
    """Log-probability of each character after each three.  Longer contexts
    lean on the next shorter one, and are used only if seen ``least`` times."""
    counts = counts.reshape((_SIZE,) * (_ORDER + 1)).astype(np.float64)
    p = np.full(_SIZE, 1 / _SIZE)
    for order in range(_ORDER + 1):
        own = counts.sum(axis=tuple(range(_ORDER - order)))
        seen = own.sum(axis=-1, keepdims=True)
        p = np.where(seen >= least, (own + weight * p) / (seen + weight), p)
    return np.log(p).astype(np.float32).ravel()


@dataclass(frozen=True)
class UrlModels:
    """Difference of both models for each group of characters, and the threshold."""

    difference: object  # broadcast array
    threshold: float

    def score(self, url: Column) -> Column:
        """Mean difference per character; higher for URLs like the accepted ones."""
        table = self.difference

        @F.pandas_udf("double")
        def mean_difference(urls: pd.Series) -> pd.Series:
            code, lengths = _groups(urls)
            total = np.concatenate([[0.0], np.cumsum(table.value[code], dtype=np.float64)])
            ends = np.cumsum(lengths)
            return pd.Series((total[ends] - total[ends - lengths]) / np.maximum(lengths, 1))

        return mean_difference(url)


def train_models(urls: DataFrame, least: int = 20, weight: float = 5.0) -> UrlModels:
    """Learn from all rows of (url, accepted boolean); rows with a null are left out."""
    spark = urls.sparkSession
    urls = urls.select("url", "accepted").where(F.col("url").isNotNull() & F.col("accepted").isNotNull())

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            code = _groups(batch["url"])
            label = np.repeat(batch["accepted"].to_numpy(dtype=np.int64), code[1])
            values, n = np.unique(code[0] + label * _SIZE ** (_ORDER + 1), return_counts=True)
            yield pd.DataFrame({"code": values, "n": n})

    summed = urls.mapInPandas(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(2 * _SIZE ** (_ORDER + 1))
    counts[summed["code"].to_numpy(dtype=np.int64)] = summed["n"]
    rejected, accepted = counts.reshape(2, -1)
    if not rejected.any() or not accepted.any():
        return UrlModels(spark.sparkContext.broadcast(np.zeros(len(accepted), dtype=np.float32)), -1.0)
    models = UrlModels(spark.sparkContext.broadcast(
        _log_likelihoods(accepted, least, weight) - _log_likelihoods(rejected, least, weight)), 0.0)
    # Scores in steps of 0.01: few rows, whatever the number of URLs.
    step = F.round(F.greatest(F.least(models.score(F.col("url")), F.lit(20.0)), F.lit(-20.0)), 2)
    scores = urls.groupBy(step.alias("score"), "accepted").count().toPandas().sort_values("score")
    good = scores["accepted"].to_numpy(dtype=bool)
    n = scores["count"].to_numpy(dtype=float)
    lost = np.cumsum(n * good) / (n * good).sum() + 1 - np.cumsum(n * ~good) / (n * ~good).sum()
    last = scores["score"].to_numpy() != np.append(scores["score"].to_numpy()[1:], np.inf)
    at = np.flatnonzero(last)[np.argmin(lost[last])]
    following = scores["score"].iloc[min(at + 1, len(scores) - 1)]
    return UrlModels(models.difference, float((scores["score"].iloc[at] + following) / 2))


def judge_urls(pages: DataFrame, models: UrlModels, rules: Sequence[HostRule] = RULES) -> DataFrame:
    """Add ``host``, ``path``, the longest fitting ``rule`` and the ``verdict``:
    that of the rule, or else that of the models."""
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    rule, verdict = F.lit(None).cast("string"), F.when(models.score(F.col("url")) < models.threshold, "block").otherwise("allow")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        rule = F.when(fits, r.host + r.path).otherwise(rule)
        verdict = F.when(fits, r.verdict).otherwise(verdict)
    return pages.withColumns({"host": host, "path": path, "rule": rule, "verdict": verdict})


def url_verdicts_job(spark: SparkSession, root: str, rejected_hosts: str = REJECTED_HOSTS) -> DataFrame:
    """Verdict on every page's URL.  Hosts named like ``rejected_hosts`` are
    the rejected examples, all others the accepted ones."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    models = train_models(pages.select("url", (~url_host(F.col("url")).rlike(rejected_hosts)).alias("accepted")))
    return judge_urls(pages, models).select("page_id", "host", "path", "rule", "verdict")
