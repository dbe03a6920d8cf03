"""Allow and block rules for URLs, found through their rarest word.

A rule is a regular expression with the literal words it needs.  Each rule is
filed under the one of its words that is rarest in the URLs at hand.  A URL's
words fetch the rules filed under them, and only those are tried, so the cost
of a URL follows the rules that could fit it and not the number of rules.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = "[a-z0-9]+"


class Rule(NamedTuple):
    """``pattern`` is searched in host and path; every match contains ``words``
    (lower-case letters and digits between other characters).  The fitting rule
    of the highest ``rank`` decides."""

    name: str
    pattern: str
    words: tuple[str, ...]
    verdict: str
    rank: int


def site_rule(host: str, path: str, verdict: str) -> Rule:
    """A rule for ``host`` and its subdomains where the path starts with ``path``;
    the longer of two fitting rules wins, and wins against any word rule."""
    words = tuple(re.findall(WORD, host.lower()))
    return Rule(host + path, rf"^([^/]*\.)?\Q{host}\E\Q{path}\E", words, verdict, 1_000_000 + len(host + path))


def word_rule(word: str, verdict: str = "block") -> Rule:
    """A rule for URLs with ``word`` (words joined by hyphens) in host or path."""
    return Rule(word, rf"(?i)(^|[^a-z0-9])\Q{word}\E([^a-z0-9]|$)", tuple(re.findall(WORD, word)), verdict, len(word))


# Words of link farms, pharmacies, gambling and adult sites.
UNWANTED = tuple(
    word_rule(w)
    for w in "spam link-farm spam-farm cheap-pills pills viagra casino gambling jackpot poker-bonus payday-loans porn xxx adult warez torrent".split()
)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z
    lower-cased; empty for null and for URLs without ``://``."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty where there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge(pages: DataFrame, rules: list[Rule], *, id: str = "page_id", url: str = "url", default: str = "allow") -> DataFrame:
    """The verdict on every URL, and the rule it comes from.

    Null URLs and URLs without ``://`` have an empty host and path and get
    ``default``, as does every URL that no rule fits.  Each distinct host and
    path is judged once and joined back, so repeated URLs and rows cost no extra
    matching and all get their verdict.  Other columns are not looked at.

    Returns (``id``, host, path, rule, verdict); rule is null for the default.
    """
    spark = pages.sparkSession
    parts = pages.select(F.col(id).alias("id"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    sites = parts.groupBy("host", "path").count()
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.concat("host", "path")), F.lit(WORD), 0))
    listed = spark.createDataFrame(
        [(k, *r) for k, r in enumerate(rules)],
        "k int, rule string, pattern string, words array<string>, verdict string, rank int",
    )
    needed = listed.select("k", F.explode("words").alias("word"))
    seen = sites.select(F.explode(words).alias("word"), "count").join(needed.select("word").distinct(), "word")
    common = seen.groupBy("word").agg(F.sum("count").alias("n"))
    rarest = needed.join(common, "word", "left").groupBy("k").agg(F.min_by("word", F.struct(F.coalesce("n", F.lit(0)), "word")).alias("word"))
    filed = listed.drop("words").join(rarest, "k")
    fits = sites.select("host", "path", F.explode(words).alias("word")).join(filed, "word")
    fits = fits.where(F.regexp_like(F.concat("host", "path"), F.col("pattern")))
    best = fits.groupBy("host", "path").agg(F.max(F.struct("rank", F.negative("k").alias("k"), "rule", "verdict")).alias("best"))
    return parts.join(best, ["host", "path"], "left").select(
        F.col("id").alias(id), "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
