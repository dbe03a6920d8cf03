"""Quality rules learned as a decision list over text statistics.

Statistics of a text are Spark expressions.  From labelled texts, sequential
covering learns rules for the low-quality class: a rule is a conjunction of
thresholds that grows one condition at a time on two thirds of the rows and is
pruned on the rest; what it covers is set aside and the next rule is learned.
All counts are Spark aggregates of binned statistics, so the driver sees a
histogram whose size doesn't depend on the corpus.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablestakes.llm.columns import free_name
from tablestakes.session import frozen

SPACE = r"[\x20\x09-\x0D]"
WINDOW = 5
FEATURES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "exclaim_share": "n_exclaims / greatest(n_words, 1)",
    "capitals_share": "n_capitals / greatest(n_words, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "distinct_share": "n_distinct_words / greatest(n_words, 1)",
    "mean_word": "word_chars / greatest(n_words, 1)",
    "n_words": "n_words",
}
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_exclaims", "n_capitals", "n_lines", "n_distinct_words")
BINS = 32


def with_statistics(docs: DataFrame, *, text: str = "text", name: str = "statistics") -> DataFrame:
    """``docs`` with a struct column ``name`` of text statistics, all long:

    n_words and word_chars (words are runs of anything but ASCII white space, in
    code points), n_symbols (of ``#*$%&|<>``), n_lines (lines with a word),
    n_dup_lines (those equal to an earlier one), n_repeat_words (words in runs of
    5 words found twice or more in the text), n_exclaims, n_capitals (pairs of
    capital letters) and n_distinct_words.  A null text counts as empty.
    """
    words, hashes, runs, places, covered = (free_name(docs, c) for c in ("words", "hashes", "runs", "places", "covered"))
    body = F.coalesce(F.col(text), F.lit(""))
    out = docs.withColumn(words, F.array_remove(F.split(body, SPACE + "+"), ""))
    out = out.withColumn(hashes, F.transform(words, lambda w: F.xxhash64(w)))
    full = F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0))
    run = lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, WINDOW)))
    out = out.withColumn(runs, F.transform(F.slice(hashes, F.lit(1), full), run))
    # Only texts with a repeated run have their runs sorted to find the places.
    placed = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    out = out.withColumn(places, F.when(F.size(F.array_distinct(runs)) < F.size(runs), placed))
    again = F.filter(
        places, lambda p, i: F.coalesce(p["h"] == F.get(places, i - 1)["h"], F.lit(False)) | F.coalesce(p["h"] == F.get(places, i + 1)["h"], F.lit(False))
    )
    out = out.withColumn(covered, F.sort_array(F.transform(again, lambda p: p["i"])))
    ahead = F.transform(covered, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(covered, i + 1) - p, F.lit(WINDOW))))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    values = {
        "n_words": F.size(words),
        "word_chars": F.char_length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(body, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.coalesce(F.aggregate(ahead, F.lit(0), lambda a, x: a + x), F.lit(0)),
        "n_exclaims": F.regexp_count(body, F.lit("!")),
        "n_capitals": F.regexp_count(body, F.lit(r"\p{Lu}{2}")),
        "n_lines": F.size(lines),
        "n_distinct_words": F.size(F.array_distinct(hashes)),
    }
    return out.withColumn(name, F.struct(*(v.cast("long").alias(k) for k, v in values.items()))).select(*docs.columns, name)


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def sql(self) -> str:
        return f"{FEATURES[self.feature]} {'>' if self.above else '<='} {self.threshold!r}D"


def decision(rules: list[tuple[Condition, ...]], default: str = "true", found: str = "false") -> str:
    """The ordered rules as one SQL conditional expression over the statistics."""
    cases = "".join(f" WHEN {' AND '.join(c.sql() for c in rule)} THEN {found}" for rule in rules)
    return f"CASE{cases} ELSE {default} END" if rules else default


def _gain(p: int, n: int, p0: int, n0: int) -> float:
    """Information gained on the covered low-quality rows by one more condition."""
    return p * (math.log2(p / (p + n)) - math.log2(p0 / (p0 + n0))) if p else 0.0


def learn_rules(
    labelled: DataFrame, *, key: str = "doc_id", label: str = "quality", precision: float = 0.9, max_rules: int = 8, max_conditions: int = 3
) -> list[tuple[Condition, ...]]:
    """Rules for rows whose ``label`` is 0, from statistics columns and labels.

    A rule is kept if, on rows it wasn't grown on, at least ``precision`` of what
    it covers is of low quality; learning ends with the first that isn't.  Rows
    with a null label are skipped; without rows of both classes there are no rules.
    """
    names = list(FEATURES)
    rows = labelled.where(F.col(label).isNotNull()).select(
        (F.col(label) == 0).alias("bad"), (F.pmod(F.xxhash64(key), F.lit(3)) < 2).alias("grow"), *(F.expr(f"double({FEATURES[f]})").alias(f) for f in names)
    )
    quantiles = [k / BINS for k in range(1, BINS)]
    # Thresholds come from both classes alike, however rare low quality is.
    cuts = {f: set() for f in names}
    for row in rows.groupBy("bad").agg(*(F.percentile_approx(f, quantiles, 10_000).alias(f) for f in names)).collect():
        for f in names:
            cuts[f] |= set(row[f])
    cuts = {f: sorted(c) for f, c in cuts.items()}
    binned = frozen(
        rows.select("bad", "grow", *(sum((F.col(f) > c).cast("int") for c in cuts[f]).alias(f) if cuts[f] else F.lit(0).alias(f) for f in names)), "binned-statistics"
    )
    rules: list[tuple[Condition, ...]] = []
    left = F.lit(True)

    def covers(rule: list[tuple[str, bool, int]]) -> Column:
        out = F.lit(True)
        for f, above, k in rule:
            out &= F.col(f) > k if above else F.col(f) <= k
        return out

    bins = F.explode(F.array(*(F.struct(F.lit(f).alias("f"), F.col(f).alias("bin")) for f in names))).alias("at")
    while len(rules) < max_rules:
        rule: list[tuple[str, bool, int]] = []
        while len(rule) < max_conditions:
            counts = binned.where(left & F.col("grow") & covers(rule)).select("bad", bins).groupBy("at.f", "at.bin").agg(
                F.count_if("bad").alias("p"), F.count_if(~F.col("bad")).alias("n")
            ).collect()
            p0, n0 = (sum(r[c] for r in counts if r.f == names[0]) for c in "pn")
            if not p0 or not n0:
                break
            best = (0.0, None)
            for f in names:
                own = sorted((r.bin, r.p, r.n) for r in counts if r.f == f)
                p = n = 0
                for k, dp, dn in own[:-1]:
                    p, n = p + dp, n + dn
                    best = max(best, (_gain(p, n, p0, n0), (f, False, k)), (_gain(p0 - p, n0 - n, p0, n0), (f, True, k)), key=lambda x: x[0])
            if best[1] is None:
                break
            rule.append(best[1])
        if not rule:
            break
        # Drop last conditions while that helps on the rows held back.
        parts = [covers(rule[: k + 1]) for k in range(len(rule))]
        held = binned.where(left & ~F.col("grow")).agg(*(F.count_if(c & (F.col("bad") == b)) for c in parts for b in (True, False))).first()
        worth = [((held[2 * k] - held[2 * k + 1]) / max(1, held[2 * k] + held[2 * k + 1]), -k) for k in range(len(rule))]
        keep = -max(worth)[1]
        if held[2 * keep] == 0 or held[2 * keep] < precision * (held[2 * keep] + held[2 * keep + 1]):
            break
        rule = rule[: keep + 1]
        rules.append(tuple(Condition(f, above, cuts[f][k]) for f, above, k in rule))
        left &= ~covers(rule)
    return rules


BASE_FAILED = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"


def _digest(text: str) -> Column:
    return F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary"))


def _learned(docs: DataFrame, labels: DataFrame, id: str, text: str, label: str) -> tuple[DataFrame, str]:
    """(id, text digest and statistics of every row, SQL condition under which a text is kept)."""
    stats = with_statistics(docs.select(id, text), text=text)
    stats = frozen(stats.select(F.col(id).alias("id"), _digest(text).alias("digest"), "statistics.*"), "statistics")
    known = stats.join(labels.select(F.col(id).alias("id"), F.col(label).alias("label")), "id")
    rules = learn_rules(known.where(f"NOT ({BASE_FAILED})"), key="id", label="label")
    return stats, f"NOT ({BASE_FAILED}) AND {decision(rules)}"


def verdicts(docs: DataFrame, labels: DataFrame, *, id: str = "doc_id", text: str = "text", label: str = "quality") -> DataFrame:
    """Statistics of every whole text and whether it is kept.

    base_failed: under 10 words, or over a fifth of the words in repeated runs.
    kept: not base_failed, and no rule learned from ``labels`` (``id``, ``label``
    0 for low quality) rejects the text.  Null texts have no words and fail.
    Repeated rows and rows without an id are each judged; other columns are not
    looked at.

    Returns (``id``, the statistics, base_failed, kept).
    """
    stats, keep = _learned(docs, labels, id, text, label)
    return stats.select(F.col("id").alias(id), *STATISTICS, F.expr(BASE_FAILED).alias("base_failed"), F.expr(keep).alias("kept"))


def good_texts(docs: DataFrame, labels: DataFrame, *, id: str = "doc_id", text: str = "text", label: str = "quality") -> DataFrame:
    """The rows of ``docs`` that ``verdicts`` keeps.

    A verdict depends on the text alone, so rejected texts are found again by
    their digests, whatever their ids."""
    stats, keep = _learned(docs, labels, id, text, label)
    rejected = frozen(stats.where(f"NOT ({keep})").select("digest").distinct(), "rejected-texts")
    return docs.join(rejected, _digest(text) == rejected["digest"], "left_anti")
