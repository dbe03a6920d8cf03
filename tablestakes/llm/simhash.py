"""Near-duplicate texts by 64-bit similarity fingerprints.

Two fingerprints are linked when few of their bits differ.  To find the links
without comparing all pairs, every fingerprint is seen as a point: its bits are
cut into two-bit segments and each segment's number of set bits is a
coordinate.  Flipping a bit moves the point by one step along one axis, so the
Manhattan distance of two points never exceeds the number of differing bits.
Points of nearby fingerprints therefore meet in the cells of a grid, where the
fingerprints themselves are compared, as far as they are not yet in one group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablestakes.llm.components import components
from tablestakes.session import frozen

SEED = 42
_STRIPE = 1 << 16
# Groups of coordinates in which fingerprints of one cell agree.  With more, fewer
# unrelated fingerprints meet, but each enters more cells (70 with 4 bits and 4 groups).
SAME = 4


def fingerprint(text: bytes | None, shingle: int = 4) -> int:
    """The fingerprint of one text, as an unsigned number.  A bit is set if over
    half of the hashed word shingles, repeats included, have it set."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _STRIPE):  # a long text's hashes are summed piece by piece
        part = words[at : min(n, at + _STRIPE) + shingle - 1]
        texts = map(b" ".join, zip(*(part[k:] for k in range(shingle)))) if len(words) >= shingle else [b" ".join(part)]
        hashes = np.fromiter((digest(s, SEED) for s in texts), ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, *, id: str = "doc_id", text: str = "text", shingle: int = 4) -> DataFrame:
    """(id, fingerprint as a signed 64-bit number) of every row; null texts have 0."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "bits"])

    rows = docs.select(F.col(id).alias("id"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(hashed, f"id {docs.schema[id].dataType.simpleString()}, bits long")


def _point(bits: Column) -> Column:
    """The fingerprint as 32 coordinates of two bits: 00, 01 or 10 set bits."""
    odd, even = F.lit(0x5555555555555555), F.shiftrightunsigned(bits, 1)
    one = bits.bitwiseXOR(even).bitwiseAND(odd)
    return one.bitwiseOR(F.shiftleft(bits.bitwiseAND(even).bitwiseAND(odd), 1))


def cells(prints: DataFrame, max_bits: int, same: int = SAME) -> DataFrame:
    """The rows of ``prints`` once for each ``cell`` of the grid in which they can meet others.

    The coordinates are dealt to max_bits + same groups.  Points at most max_bits steps
    apart differ in at most so many groups, so they agree in ``same`` others.  For each
    choice of so many groups there is a cell for every value of their coordinates."""
    groups = max_bits + same
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    masks = [sum(3 << (2 * k) for k in range(32 * g // groups, 32 * (g + 1) // groups)) for g in range(groups)]
    chosen = F.array(*[F.lit(signed(sum(c))).cast("long") for c in combinations(masks, same)])
    # Numbers of two cells can be equal; that costs a comparison and changes nothing.
    own = F.transform(chosen, lambda mask: F.xxhash64(mask, F.col("point").bitwiseAND(mask)))
    return prints.withColumn("point", _point(F.col("bits"))).select(F.explode(own).alias("cell"), *prints.columns)


def _near(a: Column, b: Column, max_bits: int) -> Column:
    return F.bit_count(a.bitwiseXOR(b)) <= max_bits


def links_across(labelled: DataFrame, max_bits: int, same: int = SAME) -> DataFrame:
    """Links between the groups of ``labelled`` (bits, label, size), as their labels (label, other)."""
    met = cells(labelled, max_bits, same)
    # Of two labels in a cell, at least one is not that of the cell's largest group.
    largest = F.max(F.struct("size", "label")).over(Window.partitionBy("cell"))
    rest = met.withColumn("largest", largest["label"]).where("label != largest")
    rest = rest.select("cell", F.col("bits").alias("other_bits"), F.col("label").alias("other"))
    # Spark takes the cells for as small as the fingerprints they come from, and would broadcast them.
    across = met.hint("merge").join(rest, "cell")
    across = across.where((F.col("label") != F.col("other")) & _near(F.col("bits"), F.col("other_bits"), max_bits))
    return across.select("label", "other").distinct()


def linked_groups(prints: DataFrame, max_bits: int = 4, same: int = SAME) -> DataFrame:
    """(bits, label) for each of the distinct fingerprints ``prints`` (bits): fingerprints
    have the same label if links of at most ``max_bits`` differing bits lead from one to
    the other.

    Most links of a dense group say nothing new, so they are not all made.  First, every
    fingerprint is compared with two of each of its cells, which joins most of a group.
    Then those that still have different labels are compared in the cells they share."""
    by_cell = Window.partitionBy("cell")
    # A fingerprint enters many cells: enough tasks for all of them.
    dealt = prints.repartition(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    met = cells(dealt, max_bits, same).select("bits", F.array(F.min("bits").over(by_cell), F.max("bits").over(by_cell)).alias("ends"))
    close = F.filter("ends", lambda end: (end != F.col("bits")) & _near(end, F.col("bits"), max_bits))
    first = met.select("bits", F.explode(close).alias("end")).distinct()
    label = frozen(components(first, "bits", "end"), "labels").toDF("bits", "label")
    sizes = label.groupBy("label").count()
    labelled = prints.hint("merge").join(label.join(sizes, "label"), "bits", "left")
    labelled = frozen(labelled.select("bits", F.coalesce("label", "bits").alias("label"), F.coalesce("count", F.lit(1)).alias("size")), "labelled")

    across = links_across(labelled, max_bits, same)
    merged = frozen(components(across, "label", "other"), "merged-labels").toDF("label", "merged")
    return labelled.join(merged, "label", "left").select("bits", F.coalesce("merged", "label").alias("label"))


def near_duplicates(
    docs: DataFrame, *, id: str = "doc_id", text: str = "text", shingle: int = 4, max_bits: int = 4
) -> DataFrame:
    """The fingerprint and the group of every text.

    Texts are linked when their fingerprints differ in at most ``max_bits`` bits;
    component_id is the smallest id that can be reached over links, so a text
    alone has its own.  Copies share a fingerprint and are one point of the
    search, however many they are.  Texts without words have fingerprint 0 and
    are linked like any other; a text with fewer words than a shingle is one
    shingle.  A row without an id gets the group's smallest id, or null where no
    member has one.  Repeated rows appear as often as in ``docs``.

    Returns (``id``, fingerprint as 16 hexadecimal digits, component_id).
    """
    prints = frozen(fingerprints(docs, id=id, text=text, shingle=shingle), "fingerprints")
    distinct = frozen(prints.groupBy("bits").agg(F.min("id").alias("id")), "distinct-fingerprints")
    # These tables grow with the corpus but are packed so well that Spark would send them through the driver.
    groups = frozen(distinct.hint("merge").join(linked_groups(distinct.select("bits"), max_bits), "bits"), "groups")
    smallest = groups.groupBy("label").agg(F.min("id").alias("component_id"))
    component = groups.hint("merge").join(smallest, "label").select("bits", "component_id")
    return prints.hint("merge").join(component, "bits").select(
        F.col("id").alias(id), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each_group(docs: DataFrame, *, id: str = "doc_id", **settings) -> DataFrame:
    """``docs`` without the texts whose group has a smaller id; rows without an id stay."""
    groups = near_duplicates(docs, id=id, **settings)
    extra = frozen(groups.where(F.col(id) > F.col("component_id")).select(id).distinct(), "near-duplicates")
    return docs.join(extra, id, "left_anti")
