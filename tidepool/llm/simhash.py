"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A fingerprint is cut into so few segments that two fingerprints within the allowed distance
have one segment that differs by at most one bit. Each fingerprint is indexed under its
segments and looked up under every variant of them with one bit left open; an equality join
finds the candidates, and the bit distance of the whole fingerprints decides.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.components import connected_components
from tidepool.llm.texts import blocks, packed, unpacked
from tidepool.session import saved

SEED = 42
#: Segments shared by more distinct fingerprints than this are linked through midpoints.
CROWD = 16
_GAP = re.compile(rb"[\x20\x09-\x0D]")


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a UTF-8 text over its word shingles, as an unsigned integer."""
    ones, total, tail = np.zeros(64, np.int64), 0, []
    for block in blocks(text or b"", _GAP):
        words = tail + block.lower().split()
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
        total += len(hashes)
        tail = words[max(0, len(words) - shingle + 1):]
    if not total:
        if not tail:
            return 0
        return xxhash.xxh64_intdigest(b" ".join(tail), SEED)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, shingle: int = 3) -> Column:
    """`fingerprint` of a text column as a signed long (the same 64 bits)."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint(t, shingle) for t in texts), "<u8", len(texts))
        return pd.Series(found.view("<i8"))

    return of(text.cast("binary"))


def fingerprint_links(prints: DataFrame, max_bits: int = 2, crowd: int = CROWD) -> DataFrame:
    """Edges (a, b) that connect the distinct longs in `prints.fingerprint` which differ in
    at most `max_bits` (1 or 2) bits.

    Every such pair is connected, directly or over others that are linked as closely, so
    the connected components are exact. Where more than `crowd` fingerprints share a
    segment, comparing them pairwise would grow with the square of their number. All that
    are looked up there are linked through midpoints instead: two fingerprints within two
    bits have a common neighbour within one bit of each, at most 65 fingerprints surround
    such a midpoint, and any two of those are within two bits.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    count = max_bits // 2 + 1
    width = 64 // count
    mask = F.lit(-1 if width == 64 else (1 << width) - 1).cast("long")
    own = F.col("fingerprint")
    segments = [F.shiftrightunsigned(own, width * s).bitwiseAND(mask) for s in range(count)]
    exact = [_row(part=F.lit(s), segment=v) for s, v in enumerate(segments)]
    variants = [
        _row(part=F.lit(s), segment=v.bitwiseXOR(F.lit(_signed(1 << bit))))
        for s, v in enumerate(segments)
        for bit in range(width)
    ]

    place = Window.partitionBy("part", "segment").orderBy("member")
    index = (
        prints.select(own.alias("member"), F.inline(F.array(*exact)))
        .withColumn("place", F.row_number().over(place))
        .where(F.col("place") <= crowd + 1)
        .groupBy("part", "segment")
        .agg(F.collect_list("member").alias("members"))
    )
    probes = prints.select(own, F.inline(F.array(*exact, *variants)))
    met = probes.join(index, ["part", "segment"]).where(
        (F.size("members") > 1) | (F.element_at("members", 1) != own)
    )
    met = saved(met.select("fingerprint", "members"))

    pairs = (
        met.where(F.size("members") <= crowd)
        .select(own.alias("a"), F.explode("members").alias("b"))
        .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
    )
    crowded = met.where(F.size("members") > crowd).select("fingerprint").distinct()
    return pairs.unionByName(_midpoint_links(crowded, max_bits)).distinct()


def _row(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _midpoint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    own = F.col("fingerprint")
    bits = [F.lit(_signed(1 << bit)) for bit in range(64)]
    if max_bits == 2:
        around = [_row(bit=F.lit(0), middle=own)]
        around += [_row(bit=F.lit(0), middle=own.bitwiseXOR(bit)) for bit in bits]
    else:
        around = [
            _row(bit=F.lit(i), middle=own.bitwiseOR(bit)) for i, bit in enumerate(bits)
        ]
    lowest = F.min("fingerprint").over(Window.partitionBy("bit", "middle"))
    return (
        prints.select(own, F.inline(F.array(*around)))
        .select(lowest.alias("a"), own.alias("b"))
        .where("a <> b")
    )


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle: int = 3,
    max_bits: int = 2,
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most `max_bits` bits.

    Returns one row per input row: `id_column`, text_key (xxhash64 of the text, null for a
    null text), fingerprint (long), group (the smallest fingerprint in the group) and
    component_id (the smallest id in the group).

    A text without words, null included, has fingerprint zero and is linked like any other;
    one with fewer than `shingle` words is hashed as a whole. Repeated rows stay repeated
    and share their group. component_id is null only where a whole group has no id.
    Other columns are ignored; an empty table gives an empty result.
    """
    text = docs[text_column]
    rows = saved(docs.select(
        docs[id_column].alias("id"),
        F.when(text.isNotNull(), F.xxhash64(text)).alias("text_key"),
        fingerprint_column(text, shingle).alias("fingerprint"),
    ))
    prints = saved(rows.groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    found = connected_components(fingerprint_links(prints.select("fingerprint"), max_bits))
    labelled = prints.join(found, prints["fingerprint"] == found["node"], "left").select(
        prints["fingerprint"], "first_id", F.coalesce("component", prints["fingerprint"]).alias("group")
    )
    smallest = labelled.groupBy("group").agg(F.min("first_id").alias("component_id"))
    groups = labelled.join(smallest, "group").select("fingerprint", "group", "component_id")
    return rows.join(groups, "fingerprint").select(
        F.col("id").alias(id_column), "text_key", "fingerprint", "group", "component_id"
    )


def keep_one_per_group(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle: int = 3,
    max_bits: int = 2,
) -> DataFrame:
    """`docs` with one row of each near-duplicate group: that with the smallest id.

    Rows without an id come after all others; among equal ids the smaller text hash stays,
    and of rows that repeat id and text any one. All columns are returned as they came.
    """
    groups = near_duplicate_groups(docs, id_column, text_column, shingle, max_bits)
    order = F.struct(F.col(id_column).isNull(), F.col(id_column), F.col("text_key"))
    kept = groups.groupBy("group").agg(F.min(order).alias("first")).select(
        F.col("first")[id_column].alias("kept_id"), F.col("first")["text_key"].alias("kept_key")
    )
    rows = packed(docs)
    text = rows["row"][text_column]
    key = F.when(text.isNotNull(), F.xxhash64(text))
    same = rows["row"][id_column].eqNullSafe(kept["kept_id"]) & key.eqNullSafe(kept["kept_key"])
    once = Window.partitionBy("kept_id", "kept_key").orderBy(F.lit(0))
    found = rows.join(kept, same).withColumn("copy", F.row_number().over(once)).where("copy = 1")
    return unpacked(found, docs.columns)
