"""Chat logs: drop the snapshots of conversations that were logged again when longer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.session import saved

#: Turns that are rendered into one row, and hashed in one run.
PART = 4096


def _turn_hash(*columns: str) -> Column:
    return F.xxhash64(*(x for c in columns for x in (F.col(c).isNull(), F.col(c))))


def _with_prefixes(turns: DataFrame) -> DataFrame:
    """(conv, part, turn, hash) with `prefix` and `size`: the hash and number of all turns of
    the conversation up to this one. Long conversations are hashed part by part."""
    parts = turns.groupBy("conv", "part").agg(
        F.bit_xor("hash").alias("part_hash"), F.count("*").alias("part_size")
    )
    earlier = Window.partitionBy("conv").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        F.col("conv").alias("of"), F.col("part").alias("in"),
        F.coalesce(F.bit_xor("part_hash").over(earlier), F.lit(0).cast("long")).alias("start_hash"),
        F.coalesce(F.sum("part_size").over(earlier), F.lit(0).cast("long")).alias("start_size"),
    )
    here = Window.partitionBy("conv", "part").orderBy("turn", "hash")
    here = here.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return turns.join(starts, F.col("conv").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in"))).select(
        "conv",
        F.bit_xor("hash").over(here).bitwiseXOR(F.col("start_hash")).alias("prefix"),
        (F.count("*").over(here) + F.col("start_size")).alias("size"),
    )


def maximal_conversations(
    turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
    role_column: str = "role", text_column: str = "text",
) -> DataFrame:
    """The ids (column conv) of the conversations that no longer one continues.

    A conversation continues another if it has the same turns (number, role and text) and
    more after them. Of equal conversations that with the smallest id stays, one without an
    id only if all are. A repeated turn counts once.
    """
    rows = turns.select(
        turns[id_column].alias("conv"), turns[turn_column].cast("long").alias("turn"),
        turns[role_column].alias("role"), turns[text_column].alias("text"),
    )
    hashed = saved(rows.select(
        "conv", "turn", F.coalesce(F.floor(F.col("turn") / PART), F.lit(-1)).alias("part"),
        _turn_hash("turn", "role", "text").alias("hash"),
    ).distinct())
    prefixes = _with_prefixes(hashed)
    whole = hashed.groupBy("conv").agg(F.bit_xor("hash").alias("prefix"), F.count("*").alias("size"))
    equal = whole.groupBy("prefix", "size").agg(F.min("conv").alias("conv"), F.count("*").alias("copies"))
    # As many conversations pass through a prefix as end there, unless a longer one goes on.
    passing = prefixes.groupBy("prefix", "size").agg(F.count("*").alias("passing"))
    continued = (
        passing.join(equal.select("prefix", "size", "copies"), ["prefix", "size"])
        .where("passing > copies").select("prefix", "size")
    )
    return equal.join(continued, ["prefix", "size"], "left_anti").select("conv")


def render_conversations(
    turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
    role_column: str = "role", text_column: str = "text",
) -> DataFrame:
    """Render each maximal conversation as chat text with role markers.

    Returns (id_column, part, turns, text). A conversation is one row with part 0, unless its
    turn numbers reach PART: then each PART turns are a row, to be read in order of part, so
    that no row grows without bound. Turns are ordered by number (null first, in part -1),
    then role and text; a repeated turn appears once. Null roles and texts render as empty.
    An empty table gives an empty result; other columns are ignored.
    """
    kept = maximal_conversations(turns, id_column, turn_column, role_column, text_column)
    turn = F.struct(
        turns[turn_column].cast("long").alias("turn"),
        F.coalesce(turns[role_column], F.lit("")).alias("role"),
        F.coalesce(turns[text_column], F.lit("")).alias("text"),
    )
    said = F.transform(
        "said", lambda t: F.concat(F.lit("<|im_start|>"), t["role"], F.lit("\n"), t["text"], F.lit("<|im_end|>\n"))
    )
    return (
        turns.join(kept, turns[id_column].eqNullSafe(kept["conv"]), "left_semi")
        .groupBy(
            turns[id_column].alias("conv"),
            F.coalesce(F.floor(turns[turn_column] / PART), F.lit(-1)).cast("long").alias("part"),
        )
        .agg(F.array_sort(F.collect_set(turn)).alias("said"))
        .select(
            F.col("conv").alias(id_column), "part", F.size("said").alias("turns"),
            F.array_join(said, "").alias("text"),
        )
    )
