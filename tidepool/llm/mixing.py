"""Interleave the sources of a corpus so that each keeps to its target weight throughout.

The rows of a source are numbered and put into blocks in turn. The n-th block of a source with weight w is released at slot
(n - 1) / w and due at slot n / w, and every slot takes the released block that is due first.
So at any slot each source is less than one block off its weight. The smallest sources share
blocks: each has its own rate of rows in these, and its rows come at even distances.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from heapq import heappop, heappush

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.texts import packed, unpacked

#: Slots after which the schedule repeats; a weight is a whole number of them.
CYCLE = 1024
#: Sources with blocks of their own; all others share blocks, each by its own weight.
SOURCES = 64
#: Blocks that all rows are dealt out to, if there are so many rows.
BLOCKS = 1 << 16
#: Groups in which the rows of a source are numbered, so that a large one is spread over tasks.
GROUPS = 1024


def cycle_slots(shares: list[int]) -> list[list[int]]:
    """The slots of each source in a cycle of sum(shares) slots, earliest deadline first."""
    total = sum(shares)
    slots: list[list[int]] = [[] for _ in shares]
    waiting = [(0, i) for i in range(len(shares)) if shares[i]]  # by release
    released: list[tuple[int, int]] = []  # by deadline
    for slot in range(total):
        while waiting and waiting[0][0] <= slot:
            _, i = heappop(waiting)
            heappush(released, (-(-(len(slots[i]) + 1) * total // shares[i]), i))
        _, i = heappop(released)
        slots[i].append(slot)
        if len(slots[i]) < shares[i]:
            heappush(waiting, (len(slots[i]) * total // shares[i], i))
    return slots


def whole_shares(weights: list[float], total: int = CYCLE) -> list[int]:
    """Weights as whole numbers that add up to `total`, at least 1 each."""
    scale = (total - len(weights)) / sum(weights)
    exact = [1 + w * scale for w in weights]
    shares = [int(x) for x in exact]
    for i in sorted(range(len(exact)), key=lambda i: shares[i] - exact[i])[: total - sum(shares)]:
        shares[i] += 1
    return shares


def flattened_weights(counts: Mapping[str | None, int], power: float = 0.9) -> dict[str | None, float]:
    """Target weights that lift small sources: each source's rows to a power below 1."""
    return {source: rows**power for source, rows in counts.items()}


def source_name(source: Column) -> Column:
    """The source as text that is never null, so that it can be joined and grouped by alike."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    source_column: str = "source",
    key_columns: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """`docs` in the order of the mix, with the column mix_slot: the slot of the row's block.

    `weights` are the target weights by source; if not given, `flattened_weights`. Every row
    comes at least once. A source whose rows run out before others have had theirs starts over,
    so the weights hold to the end; a source that is given a weight far above its share of the
    rows is therefore repeated often. The SOURCES largest sources have blocks of their own and
    keep to their weights within about 1 in CYCLE; so do all others together, which share
    blocks by their weights. Of those, a source without a weight gets its share of the rows.
    Within a source, rows come in order of a hash of `key_columns`. A null source is a source
    like any other. An empty table gives an empty result. A column called mix_slot is replaced.
    """
    name = source_name(docs[source_column])
    label = lambda source: "" if source is None else f"={source}"
    sizes = docs.groupBy(name.alias("_source"), docs[source_column].alias("source")).agg(F.count("*").alias("rows"))
    total = sizes.agg(F.sum("rows")).first()[0]
    if not total:
        return docs.withColumn("mix_slot", F.lit(0).cast("long"))
    largest = {r["source"]: r["rows"] for r in sizes.orderBy(F.desc("rows"), "source").limit(SOURCES).collect()}
    # A source with less than a slot of each cycle would be repeated to fill it.
    named = {s: n for s, n in largest.items() if n * CYCLE >= total}
    wanted = weights or flattened_weights(named)
    targets = [wanted.get(s, 0.0) or 1e-9 for s in named]
    block_rows = -(-total // BLOCKS)
    needed = [-(-n // block_rows) for n in named.values()]  # turns until all rows have come

    number = F.lit(len(named))
    for i, source in enumerate(named):
        number = F.when(F.col("_source") == label(source), i).otherwise(number)
    sizes = sizes.select("_source", "rows", number.alias("_own"))
    if weights:
        given = docs.sparkSession.createDataFrame(
            [(label(s), float(w)) for s, w in weights.items() if w > 0], "_source string, given double"
        )
        plain = F.col("rows") * (sum(weights.values()) / total)
        # A weight close to 0 would have all others repeated without end.
        weight = F.greatest(F.coalesce("given", plain), plain / CYCLE)
        sizes = sizes.join(given, "_source", "left").withColumn("weight", weight).drop("given")
    else:
        sizes = sizes.withColumn("weight", flattened_weights({None: F.col("rows")})[None])
    others = sizes.where(F.col("_own") == len(named)).agg(
        F.sum("weight").alias("weight"), F.max(F.col("rows") / F.col("weight")).alias("longest")
    ).first()
    if others["weight"]:
        targets.append(others["weight"])
        needed.append(int(others["longest"] * others["weight"] / block_rows) + 2)
    shares = whole_shares(targets)
    slots = cycle_slots(shares)
    at = lambda i, turn: turn // shares[i] * CYCLE + slots[i][turn % shares[i]]
    end = max(at(i, n - 1) for i, n in enumerate(needed)) + 1
    turns = [end // CYCLE * s + sum(x < end % CYCLE for x in own) for s, own in zip(shares, slots)]

    # Rows of the source in each of its turns, and the part of a row that it is ahead at the start.
    shared = F.col("_own") == len(named)
    rate = F.when(shared, F.col("weight") * (block_rows / (others["weight"] or 1.0))).otherwise(float(block_rows))
    ahead = F.when(shared, F.pmod(F.xxhash64("_source"), F.lit(CYCLE)) / CYCLE).otherwise(0.0)
    sizes = sizes.select("_source", "_own", F.col("rows").alias("_rows"), rate.alias("_rate"), ahead.alias("_ahead"))
    rows = packed(docs)
    order = F.xxhash64(*(rows["row"][c] for c in key_columns))
    keyed = rows.select(
        "row", source_name(rows["row"][source_column]).alias("_source"), order.alias("_order"),
        F.pmod(order, F.lit(GROUPS)).alias("_group"),
    )
    before = Window.partitionBy("_source").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    groups = (
        keyed.groupBy("_source", "_group").agg(F.count("*").alias("_count"))
        .withColumn("_before", F.coalesce(F.sum("_count").over(before), F.lit(0))).drop("_count")
        .join(sizes, "_source")
    )
    within = Window.partitionBy("_source", "_group").orderBy("_order")
    of = lambda values: F.element_at(F.array(*map(F.lit, values)), F.col("_own") + 1).cast("long")
    every_slot = F.array(*(F.lit(x) for own in slots for x in own))
    starts = [sum(shares[:i]) for i in range(len(shares))]
    place = (of(starts) + F.pmod("_turn", of(shares)) + 1).cast("int")
    first = F.col("_before") + F.row_number().over(within) - 1 + F.col("_ahead")
    # The row comes again each time that its source starts over.
    rounds = F.ceil((of(turns) * F.col("_rate") - F.col("_first")) / F.col("_rows")) - 1
    turn = F.floor((F.col("_first") + F.col("_round") * F.col("_rows")) / F.col("_rate"))
    mixed = (
        keyed.join(groups, ["_source", "_group"])
        .withColumn("_first", first)
        .withColumn("_round", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(rounds, F.lit(0).cast("long")))))
        .withColumn("_turn", F.least(turn, of(turns) - 1))
        .withColumn("mix_slot", F.floor(F.col("_turn") / of(shares)) * CYCLE + F.element_at(every_slot, place))
    )
    mixed = unpacked(mixed, docs.columns, mix_slot=F.col("mix_slot"))
    parts = max(1, min(end, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    part = F.floor(F.col("mix_slot") * parts / end).cast("int")
    return mixed.repartitionById(parts, part).sortWithinPartitions("mix_slot")
