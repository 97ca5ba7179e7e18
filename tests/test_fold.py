from pyspark.sql import functions as F

from tidepool.operators.fold import running_fold
from tidepool.plans.keyed import held_levels


def test_levels_stay_within_bounds_whatever_the_blocks(spark):
    changes = [(i, None if i % 3 == 0 else i % 2, (i * 7919) % 41 - 20 + (2**62 if i == 50 else 0)) for i in range(400)]
    want, level = {}, {}
    for seq, key, change in changes:
        level[key] = max(0, min(30, level.get(key, 0) + change))
        want[seq] = level[key]
    rows = spark.createDataFrame(changes, "seq long, key long, value long")
    for block_rows in (2, 7, 1024):
        got = held_levels(rows, 30, block_rows).collect()
        assert len(got) == len(want) and {r["seq"]: r["level"] for r in got} == want
    assert held_levels(rows.limit(0), 30).count() == 0


def test_order_matters_and_null_values_count(spark):
    rows = spark.createDataFrame([(i * 3, None if i == 4 else chr(97 + i)) for i in range(20)], "seq long, part string")
    merge = lambda a, b: F.concat(F.coalesce(a, F.lit("?")), F.coalesce(b, F.lit("?")))
    got = running_fold(rows, [], ["seq"], F.col("part"), merge, "text", block_rows=3).orderBy("seq").collect()
    whole = "abcd?fghijklmnopqrst"
    assert [r["text"] for r in got] == [whole[:i] for i in range(1, 21)]
    assert got[0].asDict() == {"seq": 0, "part": "a", "text": "a"}
