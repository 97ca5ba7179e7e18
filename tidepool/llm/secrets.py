"""Secrets in texts: known credential forms, and strings that look random.

Known forms are found by pattern. Beyond them, every long run of letters, digits and the
signs of base64 is put to a battery of randomness tests for its likely encoding: are all
symbols of the alphabet equally frequent (chi-squared, for base64 also over upper case, lower
case and the rest), do high and low symbols alternate as often as by chance (runs), and does a
symbol say anything about the next (serial correlation)? Ordinary long words and identifiers fail; what passes is reported as a secret.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.session import saved

#: Kind: (pattern, group whose length counts, least length). A shorter match is dropped, but
#: the search goes on behind it.
KNOWN_FORMS = {
    "assign": (
        r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]"""
        r"""|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        1, 12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
RANDOM = "random"
#: Runs that are tested; shorter ones say too little about chance.
TESTED = r"[A-Za-z0-9+/_-]{20,}"
#: The alphabet of each encoding, in the order of its values. Base64 has two ways to write
#: its last two values.
ALPHABETS = {
    "hex": "0123456789abcdef",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
#: Steps per factor of ten in which chances are told apart.
STEPS = 20


def _normal(z: Column) -> Column:
    """The chance that a standard normal value is below `z`."""
    z = F.greatest(F.lit(-12.0), F.least(F.lit(12.0), z))
    return 1 / (1 + F.exp(-1.5976 * z - 0.07056 * z * z * z))


def _matches(text: Column, kind: int, pattern: str, group: int, least: int, keep: bool) -> Column:
    """Each match with the length of the text between it and the match before."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = whole if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("whole"), counted.alias("counted"))
    found = F.transform(
        parts,
        lambda p, i: F.struct(
            F.lit(kind).alias("kind"), i.alias("place"),
            F.char_length(p["gap"]).alias("gap"), F.char_length(p["whole"]).alias("length"),
            (F.char_length(p["counted"]) >= least).alias("valid"),
            (p["whole"] if keep else F.lit(None).cast("string")).alias("value"),
        ),
    )
    none = F.array().cast("array<struct<kind:int,place:int,gap:int,length:int,valid:boolean,value:string>>")
    return F.when(text.rlike(pattern), F.filter(found, lambda p: p["length"].isNotNull())).otherwise(none)


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda s, x: s + x)


def _with_chance(tokens: DataFrame) -> DataFrame:
    """Add `encoding`, the likely encoding of `value`, and `chance`: how likely a random string
    in it is to look as irregular in the worst of the tests."""
    value, encoding, alphabet = F.col("value"), F.col("encoding"), F.col("alphabet")
    alphabets = F.create_map(*(F.lit(x) for pair in ALPHABETS.items() for x in pair))
    tokens = (
        tokens.withColumn(
            "encoding",
            F.when(value.rlike("^([0-9a-f]+|[0-9A-F]+)$"), "hex")
            .when(value.rlike("^[A-Z2-7]+$"), "base32").otherwise("base64"),
        )
        .withColumn("alphabet", F.element_at(alphabets, encoding))
        .withColumn(
            "text", F.when(encoding == "hex", F.lower(value)).otherwise(F.translate(value, "-_", "+/"))
        )
        .withColumn("codes", F.transform(F.split("text", ""), lambda x: F.position(x, alphabet) - 1))
    )
    n, size, codes = F.col("length").cast("double"), F.char_length(alphabet).cast("double"), F.col("codes")
    before, after = F.slice(codes, F.lit(1), F.size(codes) - 1), F.slice(codes, F.lit(2), F.size(codes) - 1)

    # Chi-squared is size / n * (2 * equal pairs + n) - n, so it is judged by the number of
    # pairs of equal symbols. That is close to a Poisson number even for short strings.
    counts = F.transform(F.split(alphabet, ""), lambda x: n - F.char_length(F.replace("text", x, F.lit(""))))
    pairs, expected = F.col("pairs"), n * (n - 1) / 2 / size
    root = F.cbrt(expected / pairs) - 1 + 1 / (9 * pairs)
    uniform = F.when(pairs > 0, _normal(3 * F.sqrt(pairs) * root)).otherwise(1.0)

    # Over three classes, chi-squared has two degrees of freedom and a plain tail.
    share = [
        (F.char_length(F.regexp_replace("text", f"[^{signs}]", "")), count / 64)
        for signs, count in (("A-Z", 26), ("a-z", 26), ("0-9+/", 12))
    ]
    classes = F.when(
        encoding == "base64", F.exp(sum(-(c - n * p) * (c - n * p) / (n * p) for c, p in share) / 2)
    ).otherwise(1.0)

    high, changes = F.col("high"), F.col("changes")
    usual = 2 * high * (n - high) / n
    spread = F.sqrt(usual * (usual - 1) / (n - 1))
    runs = F.when(usual > 1, 2 * _normal(-F.abs(changes - usual) / spread)).otherwise(0.0)

    mean, squares = F.col("mean"), F.col("squares")
    correlation = F.col("products") / squares
    serial = F.when(squares > 0, 2 * _normal(-F.abs(correlation + 1 / n) * F.sqrt(n))).otherwise(0.0)

    return (
        tokens.withColumns({
            "pairs": _sum(F.transform(counts, lambda c: c * (c - 1) / 2)),
            "high": _sum(F.transform(codes, lambda c: (c >= size / 2).cast("int"))),
            "changes": _sum(
                F.zip_with(before, after, lambda a, b: ((a >= size / 2) != (b >= size / 2)).cast("int"))
            ),
            "mean": _sum(codes) / n,
        })
        .withColumns({
            "squares": _sum(F.transform(codes, lambda c: (c - mean) * (c - mean))),
            "products": _sum(F.zip_with(before, after, lambda a, b: (a - mean) * (b - mean))),
        })
        .withColumn("chance", F.least(F.lit(1.0), 4 * F.least(uniform, classes, runs, serial)))
    )


def _dismissals(tested: DataFrame, rate: float) -> DataFrame:
    """For each encoding and length class, the `step` from which strings are dismissed.

    Benjamini and Hochberg's rule within the class, on chances rounded up to `step`s: among
    the dismissed strings, at most about the share `rate` is random. The result has one row
    for each class at most; a class spans a factor of two in length.
    """
    ranked = tested.groupBy("encoding", "size_class", "step").count()
    of_class = Window.partitionBy("encoding", "size_class")
    so_far = of_class.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = F.sum("count").over(so_far) / F.sum("count").over(of_class)
    return (
        ranked.withColumn("share", share)
        .where(F.pow(F.lit(10.0), -F.col("step") / STEPS) <= rate * F.col("share"))
        .groupBy("encoding", "size_class")
        .agg(F.min("step").alias("dismissed_from"))
    )


def find_secrets(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    known: Mapping[str, tuple[str, int, int]] = KNOWN_FORMS,
    rate: float = 0.001,
) -> DataFrame:
    """The secrets in each text: one row (id_column, spans) per input row.

    spans is an array of (start, rank, end, kind) in order: start and end are counted in
    code points from 0, end exclusive, and rank is the place of the kind in `known`, with
    `random` after them. Random strings that overlap a known form are left out. `rate` is the
    share of random strings accepted among those dismissed as ordinary, for each encoding and
    length class over the whole table.

    A null text counts as empty and has no spans; repeated rows each get their own row, and
    other columns are ignored. Everything runs in Spark's own expressions.
    """
    text = F.col("text")
    kinds = [*known, RANDOM]
    forms = [*known.values(), (TESTED, 0, 0)]
    found = [_matches(text, i, *form, keep=i == len(known)) for i, form in enumerate(forms)]
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        docs[id_column].alias("id"),
        F.coalesce(docs[text_column], F.lit("")).alias("text"),
    ).select("row", "id", F.inline_outer(F.concat(*found)))
    order = Window.partitionBy("row", "kind").orderBy("place")
    end = F.sum(F.col("gap") + F.col("length")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    spans = saved(
        rows.withColumn("end", end)
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("valid", F.coalesce("valid", F.lit(False)))
        .select("row", "id", "kind", "start", "end", "length", "valid", "value")
    )

    tested = saved(_with_chance(spans.where(F.col("value").isNotNull())).select(
        "row", "start", "encoding",
        F.floor(F.log2("length")).alias("size_class"),
        F.floor(-STEPS * F.log10(F.greatest("chance", F.lit(1e-30)))).cast("int").alias("step"),
    ))
    limits = F.broadcast(_dismissals(tested, rate))
    passed = (
        tested.join(limits, ["encoding", "size_class"], "left")
        .where(F.col("dismissed_from").isNull() | (F.col("step") < F.col("dismissed_from")))
        .select("row", "start", F.lit(len(known)).alias("kind"), F.lit(True).alias("passed"))
    )

    rest = Window.partitionBy("row")
    known_here = F.col("valid") & (F.col("kind") < len(known))
    before = rest.orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    after = rest.orderBy(F.desc("start"), F.desc("kind")).rowsBetween(Window.unboundedPreceding, -1)
    clear = (
        F.coalesce(F.max(F.when(known_here, F.col("end"))).over(before) <= F.col("start"), F.lit(True))
        & F.coalesce(F.min(F.when(known_here, F.col("start"))).over(after) >= F.col("end"), F.lit(True))
    )
    names = F.array(*map(F.lit, kinds))
    span = F.struct("start", F.col("kind").alias("rank"), "end", F.element_at(names, F.col("kind") + 1).alias("kind"))
    return (
        spans.drop("value")
        .join(passed, ["row", "start", "kind"], "left")
        .withColumn("clear", clear)
        .withColumn("kept", known_here | (F.col("passed") & F.col("clear")))
        .groupBy("row", "id")
        .agg(F.array_sort(F.collect_list(F.when(F.col("kept"), span))).alias("spans"))
        .select(F.col("id").alias(id_column), "spans")
    )
