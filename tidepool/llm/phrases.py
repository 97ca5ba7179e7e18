"""Find phrases whose words belong together, by counts read from a partitioned suffix tree.

Every word starts a suffix: itself and up to three words after it. The suffixes are dealt into
groups by their first words, each group small enough for the memory of one task, and each group
builds its own part of the suffix tree. How often a phrase occurs is the total of the leaves
below it. A suffix ends before a pair of words that is too rare to be part of any result, so
that only a small part of the text travels.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.texts import batches_by_key
from tidepool.operators.ranking import top_n
from tidepool.session import saved

LONGEST = 4
#: Suffixes that one group may hold.
GROUP = 1 << 20
#: Size of the bitmaps that tell rare from frequent; they stay this large for any input.
BITS = 1 << 26
#: Pairs of words that are counted at a time.
PAIRS = 1 << 21
_BREAKS = b".,;:!?\n\x0b\f\r"
_GAPS = _BREAKS + b" \t"
#: 0 for a byte of a word, 1 for a blank, 2 for a break.
_KINDS = bytes((b in _GAPS) + (b in _BREAKS) for b in range(256))
_LOWER = bytes(range(256)).lower()


def read_words(data: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of a text, the number of each word in turn, and where it goes on.

    The last array is true where the next word follows without a break between the two.
    """
    kind = np.frombuffer(data.translate(_KINDS), np.uint8)
    edges = np.flatnonzero(np.diff(kind > 0, prepend=True, append=True))
    begin, end = edges[::2], edges[1::2]
    offsets = np.append(0, np.cumsum(end - begin))
    words = pa.LargeStringArray.from_buffers(
        len(begin), pa.py_buffer(offsets), pa.py_buffer(data.translate(_LOWER, _GAPS))
    ).dictionary_encode()
    goes_on = np.ones(len(begin) + 1, bool)
    goes_on[np.searchsorted(begin, np.flatnonzero(kind == 2)) - 1] = False
    goes_on[-2:] = False
    return words.dictionary, words.indices.to_numpy(), goes_on[:-1]


def word_hash(word: str, language: str) -> int:
    return xxhash.xxh3_64_intdigest(word, xxhash.xxh32_intdigest(language))


def word_hashes(words: pa.Array, language: str) -> np.ndarray:
    seed = xxhash.xxh32_intdigest(language)
    return np.array([xxhash.xxh3_64_intdigest(w, seed) for w in words.to_pylist()], np.uint64)


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = (first ^ first >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15) + second
    return (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xD6E8FEB86659FD93)


def is_set(bitmap: bytes, hashes: np.ndarray) -> np.ndarray:
    place = hashes & np.uint64(BITS - 1)
    byte = np.frombuffer(bitmap, np.uint8)[(place >> np.uint64(3)).astype(np.int64)]
    return (byte >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def hash_bitmap(hashes: DataFrame) -> bytes:
    """A bitmap of fixed size with the place of every value in the column `hash` set.

    Other values can share a place, so a set bit means "perhaps".
    """
    place = F.col("hash").bitwiseAND(F.lit(BITS - 1)) + 1
    parts = hashes.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    bitmap = bytearray(BITS // 8)
    for row in parts.collect():
        start = (row["bucket"] - 1) * len(row["bits"])
        bitmap[start:start + len(row["bits"])] = row["bits"]
    return bytes(bitmap)


def suffix_counts(codes: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first place of each distinct suffix of at least two words, and how often it comes."""
    at = np.flatnonzero(depth > 1)
    padded = np.append(codes.astype(np.int64) + 1, [0, 0, 0])
    third = np.where(depth[at] > 2, padded[at + 2], 0)
    fourth = np.where(depth[at] > 3, padded[at + 3], 0)
    size = len(codes) + 2
    _, head = np.unique(padded[at] * size + padded[at + 1], return_inverse=True)
    _, tail = np.unique(third * size + fourth, return_inverse=True)
    _, first, counts = np.unique(head * (len(at) + 1) + tail, return_index=True, return_counts=True)
    return at[first], counts


def subtree(leaves: pa.Table, least: int) -> pa.Table:
    """The phrases of one group with how often each occurs, from the totals of its leaves.

    A phrase of suffixes that are spread over groups (`whole` is false) comes with the part of
    its total that lies here, however small.
    """
    words = pc.split_pattern(leaves["phrase"].combine_chunks(), " ")
    places, lengths = words.offsets.to_numpy()[:-1], pc.list_value_length(words).to_numpy()
    flat = np.append(words.flatten().dictionary_encode().indices.to_numpy(), -1)
    codes = [leaves["language"].combine_chunks().dictionary_encode().indices.to_numpy()]
    codes += [flat[np.where(lengths > i, places + i, -1)] for i in range(LONGEST)]
    order = np.lexsort(codes[::-1])
    counts, whole = leaves["n"].to_numpy()[order], leaves["whole"].to_numpy()[order]
    changes = np.zeros(len(order), bool)
    changes[:1] = True
    found = []
    for depth, column in enumerate(codes):
        sorted_codes = column[order]
        changes[1:] |= sorted_codes[1:] != sorted_codes[:-1]
        if depth < 2:
            continue
        start = np.flatnonzero(changes)
        total = np.add.reduceat(counts, start)
        kept = (sorted_codes[start] >= 0) & ((total >= least) | ~whole[start])
        rows = order[start[kept]]
        first = pc.list_slice(words.take(rows), 0, depth)
        found.append(pa.table({
            "language": leaves["language"].take(rows), "phrase": pc.binary_join(first, " "),
            "words": np.full(len(rows), depth, np.int32), "n": total[kept],
        }))
    return pa.concat_tables(found)


def pair_blocks(hashes: np.ndarray, ranges: int) -> dict:
    """Distinct pairs and their counts, a row for each range of their hashes.

    Of a hash, the range and the low 32 bits are kept.
    """
    pairs, counts = np.unique(hashes, return_counts=True)
    owner = ((pairs >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
    edges = np.append(np.searchsorted(owner, np.arange(ranges)), len(owner)).astype(np.int32)
    low = (pairs & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32)
    return {
        "range": np.arange(ranges), "pairs": pa.ListArray.from_arrays(edges, low),
        "counts": pa.ListArray.from_arrays(edges, counts.astype(np.int32)),
    }


def frequent_pairs(blocks: pa.Table, least: int) -> pa.Table:
    """The low bits and totals of the pairs of one range that come at least `least` times."""
    pairs, at = np.unique(pc.list_flatten(blocks["pairs"]).to_numpy(), return_inverse=True)
    totals = np.bincount(at, pc.list_flatten(blocks["counts"]).to_numpy(), len(pairs)).astype(np.int64)
    return pa.table({"hash": pairs[totals >= least].astype(np.int64), "n": totals[totals >= least]})


def _from_words(
    texts: DataFrame, schema: str, read: Callable[[str, pa.Array, np.ndarray, np.ndarray], dict]
) -> DataFrame:
    """What `read` makes of the words of each language, a block of texts at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, data in batches_by_key(batch["language"], batch["text"]):
                yield pa.RecordBatch.from_pydict(read(language, *read_words(data)))

    return texts.mapInArrow(run, schema)


def _phrase_counts(texts: DataFrame, least: int, group: int) -> tuple[DataFrame, DataFrame]:
    """Counts of all words, and of all phrases that occur at least `least` times."""
    spark = texts.sparkSession

    def each_word(language: str, words: pa.Array, codes: np.ndarray, _) -> dict:
        return {
            "language": pa.repeat(language, len(words)), "phrase": words.cast(pa.string()),
            "n": np.bincount(codes, minlength=len(words)),
        }

    @F.arrow_udf("bigint")
    def hashed(languages: pa.Array, words: pa.Array) -> pa.Array:
        pairs = zip(languages.to_pylist(), words.to_pylist())
        return pa.array(np.array([word_hash(w, lang) for lang, w in pairs], np.uint64).view(np.int64))

    words = saved(
        _from_words(texts, "language string, phrase string, n bigint", each_word)
        .groupBy("language", "phrase").agg(F.sum("n").alias("n"))
    )
    known = words.where(F.col("n") >= least).select("n", hashed("language", "phrase").alias("hash"))
    frequent = spark.sparkContext.broadcast(hash_bitmap(known))
    total = words.agg(F.sum("n")).first()[0] or 0
    ranges = total // PAIRS + 1

    def each_pair(language: str, words: pa.Array, codes: np.ndarray, goes_on: np.ndarray) -> dict:
        hashes = word_hashes(words, language)
        used = is_set(frequent.value, hashes)[codes]
        at = np.flatnonzero(goes_on[:-1] & used[:-1] & used[1:])
        return pair_blocks(pair_hashes(hashes[codes[at]], hashes[codes[at + 1]]), ranges)

    pairs = saved(
        _from_words(texts, "range bigint, pairs array<int>, counts array<int>", each_pair)
        .groupBy("range").applyInArrow(lambda blocks: frequent_pairs(blocks, least), "hash bigint, n bigint")
    )
    together = spark.sparkContext.broadcast(hash_bitmap(pairs))
    # Prefixes with too many suffixes for one group are made longer by a word.
    large = F.col("n") > group
    crowded = spark.sparkContext.broadcast(hash_bitmap(
        known.where(large).select("hash").unionByName(pairs.where(large).select("hash"))
    ))
    groups = 2 * total // group + 1

    def each_suffix(language: str, words: pa.Array, codes: np.ndarray, goes_on: np.ndarray) -> dict:
        hashes = word_hashes(words, language)
        own = hashes[codes]
        pair = pair_hashes(own, np.append(own[1:], own[:1]))
        linked = np.append(goes_on & is_set(together.value, pair), [False, False])
        second = linked[:-2]
        third = second & linked[1:-1]
        depth = 1 + second.astype(np.int8) + third + (third & linked[2:])
        at, counts = suffix_counts(codes, depth)
        taken = np.minimum(at[:, None] + np.arange(LONGEST), len(codes) - 1)[np.arange(LONGEST) < depth[at][:, None]]
        offsets = np.append(0, np.cumsum(depth[at])).astype(np.int32)
        phrase = pc.binary_join(pa.ListArray.from_arrays(offsets, words.take(codes[taken]).cast(pa.string())), " ")
        prefix = own[at]
        longer = is_set(crowded.value, prefix)
        prefix = np.where(longer, pair[at], prefix)
        spread = longer & is_set(crowded.value, pair[at])
        third_word = own[np.minimum(at + 2, len(own) - 1)]
        fourth_word = own[np.minimum(at + 3, len(own) - 1)]
        prefix = np.where(spread, pair_hashes(pair_hashes(prefix, third_word), fourth_word), prefix)
        return {
            "language": pa.repeat(language, len(at)), "phrase": phrase, "n": counts,
            "group": (prefix % np.uint64(groups)).astype(np.int64), "whole": ~spread,
        }

    leaves = _from_words(
        texts, "language string, phrase string, n bigint, group bigint, whole boolean", each_suffix
    )
    phrases = leaves.groupBy("group").applyInArrow(
        lambda table: subtree(table, least), "language string, phrase string, words int, n bigint"
    ).groupBy("language", "phrase", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return words, phrases


def _part(first: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, length), " ")


def find_phrases(
    docs: DataFrame, text_column: str = "text", language_column: str = "lang",
    least: int = 30, covered: int = 80, top: int = 2000, group: int = GROUP,
) -> DataFrame:
    """The phrases of each language whose words stand together most, best first.

    Words are parted by blanks and tabs, A to Z are read as a to z, and no phrase goes beyond
    one of `.,;:!?` or a line break. A phrase has two to four words and occurs at least `least`
    times. It is cut in two where that gives the lowest score: 2000000 times its count, divided
    by the sum of the counts of its parts and rounded down. A phrase goes if a longer one that
    holds it has at least `covered` per cent of its count.

    Columns: language, rank (from 1), phrase, a (its count), l and r (counts of its parts), n
    (words of the language) and score. At most `top` phrases of each language are returned;
    equal scores are ordered by count, then by phrase. A null language is read as `und`; null
    and empty texts hold no words; repeated rows count each time; an empty table gives no rows.
    """
    texts = docs.select(
        F.coalesce(docs[language_column], F.lit("und")).alias("language"),
        F.coalesce(docs[text_column], F.lit("")).alias("text"),
    )
    words, found = _phrase_counts(texts, least, group)
    found = saved(found)
    counts = words.where(F.col("n") >= least).select("language", "phrase", "n").unionByName(
        found.select("language", "phrase", "n")
    )
    cuts = found.select(
        "language", "phrase", "words", F.col("n").alias("a"),
        F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"),
    )
    parts = cuts.select("*", F.explode(F.array(
        F.struct(F.lit("l").alias("side"), _part(1, F.col("cut")).alias("part")),
        F.struct(F.lit("r").alias("side"), _part(F.col("cut") + 1, F.col("words") - F.col("cut")).alias("part")),
    )).alias("_p")).select("language", "phrase", "words", "a", "cut", "_p.side", "_p.part")
    sides = parts.join(
        counts.select("language", F.col("phrase").alias("part"), "n"), ["language", "part"]
    ).groupBy("language", "phrase", "words", "a", "cut").agg(
        F.max(F.when(F.col("side") == "l", F.col("n"))).alias("l"),
        F.max(F.when(F.col("side") == "r", F.col("n"))).alias("r"),
    )
    # In decimals, as the product can pass 64 bits.
    score = F.expr("cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r)")
    lowest = sides.withColumn("score", score.cast("long")).groupBy("language", "phrase", "a").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("_low")
    )
    inner = found.where("words > 2").select("language", "n", F.explode(F.expr(
        "flatten(transform(sequence(2, words - 1), size -> transform(sequence(1, words - size + 1),"
        " at -> array_join(slice(split(phrase, ' '), at, size), ' '))))"
    )).alias("phrase")).groupBy("language", "phrase").agg(F.max("n").alias("_longer"))
    kept = lowest.join(inner, ["language", "phrase"], "left").where(
        F.col("_longer").isNull()
        | (F.col("_longer").cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * covered)
    ).select("language", "phrase", "a", "_low.l", "_low.r", "_low.score")
    best = top_n(kept, ["language"], [F.col("score").desc(), F.col("a").desc(), F.col("phrase")], top, "rank")
    # One row for each language.
    sizes = words.groupBy("language").agg(F.sum("n").alias("n"))
    return best.join(sizes, "language").select(
        "language", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
