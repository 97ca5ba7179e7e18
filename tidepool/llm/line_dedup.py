"""Remove passages that an earlier document already has.

Every text is covered with windows of a fixed number of words, and each window points to the
first document that holds the same one. Windows start and end with lines; within a line they
start where the text itself says so, so a repeated passage has the same windows wherever it
stands. Windows that lie alike in both documents make one block, which is taken out of the
later document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.texts import packed, unpacked, use_small_batches
from tidepool.session import saved

LEAST_WORDS = 30
#: Of so many words in a row within a line, at least one starts a window.
REACH = 20
#: Windows that are more than one in so many are looked up apart from the others.
COMMON = 10_000
#: Bytes of text that are cut into windows at a time; a longer text is taken alone.
CHUNK = 1 << 18
WINDOWS = "array<struct<line:bigint,at:int,span:int>>"
BLOCKS = "array<struct<first:int,last:int,source_id:bigint>>"
CUT = "text string, blocks array<struct<first:int,last:int,source_id:bigint,start:int,length:int>>"
_BLANK = np.isin(np.arange(256), list(b" \t\n\x0b\f\r"))


def window_words(data: bytes, starts: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows of `words` words in texts that lie one after the other in `data`.

    `starts` has the place of each text. Returned are first byte, end and text number of each.
    """
    text = np.frombuffer(data, np.uint8)
    blank = _BLANK[text]
    first, last = ~blank, ~blank
    first[1:] &= blank[:-1]
    last[:-1] &= blank[1:]
    edges = starts[starts < len(text)]
    first[edges] = ~blank[edges]
    last[edges[edges > 0] - 1] = ~blank[edges[edges > 0] - 1]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    count = len(begin)
    if count < words:
        return begin[:0], end[:0], begin[:0]
    # Each text starts a line, and so does the word after a line break.
    leads = np.zeros(count + 1, bool)
    leads[np.searchsorted(begin, starts)] = True
    leads[np.searchsorted(begin, np.flatnonzero(text == 10))] = True
    leads = leads[:count]
    line = np.cumsum(leads)
    chosen = leads.copy()
    if count >= REACH:
        # The smallest hash of each REACH words; the low bits say which word has it.
        eight = np.ndarray(len(text), "<u8", data + bytes(8), strides=(1,))[begin]
        hashes = eight * np.uint64(0x9E3779B97F4A7C15)
        hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93) & ~np.uint64(31)
        spans = count - REACH + 1
        least = hashes[:spans].copy()
        for step in range(1, REACH):
            np.minimum(least, hashes[step:step + spans] | np.uint64(step), out=least)
        within = line[:spans] == line[REACH - 1:]
        chosen[(np.arange(spans) + (least & np.uint64(31)).astype(np.int64))[within]] = True
    # The last window of a line ends with it.
    ends = np.flatnonzero(np.append(leads[1:], True)) - words + 1
    chosen[ends[ends >= 0]] = True
    at = np.flatnonzero(chosen[:count - words + 1])
    begin, end = begin[at], end[at + words - 1]
    owner = np.searchsorted(starts, begin, "right") - 1
    whole = end <= np.append(starts[1:], len(text))[owner]
    return begin[whole], end[whole], owner[whole]


def text_windows(texts: pa.Array, words: int) -> pa.Array:
    """Hash, first byte and length of the windows of each text."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    places = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = memoryview(texts.buffers()[2] or b"")
    hashes, ats, spans, counts = [], [], [], []
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(places, places[i] + CHUNK, "right")) - 1)
        part = bytes(data[places[i]:places[j]])
        starts = places[i:j] - places[i]
        begin, end, owner = window_words(part, starts, words)
        view = memoryview(part)
        found = [xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(begin.tolist(), end.tolist())]
        hashes.append(np.array(found, np.uint64).view(np.int64))
        ats.append((begin - starts[owner]).astype(np.int32))
        spans.append((end - begin).astype(np.int32))
        counts.append(np.bincount(owner, minlength=j - i))
        i = j
    if not counts:
        return pa.array([], pa.list_(pa.struct([("line", pa.int64()), ("at", pa.int32()), ("span", pa.int32())])))
    columns = [pa.array(np.concatenate(x)) for x in (hashes, ats, spans)]
    offsets = np.append(0, np.cumsum(np.concatenate(counts))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(columns, ["line", "at", "span"]))


def aligned_blocks(shared: list[dict], least_words: int) -> list[dict]:
    """The common blocks of one document: first and last place, and the id of the source.

    `shared` has, for each piece that an earlier document holds, its place (at), the places it
    takes (span, 1 if not given) and words, and of the first such document the id (as text),
    key and the place of the piece there (source_at). Pieces that touch or overlap, and do so
    in the source as well, are one block.
    """
    found = []
    runs: dict[tuple, list[int]] = {}  # the open block of each source and shift: first, last, words
    for x in sorted(shared, key=lambda x: x["at"]):
        way = x["source_id"], x["source_key"], x["source_at"] - x["at"]
        last = x["at"] + x.get("span", 1) - 1
        run = runs.get(way)
        if run and x["at"] <= run[1] + 1:
            run[1] = max(run[1], last)
            run[2] += x["words"]
            continue
        if run:
            found.append((*run, way[0]))
        runs[way] = [x["at"], last, x["words"]]
    found += [(*run, way[0]) for way, run in runs.items()]
    return [
        {"first": a, "last": b, "source_id": None if s is None else int(s)}
        for a, b, words, s in sorted(found, key=lambda x: x[:2]) if words >= least_words
    ]


def cut_out(text: str, blocks: list[dict]) -> dict:
    """`text` without the bytes of `blocks`, and where these were: lines and characters.

    With a passage goes one of the blanks around it. What is left stays as it was, but if that
    is nothing but blanks, the text becomes empty.
    """
    data = text.encode()
    kept, upto, removed = [], 0, []
    lines = chars = seen = 0  # of the text before the byte `seen`
    merged: list[list[int]] = []
    for b in blocks:
        start, end = b["first"], b["last"] + 1
        lines += data.count(b"\n", seen, start)
        chars += len(data[seen:start].decode())
        seen = start
        removed.append({
            "first": lines, "last": lines + data.count(b"\n", start, end), "source_id": b["source_id"],
            "start": chars, "length": len(data[start:end].decode()),
        })
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    for start, end in merged:
        before, after = data[start - 1:start], data[end:end + 1]
        if after and (after != b"\n" or before in (b"", b"\n")):
            end += 1
        elif start > upto:
            start -= 1
        kept.append(data[upto:start])
        upto = end
    left = b"".join([*kept, data[upto:]]).decode()
    return {"text": left if left.strip() else "", "blocks": removed}


def remove_repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_words: int = LEAST_WORDS
) -> DataFrame:
    """`docs` without the passages that an earlier document has.

    Whole lines go if at least `least_words` words in a row are repeated. A passage that starts
    or ends within a line is found if it has REACH words more than that; fewer than REACH words
    may stay at such an end. Documents come in order of their id, then of a hash of their text;
    those without an id come last. Adds the column removed_blocks: of each passage taken out the
    first and last line, counted from 0, the id of the document that keeps it, and its start and
    length in characters; null where nothing was removed. All rows and other columns stay. A
    text that was repeated as a whole becomes empty; rows that repeat id and text count as one
    document and stay alike; null texts stay null; an empty table gives an empty table. A column
    called removed_blocks is replaced.
    """

    @F.arrow_udf(WINDOWS)
    def windows(texts: pa.Array) -> pa.Array:
        return text_windows(texts, least_words)

    @F.arrow_udf(BLOCKS)
    def blocks(documents: pa.Array) -> pa.Array:
        found = [aligned_blocks([x | {"words": least_words} for x in d], least_words) for d in documents.to_pylist()]
        return pa.array(found, pa.list_(pa.struct([
            ("first", pa.int32()), ("last", pa.int32()), ("source_id", pa.int64()),
        ])))

    @F.arrow_udf(CUT)
    def cut(texts: pa.Array, removed: pa.Array) -> pa.Array:
        done = [t if t is None else cut_out(t, b) for t, b in zip(texts.to_pylist(), removed.to_pylist())]
        block = pa.struct([
            ("first", pa.int32()), ("last", pa.int32()), ("source_id", pa.int64()),
            ("start", pa.int32()), ("length", pa.int32()),
        ])
        return pa.array(done, pa.struct([("text", pa.string()), ("blocks", pa.list_(block))]))

    use_small_batches(docs)
    text = docs[text_column]
    lines = docs.select(
        docs[id_column].alias("id"), F.xxhash64(text).alias("key"), windows(text).alias("windows"),
    ).select("id", "key", F.inline("windows"))
    place = F.struct(F.col("id").isNull().alias("no_id"), "id", "key", "at")
    first = saved(
        lines.groupBy("line").agg(F.min(place).alias("source"), F.count("*").alias("times")).where("times > 1")
    )
    # Windows that make up a COMMON part of all would each burden one task. There can't be more
    # than COMMON of them, so every task can hold them.
    total = first.agg(F.sum("times")).first()[0] or 0
    common = F.col("times") * COMMON > total
    known = first.where(common).select("line", F.col("source").alias("known"))
    rest = first.where(~common).select(F.col("line").alias("rare_line"), F.col("source").alias("rare"))
    rows = lines.join(F.broadcast(known), "line", "left")
    # A known window needs no partner and goes anywhere.
    address = F.when(F.col("known").isNull(), F.col("line")).otherwise(F.xxhash64("id", "key", "at"))
    pointed = rows.withColumn("address", address).join(
        rest, (F.col("address") == F.col("rare_line")) & F.col("known").isNull(), "left"
    ).withColumn("source", F.coalesce("known", "rare")).where("source is not null")
    source = F.col("source")
    later = ~(F.col("id").eqNullSafe(source["id"]) & (F.col("key") == source["key"]))
    seen = F.struct(
        "at", "span", source["id"].cast("string").alias("source_id"), source["key"].alias("source_key"),
        source["at"].alias("source_at"),
    )
    # The windows of one document come together here, as they do in its text.
    removed = (
        pointed.where(later).groupBy("id", "key").agg(F.collect_set(seen).alias("shared"))
        .select("id", "key", blocks("shared").alias("blocks"))
    )
    rows = packed(docs)
    text = rows["row"][text_column]
    same = rows["row"][id_column].eqNullSafe(removed["id"]) & (F.xxhash64(text) == removed["key"])
    joined = rows.join(removed, same, "left")
    repeated = F.col("blocks").isNotNull()
    joined = joined.select("row", repeated.alias("repeated"), cut(F.when(repeated, text), F.col("blocks")).alias("cut"))
    return unpacked(joined, docs.columns, **{
        text_column: F.when(F.col("repeated"), F.col("cut.text")).otherwise(joined["row"][text_column]),
        "removed_blocks": F.col("cut.blocks"),
    })
