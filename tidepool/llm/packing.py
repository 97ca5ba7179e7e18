"""Pack documents into training sequences of several permitted lengths."""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Permitted sequence lengths, in words.
LENGTHS = (512, 1024, 2048, 4096)
#: What a sequence costs besides its length, in words.
OVERHEAD = 32
#: Documents that are packed together come to about this many characters.
WINDOW = 1 << 24
SEPARATOR = "\n\n"
_WORD = re.compile(r"\S+")
RESULT = (
    "length int, used int, doc_ids array<bigint>, "
    "pieces array<struct<doc_id:bigint,start:bigint,end:bigint,words:int>>, text string"
)


def pack(sizes: Sequence[int], lengths: Sequence[int] = LENGTHS) -> list[tuple[int, list[int]]]:
    """Bins (length, items) for items of these `sizes`, none above the largest length.

    Items are placed from the largest down, each into the bin that it fills best. If none has
    room, a bin opens whose length costs least for each word that it can be expected to hold,
    given all that is still to be placed. In the end each bin shrinks to the smallest length
    that holds its items.
    """
    lengths = sorted(lengths)
    left = sum(sizes)
    bins: list[list[int]] = []
    room: list[tuple[int, int]] = []  # free words and number of each bin
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[item]
        best = bisect_left(room, (size, -1))
        if best < len(room):
            free, number = room.pop(best)
        else:
            free = min(
                (x for x in lengths if x >= size), key=lambda x: ((x + OVERHEAD) / max(1, min(x, left)), x)
            )
            number = len(bins)
            bins.append([])
        bins[number].append(item)
        insort(room, (free - size, number))
        left -= size
    used = [sum(sizes[i] for i in items) for items in bins]
    return [(lengths[bisect_left(lengths, n)], items) for n, items in zip(used, bins)]


def pieces(text: str, most: int) -> Iterator[tuple[int, int, int]]:
    """Cut `text` into (start, end, words) with up to `most` words each; nothing is left out."""
    start = words = 0
    for word in _WORD.finditer(text) if len(text) > most else ():
        if words == most:
            yield start, word.start(), words
            start, words = word.start(), 0
        words += 1
    yield start, len(text), words if len(text) > most else len(text.split())


def pack_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    lengths: Sequence[int] = LENGTHS,
) -> DataFrame:
    """Training sequences, one per row, that together hold every document once.

    Columns: length (one of `lengths`), used (words in it), doc_ids, pieces (id, first and
    last character (exclusive) of the document, words) and text, the pieces with SEPARATOR
    between them. Lengths are in words between white space. A document longer than the
    largest length is cut. Documents are packed with their neighbours in the input, so a
    mix of sources stays mixed and no text is shuffled. Null and empty texts are pieces of 0
    words; repeated rows are packed as often as they come; other columns are left out.
    """
    lengths = tuple(sorted(lengths))

    def sequences(window: list[tuple[int | None, str]]) -> Iterator[dict]:
        parts = [(i, text, *p) for i, text in window for p in pieces(text, lengths[-1])]
        for length, items in pack([p[4] for p in parts], lengths):
            own = [parts[i] for i in sorted(items)]
            yield {
                "length": length, "used": sum(p[4] for p in own), "doc_ids": [p[0] for p in own],
                "pieces": [{"doc_id": i, "start": a, "end": b, "words": n} for i, _, a, b, n in own],
                "text": SEPARATOR.join(text[a:b] for _, text, a, b, _ in own),
            }

    piece = pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("words", pa.int32())])
    schema = pa.schema([
        ("length", pa.int32()), ("used", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
        ("pieces", pa.list_(piece)), ("text", pa.string()),
    ])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        window, size = [], 0
        for batch in batches:
            for i, text in zip(batch["id"].to_pylist(), batch["text"]):
                window.append((i, text.as_py() or ""))
                size += len(window[-1][1])
                if size >= WINDOW:
                    yield pa.RecordBatch.from_pylist(list(sequences(window)), schema)
                    window, size = [], 0
        yield pa.RecordBatch.from_pylist(list(sequences(window)), schema)

    rows = docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].alias("text"))
    return rows.mapInArrow(packed, RESULT).withColumn("sequence_id", F.monotonically_increasing_id())
