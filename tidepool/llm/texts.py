"""Reading very long texts a piece at a time."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SENTENCE_END = re.compile(rb"[.,;:!?\n\x0b\f\r]")


def blocks[T: (str, bytes)](text: T, gap: re.Pattern[T], width: int = 1 << 20) -> Iterator[T]:
    """`text` in pieces of at least `width` characters, each cut before a match of `gap`."""
    start = 0
    while start < len(text):
        found = gap.search(text, start + width)
        end = found.start() if found else len(text)
        yield text[start:end]
        start = end


def batches_by_key(
    keys: pa.Array, texts: pa.Array, width: int = 1 << 23
) -> Iterator[tuple[str, bytes]]:
    """The texts of each key, a line each and up to about `width` bytes at a time.

    A longer text is cut at line breaks and other ends of sentences.
    """
    waiting: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for key, text in zip(keys, texts):
        for part in blocks(text.as_buffer().to_pybytes(), SENTENCE_END, width):
            name = key.as_py()
            waiting.setdefault(name, []).append(part)
            sizes[name] = sizes.get(name, 0) + len(part)
            if sizes[name] >= width:
                yield name, b"\n".join(waiting.pop(name))
                del sizes[name]
    for name, parts in waiting.items():
        yield name, b"\n".join(parts)


def use_small_batches(df: DataFrame, rows: int = 1000) -> None:
    """Hand Python at most `rows` rows at a time, as texts can be long."""
    key, conf = "spark.sql.execution.arrow.maxRecordsPerBatch", df.sparkSession.conf
    if int(conf.get(key)) > rows:
        conf.set(key, rows)


def packed(df: DataFrame) -> DataFrame:
    """`df` with all its columns in one column `row`, where no other name can clash with them."""
    return df.select(F.struct(*(df[f"`{c.replace('`', '``')}`"] for c in df.columns)).alias("row"))


def unpacked(df: DataFrame, columns: list[str], **added) -> DataFrame:
    """The packed columns of `df`; `added` ones replace those of their name or come last."""
    own = [added.pop(c).alias(c) if c in added else df["row"][c].alias(c) for c in columns]
    return df.select(*own, *(value.alias(name) for name, value in added.items()))
