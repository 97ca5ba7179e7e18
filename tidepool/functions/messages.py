"""Decoding message-log values (UTF-8 JSON objects) into text fields.

A value is accepted when it is not null and, decoded as UTF-8, is exactly one JSON object
(whitespace around it allowed, nothing after it). Fields are bound by exact, case-sensitive
name: a JSON string gives its unescaped content, a number gives its JSON text unchanged
(`12.50` stays `12.50`), `true`/`false` give that text, nested values give their compact JSON,
and an absent field or `null` gives null.

Spark's own JSON functions cannot state this: `from_json`, `get_json_object` and VARIANT all
rewrite number text, and `try_parse_json` accepts trailing garbage. The decoder is therefore a
scalar pandas UDF: Arrow hands it whole batches, and the per-value work is one call of the
standard library's C JSON scanner.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType


class _NumberText(str):
    """Marks a JSON number so it is returned as its original text."""


#: Strings, brackets, and what stands between them.
JSON_PARTS = re.compile(r'"(?:[^"\\]|\\.)*+"?|[\[\]{}]|[^"\[\]{}]+', re.DOTALL)
LONE_SURROGATE = re.compile("[\ud800-\udfff]")


def _reject_constant(name: str) -> None:
    raise ValueError(f"not JSON: {name}")


def json_decoder() -> json.JSONDecoder:
    """A decoder keeping number text and rejecting NaN and Infinity."""
    return json.JSONDecoder(
        parse_float=_NumberText, parse_int=_NumberText, parse_constant=_reject_constant
    )


def _decode_deep(text: str) -> object:
    """Decode JSON that is nested too deep for the recursive decoder, one level at a time.

    An inner object or list is decoded first and stands in the text around it as NaN, which
    JSON doesn't have.
    """
    inner: list[object] = []
    decoder = json.JSONDecoder(
        parse_float=_NumberText, parse_int=_NumberText, parse_constant=lambda _: inner.pop()
    )

    def decode(parts: list[str], values: list[object]) -> object:
        inner[:] = reversed(values)
        return decoder.decode("".join(parts))

    levels: list[tuple[list[str], list[object]]] = [([], [])]
    for part in JSON_PARTS.findall(text):
        if part in ("[", "{"):
            levels.append(([part], []))
        elif part in ("]", "}"):
            parts, values = levels.pop()
            if not levels:
                raise ValueError("not JSON: a bracket too many")
            found = decode([*parts, part], values)
            levels[-1][0].append("NaN")
            levels[-1][1].append(found)
        elif part[0] != '"' and ("NaN" in part or "Infinity" in part):
            _reject_constant(part)
        else:
            levels[-1][0].append(part)
    if len(levels) > 1:
        raise ValueError("not JSON: a bracket is left open")
    return decode(*levels[0])


def _compact(value: object) -> str:
    """Compact JSON text of a decoded value, numbers written as they came, at any depth."""
    mark = _NumberText  # punctuation is written as it is, like number text
    written, waiting = [], [value]
    while waiting:
        item = waiting.pop()
        if isinstance(item, _NumberText):
            written.append(str(item))
        elif isinstance(item, dict):
            inner = [x for k, v in item.items() for x in (mark(","), k, mark(":"), v)][1:]
            waiting += [mark("}"), *reversed(inner), mark("{")]
        elif isinstance(item, list):
            inner = [x for v in item for x in (mark(","), v)][1:]
            waiting += [mark("]"), *reversed(inner), mark("[")]
        else:
            written.append(json.dumps(item, ensure_ascii=False))
    return "".join(written)


def _as_text(value: object) -> str | None:
    """A field as text; half of a surrogate pair, which no text can hold, becomes U+FFFD."""
    if value is None:
        return None
    return LONE_SURROGATE.sub("\ufffd", str(value) if isinstance(value, str) else _compact(value))


def decode_object(
    raw: bytes | None, names: Sequence[str], decoder: json.JSONDecoder | None = None
) -> tuple:
    """(ok, field values...) for one message value; ok is False for a reject."""
    empty = (False,) + (None,) * len(names)
    if raw is None:
        return empty
    decoder = decoder or json_decoder()
    text = bytes(raw).decode("utf-8", errors="replace")
    try:
        try:
            obj = decoder.decode(text)
        except RecursionError:
            obj = _decode_deep(text)
    except ValueError:
        return empty
    if not isinstance(obj, dict):
        return empty
    return (True,) + tuple(_as_text(obj.get(n)) for n in names)


def json_fields(value: Column, names: Sequence[str]) -> Column:
    """Struct column `ok boolean, <name> string...` decoded from a binary JSON value."""
    names = list(names)
    schema = StructType(
        [StructField("ok", BooleanType(), False)]
        + [StructField(n, StringType(), True) for n in names]
    )

    @F.pandas_udf(schema)
    def decode(values: pd.Series) -> pd.DataFrame:
        decoder = json_decoder()
        rows = [decode_object(v, names, decoder) for v in values]
        return pd.DataFrame(rows, columns=["ok", *names])

    # Else Spark copies the call into a filter on `ok` and decodes every message twice.
    return decode.asNondeterministic()(value)


def utf8_text(value: Column) -> Column:
    """Binary value as text, invalid UTF-8 bytes replaced by U+FFFD; null stays null."""
    return F.make_valid_utf8(value.cast("string"))
