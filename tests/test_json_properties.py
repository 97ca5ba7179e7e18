"""The message decoder keeps number text and string content exactly (no Spark needed)."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from tidepool.functions.messages import _decode_deep, decode_object

number_text = st.one_of(
    st.integers(-10**30, 10**30).map(str),
    st.decimals(allow_nan=False, allow_infinity=False, places=4).map(lambda d: f"{d:f}"),
    st.sampled_from(["12.50", "-0.0", "1e5", "1.0E-7", "0"]),
)
leaf = st.one_of(st.text(max_size=12).map(json.dumps), number_text,
                 st.sampled_from(["true", "false", "null"]))
names = ["a", "B", "merchandiseId", "é"]


@settings(max_examples=200, deadline=None)
@given(fields=st.dictionaries(st.sampled_from(names), leaf, max_size=4),
       space=st.sampled_from(["", " ", "\n\t"]))
def test_fields_come_back_as_written(fields, space):
    text = space + "{" + ",".join(f"{json.dumps(k)}:{v}" for k, v in fields.items()) + "}" + space
    ok, *values = decode_object(text.encode("utf-8"), names)
    assert ok
    for name, value in zip(names, values):
        raw = fields.get(name)
        if raw is None or raw == "null":
            assert value is None
        elif raw.startswith('"'):
            assert value == json.loads(raw)
        else:
            assert value == raw


@settings(max_examples=100, deadline=None)
@given(tail=st.text(min_size=1, max_size=5).filter(lambda t: t.strip() != ""))
def test_trailing_text_is_rejected(tail):
    assert decode_object(('{"a":1}' + tail).encode("utf-8"), ["a"])[0] is False


@settings(max_examples=300, deadline=None)
@given(text=st.one_of(
    st.recursive(st.none() | st.booleans() | st.text(max_size=5), lambda x: st.lists(x) | st.dictionaries(st.text(max_size=3), x)).map(json.dumps),
    st.text(alphabet='[]{}:,"\\\\a1 -NaN', max_size=12),
))
def test_decoding_by_levels_equals_the_usual_decoder(text):
    # json.loads also takes NaN and Infinity, which JSON doesn't have.
    def outcome(decode):
        try:
            return decode(text)
        except ValueError:
            return ValueError

    def no_constant(name):
        raise ValueError(name)

    want = outcome(lambda t: json.loads(t, parse_int=str, parse_float=str, parse_constant=no_constant))
    assert outcome(_decode_deep) == want


def test_objects_of_any_depth_are_accepted():
    # Message text made up for the test.
    deep = '[{"x":' * 100_000 + "1.50" + "}]" * 100_000
    assert decode_object(b'{"a":"b]","c":%s}' % deep.encode(), ["a", "c"]) == (True, "b]", deep)
    assert decode_object(b'{"a":"b]","c":%s' % deep.encode(), ["a"]) == (False, None)
    assert decode_object(b'{"a":NaN,"c":%s}' % deep.encode(), ["a"]) == (False, None)
