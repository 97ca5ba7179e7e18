import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidepool.llm import simhash
from tidepool.llm.components import connected_components
from tidepool.llm.line_dedup import remove_repeated_passages
from tidepool.llm.mixing import mix_sources

SCHEMA = "doc_id long, text string, _kept_id long"


def brute_force(values, max_bits):
    """The smallest value that each can reach in steps of at most max_bits bits."""
    label = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= max_bits and label[a] > label[b]:
                    label[a], changed = label[b], True
    return label


def test_fingerprint_by_definition():
    text = "A b\tC d  É"
    words = text.encode().lower().split()
    hashes = [simhash.xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(3)]
    want = sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > 3)
    assert simhash.fingerprint(text.encode()) == want
    assert simhash.fingerprint(None) == simhash.fingerprint(b" \n") == 0
    assert simhash.fingerprint(b"one Two") == simhash.xxhash.xxh64_intdigest(b"one two", 42)


def test_fingerprint_of_a_long_text_does_not_depend_on_blocks(monkeypatch):
    text = " ".join(f"word{i % 97}" for i in range(3000)).encode()
    whole = simhash.fingerprint(text)
    blocks = simhash.blocks
    monkeypatch.setattr(simhash, "blocks", lambda t, gap: blocks(t, gap, 50))
    assert simhash.fingerprint(text) == whole


def test_links_connect_what_is_close(spark):
    rng = np.random.default_rng(3)
    bases = [int(x) for x in rng.integers(0, 1 << 62, 12)]
    values = set(bases)
    for base in bases[:4]:  # crowds that share segments
        for _ in range(40):
            values.add(base ^ (1 << int(rng.integers(0, 62))) ^ (1 << int(rng.integers(0, 62))))
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    for max_bits in (1, 2):
        want = brute_force(values, max_bits)
        for crowd in (1, 4, 1000):
            found = connected_components(simhash.fingerprint_links(prints, max_bits, crowd))
            got = {v: v for v in values} | {r["node"]: r["component"] for r in found.collect()}
            assert got == want


def test_one_document_of_each_group_stays(spark):
    rows = [
        (5, "the same words here", 1), (2, "The same  words here", 1), (2, "The same  words here", 2),
        (None, "the same words here", 1), (7, None, 1), (8, "", 1), (None, "alone among all of these", 1),
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    groups = simhash.near_duplicate_groups(docs).collect()
    assert len(groups) == len(rows)
    assert {r["component_id"] for r in groups} == {2, 7, None}
    kept = simhash.keep_one_per_group(docs)
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect() if r["text"]) == [
        (0, "alone among all of these"), (2, "The same  words here"),
    ]
    assert kept.count() == 3
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_repeated_passages_go_from_the_later_document(spark):
    passage = "\n".join(" ".join(f"w{i}{j}" for j in range(10)) for i in range(6))
    lines = passage.split("\n")
    rows = [
        (1, f"{lines[2]}", None),  # one line of the passage, seen even earlier
        (2, f"first\n{passage}\nend", None),
        (3, f"other\n{passage}\nown line", None),
        (4, f"{lines[0]}\nshort overlap", None),
        (5, None, None), (6, "", None), (None, passage, None), (2, f"first\n{passage}\nend", None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, line string")
    got = [(r["doc_id"], r["text"], r["removed_blocks"]) for r in remove_repeated_passages(docs).collect()]
    texts = {i: t for i, t, _ in got}
    assert len(got) == len(rows)
    assert texts[1] == rows[0][1] and texts[2] == rows[1][1] and texts[4] == rows[3][1]
    assert texts[3] == "other\nown line"
    assert texts[5] is None and texts[6] == "" and texts[None] == ""
    assert [tuple(b[:3]) for i, _, b in got if i == 3 for b in b] == [(1, 6, 2)]
    assert remove_repeated_passages(docs.limit(0)).count() == 0


@settings(max_examples=50, deadline=None)
@given(st.lists(st.integers(0, 5), max_size=30))
def test_moved_blocks_are_found(order):
    """Any arrangement of whole passages of the source is found passage by passage."""
    from tidepool.llm.line_dedup import aligned_blocks

    shared = [
        {"at": 2 * i + k, "line": 2 * p + k, "words": 20, "source_id": 1, "source_key": 1,
         "source_at": 2 * p + k, "before": 2 * p + k - 1, "after": 2 * p + k + 1}
        for i, p in enumerate(order) for k in (0, 1)
    ]
    covered = {at for b in aligned_blocks(shared, 40) for at in range(b["first"], b["last"] + 1)}
    assert covered == set(range(2 * len(order)))


def numbered(name, count):
    return " ".join(f"{name}{i}" for i in range(count))


def texts_without_repeats(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts, 1)), "doc_id long, text string")
    return [r["text"] for r in remove_repeated_passages(docs).orderBy("doc_id").collect()]


def test_a_passage_goes_even_if_its_lines_were_seen_apart_before(spark):
    lines = [numbered(name, 9) for name in "abcdef"]
    texts = ["\n".join(x) for x in (lines[:3], lines[3:], lines, ["own", *lines, "end"])]
    assert texts_without_repeats(spark, texts) == [*texts[:3], "own\nend"]


def test_a_line_that_comes_again_does_not_break_a_passage(spark):
    refrain = [line for name in "abcdef" for line in (numbered(name, 9), "la la")]
    texts = ["\n".join(refrain), "\n".join(["own", *refrain, "end"])]
    assert texts_without_repeats(spark, texts) == [texts[0], "own\nend"]


def test_a_passage_within_a_line_is_found(spark):
    passage = numbered("p", 60)
    texts = [f"{numbered('x', 25)} {passage} {numbered('y', 25)}", f"{numbered('u', 12)} {passage} {numbered('v', 12)}"]
    first, second = texts_without_repeats(spark, texts)
    assert first == texts[0]
    assert second.startswith(numbered("u", 12) + " ") and second.endswith(" " + numbered("v", 12))
    assert len(second.split()) <= 24 + 30 and "  " not in second


CLASHING = (
    "id key row line source at span _kept_id _kept_key _copy _blocks _cut _source _rows _turn _order _group _first "
    "cut blocks repeated kept_id copy group component_id"
).split()


@pytest.mark.parametrize("step", [simhash.keep_one_per_group, remove_repeated_passages, mix_sources])
def test_columns_of_any_name_come_back_unchanged(spark, step):
    own = {"doc_id": "long", "text": "string", **dict.fromkeys(CLASHING, "int")}
    own["source"] = "string"
    values = {1: numbered("a", 40), 2: numbered("b", 40)}
    rows = [tuple({"doc_id": i, "text": t, "source": "s"}.get(c, i * 100 + n) for n, c in enumerate(own)) for i, t in values.items()]
    docs = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in own.items()))
    found = step(docs)
    assert {tuple(r) for r in found.select(*own).collect()} == set(rows)
    assert found.columns[:len(own)] == list(own)
    again = step(found)
    assert again.columns == found.columns


def test_a_very_common_window_is_cut_everywhere_but_once(spark):
    notice = numbered("n", 40)
    texts = [f"{numbered(f'd{i}x', 5)}\n{notice}" for i in range(60)]
    got = texts_without_repeats(spark, texts)
    assert got == [texts[0], *(t.split("\n")[0] for t in texts[1:])]
