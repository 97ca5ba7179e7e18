import itertools
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tidepool.llm import chat_repair
from tidepool.llm.chat_repair import cheapest_repair, edited_roles, repair_conversations

PROPER = re.compile("(s?(ua)+)?")


def every_repair(codes, inserts):
    """All repairs with at most `inserts` added turns, by trying every combination of edits."""
    choices = []
    for code in codes:
        role, stays = chat_repair.ROLE[code], not code.isdigit()
        late = 5 * code.isupper()
        choices.append([(2, "D", "")] + stays * [(late, "K", role), (late + 1, "R", "u"), (late + 1, "R", "a")])
    gaps = [[(5 * n, "I" * n, "".join(r)) for n in range(inserts + 1) for r in itertools.product("ua", repeat=n)]]
    order = [x for c in choices for x in (gaps[0], c)] + gaps
    for edits in itertools.product(*order):
        roles = "".join(e[2] for e in edits)
        if "x" not in roles and PROPER.fullmatch(roles):
            yield sum(e[0] for e in edits), "".join(e[1] for e in edits)


@settings(max_examples=60, deadline=None)
@given(st.text("suaxSUAX04", max_size=4))
def test_repair_is_the_cheapest_of_all(codes):
    assert cheapest_repair(codes) == min(every_repair(codes, 1))


@settings(max_examples=40, deadline=None)
@given(st.text("suaxSUAX15", max_size=60))
def test_stretches_join_to_the_same_repair(codes):
    whole = cheapest_repair(codes)
    parts = lambda stretch, start: chat_repair.lightest(stretch, start)
    size, chat_repair.STRETCH = chat_repair.STRETCH, 3
    try:
        assert cheapest_repair(codes, parts) == whole
    finally:
        chat_repair.STRETCH = size


def test_long_conversations_and_roles():
    cost, audit = cheapest_repair("ua" * 20_000 + "u")
    assert (cost, len(audit), audit.count("D")) == (2, 40_001, 1)
    assert edited_roles("au", "RI") == [(0, "relabel", "user"), (None, "insert", "assistant")]


def test_faults_and_repaired_turns(spark):
    # Made-up chat turns with faults.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 1, "user", "Hi!"), (1, 4, "assistant", "Hello."),
        (2, 0, "user", " \t\n"), (2, None, None, None), (3, 0, "assistant", "cut off"), (None, 0, "user", "Who?"),
        (None, 1, "assistant", "You."),
    ]
    turns = spark.createDataFrame([(*r, 7) for r in rows], "c long, turn long, role string, text string, place int")
    report, edits = repair_conversations(turns, id_column="c")
    got = {r["c"]: tuple(r)[1:] for r in report.collect()}
    assert got == {
        1: (2, 0, 1, 0, 1, 2, "KKDK"), 2: (0, 2, 0, 0, 1, 4, "DD"), 3: (0, 0, 0, 1, 0, 2, "D"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    kept = [(r["role"], r["text"]) for r in edits.orderBy("step").where("c = 1 and edit != 'delete'").collect()]
    assert kept == [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello.")]
    empty = repair_conversations(turns.limit(0), id_column="c")
    assert [t.count() for t in empty] == [0, 0]
