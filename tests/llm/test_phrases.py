import re
from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidepool.llm.phrases import find_phrases


def count_all(rows, least, covered, top):
    """The same report from plain counts of every phrase."""
    counts, sizes = defaultdict(Counter), Counter()
    for language, text in rows:
        language = "und" if language is None else language
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            sizes[language] += len(words)
            for i in range(len(words)):
                counts[language].update(tuple(words[i:j]) for j in range(i + 1, min(i + 4, len(words)) + 1))
    report = []
    for language, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in phrases.items():
            if any(len(q) > len(p) and 100 * b >= covered * a and any(q[i:i + len(p)] == p for i in range(len(q)))
                   for q, b in phrases.items()):
                continue
            score, cut = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1):
            report.append((language, rank, p.decode(), -a, left, right, sizes[language], -score))
    return sorted(report)


TEXTS = st.lists(st.sampled_from(["A", "b", "é", "c  ", "d\t", " ", " ", ". ", "\n", "x "]), max_size=60).map("".join)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(["en", "de", None]), TEXTS), min_size=60, max_size=90), st.sampled_from([15, 1 << 20]))
def test_phrases_equal_plain_counts(spark, rows, group):
    rows = [*rows, ("en", None), ("fr", ""), ("de", "...")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int")
    got = find_phrases(docs, least=4, top=20, group=group)
    assert sorted(tuple(r) for r in got.collect()) == count_all(rows, 4, 80, 20)


def test_empty_and_very_long_texts(spark):
    docs = spark.createDataFrame([("en", "New York. " * 300_000), (None, "!")], "lang string, text string")
    assert [tuple(r) for r in find_phrases(docs).collect()] == [
        ("en", 1, "new york", 300_000, 300_000, 300_000, 600_000, 1_000_000)
    ]
    assert find_phrases(docs.limit(0)).count() == 0
