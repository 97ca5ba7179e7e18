"""Toxicity of texts from the most similar labelled examples.

Texts are compared by the cosine of their TF-IDF vectors over the words that tell toxic from
clean examples. The examples lie in an inverted index whose postings come in blocks; from the
largest weight that a word has in a block follows a bound for all its examples, and blocks
that cannot hold one of the nearest are skipped. The nearest examples vote, the closer the
more, and the votes are mapped to the share of toxic examples found at such votes.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.texts import blocks, use_small_batches

#: Labelled rows that are learned from: at most so many of either label.
EXAMPLES = 2048
NEIGHBOURS = 15
BLOCK = 64
#: A word counts if its occurrence depends on the label by a log-likelihood ratio above
#: CERTAIN, and its shares among toxic and clean examples differ by the factor TELLING.
CERTAIN, TELLING = 20.0, 4.0
_WORD, _GAP = re.compile(r"\w+"), re.compile(r"\W")
RESULT = "score double, evidence array<struct<example_id:bigint,similarity:double,toxic:int>>"


def count_terms(text: str | None, known: dict[str, int]) -> Counter[int]:
    """How often each of the `known` words occurs in `text`, whatever its case."""
    counts: Counter[int] = Counter()
    for block in blocks(text or "", _GAP):
        counts.update(known[w] for w in _WORD.findall(block.lower()) if w in known)
    return counts


def telling_terms(texts: list[str], toxic: np.ndarray) -> list[str]:
    """The words whose presence tells toxic from clean texts.

    A text counts for a word only if no other had the word between the same two others
    before, so that copies of a text or passage count once.
    """
    seen: tuple[Counter[str], Counter[str]] = (Counter(), Counter())
    places: set[int] = set()
    for text, label in zip(texts, toxic):
        first: dict[str, int] = {}
        for block in blocks(text, _GAP):
            words = _WORD.findall(block.lower())
            for around in zip(words, ["", *words], [*words[1:], ""]):
                first.setdefault(around[0], hash(around))
        seen[label].update(w for w, place in first.items() if place not in places)
        places.update(first.values())
    sizes = np.bincount(toxic, minlength=2)
    words = sorted(seen[0].keys() | seen[1].keys())
    held = np.array([[seen[i][w] for w in words] for i in (0, 1)], float).reshape(2, -1)
    expected = held.sum(axis=0) * sizes[:, None] / sizes.sum()
    evidence = 2 * (held * np.log(np.maximum(held, 1) / expected)).sum(axis=0)
    shares = held / sizes[:, None]
    far = shares.max(axis=0) >= TELLING * shares.min(axis=0)
    return [words[i] for i in np.nonzero(far & (evidence > CERTAIN))[0]]


class BlockMaxIndex:
    """Postings by word and block of BLOCK examples, with the largest weight of each."""

    def __init__(self, vectors: list[dict[int, float]], terms: int):
        self.size = len(vectors)
        count = -(-self.size // BLOCK)
        postings: dict[tuple[int, int], list[tuple[int, float]]] = {}
        for i, vector in enumerate(vectors):
            for word, weight in vector.items():
                postings.setdefault((word, i // BLOCK), []).append((i % BLOCK, weight))
        self.postings = {k: tuple(map(np.array, zip(*v))) for k, v in postings.items()}
        self.largest = np.zeros((terms, count))
        for (word, block), (_, weights) in self.postings.items():
            self.largest[word, block] = weights.max()

    def nearest(self, vector: dict[int, float], k: int) -> list[tuple[float, int]]:
        """The `k` most similar examples (similarity, number), exactly; ties to the smaller."""
        words, weights = list(vector), np.array(list(vector.values()))
        bounds = weights @ self.largest[words]
        best: list[tuple[float, int]] = []
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(best) == k and bounds[block] < best[-1][0] - 1e-12:
                break
            scores = np.zeros(BLOCK)
            for word, weight in vector.items():
                if (word, block) in self.postings:
                    places, own = self.postings[word, block]
                    scores[places] += weight * own
            best += [(round(float(scores[i]), 12), int(block) * BLOCK + int(i)) for i in np.nonzero(scores)[0]]
            best = sorted(best, key=lambda x: (-x[0], x[1]))[:k]
        return best


@dataclass
class ToxicityModel:
    """Scores texts by their words; `fit_toxicity` makes one."""

    terms: dict[str, int] = field(default_factory=dict)
    idf: np.ndarray = field(default_factory=lambda: np.zeros(0))
    index: BlockMaxIndex | None = None
    ids: list[int] = field(default_factory=list)
    toxic: np.ndarray = field(default_factory=lambda: np.zeros(0, int))
    #: How many labelled rows of the table each example stands for.
    stands_for: np.ndarray = field(default_factory=lambda: np.zeros(0))
    #: Share of toxic rows among those without any of the words.
    silent: float = 0.0
    votes: np.ndarray = field(default_factory=lambda: np.array([0.0, 1.0]))
    shares: np.ndarray = field(default_factory=lambda: np.array([0.0, 1.0]))

    def count(self, text: str | None) -> Counter[int]:
        return count_terms(text, self.terms)

    def vector(self, counts: Counter[int]) -> dict[int, float]:
        raw = {w: (1 + math.log(n)) * self.idf[w] for w, n in sorted(counts.items())}
        length = math.sqrt(sum(x * x for x in raw.values()))
        return {w: x / length for w, x in raw.items()} if length else {}

    def vote(self, near: list[tuple[float, int]]) -> float:
        """The share of toxic examples among `near`, the closer the more they count."""
        which = [i for _, i in near]
        weights = self.stands_for[which] / (1.1 - np.array([s for s, _ in near]))
        return float(weights @ self.toxic[which] / weights.sum())

    def score(self, counts: Counter[int]) -> tuple[float, list[tuple[int, float, int]]]:
        """The chance that a text with these words is toxic, and the nearest examples."""
        vector = self.vector(counts)
        near = self.index.nearest(vector, NEIGHBOURS) if vector else []
        if not near:
            return self.silent, []
        score = float(np.interp(self.vote(near), self.votes, self.shares))
        return score, [(self.ids[i], s, int(self.toxic[i])) for s, i in near[:3]]

    def calibrate(self, vectors: list[dict[int, float]]) -> None:
        """Map votes to shares: each example is voted on by the others, and the share of toxic
        ones may not fall as the votes rise."""
        votes, own = [], []
        for i, vector in enumerate(vectors):
            near = [x for x in self.index.nearest(vector, NEIGHBOURS + 1) if x[1] != i] if vector else []
            if near:
                votes.append(self.vote(near[:NEIGHBOURS]))
                own.append(i)
        pools: list[list[float]] = []  # weight, toxic weight, vote weight
        for v, i in sorted(zip(votes, own)):
            w = self.stands_for[i]
            pools.append([w, w * self.toxic[i], w * v])
            while len(pools) > 1 and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]:
                last = pools.pop()
                pools[-1] = [a + b for a, b in zip(pools[-1], last)]
        if pools:
            self.votes = np.array([v / w for w, _, v in pools])
            self.shares = np.array([t / w for w, t, _ in pools])


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Learn from the rows of `docs` that `labels` (id_column, label_column 0 or 1) marks.

    Of each label at most EXAMPLES rows are used, chosen by a hash of their id. How common a
    word is, is counted over all of `docs`. Null ids, labels and texts are not learned from; an
    id with both labels counts as toxic. Without examples of both labels, every text scores the
    share of toxic rows among the labelled, or 0.
    """
    marked = (
        labels.select(labels[id_column].alias("id"), labels[label_column].cast("int").alias("toxic"))
        .where("id is not null and toxic in (0, 1)").groupBy("id").agg(F.max("toxic").alias("toxic"))
    )
    totals = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    model = ToxicityModel(silent=totals.get(1, 0) / max(1, sum(totals.values())))
    if len(totals) < 2:
        return model
    chosen = [marked.where(F.col("toxic") == t).orderBy(F.xxhash64("id"), "id").limit(EXAMPLES) for t in (0, 1)]
    # At most 2 * EXAMPLES ids.
    few = F.broadcast(chosen[0].unionByName(chosen[1]))
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text")).where("text is not null")
    examples = rows.join(few, "id").toPandas().sort_values(["id", "text"])
    toxic = examples["toxic"].to_numpy()
    if len(set(toxic)) < 2:
        return model
    model.terms = {t: i for i, t in enumerate(telling_terms(list(examples["text"]), toxic))}

    @F.pandas_udf("array<int>")
    def present(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: list(model.count(t)))

    holding = dict(rows.select(F.explode(present("text")).alias("word")).groupBy("word").count().collect())
    total = rows.count()
    model.idf = np.array([math.log((1 + total) / (1 + holding.get(i, 0))) for i in range(len(model.terms))])
    model.ids, model.toxic = examples["id"].tolist(), toxic
    sizes = np.bincount(toxic)
    model.stands_for = np.array([totals[t] / sizes[t] for t in toxic])
    vectors = [model.vector(model.count(t)) for t in examples["text"]]
    model.index = BlockMaxIndex(vectors, len(model.terms))
    silent = np.array([not v for v in vectors]) * model.stands_for
    if silent.any():
        model.silent = float(silent @ toxic / silent.sum())
    model.calibrate(vectors)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """`docs` with a column `toxicity`: score (0 to 1) and evidence, the nearest examples.

    A text with none of the telling words, null and empty ones included, has no evidence; its
    score is the share of toxic rows among such examples. Only the text is looked at. A column
    called toxicity is replaced.
    """

    @F.pandas_udf(RESULT)
    def score(texts: pd.Series) -> pd.DataFrame:
        known: dict[tuple, tuple] = {}  # many texts have the same few words
        found = []
        for text in texts:
            counts = model.count(text)
            key = tuple(sorted(counts.items()))
            if key not in known:
                known[key] = model.score(counts)
            found.append(known[key])
        evidence = [[{"example_id": i, "similarity": s, "toxic": t} for i, s, t in e] for _, e in found]
        return pd.DataFrame({"score": [s for s, _ in found], "evidence": evidence})

    use_small_batches(docs)
    return docs.withColumn("toxicity", score(docs[text_column]))
