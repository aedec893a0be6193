"""Toxicity by multiple-instance learning.

Only whole documents are labelled, but what makes a document toxic is usually a sentence
or two.  Every sentence gets a score of its own, and a document is toxic if at least one
sentence is: the scores are combined by noisy-or, ``1 - (1 - s1)(1 - s2)...``.  Training
maximises the likelihood of the document labels through that formula, so the model also
learns which sentences offend.

A sentence's score is a logistic function of weights of its distinct words and of word
beginnings, which carry over to inflected forms that training never saw.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")
PREFIXES = (4, 5, 6)        # lengths of the word beginnings used as features
KNOWN_WORDS = 1 << 18       # word weights a task remembers; more only cost time


def features_of(word: str) -> list[str]:
    return [word] + [word[:n] + "*" for n in PREFIXES if len(word) > n]


def sentences_of(text: str | None) -> list[tuple[int, int, set[str]]]:
    """Start, end and distinct lower-case words of every sentence that has a word."""
    found = ((m.start(), m.end(), set(WORD.findall(m[0].lower()))) for m in SENTENCE.finditer(text or ""))
    return [s for s in found if s[2]]


@dataclass
class ToxicityModel:
    bias: float = -20.0
    weights: dict[str, float] = field(default_factory=dict)

    def word_weight(self, word: str) -> float:
        return sum(self.weights.get(f, 0.0) for f in features_of(word))


def _evidence(toxic: int, clean: int, share: float) -> float:
    """Likelihood-ratio statistic: how far a feature's documents are from the usual share."""
    n = toxic + clean
    return 2 * sum(k * np.log(k / (n * p)) for k, p in ((toxic, share), (clean, 1 - share)) if k)


def fit(texts: list[str], toxic: np.ndarray, importance: np.ndarray, least_evidence: float = 25.0,
        steps: int = 300, shrink: float = 2e-3) -> ToxicityModel:
    """Fit sentence weights to document labels.

    ``importance`` weighs each document, so that a sample drawn by label still gives
    probabilities that hold for the whole.  Only features whose documents lean towards one
    label beyond chance are used (``least_evidence`` 25 is a chance of about one in a
    million), so rare words are not learnt by heart; small weights are shrunk to zero.
    """
    if not len(texts) or toxic.min() == toxic.max():
        return ToxicityModel()
    documents = [[{f for w in words for f in features_of(w)} for _, _, words in sentences_of(t)] for t in texts]
    seen = {label: Counter(f for d, y in zip(documents, toxic) if y == label for f in set().union(*d))
            for label in (0, 1)}
    totals = {label: (toxic == label).sum() for label in (0, 1)}
    names = sorted(f for f in seen[0].keys() | seen[1].keys()
                   if _evidence(seen[1][f], seen[0][f], totals[1] / len(toxic)) >= least_evidence)
    index = {f: i for i, f in enumerate(names)}

    owner = np.array([d for d, sentences in enumerate(documents) for _ in sentences], dtype=np.int64)
    cells = [(row, index[f]) for row, s in enumerate(s for d in documents for s in d) for f in s if f in index]
    rows, columns = np.array(cells, dtype=np.int64).reshape(-1, 2).T
    weights, bias = np.zeros(len(names)), -4.0
    moments = np.zeros((2, len(names) + 1))
    for step in range(1, steps + 1):
        z = np.clip(bias + np.bincount(rows, weights[columns], len(owner)), -30, 30)
        score = 1 / (1 + np.exp(-z))
        clean = np.exp(np.bincount(owner, np.log1p(-score), len(documents)))
        pull = np.where(toxic == 1, -clean / np.maximum(1 - clean, 1e-9), 1.0) * importance
        slope = pull[owner] * score / importance.sum()
        gradient = np.append(np.bincount(columns, slope[rows], len(names)), slope.sum())
        moments[0] += 0.1 * (gradient - moments[0])
        moments[1] += 0.01 * (gradient ** 2 - moments[1])
        move = 0.1 * (moments[0] / (1 - 0.9 ** step)) / (np.sqrt(moments[1] / (1 - 0.99 ** step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
        weights = np.sign(weights) * np.maximum(np.abs(weights) - shrink, 0)
    return ToxicityModel(float(bias), {f: float(w) for f, w in zip(names, weights) if w})


def learn(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "toxic", docs_per_label: int = 1200, longest_text: int = 50_000) -> ToxicityModel:
    """Fit a model on a bounded sample of labelled documents.

    At most ``docs_per_label`` documents of each label, drawn by a hash of their id, reach
    the driver; texts over ``longest_text`` characters are left out of the sample (all
    texts are scored).  Null texts, ids and labels teach nothing.
    """
    known = (labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic"))
             .where("id is not null and toxic in (0, 1)"))
    sizes = {row.toxic: row["count"] for row in known.groupBy("toxic").count().collect()}
    drawn = known.where("toxic = 0").orderBy(F.xxhash64("id"), "id").limit(docs_per_label).union(
        known.where("toxic = 1").orderBy(F.xxhash64("id"), "id").limit(docs_per_label))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sample = (texts.join(F.broadcast(drawn), "id").where(F.length("text") <= longest_text)
              .orderBy("id").limit(2 * docs_per_label).toPandas())
    toxic = sample["toxic"].to_numpy(dtype=int)
    drawn_sizes = np.bincount(toxic, minlength=2)
    importance = np.array([sizes.get(y, 0) / max(1, drawn_sizes[y]) for y in toxic])
    return fit(sample["text"].tolist(), toxic, importance)


def score(text: Column, model: ToxicityModel, offending: float = 0.5) -> Column:
    """Toxicity of a text and its offending sentences.

    A struct of ``score`` (0 to 1) and ``sentences``, an array of (``start``, ``end``,
    ``score``) of the sentences scored ``offending`` or more, in code points.  Null,
    empty and wordless texts score 0.
    """
    @F.pandas_udf("score double, sentences array<struct<start:int,end:int,score:double>>")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known: dict[str, float] = {}
        for texts in batches:
            if len(known) > KNOWN_WORDS:
                known = {}
            rows = []
            for text in texts:
                clean, found = 1.0, []
                for start, end, words in sentences_of(text):
                    z = model.bias
                    for word in words:
                        weight = known.get(word)
                        if weight is None:
                            weight = known[word] = model.word_weight(word)
                        z += weight
                    one = 1 / (1 + np.exp(-z)) if z > -30 else 0.0
                    clean *= 1 - one
                    if one >= offending:
                        found.append({"start": start, "end": end, "score": float(one)})
                rows.append((1 - clean, found))
            yield pd.DataFrame(rows, columns=["score", "sentences"])

    return scored(text)
