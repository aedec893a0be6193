"""Language identification with segmentation-marginalised unigram models.

Every language has one probability per piece of a fixed public vocabulary.  A word can be
cut into pieces in many ways; a forward pass over its letters sums the probabilities of
all of them, so no single segmentation has to be chosen.  A text's score per language is
the sum over its words, and the prediction is the most probable language.

Piece probabilities are fitted by expectation-maximisation on word counts per language.
"""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from loglens.llm.common import stored

LETTERS = re.compile(r"[^\W\d_]+")
START = "▁"          # marks the beginning of a word in the vocabulary
LONGEST_LEARNT = 40       # longer runs of letters are learnt from in stretches of this length
RESCALED = 8              # letters after which sums are brought back to a range that floats hold
RARE = 1e-7               # probability of a letter that no piece covers
KNOWN_WORDS = 1 << 18     # word scores a task remembers; more only cost time
FITTED_SCORES = 20_000    # words times languages that are fitted at once; more only take memory
UNKNOWN = "und"


def read_pieces(vocabulary: str | None = None) -> list[str]:
    """Pieces of a sentencepiece vocabulary that consist of lower-case letters.

    ``vocabulary`` defaults to ``piece_bpe_32k.model`` in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    model = SentencePieceProcessor(
        model_file=vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = {model.id_to_piece(i) for i in range(model.get_piece_size())}
    return sorted({START} | {p for p in found if p == p.lower()
                             and LETTERS.fullmatch(p.removeprefix(START))})


def words_of(text: str | None) -> list[str]:
    """Lower-case runs of letters.  Number signs such as \u00bd are none."""
    words = LETTERS.findall((text or "").lower())
    if not words or "".join(words).isalpha():
        return words
    return [part for w in words for part in "".join(c if c.isalpha() else " " for c in w).split()]


class Pieces:
    """The vocabulary as a prefix tree over letters, stored as a sorted list of its edges.

    Piece ``len(strings)`` stands for a single letter outside the vocabulary.
    """

    def __init__(self, strings: list[str]):
        self.strings = strings
        letters = sorted(set("".join(strings)))
        # Letter 0 separates words, letter 1 is any letter that no piece has.
        self.letter_ids = np.ones(sys.maxunicode + 1, dtype=np.uint16)
        self.letter_ids[[ord(x) for x in letters]] = np.arange(2, len(letters) + 2)
        self.letter_ids[ord("\n")] = 0
        self.width = len(letters) + 2
        # In this order nodes are numbered by parent, then letter: edge i leads to node i + 1.
        prefixes = sorted({p[:i] for p in strings for i in range(1, len(p) + 1)}, key=lambda p: (len(p), p))
        node = {"": 0} | {p: i for i, p in enumerate(prefixes, 1)}
        self.edges = np.array([node[p[:-1]] * self.width + int(self.letter_ids[ord(p[-1])]) for p in prefixes]
                              + [np.iinfo(np.int64).max], dtype=np.int64)
        self.piece_at = np.full(len(node), -1, dtype=np.int64)
        self.piece_at[[node[p] for p in strings]] = np.arange(len(strings))

    def occurrences(self, words: list[str]) -> tuple[np.ndarray, ...]:
        """Row, start, end and piece of every piece found in every marked word."""
        text = "".join(f"{START}{w}\n" for w in words)
        letters = self.letter_ids[np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)]
        sizes = np.array([len(w) + 2 for w in words], dtype=np.int64)
        rows = np.repeat(np.arange(len(words)), sizes)
        begin = np.cumsum(sizes) - sizes
        at = np.flatnonzero(letters)
        lone = at[letters[at] == 1]
        found = [(lone, lone + 1, np.full(len(lone), len(self.strings)))]
        nodes, length = np.zeros(len(at), dtype=np.int64), 0
        while len(at):
            wanted = nodes * self.width + letters[at + length]
            edges = np.searchsorted(self.edges, wanted)
            alive = self.edges[edges] == wanted
            at, nodes, length = at[alive], edges[alive] + 1, length + 1
            hit = self.piece_at[nodes] >= 0
            found.append((at[hit], at[hit] + length, self.piece_at[nodes[hit]]))
        starts, ends, pieces = map(np.concatenate, zip(*found))
        rows = rows[starts]
        return rows, starts - begin[rows], ends - begin[rows], pieces


class Lattice:
    """All segmentations of a batch of words: one entry for each piece at each place."""

    def __init__(self, words: list[str], pieces: Pieces):
        found = pieces.occurrences(words)
        order = np.argsort(found[2], kind="stable")
        self.rows, self.starts, self.ends, self.pieces = (x[order] for x in found)
        self.sizes = np.array([len(w) + 1 for w in words], dtype=np.int64)
        self.steps = np.searchsorted(self.ends, np.arange(1, self.sizes.max(initial=0) + 2))

    def forward(self, probabilities: np.ndarray) -> np.ndarray:
        """Probability of every prefix, summed over its segmentations."""
        sums = np.zeros((self.sizes.max(initial=0) + 1, len(self.sizes), probabilities.shape[1]))
        sums[0] = 1
        for end, (a, b) in enumerate(zip(self.steps[:-1], self.steps[1:]), 1):
            rows = self.rows[a:b]
            np.add.at(sums[end], rows, sums[self.starts[a:b], rows] * probabilities[self.pieces[a:b]])
        return sums

    def backward(self, probabilities: np.ndarray) -> np.ndarray:
        """Probability of every suffix, summed over its segmentations."""
        sums = np.zeros((self.sizes.max(initial=0) + 1, len(self.sizes), probabilities.shape[1]))
        sums[self.sizes, np.arange(len(self.sizes))] = 1
        order = np.argsort(-self.starts, kind="stable")
        cuts = np.searchsorted(-self.starts[order], -np.arange(self.sizes.max(initial=0), -2, -1))
        for a, b in zip(cuts[:-1], cuts[1:]):
            at = order[a:b]
            if len(at):
                rows, start = self.rows[at], self.starts[at[0]]
                np.add.at(sums[start], rows, sums[self.ends[at], rows] * probabilities[self.pieces[at]])
        return sums

    def log_totals(self, probabilities: np.ndarray) -> np.ndarray:
        """Log-probability of every word, of any length; the longest words come first.

        Only the sums that pieces still reach back to are held, and words that have ended
        cost no further work.
        """
        held = int((self.ends - self.starts).max(initial=0)) + 1
        sums = np.zeros((held, len(self.sizes), probabilities.shape[1]))
        sums[0] = 1
        scale = np.zeros(sums.shape[1:])
        left = np.searchsorted(-self.sizes, -np.arange(self.sizes.max(initial=0) + 2), "right")
        for end, (a, b) in enumerate(zip(self.steps[:-1], self.steps[1:]), 1):
            now, rows, going = sums[end % held], self.rows[a:b], left[end + 1]
            now[:left[end]] = 0
            np.add.at(now, rows, sums[self.starts[a:b] % held, rows] * probabilities[self.pieces[a:b]])
            scale[going:left[end]] += np.log(now[going:left[end]])
            if end % RESCALED == 0 and going:
                top = sums[:, :going].max(0)
                sums[:, :going] /= top
                scale[:going] += np.log(top)
        return scale

    def totals(self, forward: np.ndarray) -> np.ndarray:
        return forward[self.sizes, np.arange(len(self.sizes))]

    def expected_uses(self, probabilities: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """How often every piece is used in words that occur ``weights`` times per language."""
        forward, backward = self.forward(probabilities), self.backward(probabilities)
        share = (forward[self.starts, self.rows] * probabilities[self.pieces]
                 * backward[self.ends, self.rows] * (weights / self.totals(forward))[self.rows])
        return np.stack([np.bincount(self.pieces, uses, len(probabilities)) for uses in share.T], axis=1)


@dataclass
class LanguageModel:
    """Piece probabilities per language; the last row is a letter outside the vocabulary."""

    languages: list[str]
    pieces: Pieces
    probabilities: np.ndarray

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word in each language."""
        order = np.argsort([-len(w) for w in words], kind="stable")
        scores = np.empty((len(words), len(self.languages)))
        scores[order] = Lattice([words[i] for i in order], self.pieces).log_totals(self.probabilities)
        return scores


def fit(counts: pd.DataFrame, pieces: list[str], rounds: int = 4, smoothing: float = 0.1) -> LanguageModel:
    """Fit piece probabilities to rows of (``lang``, ``word``, ``n``), some words at a time."""
    languages = sorted(counts["lang"].unique())
    if not languages:
        return LanguageModel([], Pieces([START]), np.zeros((2, 0)))
    batch = counts.groupby("word").ngroup() // max(1, FITTED_SCORES // len(languages))
    parts = [part for _, part in counts.groupby(batch)]
    vocabulary = Pieces(pieces)
    found = set().union(*(vocabulary.occurrences(list(part["word"].unique()))[3].tolist() for part in parts))
    used = Pieces([pieces[i] for i in sorted(found) if i < len(pieces)])
    known = len(used.strings)
    probabilities = np.full((known + 1, len(languages)), 1 / known)
    for _ in range(rounds):
        probabilities[known] = RARE
        expected = np.full(probabilities.shape, smoothing)
        for part in parts:
            table = part.pivot_table(index="word", columns="lang", values="n", aggfunc="sum", fill_value=0)
            weights = table.reindex(columns=languages, fill_value=0).to_numpy(dtype=float)
            expected += Lattice(list(table.index), used).expected_uses(probabilities, weights)
        probabilities = expected / expected[:known].sum(0)
    probabilities[known] = RARE
    return LanguageModel(languages, used, probabilities)


def learn(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang",
          vocabulary: str | None = None, docs_per_language: int = 1500,
          words_per_language: int = 6_000) -> LanguageModel:
    """Fit a model on documents of known language.

    Uses the most frequent ``words_per_language`` words of about ``docs_per_language``
    documents per language, drawn by a hash of the text.  Both bound what reaches the
    driver.  Rows with a null text or language teach nothing.
    """
    known = labelled.select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text")).dropna()
    sizes = known.groupBy("lang").count().collect()
    shares = [F.when(F.col("lang") == row["lang"], docs_per_language / row["count"]) for row in sizes]
    drawn = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.coalesce(*shares, F.lit(0.0)) * (1 << 20))
    word = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}{1,%d})" % LONGEST_LEARNT)))
    counts = stored(drawn.select("lang", word.alias("word")).groupBy("lang", "word")
                    .agg(F.count("*").alias("n")), "language-words")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    frequent = counts.withColumn("place", place).where(F.col("place") <= words_per_language)
    return fit(frequent.select("lang", "word", "n").toPandas(), read_pieces(vocabulary))


def predict(text: Column, model: LanguageModel) -> Column:
    """Predicted language and its probability, as a struct (``lang``, ``score``).

    A null text, a text without letters, and any text under a model that knows no
    language give ``und`` with score 0.
    """
    @F.pandas_udf("lang string, score double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        ids: dict[str, int] = {}
        table = np.zeros((0, len(model.languages)))
        for texts in batches:
            if len(ids) > KNOWN_WORDS:
                ids, table = {}, table[:0]
            found, ends = [], []
            for text in texts:
                words = words_of(text)
                found += [ids.setdefault(w, len(ids)) for w in words]
                ends.append(len(found))
            fresh = list(ids)[len(table):]
            table = np.concatenate([table] + [model.word_scores(fresh[i:i + 20_000])
                                              for i in range(0, len(fresh), 20_000)])
            sums = np.zeros((len(texts), len(model.languages)))
            start = 0
            for row, end in enumerate(ends):
                sums[row] = table[found[start:end]].sum(0)
                start = end
            empty = np.diff([0, *ends]) == 0
            if not model.languages:
                yield pd.DataFrame({"lang": UNKNOWN, "score": np.zeros(len(texts))})
                continue
            odds = np.exp(sums - sums.max(1, keepdims=True))
            best = sums.argmax(1)
            yield pd.DataFrame({
                "lang": np.where(empty, UNKNOWN, np.array(model.languages, dtype=object)[best]),
                "score": np.where(empty, 0.0, 1 / odds.sum(1))})

    return scored(text)
