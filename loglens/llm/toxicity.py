"""Toxic texts, by weak supervision.

Many simple voters look at a text: each stands for a word or the beginning of words, and votes
when its share of the text's words passes a threshold. A generative label model then estimates, on
texts without labels, how often each voter votes on toxic and on other texts, and how far voters
repeat each other, and so gives every text a posterior probability of being toxic. A linear
classifier is trained on these probabilities, with all voters' shares as its input, and scores whole texts.

The lexicon of words and beginnings, and the thresholds, come from labelled texts. Null and empty
texts have no words, and get the score of a text in which no voter finds anything.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from loglens.llm.batches import slices

WORD = re.compile(r"[^\W\d_]{3,}")
BEGINNINGS = (5, 7)  # letters
# Words added to a text's length, so that one word of a very short text says little.
SMOOTHING = 100
ANY = 1e-9  # the threshold of terms that vote wherever they occur
# A term may vote if so many different toxic texts hold it, however few of all toxic texts these are.
VOTERS, LEAST_TEXTS, LEAST_RATIO, SURPRISE = 200, 25, 6.0, 5.0
MODEL_ROUNDS, FIT_ROUNDS = 20, 300
REMEMBERED_WORDS = 500_000


def terms_of(word: str) -> list[str]:
    """A word and its beginnings, the latter marked with ``*``."""
    return [word, *(word[:n] + "*" for n in BEGINNINGS if len(word) >= n)]


class Lexicon(dict):
    """Maps words to the numbers of the terms that they match; remembers words it has seen."""

    def __init__(self, terms: list[str]):
        super().__init__()
        self.terms = {term: i for i, term in enumerate(terms)}

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        found = self[word] = tuple(self.terms[t] for t in terms_of(word) if t in self.terms)
        return found

    def entries(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, term, and the share of the text's words that match the term, where any do."""
        rows, terms, shares = [], [], []
        for i, text in enumerate(texts):
            words = WORD.findall(text.lower())
            counts: Counter = Counter()
            for found, count in Counter(map(self.__getitem__, words)).items():
                for term in found:
                    counts[term] += count
            rows += [i] * len(counts)
            terms += counts.keys()
            shares += [n / (len(words) + SMOOTHING) for n in counts.values()]
        return np.array(rows, np.int64), np.array(terms, np.int64), np.array(shares, np.float64)

    def shares(self, texts: list[str]) -> np.ndarray:
        """The same as a table of texts and terms."""
        rows, terms, shares = self.entries(texts)
        out = np.zeros((len(texts), len(self.terms)))
        out[rows, terms] = shares
        return out


def surprise(hits: int, errors: int, n_toxic: int, n_other: int) -> float:
    """The log-likelihood ratio of a term that is found in so many toxic and other texts to one that says nothing."""
    found, share = hits + errors, n_toxic / (n_toxic + n_other)
    return sum(n * np.log(n / (found * part)) for n, part in ((hits, share), (errors, 1 - share)) if n)


def choose_voters(texts: list[str], toxic: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Terms that are much more common in toxic texts, and the share from which each votes."""
    holders: Counter = Counter()
    for text, bad in zip(texts, toxic):
        if bad:
            holders.update({t for w in set(WORD.findall(text.lower())) for t in terms_of(w)})
    n_toxic, n_other = int(toxic.sum()), int((~toxic).sum())
    least = min(LEAST_TEXTS, max(3, 0.02 * n_toxic))  # few labels have to do as well
    terms = sorted(t for t, n in holders.items() if n >= least)
    # Words that copies of one toxic text share always follow the same words; they say nothing.
    lexicon, before = Lexicon(terms), [set() for _ in terms]
    for text in (t for t, bad in zip(texts, toxic) if bad):
        words = WORD.findall(text.lower())
        for word, previous in zip(words, ["", *words]):
            for term in lexicon[word]:
                before[term].add(previous)
    terms = [t for t, contexts in zip(terms, before) if len(contexts) >= least]
    rows, term, share = Lexicon(terms).entries(texts)
    order = np.argsort(term, kind="stable")
    bounds = np.searchsorted(term[order], np.arange(len(terms) + 1))
    unlikely = SURPRISE + np.log(max(len(terms), 1))  # among so many terms, few pass by chance
    chosen: list[tuple[float, str, float]] = []
    for name, start, end in zip(terms, bounds, bounds[1:]):
        own = order[start:end]
        bad, values = toxic[rows[own]], share[own]
        for threshold in np.unique(np.r_[ANY, np.quantile(values, [0.2, 0.4, 0.6, 0.8])]):
            hits, errors = (bad & (values >= threshold)).sum(), (~bad & (values >= threshold)).sum()
            rate, noise = hits / n_toxic, (errors + 0.5) / (n_other + 1)
            if hits >= least and rate >= LEAST_RATIO * noise and surprise(hits, errors, n_toxic, n_other) >= unlikely:
                chosen.append((rate - 3 * noise, name, float(threshold)))
    best: dict[str, float] = {}
    for _, name, threshold in sorted(chosen, key=lambda c: (-c[0], c[1])):
        if len(best) < VOTERS:
            best.setdefault(name, threshold)
    return list(best), np.array(list(best.values()))


def label_model(votes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The probability that each text is toxic, given its votes.

    ``known`` holds 1, 0, or NaN where a text has no label. Expectation maximization estimates how
    often each voter votes in either class; labels enter these rates, not the texts' own
    probabilities. A voter that doesn't vote abstains, as most know one language only; a text on
    which all abstain counts as a vote of its own. Voters that agree more than their class explains
    share their weight, so that repeating a voter adds nothing.
    """
    votes = np.c_[votes, ~votes.any(axis=1)].astype(np.float64)
    unlabelled = np.isnan(known)
    given = np.where(unlabelled, 1 - votes[:, -1], known)
    for _ in range(MODEL_ROUNDS):
        prior = np.clip(given.mean(), 0.001, 0.999)
        if_toxic = (given @ votes + 0.5) / (given.sum() + 1)
        if_clean = ((1 - given) @ votes + 0.5) / ((1 - given).sum() + 1)
        rest = votes - np.outer(given, if_toxic) - np.outer(1 - given, if_clean)
        spread = np.sqrt((rest ** 2).mean(axis=0)) + 1e-9
        agreement = np.clip(rest.T @ rest / len(votes) / np.outer(spread, spread), 0, 1)
        weight = 1 / np.maximum(1, (agreement * (agreement > 0.2)).sum(axis=0))
        odds = np.log(prior / (1 - prior)) + votes @ (weight * np.log(if_toxic / if_clean))
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        given = np.where(unlabelled, posterior, known)
    return posterior


@dataclass
class Classifier:
    """A linear classifier over the voters' shares, each measured against its threshold."""

    terms: list[str]
    thresholds: np.ndarray
    weights: np.ndarray
    base: float

    def inputs(self, shares: np.ndarray) -> np.ndarray:
        return np.minimum(shares / self.thresholds, 2.0)

    def scores(self, shares: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.inputs(shares) @ self.weights + self.base)))


def train(labelled: list[tuple[str, bool]], others: list[str]) -> Classifier:
    """A classifier from labelled texts and texts without labels. Without toxic examples it finds nothing."""
    texts = [text for text, _ in labelled]
    toxic = np.array([bool(bad) for _, bad in labelled], bool)
    terms, thresholds = choose_voters(texts, toxic) if toxic.any() and not toxic.all() else ([], np.zeros(0))
    classifier = Classifier(terms, thresholds, np.zeros(len(terms)), -4.0)
    if not terms:
        return classifier
    shares = Lexicon(terms).shares([*texts, *others])
    wanted = label_model(shares >= thresholds, np.r_[toxic, np.full(len(others), np.nan)])
    x = classifier.inputs(shares).astype(np.float64)
    step = 4 / max(np.linalg.norm(x, 2) ** 2 / len(x), 1e-9)
    ahead = classifier.weights
    for i in range(FIT_ROUNDS):
        wrong = 1 / (1 + np.exp(-(x @ ahead + classifier.base))) - wanted
        classifier.base -= float(wrong.mean())
        after = np.maximum(ahead - step * (x.T @ wrong / len(x) + 1e-5 * ahead), 0)
        ahead = after + i / (i + 3) * (after - classifier.weights)
        classifier.weights = after
    return classifier


def score(text: Column, classifier: Classifier) -> Column:
    """The probability that a text is toxic."""
    lexicon = Lexicon(classifier.terms)

    def of_batch(texts: pa.Array) -> pa.Array:
        parts = [classifier.scores(lexicon.shares(part.to_pylist())) for part in slices(texts)]
        return pa.array(np.concatenate([np.zeros(0), *parts]))

    of_batch.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(of_batch, "double")(F.coalesce(text, F.lit("")))
