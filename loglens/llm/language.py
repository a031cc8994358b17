"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text's bytes in both directions and gives every position
probabilities for the learned languages; a document's probabilities are their mean over all
its bytes. It is trained in numpy, by backpropagation through time, on a bounded sample of
labelled passages, and applied to whole texts inside Spark tasks. Texts are read in
segments of ``SEGMENT`` bytes side by side, so long texts take no longer per byte than short ones.

Texts that are null or hold no letter have the language ``und`` and score 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.batches import slices
from loglens.llm.folds import among_lowest

UNDETERMINED = "und"
HIDDEN = 8
SEGMENT = 128
ROWS = 1024  # segments taken through the network at a time
STEPS, BATCH, RATE = 300, 96, 0.03
# Passages for training: at most so many of each language, of so many characters.
SAMPLE_PASSAGES, PASSAGE_CHARACTERS = 600, 400


def squashed(x: np.ndarray) -> np.ndarray:
    """The logistic function, in place."""
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


@dataclass
class Network:
    """Weights of both directions: of the input bytes, of the state, and of the output."""

    languages: list[str]
    read: np.ndarray  # (2 * 256, 3 * hidden): update gate, reset gate, candidate
    carry: np.ndarray  # (2, hidden, 3 * hidden)
    tell: np.ndarray  # (2, hidden, languages)
    prior: np.ndarray  # (languages,)

    def weights(self) -> list[np.ndarray]:
        return [self.read, self.carry, self.tell, self.prior]

    def states(self, data: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States ``(position, direction, row, hidden)``; the second direction runs from the end."""
        rows, length = data.shape
        n = self.carry.shape[1]
        both = np.stack([data.T, data.T[::-1]], axis=1).astype(np.int32)
        both[:, 1] += 256
        out = np.empty((length, 2, rows, n), np.float32)
        state = np.zeros((2, rows, n), np.float32)
        for t in range(length):
            given = self.read[both[t]]
            carried = state @ self.carry
            gates = squashed(given[..., :2 * n] + carried[..., :2 * n])
            update, reset = gates[..., :n], gates[..., n:]
            candidate = np.tanh(given[..., 2 * n:] + reset * carried[..., 2 * n:])
            if trace is not None:
                trace.append((both[t], state, update, reset, candidate, carried[..., 2 * n:]))
            state = np.add(candidate, update * (state - candidate), out=out[t])
        return out

    def probabilities(self, states: np.ndarray) -> np.ndarray:
        """Probabilities ``(position, row, language)``."""
        told = states[:, 0] @ self.tell[0] + states[::-1, 1] @ self.tell[1] + self.prior
        told -= told.max(axis=-1, keepdims=True)
        np.exp(told, out=told)
        told /= told.sum(axis=-1, keepdims=True)
        return told

    def gradients(self, data: np.ndarray, language: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean loss over all positions that hold a byte."""
        trace: list = []
        states = self.states(data, trace)
        n = self.carry.shape[1]
        wrong = self.probabilities(states)
        wrong[:, np.arange(len(data)), language] -= 1
        wrong *= (data.T != 0)[..., None] / np.float32(max(1, np.count_nonzero(data)))
        sides = np.stack([wrong, wrong[::-1]], axis=1)
        carry, to_read = np.zeros_like(self.carry), np.empty((len(data.T), *states.shape[1:3], 3 * n))
        tell = np.einsum("tdbh,tdbl->dhl", states, sides)
        from_output = sides @ self.tell.transpose(0, 2, 1)
        back = np.zeros_like(states[0])
        for t in reversed(range(len(trace))):
            state, update, reset, candidate, carried = trace[t][1:]
            back = back + from_output[t]
            to_candidate = back * (1 - update) * (1 - candidate ** 2)
            to_update = back * (state - candidate) * update * (1 - update)
            to_reset = to_candidate * carried * reset * (1 - reset)
            to_read[t] = np.concatenate([to_update, to_reset, to_candidate], axis=-1)
            to_carried = np.concatenate([to_update, to_reset, to_candidate * reset], axis=-1)
            carry += state.transpose(0, 2, 1) @ to_carried
            back = back * update + to_carried @ self.carry.transpose(0, 2, 1)
        given = np.stack([step[0] for step in trace]).ravel()
        read = np.stack([np.bincount(given, column, minlength=len(self.read))
                         for column in to_read.reshape(-1, 3 * n).T], axis=1)
        return [read, carry, tell, wrong.sum(axis=(0, 1))]


def segments(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts cut into rows of ``SEGMENT`` bytes, filled up with 0, and each text's number of rows."""
    counts = np.array([-(-len(t) // SEGMENT) for t in texts], np.int64)
    flat = np.zeros(int(counts.sum()) * SEGMENT, np.uint8)
    for text, start in zip(texts, np.cumsum(counts) - counts):
        flat[start * SEGMENT:start * SEGMENT + len(text)] = np.frombuffer(text, np.uint8)
    return flat.reshape(-1, SEGMENT), counts


def train(passages: list[tuple[str, str]], seed: int = 0) -> Network:
    """A network that tells the languages of ``(text, language)`` passages apart."""
    pick = np.random.default_rng(seed)
    languages = sorted({language for _, language in passages})
    data, counts = segments([text.lower().encode() for text, _ in passages])
    known = np.repeat([languages.index(language) for _, language in passages], counts)
    draw = lambda *shape: pick.normal(0, 0.3, shape).astype(np.float32)
    network = Network(languages, draw(512, 3 * HIDDEN), draw(2, HIDDEN, 3 * HIDDEN),
                      draw(2, HIDDEN, len(languages)), np.zeros(len(languages), np.float32))
    if len(languages) < 2:
        return network
    of_language = [np.flatnonzero(known == i) for i in range(len(languages))]
    of_language = [rows for rows in of_language if len(rows)]
    mean = [np.zeros_like(w) for w in network.weights()]
    square = [np.zeros_like(w) for w in network.weights()]
    for step in range(1, STEPS + 1):
        rows = np.concatenate([pick.choice(r, BATCH // len(of_language) + 1) for r in of_language])
        rate = RATE * (1 - (step - 1) / STEPS)
        for w, g, m, s in zip(network.weights(), network.gradients(data[rows], known[rows]), mean, square):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return network


def sample(documents: DataFrame, text_column: str, language_column: str) -> list[tuple[str, str]]:
    """Passages for training, at most ``SAMPLE_PASSAGES`` different ones of each language."""
    text, language = F.col(f"`{text_column}`"), F.col(f"`{language_column}`")
    order = F.xxhash64(text)
    labelled = (documents.where(language.isNotNull() & text.rlike(r"\p{L}"))
                .select(language.alias("language"), order.alias("order"), F.substring(
                    text, F.pmod(order, F.greatest(F.length(text) - PASSAGE_CHARACTERS, F.lit(1)))
                    .cast("int") + 1, F.lit(PASSAGE_CHARACTERS)).alias("passage")))
    # Counts are estimates that may be a few percent off, so half as many again may pass.
    texts = labelled.groupBy("language").agg(F.approx_count_distinct("order").alias("texts")).collect()
    texts = documents.sparkSession.createDataFrame(texts, "language string, texts long")
    some = (labelled.join(F.broadcast(texts), "language")
            .where(among_lowest(F.col("order"), SAMPLE_PASSAGES * 3 // 2, F.col("texts")))
            .select("language", "order", "passage").distinct())
    place = F.row_number().over(Window.partitionBy("language").orderBy("order", "passage"))
    rows = some.withColumn("place", place).where(F.col("place") <= SAMPLE_PASSAGES)
    return sorted((r.passage, r.language) for r in rows.collect())


def identify(text: Column, network: Network) -> Column:
    """``lang`` and ``score`` of a text column; ``score`` is the mean probability of the language."""

    def of_texts(texts: list[str]) -> tuple[list[str], np.ndarray]:
        has_letter = np.array([any(map(str.isalpha, t)) for t in texts], bool)
        data, counts = segments([t.lower().encode() if h else b"" for t, h in zip(texts, has_letter)])
        sums = np.zeros((len(data) + 1, len(network.languages)))
        for start in range(0, len(data), ROWS):
            part = data[start:start + ROWS]
            given = network.probabilities(network.states(part))
            given *= (part.T != 0)[..., None]
            sums[start + 1:start + 1 + len(part)] = given.sum(axis=0)
        ends = np.cumsum(sums, axis=0)[np.cumsum(counts)]
        totals = np.diff(ends, axis=0, prepend=0)
        shares = totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-9)
        best = shares.argmax(axis=1)
        names = [network.languages[b] if h else UNDETERMINED for b, h in zip(best, has_letter)]
        return names, np.where(has_letter, np.clip(shares.max(axis=1), 0, 1), 0.0)

    def of_batch(texts: pa.Array) -> pa.Array:
        names, scores = [], [np.zeros(0)]
        for part in slices(texts):
            some, score = of_texts(part.to_pylist())
            names += some
            scores.append(score)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate(scores))],
                                          names=["lang", "score"])

    of_batch.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    if not network.languages:
        return F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    # Called nondeterministic, so that Spark doesn't run the network again for each filter on its result.
    run = F.arrow_udf(of_batch, "struct<lang:string,score:double>").asNondeterministic()
    return run(F.coalesce(text, F.lit("")))
