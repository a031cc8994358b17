"""Byte-pair encoding and decoding of whole texts with a public vocabulary file.

The vocabulary is a ``tokenizers`` JSON file of the kind that lower-cases text,
drops white space and marks word ends with a suffix. Encoding splits a text at
white space, and encodes each distinct chunk once: the symbols of all new words
lie in one flat array, and every round merges the lowest-ranked pair of every word
at once. Pair ranks are found by binary search over the sorted pair keys.

A null text is encoded like an empty one, to no tokens. A null list of ids decodes to null.
"""

from __future__ import annotations

import hashlib
import json
import re
import unicodedata
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from loglens.llm.batches import ranges, slices

NEVER = np.iinfo(np.int32).max
# Characters that str.split() takes for white space and the vocabulary's pattern doesn't.
SEPARATORS = re.compile("[\x1c-\x1f]")
# Distinct chunks whose ids a task keeps; beyond it the memory starts afresh.
REMEMBERED_CHUNKS = 300_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Vocabulary:
    """Symbols, merge ranks and special tokens of one vocabulary file."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            data = file.read()
        self.digest = hashlib.sha256(data).hexdigest()
        content = json.loads(data)
        model, added = content["model"], content["added_tokens"]
        ids, suffix = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in added}
        self.tokens = [""] * (max(*ids.values(), *self.special.values()) + 1)
        for token, i in chain(ids.items(), self.special.items()):
            self.tokens[i] = token
        self.pattern = content["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        characters = byte_characters()
        self.inner = np.array([ids[c] for c in characters], np.int32)
        self.final = np.array([ids[c + suffix] for c in characters], np.int32)

        left, right, self.merged = np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in model["merges"]], np.int64).T
        self.size = len(self.tokens)
        keys = left * self.size + right
        self.rank_of_key = np.argsort(keys, kind="stable").astype(np.int32)
        self.keys = keys[self.rank_of_key]
        # A merge whose product takes part in an earlier-ranked merge: that one goes first, so
        # such a merge is done one place at a time.
        first_use = np.full(self.size, NEVER, np.int64)
        order = np.arange(len(keys))
        np.minimum.at(first_use, left, order)
        np.minimum.at(first_use, right, order)
        self.one_by_one = first_use[self.merged] < order
        self.merged = self.merged.astype(np.int32)

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Vocabulary) and self.digest == other.digest

    def __hash__(self) -> int:
        return hash(self.digest)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of symbols, ``NEVER`` for pairs that don't merge."""
        wanted = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.rank_of_key[at], NEVER)


def merge_words(vocabulary: Vocabulary, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of non-empty words, one word after another, and each word's number of ids."""
    sizes = np.array([len(w) for w in words], np.int64)
    data = np.frombuffer(b"".join(words), np.uint8)
    symbols = vocabulary.inner[data]
    last = np.cumsum(sizes) - 1
    symbols[last] = vocabulary.final[data[last]]
    counts, done = np.zeros(len(words), np.int64), []

    word = np.arange(len(words))  # the words still merging
    rank = np.full(len(symbols), NEVER, np.int32)
    rank[:-1] = vocabulary.ranks(symbols[:-1], symbols[1:])
    rank[last] = NEVER
    while len(word):
        starts = np.cumsum(sizes) - sizes
        best = np.minimum.reduceat(rank, starts)
        ended = best == NEVER
        if ended.any():
            out = np.repeat(ended, sizes)
            counts[word[ended]] = sizes[ended]
            done.append((word[ended], symbols[out]))
            symbols, rank = symbols[~out], rank[~out]
            word, sizes, best = word[~ended], sizes[~ended], best[~ended]
            if not len(word):
                break
        hits = np.flatnonzero(rank == np.repeat(best, sizes))
        owner = np.searchsorted(np.cumsum(sizes), hits, side="right")
        # Of overlapping places (aaa), every second one merges, from the left.
        place = np.arange(len(hits))
        opens = np.r_[True, np.diff(hits) != 1]
        keep = (place - np.maximum.accumulate(np.where(opens, place, 0))) % 2 == 0
        keep &= ~vocabulary.one_by_one[best[owner]] | np.r_[True, np.diff(owner) != 0]
        hits, owner = hits[keep], owner[keep]

        symbols[hits] = vocabulary.merged[best[owner]]
        stays = np.ones(len(symbols), bool)
        stays[hits + 1] = False
        symbols, rank = symbols[stays], rank[stays]
        sizes = sizes - np.bincount(owner, minlength=len(sizes))
        hits -= np.arange(len(hits))
        ends = np.cumsum(sizes) - 1
        firsts = ends - sizes + 1
        touched = np.zeros(len(symbols), bool)
        touched[hits] = True
        touched[hits[hits > firsts[owner]] - 1] = True
        changed = np.flatnonzero(touched)
        follows = np.minimum(changed + 1, len(symbols) - 1)
        rank[changed] = vocabulary.ranks(symbols[changed], symbols[follows])
        rank[ends] = NEVER

    order = np.concatenate([w for w, _ in done])
    flat = np.concatenate([s for _, s in done])
    begins = np.empty(len(words), np.int64)
    begins[order] = np.cumsum(counts[order]) - counts[order]
    return flat[ranges(begins, counts)], counts


class Numbers(dict):
    """Numbers chunks in the order they first appear, and lists those not encoded yet."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, chunk: str) -> int:
        self.new.append(chunk)
        number = self[chunk] = len(self)
        return number


class Encoder:
    """Encodes texts, remembering the ids of the chunks between white space."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.pieces = regex.compile(vocabulary.pattern).findall
        self.specials = re.compile("(" + "|".join(map(re.escape, vocabulary.special)) + ")")
        self.forget()

    def forget(self) -> None:
        self.known = Numbers()
        self.begins, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    @staticmethod
    def chunks(text: str) -> list[str]:
        if SEPARATORS.search(text):
            return regex.findall(r"\S+", text)
        return (text.lower() if text.isascii() and "<|" not in text else text).split()

    def words(self, chunk: str) -> list[str]:
        """The words of a chunk; special tokens stay as they are."""
        if "<|" in chunk:
            parts = self.specials.split(chunk)
            if len(parts) > 1:
                return [w for part in parts
                        for w in ([part] if part in self.vocabulary.special else self.words(part))]
        if not chunk.isascii():
            # Lower case is taken character by character, without the form for a final sigma.
            chunk = unicodedata.normalize("NFC", chunk).replace("Σ", "σ")
        chunk = chunk.lower()
        return [chunk] if chunk.isalpha() else self.pieces(chunk)

    def learn(self) -> None:
        """Encode the chunks not seen before."""
        chunks, self.known.new = self.known.new, []
        words = [self.words(c) for c in chunks]
        flat = list(chain.from_iterable(words))
        ids, counts = np.zeros(0, np.int32), np.zeros(0, np.int64)
        if flat:
            ids, counts = merge_words(self.vocabulary, [w.encode() for w in flat])
            special = [i for i, w in enumerate(flat) if w in self.vocabulary.special]
            if special:  # one id instead of those of its letters
                begins = np.cumsum(counts) - counts
                ids[begins[special]] = [self.vocabulary.special[flat[i]] for i in special]
                shown = counts.copy()
                shown[special] = 1
                ids, counts = ids[ranges(begins, shown)], shown
        ends = np.r_[0, np.cumsum(counts)][np.cumsum([len(w) for w in words], dtype=np.int64)]
        begins = np.r_[0, ends[:-1]]
        self.begins = np.r_[self.begins, begins + len(self.ids)]
        self.counts = np.r_[self.counts, ends - begins]
        self.ids = np.r_[self.ids, ids]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one text after another, and each text's number of ids."""
        if len(self.known) > REMEMBERED_CHUNKS:
            self.forget()
        chunks = [self.chunks(t) for t in texts]
        sizes = np.array([len(c) for c in chunks], np.int64)
        at = np.fromiter(map(self.known.__getitem__, chain.from_iterable(chunks)), np.int64,
                         int(sizes.sum()))
        if self.known.new:
            self.learn()
        ids = self.ids[ranges(self.begins[at], self.counts[at])]
        ends = np.r_[0, np.cumsum(self.counts[at])][np.cumsum(sizes)]
        return ids, np.diff(np.r_[0, ends])


@lru_cache(maxsize=1)
def worker_encoder(vocabulary: Vocabulary) -> Encoder:
    """The encoder that a Python worker keeps from task to task."""
    return Encoder(vocabulary)


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """The token ids of a text column, as an array of integers."""

    def encode_batch(texts: pa.Array) -> pa.Array:
        encoder, out = worker_encoder(vocabulary), []
        for part in slices(texts):
            ids, counts = encoder.encode(part.to_pylist())
            offsets = np.r_[0, np.cumsum(counts)].astype(np.int32)
            out.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids)))
        return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int32()))

    encode_batch.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(encode_batch, "array<int>")(F.coalesce(text, F.lit("")))


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """The text of a column of token ids: their tokens, joined by spaces."""
    tokens = vocabulary.tokens

    def decode_batch(ids: pa.Array) -> pa.Array:
        shown = pa.array(tokens).take(ids.flatten())
        lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        offsets = pa.array(np.r_[0, np.cumsum(lengths)].astype(np.int32))
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, shown), " ")
        return pc.if_else(pc.is_valid(ids), joined, None)

    decode_batch.__annotations__ = {"ids": pa.Array, "return": pa.Array}
    return F.arrow_udf(decode_batch, "string")(ids)
