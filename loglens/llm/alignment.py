"""Alignment of two tokenizers over a corpus: which tokens of one stand for which of the other.

Both tokenizers cut a text's bytes. Where two tokens end at the same byte, a group ends; all tokens of one side
are linked to all of the other side within a group. How many documents link a pair of token ids tells
usual partners from chance ones, and each document is then judged by how usual its links are.

Counting pairs over a corpus needs more room than a task has, so it is done outside memory. Documents lie in
blocks, and a block hands on each of its pairs once, with its number of documents. Spark deals these records out by
their first id; a task sorts them into compressed runs and merges the runs through a heap. Records then come ordered
by first id, so when an id ends, the counts of all its pairs and the highest of them are known, and go back to
the blocks they came from. A pair that every document holds is one record a block, not one a document.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import re
import tempfile
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.batches import ranges, slices
from loglens.sources.workspace import stored

BYTE_RANKS, BYTE_TOKENIZER, PIECES = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"
# The split pattern of the byte-level vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The rank encoder's pattern matcher runs out of stack on white space of this length.
LONG_SPACE = re.compile(r"\s{5000}")

BLOCK_RECORDS = 2_000_000  # pairs of a block's documents, which one task holds at once
RUN_RECORDS = 1_000_000  # records sorted in memory at once
MOST_RUNS = 64
FRAME_RECORDS = 1 << 15
GROUP_LINKS = 1 << 12  # larger groups are linked by different ids instead of by tokens

DOCUMENT = ("n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<int>, "
            "links array<long>")


class Tokenizers:
    """A byte-level (a) and a word-piece (b) tokenizer, and the bytes of their tokens."""

    def __init__(self, folder: str):
        self.folder = folder

    def __getstate__(self) -> dict:
        return {"folder": self.folder}  # each Python worker loads its own

    @cached_property
    def ranks(self) -> dict[bytes, int]:
        with open(os.path.join(self.folder, BYTE_RANKS), "rb") as lines:
            return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}

    @cached_property
    def by_rank(self):
        import tiktoken
        return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def byte_tokenizer(self):
        from tokenizers import Tokenizer
        found = Tokenizer.from_file(os.path.join(self.folder, BYTE_TOKENIZER))
        found.encode_special_tokens = True
        return found

    @cached_property
    def pieces(self):
        import sentencepiece
        return sentencepiece.SentencePieceProcessor(model_file=os.path.join(self.folder, PIECES))

    @cached_property
    def a_bytes(self) -> list[bytes]:
        return sorted(self.ranks, key=self.ranks.get)

    @cached_property
    def b_bytes(self) -> list[bytes]:
        read = lambda i: (bytes([int(self.pieces.id_to_piece(i)[3:5], 16)]) if self.pieces.is_byte(i)
                          else self.pieces.id_to_piece(i).replace("▁", " ").encode())
        return [read(i) for i in range(self.pieces.vocab_size())]

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """Both sides' ids for a space and ``text``; none if either side's tokens don't spell that."""
        if not text:
            return [], []
        spaced = " " + text
        a = (self.byte_tokenizer.encode(spaced, add_special_tokens=False).ids if LONG_SPACE.search(spaced)
             else self.by_rank.encode_ordinary(spaced))
        b = self.pieces.encode(text)
        spelled = spaced.encode()
        if any(b"".join(map(table.__getitem__, ids)) != spelled
               for table, ids in ((self.a_bytes, a), (self.b_bytes, b))):
            return [], []
        return a, b

    @cached_property
    def lengths(self) -> tuple[np.ndarray, np.ndarray]:
        return tuple(np.array([len(t) for t in table], np.int64) for table in (self.a_bytes, self.b_bytes))

    @cached_property
    def digits(self) -> np.ndarray:
        """The decimal digits of every id, in rows filled up with zero bytes."""
        most = max(len(self.a_bytes), len(self.b_bytes))
        return np.array([str(i) for i in range(most)], "S").view(np.uint8).reshape(most, -1)


def _distinct(keys: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, with the links of each added up."""
    order = np.argsort(keys, kind="stable")
    keys, links = keys[order], links[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(links, first) if len(first) else links


def _written(tokenizers: Tokenizers, a, b, a_group, b_group, a_last, b_last, a_first, b_first) -> tuple:
    """All groups as text (``a1,a2|b1;...``), and where each token of b ends in it."""
    a_place = np.arange(len(a)) + b_first[a_group]
    b_place = np.arange(len(b)) + a_first[b_group + 1]
    text = np.zeros((len(a) + len(b), tokenizers.digits.shape[1] + 1), np.uint8)
    text[a_place, :-1], text[b_place, :-1] = tokenizers.digits[a], tokenizers.digits[b]
    text[a_place, -1] = np.where(a_last, ord("|"), ord(","))
    text[b_place, -1] = np.where(b_last, ord(";"), ord(","))
    used = text != 0
    return text[used].tobytes(), np.cumsum(used.sum(axis=1))[b_place]


def align(texts: list[str | None], tokenizers: Tokenizers) -> list[np.ndarray | list]:
    """The columns of ``DOCUMENT`` for some texts; ``pairs`` and ``links`` as flat arrays with their sizes first."""
    encoded = [tokenizers.encode(text) for text in texts]
    n_a, n_b = (np.array([len(x[side]) for x in encoded], np.int64) for side in (0, 1))
    a, b = (np.fromiter((i for x in encoded for i in x[side]), np.int64) for side in (0, 1))
    del encoded
    a_end, b_end = np.cumsum(tokenizers.lengths[0][a]), np.cumsum(tokenizers.lengths[1][b])
    # Texts lie one after another, so each text's last tokens end together as well.
    ends = np.zeros((2, (a_end[-1] if len(a) else 0) + 1), bool)
    ends[0, a_end], ends[1, b_end] = True, True
    a_last, b_last = ends[1, a_end], ends[0, b_end]
    a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
    a_first, b_first = (np.append(0, np.flatnonzero(last) + 1) for last in (a_last, b_last))
    a_size, b_size = np.diff(a_first), np.diff(b_first)
    group_text = np.repeat(np.arange(len(texts)), n_a)[a_first[:-1]]
    links = a_size * b_size

    # Every token of a meets every token of b in its group.
    small = links <= GROUP_LINKS
    token = np.flatnonzero(small[a_group])
    group = a_group[token]
    partner = ranges(b_first[group], b_size[group])
    token, group = np.repeat(token, b_size[group]), np.repeat(group, b_size[group])
    # Ids are below 2^31 together, and so leave room for the text's number.
    keys = [group_text[group] << 31 | a[token] * len(tokenizers.b_bytes) + b[partner]]
    counts = [np.ones(len(keys[0]), np.int64)]
    for i in np.flatnonzero(~small):
        (a_ids, a_n), (b_ids, b_n) = (np.unique(ids[first[i]:first[i + 1]], return_counts=True)
                                      for ids, first in ((a, a_first), (b, b_first)))
        keys.append((group_text[i] << 31 | a_ids[:, None] * len(tokenizers.b_bytes) + b_ids).ravel())
        counts.append((a_n[:, None] * b_n).ravel())
    keys, counts = _distinct(np.concatenate(keys), np.concatenate(counts))

    text, token_end = _written(tokenizers, a, b, a_group, b_group, a_last, b_last, a_first, b_first)
    stop = np.cumsum(n_b)
    digests, start = [], 0
    for i in range(len(texts)):
        end = int(token_end[stop[i] - 1]) if n_b[i] else start
        digests.append(hashlib.sha256(text[start:end - 1]).hexdigest() if n_b[i] else "")
        start = end
    per_text = lambda x: np.bincount(group_text, x, len(texts)).astype(np.int64)
    sizes = np.searchsorted(keys >> 31, np.arange(len(texts) + 1))
    return [n_a, n_b, per_text(np.ones(len(links))), per_text(links), digests, sizes, keys & (1 << 31) - 1, counts]


def _documents(documents: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """Every document's alignment, in blocks of documents that one task can hold."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            done = 0
            for texts in slices(batch["text"]):
                *columns, sizes, pairs, links = align(texts.to_pylist(), tokenizers)
                if held and held + len(pairs) > BLOCK_RECORDS:
                    block, held = block + 1, 0
                held += len(pairs)
                offsets = pa.array(sizes, pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x, kind))
                         for x, kind in ((pairs, pa.int32()), (links, pa.int64()))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(texts), block)), batch["doc_id"].slice(done, len(texts)),
                     *map(pa.array, columns[:4]), pa.array(columns[4], pa.string()), *lists],
                    ["block", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "links"])
                done += len(texts)

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(read, f"block long, doc_id {doc_id}, {DOCUMENT}")


class Run:
    """Sorted records in compressed frames; a long run leaves memory for a nameless temporary file."""

    def __init__(self, records: Iterable[tuple] = ()):
        self.file = tempfile.SpooledTemporaryFile(max_size=4 << 20)
        records = iter(records)
        while frame := list(islice(records, FRAME_RECORDS)):
            self.add(np.array(frame, np.int64))

    def add(self, records: np.ndarray) -> None:
        for start in range(0, len(records), FRAME_RECORDS):
            frame = zstandard.compress(np.ascontiguousarray(records[start:start + FRAME_RECORDS].T).tobytes(), 1)
            self.file.write(len(frame).to_bytes(8, "little") + frame)

    def __iter__(self) -> Iterator[tuple[int, int, int]]:
        self.file.seek(0)
        while size := self.file.read(8):
            frame = zstandard.decompress(self.file.read(int.from_bytes(size, "little")))
            yield from zip(*np.frombuffer(frame, np.int64).reshape(3, -1).tolist())
        self.file.close()


def sorted_records(arrays: Iterable[np.ndarray]) -> Iterator[tuple[int, int, int]]:
    """All rows of the arrays in order, holding few of them in memory at once."""
    runs, held, n = [], [], 0

    def run(arrays: list[np.ndarray]) -> Run:
        records, found = np.concatenate(arrays), Run()
        found.add(records[np.lexsort(records.T[::-1])])
        return found

    for array in arrays:
        held.append(array)
        n += len(array)
        if n >= RUN_RECORDS:
            runs.append(run(held))
            held, n = [], 0
        if len(runs) == MOST_RUNS:
            runs = [Run(heapq.merge(*runs))]
    return heapq.merge(*runs, *([run(held)] if held else []))


def weigh(records: Iterator[tuple[int, int, int]], n_b: int) -> Iterator[tuple[int, int, int, bool]]:
    """``block, pair, count, best`` for sorted records of ``pair, block, documents``.

    ``count`` is a pair's documents in all blocks, ``best`` whether no other pair of its first id has more.
    """
    for _, same_a in groupby(records, key=lambda record: record[0] // n_b):
        counts = {}

        def counted() -> Iterator[tuple[int, int, int]]:
            for record in same_a:
                counts[record[0]] = counts.get(record[0], 0) + record[2]
                yield record

        waiting = Run(counted())
        most = max(counts.values())
        for pair, block, _ in waiting:
            yield block, pair, counts[pair], counts[pair] == most


def _weights(found: DataFrame, n_b: int) -> DataFrame:
    """For each block and each of its pairs how many documents of the corpus link it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = weigh(sorted_records(np.stack([c.to_numpy() for c in batch.columns], axis=1).astype(np.int64)
                                    for batch in batches), n_b)
        while some := list(islice(rows, FRAME_RECORDS)):
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*some))], ["block", "pair", "count", "best"])

    records = found.select("block", F.explode("pairs").alias("pair")).groupBy("pair", "block").count()
    dealt = records.repartition(F.floor(F.col("pair") / n_b))
    return dealt.mapInArrow(count, "block long, pair long, count long, best boolean")


def _judge(documents: pa.Table, weights: pa.Table) -> pa.Table:
    """Add ``n_best`` and ``count_sum`` to a block's documents."""
    weights = weights.sort_by("pair")
    pairs, links = (documents[c].combine_chunks() for c in ("pairs", "links"))
    ends = np.append(0, np.cumsum(pairs.value_lengths().to_numpy(zero_copy_only=False)))
    at = np.searchsorted(weights["pair"].to_numpy(), pairs.flatten().to_numpy())
    links = links.flatten().to_numpy()
    for name, weight in (("n_best", "best"), ("count_sum", "count")):
        value = weights[weight].to_numpy().astype(np.int64)[at] * links
        sums = np.append(0, np.cumsum(value))[ends]
        documents = documents.append_column(name, pa.array(np.diff(sums)))
    return documents.drop_columns(["block", "pairs", "links"])


def compare(documents: DataFrame, folder: str) -> DataFrame:
    """Per document how its two tokenizations align, with the public vocabularies in ``folder``.

    Returns ``doc_id, n_a, n_b, n_groups, n_links, groups_sha256, n_best, count_sum``. ``n_best`` counts links whose
    pair is the most frequent of its byte-level id in the corpus, ties included; ``count_sum`` adds up, over all
    links, how many documents hold the pair. The digest is of all groups, written ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and those that a tokenizer doesn't give back byte by byte, have zeros and an empty digest.
    Repeated rows are documents of their own. Other columns are ignored. An empty table gives no rows.
    """
    tokenizers = Tokenizers(folder)
    found = stored(_documents(documents, tokenizers), "alignment")
    weights = _weights(found, len(tokenizers.b_bytes))
    doc_id = found.schema["doc_id"].dataType.simpleString()
    return found.groupBy("block").cogroup(weights.groupBy("block")).applyInArrow(
        _judge, f"doc_id {doc_id}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                "n_best long, count_sum long")
