"""Ranked lexical search: the best documents for each item of a query table, exactly.

Every document is scored by the terms it shares with an item, weighted by their rarity and damped by its
length. The search goes term by term, rarest first, and keeps one accumulator for each document it
has met. Once the terms that are left can't lift a new document to the k-th best score so far, it opens no
more accumulators; those that are open are still brought up to date, so final scores are exact.

Documents are counted once, keeping only terms that some item has. Each task then searches its own documents
and hands on its best k for every item, so neither a frequent term nor a long list of copies meets in one task.
Items are searched in blocks whose terms fit a task's memory.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.batches import slices
from loglens.sources.workspace import stored

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Terms of the items searched at once; more items take more passes over the documents.
TERMS_AT_ONCE = 250_000
PIECE_BYTES = 1 << 20
# UTF-8 bytes: letters lower-cased, digits and all non-ASCII kept, everything else a space.
_FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def count_terms(text: bytes) -> Counter:
    """How often each term occurs in a UTF-8 text. Long texts are counted piece by piece."""
    found, start = Counter(), 0
    while start < len(text):
        end = start + PIECE_BYTES
        while end < len(text) and _FOLDED[text[end]] != 32:
            end += 1
        found.update(text[start:end].translate(_FOLDED).split())
        start = end
    return found


def item_terms(items: DataFrame) -> DataFrame:
    """``item_id, terms``: the different terms of each item, over all rows that share its id."""
    terms = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(TERM), F.lit(0))
    return (items.where("text is not null").groupBy("item_id")
            .agg(F.array_distinct(F.flatten(F.collect_list(terms))).alias("terms")))


def _postings(documents: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document: its length in terms, and which of the numbered terms it has, how often."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in slices(batch["text"].cast(pa.binary())):
                lengths, sizes, terms, counts = [], [0], [], []
                for text in texts:
                    found = count_terms(text.as_buffer().to_pybytes() if text.is_valid else b"")
                    lengths.append(found.total())
                    known = found.keys() & numbers.keys()
                    terms.extend(map(numbers.__getitem__, known))
                    counts.extend(map(found.__getitem__, known))
                    sizes.append(len(terms))
                offsets = pa.array(sizes, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(done, len(texts)), pa.array(lengths, pa.int64()),
                     pa.ListArray.from_arrays(offsets, pa.array(terms, pa.int32())),
                     pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int64()))],
                    ["doc_id", "length", "terms", "counts"])
                done += len(texts)

    doc_id = documents.select("doc_id").schema[0].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        count, f"doc_id {doc_id}, length long, terms array<int>, counts array<long>")


class Shard:
    """Some documents, with the gain that each term gives them."""

    def __init__(self, batch: pa.RecordBatch, n_documents: int, n_terms: int):
        self.ids = batch["doc_id"]
        self.size = len(self.ids)
        order = pc.sort_indices(self.ids, null_placement="at_end").to_numpy()
        self.place = np.empty(self.size, np.int64)  # of a document in the order of ids
        self.place[order] = np.arange(self.size)
        sizes = pc.list_value_length(batch["terms"]).to_numpy(zero_copy_only=False)
        document = np.repeat(np.arange(self.size), sizes)
        # Python's integers, as the product can exceed 64 bits.
        damping = np.array([10 + 90 * n * n_documents // n_terms for n in batch["length"].to_pylist()], np.int64)
        terms, counts = batch["terms"].flatten().to_numpy(), batch["counts"].flatten().to_numpy()
        by_term = np.argsort(terms, kind="stable")
        self.terms, starts = np.unique(terms[by_term], return_index=True)
        self.starts = np.append(starts, len(terms))
        self.documents, counts = document[by_term], counts[by_term]
        self.gains = 1_000_000_000 * counts // (1000 * counts + 8 * damping[self.documents])
        self.most = np.maximum.reduceat(self.gains, starts) if len(terms) else self.gains

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents for ``terms``, which come rarest first, and their scores.

        ``floor`` is a score that ``k`` documents elsewhere have reached already.
        """
        at = np.searchsorted(self.terms, terms)
        here = at < len(self.terms)
        here[here] = self.terms[at[here]] == terms[here]
        at, weights = at[here], weights[here]
        left = np.cumsum((weights * self.most[at])[::-1])[::-1]  # what this and later terms can add
        scores, met, opening = np.zeros(self.size, np.int64), np.zeros(self.size, bool), True
        for i, term in enumerate(at):
            where = slice(self.starts[term], self.starts[term + 1])
            documents, gains = self.documents[where], self.gains[where] * weights[i]
            if opening and i:
                partial = scores[met]
                reached = np.partition(partial, -k)[-k] if len(partial) >= k else 0
                opening = left[i] >= max(reached, floor)
            if opening:
                met[documents] = True
            else:
                known = met[documents]
                documents, gains = documents[known], gains[known]
            scores[documents] += gains  # a document occurs once per term
        found = np.flatnonzero(scores >= max(floor, 1))
        if len(found) > k:
            found = found[scores[found] >= np.partition(scores[found], -k)[-k]]
        found = found[np.lexsort((self.place[found], -scores[found]))][:k]
        return found, scores[found]


def _best(postings: DataFrame, items: list[tuple[np.ndarray, np.ndarray]], n_documents: int, n_terms: int,
          k: int) -> DataFrame:
    """Every task's best documents for each item, ``items`` being their terms and weights."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, id_type = [[] for _ in items], None
        for batch in batches:
            shard = Shard(batch, n_documents, n_terms)
            id_type = shard.ids.type
            for held, (terms, weights) in zip(best, items):
                floor = held[-1][0] if len(held) == k else 0
                found, scores = shard.search(terms, weights, k, floor)
                held.extend(zip(scores.tolist(), shard.ids.take(pa.array(found)).to_pylist()))
                held.sort(key=lambda x: (-x[0], x[1] is None, x[1]) if x[1] is not None else (-x[0], True))
                del held[k:]
        if id_type is not None:
            rows = [(item, *x) for item, held in enumerate(best) for x in held]
            item, score, doc_id = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(item, pa.int32()), pa.array(doc_id, id_type), pa.array(score, pa.int64())],
                ["item", "doc_id", "score"])

    doc_id = postings.schema["doc_id"].dataType.simpleString()
    return postings.mapInArrow(search, f"item int, doc_id {doc_id}, score long")


def _search_block(documents: DataFrame, items: DataFrame, k: int) -> DataFrame:
    queries = sorted(items.collect(), key=str)
    names = sorted({term for q in queries for term in q.terms})
    postings = stored(_postings(documents, {name.encode(): i for i, name in enumerate(names)}), "postings")
    n_documents, n_terms = postings.where("length > 0").agg(F.count("*"), F.sum("length")).first()
    holding = np.zeros(len(names), np.int64)
    for term, n in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weight = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1))) for n in holding.tolist()],
                      np.int64)
    number = {name: i for i, name in enumerate(names)}
    prepared = []
    for query in queries:
        terms = np.array(sorted(number[t] for t in query.terms), np.int64)
        terms = terms[np.argsort(holding[terms], kind="stable")]
        prepared.append((terms, weight[terms]))
    found = _best(postings, prepared, n_documents, n_terms or 1, k)
    item_id = items.schema["item_id"].dataType.simpleString()
    ids = documents.sparkSession.createDataFrame([(i, q.item_id) for i, q in enumerate(queries)],
                                                 f"item int, item_id {item_id}")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(ids, "item").select("item_id", "rank", "doc_id", "score")


def search(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best of all documents for each item, best first.

    Terms are runs of letters, digits and non-ASCII characters; only A to Z are lower-cased. Documents that
    share no term of any weight with an item aren't listed, and equal scores go by ``doc_id``, null last.

    Null and empty texts have no terms. Repeated documents are ranked each on their own; rows of
    ``items`` with the same id are one item. Other columns are ignored. Empty tables give no rows.
    """
    terms = stored(item_terms(items), "items")
    total = terms.agg(F.sum(F.size("terms"))).first()[0] or 0
    blocks = max(1, math.ceil(total / TERMS_AT_ONCE))
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    return reduce(DataFrame.unionAll, (_search_block(documents, terms.where(block == b), k) for b in range(blocks)))
