"""Credentials in texts, told apart from published examples by who uses them.

Every text is searched for assigned secrets, access keys, long hexadecimal strings
and other long random-looking strings. The hash of each value found is then counted
over the whole corpus by the distinct repositories and owners that hold it: a value
that many owners share is a published example, one that stays with a few owners looks
live. Random-looking strings without any other sign count as secrets only if they look live.

A null text counts as empty. Null owners and repositories aren't counted; a value with no known
owner looks live. Repeated rows are reported as often as they come, and don't make a value more common.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from loglens.llm.batches import slices
from loglens.llm.components import kept
from loglens.llm.rows import row_key

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE)
# Any run of a kind's characters is taken whole, so the least length can stand in the pattern.
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEXADECIMAL = re.compile(r"[0-9a-f]{24,}")
RANDOM = re.compile(r"[A-Za-z0-9+/_-]{24,}")
LEAST_ASSIGNED = 6
KINDS = ("assign", "access", "hex", "random")
# A value held by this many owners or more is taken for a published example.
EXAMPLE_OWNERS = 3

SPAN = "struct<start:int,kind:string,end:int,value:long>"


def looks_random(value: str) -> bool:
    """Mixed letters of both cases and several digits, not a word, path or number."""
    return (sum(c.isdigit() for c in value) >= 4 and any(c.isupper() for c in value)
            and any(c.islower() for c in value) and len(set(value)) >= 12)


def candidates(text: str) -> list[tuple[int, str, int, str]]:
    """``start, kind, end, value`` of everything in a text that may be a secret, in order."""
    found = [(m.start(), 0, m.end(), m[2]) for m in ASSIGNMENT.finditer(text)
             if len(m[2]) >= LEAST_ASSIGNED]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEXADECIMAL.finditer(text)]
    known = list(found)
    found += [(m.start(), 3, m.end(), m[0]) for m in RANDOM.finditer(text)
              if looks_random(m[0]) and not any(a < m.end() and m.start() < b for a, _, b, _ in known)]
    return [(start, KINDS[kind], end, value) for start, kind, end, value in sorted(found)]


def find(text: Column) -> Column:
    """The candidates of a text column, each value as a hash."""

    def find_batch(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(texts):
            out += [[{"start": s, "kind": k, "end": e,
                      "value": xxh3_64_intdigest(v) - (1 << 63)} for s, k, e, v in candidates(t)]
                    for t in part.to_pylist()]
        return pa.array(out, pa.list_(pa.struct(
            [("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32()), ("value", pa.int64())])))

    find_batch.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(find_batch, f"array<{SPAN}>")(F.coalesce(text, F.lit("")))


def scan(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
         owner_column: str = "source", repository_column: str = "doc_id",
         example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """``doc_id, row, spans`` for every row of ``documents``.

    ``row`` is the row's key (see ``rows.row_key``). No two kinds start at one place, as their
    first letters differ. ``spans`` holds ``start, kind, end, owners,
    repositories, live`` in order; positions are in characters, the end exclusive.
    """
    doc_id, text = F.col(f"`{id_column}`"), F.col(f"`{text_column}`")
    rows = kept(documents.select(
        doc_id.alias("doc_id"), row_key(doc_id, text).alias("row"),
        F.col(f"`{owner_column}`").alias("owner"),
        F.col(f"`{repository_column}`").alias("repository"), find(text).alias("found")))
    single = (rows.where(F.size("found") > 0)
              .select("row", "owner", "repository", F.explode("found").alias("span")))
    use = single.groupBy(F.col("span.value").alias("value")).agg(
        F.countDistinct("owner").alias("owners"), F.countDistinct("repository").alias("repositories"))
    judged = (single.select("row", "span", F.col("span.value").alias("value")).join(use, "value")
              .withColumn("live", F.col("owners") < example_owners)
              .where("live or span.kind != 'random'"))
    spans = judged.groupBy("row").agg(F.array_sort(F.collect_set(F.struct(
        "span.start", "span.kind", "span.end", "owners", "repositories", "live"))).alias("spans"))
    none = F.array().cast(spans.schema["spans"].dataType)
    return (rows.select("doc_id", "row").join(spans, "row", "left")
            .select("doc_id", "row", F.coalesce("spans", none).alias("spans")))


def written(spans: Column) -> Column:
    """Spans as text: ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with the live-looking spans replaced by ``mark``; overlapping spans become one."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(so_far: Column, span: Column) -> Column:
        gap = F.substring(text, so_far["at"] + 1, span["start"] - so_far["at"])
        fresh = span["start"] >= so_far["at"]
        return F.struct(
            F.when(fresh, F.concat(so_far["done"], gap, F.lit(mark))).otherwise(so_far["done"]).alias("done"),
            F.greatest(so_far["at"], span["end"]).alias("at"))

    live = F.filter(spans, lambda s: s["live"])
    return F.when(F.size(live) == 0, text).otherwise(F.aggregate(
        live, start, step, lambda end: F.concat(
            end["done"], F.substring(text, end["at"] + 1, F.length(text)))))
