"""Counters, address counts and rankings over the classified event table.

All counters of all four modes come out of a single aggregation: each counter
is a conditional count, so one scan feeds every mode, the partial aggregate
runs map-side in the scan's stage, and only one small buffer per task crosses
the shuffle. Address counts aggregate map-side too, so a hot address costs one
row per task before the shuffle, not one row per event. Rankings use
``TakeOrderedAndProject`` (global top k) or a window group limit (top k per
group), which both keep only k rows per task before any exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens import MODE_BITS, MODES
from loglens.functions.cache import expression_cache
from loglens.operators.events import event_address

SUMMARY_COUNTERS = ["total", "parsed", "info", "warn", "error", "critical", "http_4xx",
                    "http_5xx", "security", "performance"]


def _count_if(cond: Column, rows: str | None = None) -> Column:
    """How many rows meet ``cond``; ``rows`` names a column that says for how many each row stands."""
    if rows is None:
        return F.count_if(F.coalesce(cond, F.lit(False)))
    return F.coalesce(F.sum(F.when(cond, F.col(rows))), F.lit(0))


def _matched(mode: str) -> Column:
    base = F.col("parsed") & (F.col("event_types") != 0)
    if mode == "full":
        return base
    return base & (F.col("event_types").bitwiseAND(MODE_BITS[mode]) != 0)


def _apache_status(low: int, high: int) -> Column:
    return (F.col("format") == "apache") & F.col("parsed") & F.col("status_code").between(low, high)


def _mode_counters(mode: str, rows: str | None = None) -> dict[str, Column]:
    """Severity buckets and category counts of one mode, as aggregate expressions."""
    m = _matched(mode)
    sev = F.col("severity")
    types = F.col("event_types")
    conditions = {
        "info": sev.isin(0, 1), "warn": sev == 2, "error": sev == 3, "critical": ~sev.isin(0, 1, 2, 3),
        "security": types.bitwiseAND(1) != 0, "performance": types.bitwiseAND(2) != 0}
    return {name: _count_if(m & condition, rows) for name, condition in conditions.items()}


def _shared_counters(rows: str | None = None) -> dict[str, Column]:
    """Counters every mode shares: they ignore the mode on purpose."""
    return {
        "total": _count_if(F.lit(True), rows),
        "parsed": _count_if(F.col("parsed"), rows),
        "http_4xx": _count_if(_apache_status(400, 499), rows),
        "http_5xx": _count_if(_apache_status(500, 599), rows),
    }


def counters_by_mode(events: DataFrame, modes: list[str] | None = None,
                     group_by: list[str] | None = None) -> DataFrame:
    """The ten counters for each mode (one row per group and mode), in one pass.

    Columns: ``group_by`` columns, mode, then total, parsed, info, warn, error,
    critical, http_4xx, http_5xx, security, performance.
    """
    group_by = group_by or []
    aggs, rows = counter_expressions(tuple(modes or MODES))
    grouped = events.groupBy(*group_by).agg(*aggs) if group_by else events.agg(*aggs)
    return grouped.select(*group_by, rows)


def counts_by_address_and_kind(events: DataFrame) -> DataFrame:
    """How many events each client address has, and each kind of event, in one pass: ``n``, with ``client`` or a kind.

    A kind is all that the counters look at: whether the line was parsed, the class of its HTTP error, its
    category bits and its severity. There are a few hundred kinds, so both parts stay small and narrow.
    """
    kind = ["parsed", "format", "status_code", "event_types", "severity"]
    error = F.when(_apache_status(400, 499), 400).when(_apache_status(500, 599), 500)
    rows = events.select(client_address(events).alias("client"), "parsed", F.when(error.isNotNull(), F.col("format"))
                         .alias("format"), error.alias("status_code"), "event_types", "severity")
    counted = rows.groupingSets([["client"], kind], "client", *kind).agg(
        F.count(F.lit(1)).alias("n"), F.grouping("client").alias("of_kind"))
    return counted.where("of_kind = 1 or client is not null")


def summary_of_kinds(counts: DataFrame, modes: list[str] | None = None) -> DataFrame:
    """The ten counters per mode from the rows of :func:`counts_by_address_and_kind`."""
    aggs, rows = counter_expressions(tuple(modes or MODES), "n")
    return counts.where("of_kind = 1").agg(*aggs).select(rows)


@expression_cache
def counter_expressions(modes: tuple[str, ...], weight: str | None = None) -> tuple[list[Column], Column]:
    """Aggregate expressions of all counters, and the generator that lays them out per mode."""
    aggs = [c.alias(f"_{k}") for k, c in _shared_counters(weight).items()]
    for m in modes:
        aggs += [c.alias(f"_{m}_{k}") for k, c in _mode_counters(m, weight).items()]

    def row(m: str) -> Column:
        vals = []
        for k in SUMMARY_COUNTERS:
            name = f"_{k}" if k in ("total", "parsed", "http_4xx", "http_5xx") else f"_{m}_{k}"
            vals.append(F.col(name).cast("bigint").alias(k))
        return F.struct(F.lit(m).alias("mode"), *vals)

    return aggs, F.inline(F.array(*[row(m) for m in modes]))


def summary(events: DataFrame, modes: list[str] | None = None) -> DataFrame:
    """One row per mode with the ten analysis counters."""
    return counters_by_mode(events, modes)


def line_totals(events: DataFrame) -> DataFrame:
    """Non-empty lines, parsed lines and the parse rate in percent (0 with no lines)."""
    agg = events.agg(F.count(F.lit(1)).alias("total"), _count_if(F.col("parsed")).alias("parsed"))
    return agg.select(
        F.col("total").cast("bigint").alias("total"),
        F.col("parsed").cast("bigint").alias("parsed"),
        F.coalesce(F.try_divide(F.col("parsed") * F.lit(100.0), F.col("total")),
                   F.lit(0.0)).alias("parse_rate"))


def severity_counts(events: DataFrame, modes: list[str] | None = None) -> DataFrame:
    """Matched rows per severity bucket for each mode; errors_total is error + critical."""
    return counters_by_mode(events, modes).select(
        "mode", "info", "warn", "error", "critical",
        (F.col("error") + F.col("critical")).alias("errors_total"))


def http_error_counts(events: DataFrame) -> DataFrame:
    """4xx and 5xx responses among parsed access lines, whatever their mode or category."""
    return events.agg(_count_if(_apache_status(400, 499)).cast("bigint").alias("http_4xx"),
                      _count_if(_apache_status(500, 599)).cast("bigint").alias("http_5xx"))


def category_counts(events: DataFrame, modes: list[str] | None = None) -> DataFrame:
    """Matched security and performance events for each mode."""
    return counters_by_mode(events, modes).select("mode", "security", "performance")


# ---------------------------------------------------------------------------
# Addresses
# ---------------------------------------------------------------------------


def client_address(events: DataFrame) -> Column:
    """The client address counted for a parsed access, application or Nginx row."""
    counted = F.col("parsed") & F.col("format").isin("apache", "json", "nginx")
    return F.when(counted & (F.col("ip") != ""), F.col("ip"))


def ip_counts(events: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Rows per client address over all parsed lines, before any mode filter.

    Grouping on a NULL-able expression instead of filtering first keeps the
    parse out of any pushed-down filter; the NULL group is dropped afterwards.
    """
    by = by or []
    counted = events.select(*by, client_address(events).alias("ip"))
    return (counted.groupBy(*by, "ip").agg(F.count(F.lit(1)).cast("bigint").alias("count"))
            .where(F.col("ip").isNotNull()))


def ip_counts_matched(events: DataFrame, modes: list[str] | None = None) -> DataFrame:
    """Matched rows per address for each mode; syslog rows count under their auth address."""
    modes = modes or MODES
    addr = event_address(F.col("format"), F.col("ip"), F.col("auth_ip"))
    tags = F.array(*[F.when(_matched(m), F.lit(m)) for m in modes])
    tagged = events.select(addr.alias("ip"), F.explode(tags).alias("mode"))
    return (tagged.groupBy("mode", "ip").agg(F.count(F.lit(1)).cast("bigint").alias("count"))
            .where(F.col("ip").isNotNull() & F.col("mode").isNotNull()))


def _ranked(counts: DataFrame, by: list[str], k: int) -> DataFrame:
    """Top ``k`` rows per group by count descending, then ip ascending, ranked from 1."""
    order = [F.col("count").desc(), F.col("ip").asc()]
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(*by, F.col("rank").cast("int"), "ip", "count")


def top_ips(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest addresses, ranked 1..k (count descending, then ip ascending).

    The global order and limit run as ``TakeOrderedAndProject``: each task keeps
    its own k best rows and only those reach the final merge.
    """
    best = counts.orderBy(F.col("count").desc(), F.col("ip").asc()).limit(k)
    return _ranked(best, [], k)


def top_ips_by(counts: DataFrame, by: list[str], k: int = 10) -> DataFrame:
    """Top ``k`` addresses within each group of ``by`` (window group limit per task)."""
    return _ranked(counts, by, k)


def top_ips_array(counts: DataFrame, k: int = 10, by: list[str] | None = None) -> DataFrame:
    """The top ``k`` as one ``array<struct<ip, count>>`` per group, best first."""
    by = by or []
    ranked = _ranked(counts, by, k) if by else top_ips(counts, k)
    entry = F.struct(F.col("rank"), F.col("ip"), F.col("count"))
    agg = F.transform(F.array_sort(F.collect_list(entry)),
                      lambda e: F.struct(e["ip"].alias("ip"), e["count"].alias("count")))
    if by:
        return ranked.groupBy(*by).agg(agg.alias("top_ips"))
    return ranked.agg(agg.alias("top_ips"))


def approx_top_ips(events: DataFrame, k: int = 10, tracked: int = 100_000) -> DataFrame:
    """``(ip, count)`` of about the ``k`` busiest addresses, in one pass with bounded memory.

    A frequent-items sketch tracks at most ``tracked`` addresses per task, however many there are. A
    count is off by a few parts in ``tracked`` of all rows at most.
    """
    clients = events.select(F.coalesce(client_address(events), F.lit("")).alias("client"))
    top = clients.agg(F.expr(f"approx_top_k(client, {int(k) + 1}, {int(tracked)})").alias("top"))
    addresses = F.slice(F.filter("top", lambda t: t["item"] != ""), 1, k)
    return (top.select(F.explode(addresses).alias("t"))
            .select(F.col("t.item").alias("ip"), F.col("t.count").cast("double").alias("count")))


def approx_distinct_ips(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct addresses, overall (source_file NULL) and per file.

    ``rollup`` gives both levels in one aggregation; with ``rsd`` 0.01 the
    estimate stays well inside 5% of the exact count.
    """
    addr = client_address(events)
    rows = events.select("source_file", addr.alias("ip")).where(F.col("ip").isNotNull())
    return (rows.rollup("source_file")
            .agg(F.approx_count_distinct("ip", rsd).cast("double").alias("distinct_ips"),
                 F.grouping("source_file").alias("_g"))
            .select(F.when(F.col("_g") == 1, F.lit(None).cast("string"))
                    .otherwise(F.col("source_file")).alias("source_file"), "distinct_ips"))
