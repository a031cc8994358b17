"""Jobs for those who run the servers: lost lines, slow pages, unusual hours, scanners, and whom to block."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.operators import events as E
from loglens.operators import messages
from loglens.operators import metrics as M
from loglens.operators import parse as P
from loglens.plans import alerts
from loglens.plans.activity import SUMMARY_BY_HOUR_SQL, accepted_login, login_address, summary_by_hour
from loglens.plans.alerts import BRUTE_FORCE_CTES
from loglens.plans.lines import KEY, SYSLOG_YEAR, events, lines
from loglens.sources.tables import read_log_lines, read_table, spread
from loglens.sources.workspace import stored

# Line numbers that one task looks through for gaps, so that a huge file is spread over many.
AUDIT_CHUNK_LINES = 1_000_000
_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4 = rf"^{_OCTET}(?:\.{_OCTET}){{3}}\z"
WEEK_HOURS = 168
WATCHED = ["lines_total", "http_5xx", "security_events"]


def delivery_audit(spark: SparkSession, base: str, max_delay: int = 3600) -> DataFrame:
    """Per file: whether its lines arrived completely, once, and within ``max_delay`` seconds of their time.

    Every line number from 1 to the file's largest should be there. Lines lost after the last can't be seen.
    """
    rows = read_log_lines(spark, base, [*KEY, "line", "ingested_at"])
    timed = E.barrier(E.classify_lines(rows, SYSLOG_YEAR, [*KEY, "ingested_at"]).select(*KEY, "ingested_at", "ts"))
    empty = rows.where("length(line) = 0").select(*KEY, "ingested_at", F.lit(None).cast("timestamp").alias("ts"))
    delay = F.unix_micros(F.min("ingested_at")) - F.unix_micros(F.min("ts"))
    numbers = stored(timed.unionAll(empty).groupBy(*KEY).agg(
        F.count("*").alias("rows"), F.coalesce(delay > max_delay * 1_000_000, F.lit(False)).alias("late")), "numbers")
    totals = numbers.groupBy("source_file").agg(
        F.count("*").alias("lines"), (F.sum("rows") - F.count("*")).alias("repeated"), F.count_if("late").alias("late"))

    # Gaps within chunks of line numbers, then those between one chunk's last line and the next one's first.
    def gaps(before: Column, after: Column) -> list[Column]:
        gap = after - before > 1
        return [F.sum(F.when(gap, after - before - 1)).alias("missing"), F.count_if(gap).alias("gaps"),
                F.min(F.when(gap, before + 1)).alias("first_missing")]

    chunk = F.floor(F.col("line_no") / AUDIT_CHUNK_LINES).alias("chunk")
    in_chunk = Window.partitionBy("source_file", "chunk").orderBy("line_no")
    chunks = (numbers.where("line_no >= 1").select("source_file", "line_no", chunk)
              .withColumn("before", F.lag("line_no").over(in_chunk)).groupBy("source_file", "chunk")
              .agg(F.min("line_no").alias("first"), F.max("line_no").alias("last"),
                   *gaps(F.col("before"), F.col("line_no"))))
    last = F.lag("last", 1, 0).over(Window.partitionBy("source_file").orderBy("chunk"))
    between = chunks.withColumn("before", last).groupBy("source_file", "chunk").agg(
        *gaps(F.col("before"), F.col("first")))
    missing = (chunks.select(*between.columns).unionAll(between).groupBy("source_file").agg(
        F.sum("missing").alias("missing"), F.sum("gaps").alias("gaps"), F.min("first_missing").alias("first_missing")))
    none = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return totals.join(missing, "source_file", "left").select(
        "source_file", "lines", "repeated", none("missing"), none("gaps"), "first_missing", "late")


def slow_requests_by_url(spark: SparkSession, base: str) -> DataFrame:
    """How long requests of every path take, from access lines that end with a duration in microseconds.

    Percentiles come from a sketch whose error in rank is a hundredth of a percent; each is a duration that occurs.
    """
    line = F.col("line")
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    micros = F.when(quotes >= 6, F.regexp_extract(line, r'" ([0-9]+)\z', 1))
    rows = spread(read_table(spark, base, "timed_lines").select("line")).withColumn("micros", micros)
    requests = E.barrier(P.parse_apache(rows, ["micros"]).select("accepted", "url", "micros"))
    found = (requests.where("accepted and micros <> ''")
             .select(F.substring_index("url", "?", 1).alias("path"), (F.col("micros").cast("double") / 1000).alias("ms"))
             .groupBy("path").agg(F.count("*").alias("requests"), F.max("ms").alias("max_ms"),
                                  F.percentile_approx("ms", [0.5, 0.95, 0.99], 10_000).alias("p")))
    return found.select("path", "requests", F.col("p")[0].alias("p50_ms"), F.col("p")[1].alias("p95_ms"),
                        F.col("p")[2].alias("p99_ms"), "max_ms")


def scanner_sources(spark: SparkSession, base: str, min_paths: int = 5) -> DataFrame:
    """Addresses that asked for at least ``min_paths`` paths that nobody gets.

    A path that answers 404 to one client and a page to another exists.
    """
    requests = E.barrier(P.parse_apache(lines(spark, base), []).select("accepted", "ip", "url", "status_code"))
    status = F.col("status_code")
    pairs = stored(requests.where("accepted").groupBy("ip", F.substring_index("url", "?", 1).alias("path")).agg(
        F.count("*").alias("requests"), F.count_if(status == 404).alias("not_found"),
        F.count_if(status.between(200, 299) | (status == 304)).alias("served")), "client-paths")
    missing = pairs.groupBy("path").agg(F.sum("served").alias("served"), F.sum("not_found").alias("not_found"))
    missing = missing.where("served = 0 and not_found > 0").select("path")
    scanners = (pairs.where("not_found > 0").join(missing, "path", "left_semi")
                .groupBy("ip").agg(F.count("*").alias("missing_paths")).where(F.col("missing_paths") >= min_paths))
    totals = pairs.groupBy("ip").agg(F.sum("requests").alias("requests"), F.sum("not_found").alias("not_found"))
    return totals.join(scanners, "ip").select(
        "ip", "requests", "not_found", "missing_paths", (F.col("not_found") / F.col("requests")).alias("share_404"))


def traffic_anomalies(spark: SparkSession, base: str, factor: float = 6) -> DataFrame:
    """Hours in which a host's lines, server errors or attacks are far from their median of the week before.

    Far is more than ``factor`` times the week's median distance from that median, and more than ``factor``. Hosts
    are watched from their second week until lines last arrived, also while they are silent. A host
    is one task, with a row for each hour.
    """
    hour = lambda time: F.floor(F.unix_seconds(time) / 3600)
    last = read_table(spark, base, "log_lines").select(hour(F.max("ingested_at"))).scalar()
    host = Window.partitionBy("host")
    rows = E.barrier(summary_by_hour(spark, base)).where("hour is not null").select("host", hour("hour").alias("start"), *WATCHED)
    # Few bytes but much work: a number of tasks that is asked for isn't lowered for being small.
    rows = rows.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "host")
    rows = (rows.withColumn("first", F.min("start").over(host))
            .withColumn("next", F.lead("start").over(host.orderBy("start"))))
    # Silence is unusual for a week at most, so longer gaps needn't be filled.
    until = F.least(F.col("next") - 1, F.col("start") + WEEK_HOURS)
    filled = rows.withColumn("hour", F.explode(F.sequence("start", until))).where(F.col("hour") <= last).select(
        "host", "first", "hour", *(F.when(F.col("hour") == F.col("start"), F.col(m)).otherwise(0).alias(m) for m in WATCHED))
    before = F.collect_list(F.struct(*WATCHED)).over(host.orderBy("hour").rangeBetween(-WEEK_HOURS, -1))
    weeks = filled.withColumn("week", before).where(F.col("hour") >= F.col("first") + WEEK_HOURS)

    silent = F.array_repeat(F.lit(0).cast("bigint"), WEEK_HOURS - F.size("week"))
    metric = lambda m: F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"),
                                F.concat(F.col(f"week.{m}"), silent).alias("values"))
    middle = lambda values: (F.get(values, F.lit(WEEK_HOURS // 2 - 1)) + F.get(values, F.lit(WEEK_HOURS // 2))) / 2
    judged = weeks.select("host", "hour", F.inline(F.array(*map(metric, WATCHED))))
    # The median lies between the week's extremes: no need to sort weeks whose extremes are both near.
    reach = F.greatest(F.col("value") - F.array_min("values"), F.array_max("values") - F.col("value"))
    judged = judged.where(reach > factor).withColumn("values", F.sort_array("values")).withColumn("usual", middle(F.col("values")))
    away = F.abs(F.col("value") - F.col("usual"))
    distances = F.sort_array(F.transform("values", lambda value: F.abs(value - F.col("usual"))))
    far = E.barrier(E.barrier(judged).where(away > factor).withColumn("spread", middle(distances)))
    return (far.where(away > factor * F.greatest("spread", F.lit(1.0)))
            .select("host", "metric", F.timestamp_seconds(F.col("hour") * 3600).alias("hour"), "value", "usual", "spread"))


def message_templates(spark: SparkSession, base: str) -> DataFrame:
    """The messages of application, syslog and Nginx lines, split into the text of their kind and the values in it."""
    formats = ["json", "syslog", "nginx"]
    parsed = P.parse_lines(lines(spark, base), year=SYSLOG_YEAR, keep=KEY, formats=formats)
    message = F.coalesce(*(F.when(F.col("format") == f, F.col(f"{f}_message")) for f in formats))
    rows = stored(parsed.where(F.col("format").isin(formats)).select(*KEY, "format", message.alias("message")), "messages")
    return messages.split_messages(rows).drop("message")


def _blocks(addresses: DataFrame, widest: int) -> DataFrame:
    """The blocks that hold each IPv4 address: ``bits`` of their prefix and its value ``net``."""
    part = lambda i: F.split_part("ip", F.lit("."), F.lit(i)).cast("bigint")
    number = ((part(1) * 256 + part(2)) * 256 + part(3)) * 256 + part(4)
    return (addresses.where(F.col("ip").rlike(IPV4)).withColumn("number", number)
            .withColumn("bits", F.explode(F.sequence(F.lit(widest), F.lit(32))))
            .withColumn("net", F.expr("shiftright(number, 32 - bits)")).drop("number"))


def deny_list(spark: SparkSession, base: str, widest: int = 24) -> DataFrame:
    """The widest address blocks, up to ``/widest``, that hold brute-force attackers and no other client.

    An attacker that isn't named by an IPv4 address is listed by itself.
    """
    attackers = stored(alerts.brute_force_alerts(spark, base, ["full"]).groupBy("ip").agg(
        F.count("*").alias("alerts")), "attackers")
    rows = events(spark, base)
    rows = E.barrier(rows.select(M.client_address(rows).alias("client"),
                                 F.when(F.col("parsed") & accepted_login(), login_address()).alias("login")))
    others = (rows.select(F.explode(F.array("client", "login")).alias("ip")).where("ip <> ''").distinct()
              .join(attackers, "ip", "left_anti"))
    taken = _blocks(others, widest).select("bits", "net").distinct()
    free = _blocks(attackers, widest).join(taken, ["bits", "net"], "left_anti")
    free = free.groupBy("ip", "alerts").agg(F.min(F.struct("bits", "net")).alias("block")).select("alerts", "block.*")
    lowest = F.expr("shiftleft(net, 32 - bits)")
    octets = [F.shiftright(lowest, shift).bitwiseAND(F.lit(255)).cast("string") for shift in (24, 16, 8, 0)]
    name = F.concat(F.concat_ws(".", *octets), F.lit("/"), F.col("bits").cast("string"))
    blocks = free.groupBy("bits", "net").agg(F.count("*").alias("attackers"), F.sum("alerts").alias("alerts"))
    return blocks.select(name.alias("block"), "attackers", "alerts").unionAll(
        attackers.where(~F.col("ip").rlike(IPV4)).select("ip", F.lit(1).cast("bigint"), "alerts"))


# Reference SQL over the CTEs of classified_lines.sql (see loglens.plans.reference).
DELIVERY_AUDIT_SQL = """, numbers AS (
    SELECT source_file, line_no, count(*) AS n, min(ingested_at) AS arrived FROM log_lines GROUP BY ALL),
times AS (SELECT source_file, line_no, min(ts) AS ts FROM events GROUP BY ALL),
wanted AS (SELECT source_file, unnest(range(1, max(line_no) + 1)) AS line_no FROM numbers GROUP BY source_file),
lost AS (SELECT *, line_no - row_number() OVER (PARTITION BY source_file ORDER BY line_no) AS run
         FROM wanted ANTI JOIN numbers USING (source_file, line_no)),
losses AS (SELECT source_file, count(*) AS missing, count(DISTINCT run) AS gaps, min(line_no) AS first_missing
           FROM lost GROUP BY source_file)
SELECT source_file, count(*) AS lines, CAST(sum(n) - count(*) AS BIGINT) AS repeated, coalesce(any_value(missing), 0) AS missing,
    coalesce(any_value(gaps), 0) AS gaps, any_value(first_missing) AS first_missing,
    count_if(epoch_us(arrived) - epoch_us(ts) > 3600000000) AS late
FROM numbers LEFT JOIN times USING (source_file, line_no) LEFT JOIN losses USING (source_file) GROUP BY source_file"""
TRAFFIC_ANOMALIES_SQL = f""", hourly AS ({SUMMARY_BY_HOUR_SQL}),
starts AS (SELECT host, min(hour) AS first FROM hourly WHERE hour IS NOT NULL GROUP BY host),
hours AS (
    SELECT host, first, unnest(generate_series(first, (SELECT date_trunc('hour', max(ingested_at)) FROM log_lines),
                                               INTERVAL 1 HOUR)) AS hour FROM starts),
counted AS (SELECT host, first, hour, coalesce(lines_total, 0) AS lines_total, coalesce(http_5xx, 0) AS http_5xx,
                coalesce(security_events, 0) AS security_events FROM hours LEFT JOIN hourly USING (host, hour)),
weeks AS (
    SELECT *, list(value) OVER (PARTITION BY host, metric ORDER BY hour ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING) AS week
    FROM (UNPIVOT counted ON lines_total, http_5xx, security_events INTO NAME metric VALUE value)),
usuals AS (SELECT *, list_median(week) AS usual FROM weeks WHERE hour >= first + INTERVAL 168 HOUR),
judged AS (SELECT *, list_median([abs(x - usual) FOR x IN week]) AS spread FROM usuals)
SELECT host, metric, hour, value, usual, spread FROM judged WHERE abs(value - usual) > 6 * greatest(spread, 1)"""
SCANNER_SOURCES_SQL = """, requests AS (SELECT ip, split_part(url, '?', 1) AS path, status_code FROM apache_typed WHERE accepted),
served AS (SELECT DISTINCT path FROM requests WHERE status_code BETWEEN 200 AND 299 OR status_code = 304)
SELECT ip, count(*) AS requests, count_if(status_code = 404) AS not_found,
    count(DISTINCT path) FILTER (status_code = 404 AND path NOT IN (FROM served)) AS missing_paths,
    count_if(status_code = 404) / count(*) AS share_404
FROM requests GROUP BY ip HAVING missing_paths >= 5"""
DENY_LIST_SQL = BRUTE_FORCE_CTES + """, attackers AS (SELECT ip, count(*) AS alerts FROM brute WHERE mode = 'full' GROUP BY ip),
seen AS (
    SELECT ip FROM events WHERE parsed AND format <> 'syslog' AND ip <> ''
    UNION
    SELECT split_part(substr(message, strpos(message, 'from ') + 5), ' ', 1) FROM events
    WHERE format = 'syslog' AND starts_with(service, 'sshd') AND starts_with(message, 'Accepted ')
      AND contains(message, 'from ')),
numbered AS (
    SELECT ip, list_reduce([CAST(p AS BIGINT) FOR p IN string_split(ip, '.')], lambda a, b: a * 256 + b) AS number
    FROM (FROM seen UNION SELECT ip FROM attackers)
    WHERE regexp_full_match(ip, '((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\\.|$)){4}') AND NOT ends_with(ip, '.')),
others AS (SELECT number FROM numbered ANTI JOIN attackers USING (ip)),
chosen AS (
    SELECT ip, alerts, number, min(bits) AS bits
    FROM attackers JOIN numbered USING (ip), range(24, 33) AS r(bits)
    WHERE NOT EXISTS (FROM others o WHERE o.number >> (32 - bits) = numbered.number >> (32 - bits)) GROUP BY ALL),
placed AS (SELECT alerts, bits, (number >> (32 - bits)) << (32 - bits) AS low FROM chosen)
SELECT concat(low >> 24, '.', (low >> 16) & 255, '.', (low >> 8) & 255, '.', low & 255, '/', bits) AS block,
    count(*) AS attackers, CAST(sum(alerts) AS BIGINT) AS alerts FROM placed GROUP BY low, bits
UNION ALL SELECT ip, 1, alerts FROM attackers ANTI JOIN numbered USING (ip)"""
