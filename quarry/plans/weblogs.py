"""Web-log jobs over the ``access_log`` table (server, received_at, line).

Rows delivered twice (identical server, received_at and line) count once.
Parsed jobs read only lines that match the combined log format exactly;
their time is the event time written in the line, converted to UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import logs as L
from quarry.operators import text as TX
from quarry.session import cut_lineage, run_folder, save_table
from quarry.sources import tables as T
from quarry.sources import text as X

# Labels of the four-line error report, in report order.
REPORT_LABELS = (
    "Total errors",
    "Mozilla errors",
    "Mozilla Compatibility Errors",
    "Mozilla Compatibility Errors for iPhone",
)
# Quantiles of the response-size report.
QUANTILES = (0.5, 0.95, 0.99)

PARSED_COLUMNS = (
    "server", "received_at", "client", "event_time", "method", "target", "protocol",
    "status", "bytes", "referrer", "agent",
)


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.read_table(spark, tables_dir, "access_log")


def access_log_parse(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed fields of every distinct valid log row.

    The parsed rows are written to ``parsed/`` and the
    quarantined null, empty and unparsable rows to ``quarantine/``.
    """
    parsed, quarantine = T.parse_access_log(_raw(spark, tables_dir))
    folder = out_dir or run_folder(spark, "access-log")
    quarantine.write.parquet(f"{folder}/quarantine")
    return save_table(parsed.select(*PARSED_COLUMNS), f"{folder}/parsed")


def log_error_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Error lines, and error lines also mentioning Mozilla, compatible, iPhone.

    Malformed lines count when they match.  The error
    lines holding iPhone are saved unchanged under ``lines/`` and the
    four-line ``label : count`` report under ``report/``.
    """
    rows = _raw(spark, tables_dir).where(F.col("line").contains(L.BASE_KEYWORD)).distinct()
    rows = cut_lineage(rows)
    counts = L.keyword_counts(rows)
    folder = out_dir or run_folder(spark, "log-errors")
    X.write_lines(TX.filter_contains(rows, [L.BASE_KEYWORD, "iPhone"]), f"{folder}/lines")
    got = {r["keyword"]: r["count"] for r in counts.collect()}
    keys = [L.BASE_KEYWORD, *L.SUB_KEYWORDS]
    report = [(f"{label} : {got.get(k, 0)}",) for k, label in zip(keys, REPORT_LABELS)]
    X.write_lines(spark.createDataFrame(report, "line string"), f"{folder}/report", single_file=True)
    return counts


def _records(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    return T.log_records(_raw(spark, tables_dir), columns)


def log_keyword_counts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of event time: error, Mozilla, compatible, iPhone counts."""
    rows = _records(spark, tables_dir, ["day", "has_error", "has_mozilla", "has_compatible", "has_iphone"])
    base = F.col("has_error")
    return rows.groupBy("day").agg(
        F.count_if(base).alias("error_lines"),
        F.count_if(base & F.col("has_mozilla")).alias("mozilla"),
        F.count_if(base & F.col("has_compatible")).alias("compatible"),
        F.count_if(base & F.col("has_iphone")).alias("iphone"),
    )


def top_error_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty request paths (target before ``?``) most seen in error lines."""
    rows = _records(spark, tables_dir, ["path", "has_error"]).where("has_error")
    paths = rows.groupBy("path").count()
    return TX.top_k(paths, 20, [F.desc("count"), F.asc("path")]).select("rank", "path", "count")


def client_error_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client: valid requests and how many of them mention error."""
    return _records(spark, tables_dir, ["client", "has_error"]).groupBy("client").agg(
        F.count("*").alias("requests"), F.count_if("has_error").alias("error_requests")
    )


def visitor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's visits: requests with no more than 30 minutes of silence between them."""
    return L.sessions(_records(spark, tables_dir, ["client", "event_time", "has_error"]))


def page_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often visitors go from each requested path to another, or to the same again."""
    requests = T.parse_access_log(_raw(spark, tables_dir))[0]
    path = F.substring_index("target", "?", 1)
    return L.transitions(requests.withColumn("path", path), ["received_at", "server", "line"])


def log_line_reader(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Round trip of every raw log line through plain text files.

    Lines go to ``text/``, nulls and lines with a line break to
    ``quarantine/``.  A new run folder is used without ``out_dir``.
    """
    folder = out_dir or run_folder(spark, "log-text")
    X.write_plain_lines(_raw(spark, tables_dir), f"{folder}/text").write.parquet(f"{folder}/quarantine")
    return X.read_lines(spark, f"{folder}/text")


def approx_distinct_clients_daily(spark: SparkSession, tables_dir: str, rsd: float = 0.007) -> DataFrame:
    """HyperLogLog estimate of distinct clients per UTC day.

    ``rsd`` 0.007 gives 2^15 registers (standard error about 0.57%, so a 2%
    error is 3.5 standard errors).  Each partition ships one register
    array per day, so precision is not raised further: the shuffle grows
    with registers x days x partitions.
    """
    rows = _records(spark, tables_dir, ["day", "client"])
    return rows.groupBy("day").agg(F.approx_count_distinct("client", rsd).cast("bigint").alias("clients"))


def approx_bytes_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of bytes per status class."""
    sized = _records(spark, tables_dir, ["status", "bytes"]).where(F.col("bytes").isNotNull())
    klass = F.concat(F.substring(F.col("status").cast("string"), 1, 1), F.lit("xx"))
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    per_class = sized.groupBy(klass.alias("status_class")).agg(
        F.percentile_approx("bytes", qs, accuracy).alias("v")
    )
    return per_class.select(
        "status_class", F.inline(F.arrays_zip(qs.alias("q"), F.col("v").alias("bytes")))
    ).select("status_class", "q", F.col("bytes").cast("bigint").alias("bytes"))


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the raw ``access_log`` table, used by the tests.

PARSED_LOG_CTE = r"""
WITH d AS (SELECT DISTINCT server, received_at, line FROM access_log WHERE line IS NOT NULL),
m AS (
  SELECT server, received_at, line,
    regexp_extract(line, '^([^ ]+) - - \[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] "([^ ]+) ([^ ]+) ([^ ]+)" ([0-9]{3}) ([0-9]+|-) "([^"]*)" "([^"]*)"$',
      ['client', 'stamp', 'method', 'target', 'protocol', 'status', 'bytes', 'referrer', 'agent']) AS f
  FROM d
  WHERE regexp_matches(line, '^([^ ]+) - - \[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] "([^ ]+) ([^ ]+) ([^ ]+)" ([0-9]{3}) ([0-9]+|-) "([^"]*)" "([^"]*)"$')
),
p AS (
  SELECT server, received_at, line, f.client, try_strptime(f.stamp, '%d/%b/%Y:%H:%M:%S %z') AS event_time,
    f.method, f.target, f.protocol, CAST(f.status AS INT) AS status,
    TRY_CAST(f.bytes AS BIGINT) AS bytes,
    CASE WHEN f.referrer = '-' THEN NULL ELSE f.referrer END AS referrer, f.agent
  FROM m
),
v AS (SELECT *, CAST(timezone('UTC', event_time) AS DATE) AS day FROM p WHERE event_time IS NOT NULL)
"""

ACCESS_LOG_PARSE_SQL = PARSED_LOG_CTE + """
SELECT server, received_at, client, event_time, method, target, protocol, status, bytes, referrer, agent FROM v
"""

LOG_ERROR_REPORT_SQL = """
WITH b AS (SELECT DISTINCT server, received_at, line FROM access_log WHERE contains(line, 'error'))
SELECT 'error' AS keyword, count(*) AS count FROM b
UNION ALL SELECT 'Mozilla', count(*) FILTER (WHERE contains(line, 'Mozilla')) FROM b
UNION ALL SELECT 'compatible', count(*) FILTER (WHERE contains(line, 'compatible')) FROM b
UNION ALL SELECT 'iPhone', count(*) FILTER (WHERE contains(line, 'iPhone')) FROM b
"""

LOG_KEYWORD_COUNTS_DAILY_SQL = PARSED_LOG_CTE + """
SELECT day,
  count(*) FILTER (WHERE contains(line, 'error')) AS error_lines,
  count(*) FILTER (WHERE contains(line, 'error') AND contains(line, 'Mozilla')) AS mozilla,
  count(*) FILTER (WHERE contains(line, 'error') AND contains(line, 'compatible')) AS compatible,
  count(*) FILTER (WHERE contains(line, 'error') AND contains(line, 'iPhone')) AS iphone
FROM v GROUP BY day
"""

TOP_ERROR_PATHS_SQL = PARSED_LOG_CTE + """,
c AS (SELECT split_part(target, '?', 1) AS path, count(*) AS count FROM v WHERE contains(line, 'error') GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY count DESC, path) AS INT) AS rank, path, count
FROM c ORDER BY count DESC, path LIMIT 20
"""

VISITOR_SESSIONS_SQL = PARSED_LOG_CTE + """,
gaps AS (
  SELECT client, event_time, contains(line, 'error') AS bad,
    coalesce(event_time <= lag(event_time) OVER (PARTITION BY client ORDER BY event_time) + INTERVAL 30 MINUTE, false) AS goes_on
  FROM v
),
numbered AS (SELECT *, count(*) FILTER (WHERE NOT goes_on) OVER (PARTITION BY client ORDER BY event_time) AS session FROM gaps)
SELECT client, session, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS requests,
  count(*) FILTER (WHERE bad) AS error_requests
FROM numbered GROUP BY client, session
"""

PAGE_TRANSITIONS_SQL = PARSED_LOG_CTE + """,
steps AS (
  SELECT lag(split_part(target, '?', 1)) OVER visit AS from_path, split_part(target, '?', 1) AS to_path,
    event_time <= lag(event_time) OVER visit + INTERVAL 30 MINUTE AS goes_on
  FROM v WINDOW visit AS (PARTITION BY client ORDER BY event_time, received_at, server, line)
)
SELECT from_path, to_path, count(*) AS steps, count(*) / sum(count(*)) OVER (PARTITION BY from_path) AS share
FROM steps WHERE goes_on GROUP BY from_path, to_path
"""

LOG_LINE_READER_SQL = r"SELECT line FROM access_log WHERE NOT regexp_matches(line, '[\r\n]')"

CLIENT_ERROR_COUNTS_SQL = PARSED_LOG_CTE + """
SELECT client, count(*) AS requests, count(*) FILTER (WHERE contains(line, 'error')) AS error_requests
FROM v GROUP BY client
"""
