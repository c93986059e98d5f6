"""Analytics over the ingestion client's request log (``http_exchanges``).

The log may ship a row twice; copies share their ``exchange_id`` and are
identical, so every report first keeps one row per id.  That is one shuffle on
``exchange_id``; the reports then aggregate with partial (map-side) combining
on their own keys.  Per-load windows are bounded by the pages of one load.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshot.sources.tables import load

TRANSIENT_STATUSES = (502, 503, 504)
MAX_RETRIES = 4


def unique_exchanges(exchanges: DataFrame) -> DataFrame:
    """One row per exchange id (copies shipped twice are identical).

    Copies are identical, so a filter keeps or drops all copies of an id
    together: callers filter first, which lets the predicate reach the parquet
    scan and shrinks the deduplicating shuffle.
    """
    return exchanges.dropDuplicates(["exchange_id"])


def _is_retried() -> F.Column:
    return F.col("status_code").isin(*TRANSIENT_STATUSES) & (F.col("attempt") < MAX_RETRIES)


def _backoff_seconds() -> F.Column:
    """Back-off slept before the next attempt: 1, 2, 4, 8 s for attempts 0..3."""
    return F.when(_is_retried(), F.pow(F.lit(2), F.col("attempt")).cast("bigint")).otherwise(F.lit(0).cast("bigint"))


def page_outcomes(exchanges: DataFrame) -> DataFrame:
    """Per (run, table): the latest page request and the rows of successful pages."""
    pages = unique_exchanges(exchanges.where(F.col("request_kind") == "page"))
    last = F.max(
        F.struct(
            F.col("requested_at").alias("at"),
            F.col("exchange_id").alias("id"),
            F.col("status_code").alias("status"),
            F.col("elapsed_ms").alias("ms"),
            F.col("failure").alias("failure"),
        )
    )
    g = pages.groupBy("run_id", "source_table").agg(
        last.alias("last"),
        F.sum(F.when(F.col("status_code") == 200, F.col("n_records"))).cast("bigint").alias("rows_received"),
    )
    return g.select(
        "run_id",
        "source_table",
        "rows_received",
        F.col("last.at").alias("last_requested_at"),
        F.col("last.status").alias("last_status"),
        F.col("last.ms").alias("last_elapsed_ms"),
        F.col("last.failure").alias("last_failure"),
    )


def page_fetch_outcomes_of(exchanges: DataFrame) -> DataFrame:
    """Replay of the retry and token-refresh rule for every page request."""
    pages = unique_exchanges(exchanges.where(F.col("request_kind") == "page"))
    g = pages.groupBy("run_id", "source_table", "param_skip", "param_top").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("after_refresh")).alias("refreshes"),
        F.max(F.struct("requested_at", "exchange_id", "status_code")).alias("last"),
        F.sum(_backoff_seconds()).cast("bigint").alias("backoff_s"),
    )
    return g.select(
        "run_id",
        "source_table",
        "param_skip",
        "param_top",
        "attempts",
        "refreshes",
        F.col("last.status_code").alias("final_status"),
        "backoff_s",
        F.coalesce(F.col("last.status_code") == 200, F.lit(False)).alias("succeeded"),
    )


# Reference SQL of page_fetch_outcomes.
PAGE_FETCH_OUTCOMES_SQL = """
WITH x AS (SELECT DISTINCT * FROM http_exchanges WHERE request_kind = 'page'),
g AS (
  SELECT run_id, source_table, param_skip, param_top,
         COUNT(*) AS attempts,
         COUNT(*) FILTER (WHERE after_refresh) AS refreshes,
         (array_agg(status_code ORDER BY requested_at DESC, exchange_id DESC))[1] AS final_status,
         COALESCE(SUM(CASE WHEN status_code IN (502, 503, 504) AND attempt < 4
                      THEN CAST(pow(2, attempt) AS BIGINT) ELSE 0 END), 0) AS backoff_s
  FROM x
  GROUP BY run_id, source_table, param_skip, param_top
)
SELECT run_id, source_table, param_skip, param_top, attempts, refreshes, final_status, backoff_s,
       COALESCE(final_status = 200, false) AS succeeded
FROM g
"""


def page_fetch_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome, attempts, refreshes and back-off of every logged page request."""
    return page_fetch_outcomes_of(load(spark, base_dir, "http_exchanges"))


# Reference SQL of run_http_health.
RUN_HTTP_HEALTH_SQL = """
WITH x AS (SELECT DISTINCT * FROM http_exchanges)
SELECT
  run_id,
  COUNT(*) AS requests,
  COUNT(*) FILTER (WHERE request_kind = 'token') AS token_requests,
  COUNT(*) FILTER (WHERE status_code IN (502, 503, 504) AND attempt < 4) AS retried,
  COALESCE(SUM(CASE WHEN status_code IN (502, 503, 504) AND attempt < 4
               THEN CAST(pow(2, attempt) AS BIGINT) ELSE 0 END), 0) AS backoff_s,
  COUNT(*) FILTER (WHERE after_refresh) AS refreshes,
  COUNT(*) FILTER (WHERE status_code IS NULL) AS no_response,
  COUNT(*) FILTER (WHERE status_code BETWEEN 400 AND 499) AS client_errors
FROM x
GROUP BY run_id
"""


def run_http_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: requests, token requests, retried transient errors, back-off,
    token refreshes, requests without response and client errors."""
    x = unique_exchanges(load(spark, base_dir, "http_exchanges"))
    return x.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("request_kind") == "token").alias("token_requests"),
        F.count_if(_is_retried()).alias("retried"),
        F.sum(_backoff_seconds()).cast("bigint").alias("backoff_s"),
        F.count_if(F.col("after_refresh")).alias("refreshes"),
        F.count_if(F.col("status_code").isNull()).alias("no_response"),
        F.count_if(F.col("status_code").between(400, 499)).alias("client_errors"),
    )


# Reference SQL of http_status_summary: one row per exchange id, then counts per (table, status).
HTTP_STATUS_SUMMARY_SQL = """
WITH x AS (SELECT DISTINCT * FROM http_exchanges)
SELECT source_table, status_code, COUNT(*) AS n, SUM(elapsed_ms) AS total_ms
FROM x
GROUP BY source_table, status_code
"""


def http_status_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests and time spent per remote table and HTTP status."""
    x = unique_exchanges(load(spark, base_dir, "http_exchanges"))
    return x.groupBy("source_table", "status_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("elapsed_ms").cast("bigint").alias("total_ms"),
    )


def truncation_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loads whose page size exceeded the server's cap, so the first short
    page ended the table early."""
    x = unique_exchanges(load(spark, base_dir, "http_exchanges").where(F.col("request_kind") == "page"))
    # page_caps has one row per remote table and does not grow with the data.
    caps = F.broadcast(load(spark, base_dir, "page_caps").where(F.col("server_cap").isNotNull()))
    over = x.join(caps.select("source_table", "server_cap"), "source_table").where(
        F.col("param_top") > F.col("server_cap")
    )
    ok = F.col("status_code") == 200
    return over.groupBy("run_id", "source_table").agg(
        F.max("param_top").alias("param_top"),
        F.first("server_cap").alias("server_cap"),
        F.coalesce(F.sum(F.when(ok, F.col("n_records"))), F.lit(0)).cast("bigint").alias("rows_received"),
        F.count_distinct(F.when(ok, F.col("param_skip"))).alias("pages"),
    )


def page_size_recommendation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per table, the page size with the lowest fetch time per record on full pages."""
    full = unique_exchanges(
        load(spark, base_dir, "http_exchanges").where(
            (F.col("request_kind") == "page")
            & (F.col("status_code") == 200)
            & (F.col("param_top") > 0)
            & (F.col("n_records") == F.col("param_top"))
        )
    )
    per_top = full.groupBy("source_table", "param_top").agg(
        F.avg(F.col("elapsed_ms") / F.col("param_top")).alias("ms_per_record"),
        F.count(F.lit(1)).alias("n_pages"),
    )
    best = per_top.groupBy("source_table").agg(F.min(F.struct("ms_per_record", "param_top", "n_pages")).alias("b"))
    return best.select(
        "source_table",
        F.col("b.param_top").alias("best_top"),
        F.col("b.ms_per_record").alias("ms_per_record"),
        F.col("b.n_pages").alias("n_pages"),
    )


def fetch_latency_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of successful page fetch time per table.

    ``percentile_approx`` keeps a bounded sketch per group, so a hot table does
    not gather its values in one task; the rank error is at most n/accuracy.
    """
    ok = unique_exchanges(
        load(spark, base_dir, "http_exchanges").where((F.col("request_kind") == "page") & (F.col("status_code") == 200))
    )
    return ok.groupBy("source_table").agg(
        F.percentile_approx("elapsed_ms", 0.5, accuracy).cast("int").alias("p50"),
        F.percentile_approx("elapsed_ms", 0.95, accuracy).cast("int").alias("p95"),
        F.count(F.lit(1)).alias("n_values"),
    )


def login_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs whose first token request failed, with the data pages they still requested."""
    x = unique_exchanges(load(spark, base_dir, "http_exchanges"))
    g = x.groupBy("run_id").agg(
        F.min(
            F.when(
                F.col("request_kind") == "token",
                F.struct("requested_at", "exchange_id", "status_code", "failure"),
            )
        ).alias("first_token"),
        F.count_if(F.col("request_kind") == "page").alias("page_requests"),
    )
    failed = g.where(
        F.col("first_token").isNotNull()
        & (F.col("first_token.status_code").isNull() | (F.col("first_token.status_code") != 200))
    )
    return failed.select(
        "run_id",
        F.col("first_token.requested_at").alias("requested_at"),
        F.col("first_token.status_code").alias("status_code"),
        F.col("first_token.failure").alias("failure"),
        "page_requests",
    )


# Reference SQL of page_progress at one report every 20 pages.
PAGE_PROGRESS_SQL = """
WITH x AS (SELECT DISTINCT * FROM http_exchanges WHERE request_kind = 'page' AND status_code = 200),
p AS (
  SELECT run_id, source_table, n_records, param_top,
         row_number() OVER w AS page_num,
         SUM(n_records) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_rows,
         (epoch_us(requested_at) + CAST(elapsed_ms AS BIGINT) * 1000
          - MIN(epoch_us(requested_at)) OVER (PARTITION BY run_id, source_table)) / 1000000.0 AS elapsed_s
  FROM x
  WINDOW w AS (PARTITION BY run_id, source_table ORDER BY requested_at, exchange_id)
)
SELECT run_id, source_table, CAST(page_num AS INTEGER) AS page_num, n_records,
       CAST(cumulative_rows AS BIGINT) AS cumulative_rows, elapsed_s
FROM p
WHERE page_num = 1 OR page_num % 20 = 0 OR n_records < param_top
"""


def page_progress(spark: SparkSession, base_dir: str, every: int = 20) -> DataFrame:
    """Running rows and elapsed time per load, reported on page 1, every
    ``every``-th page and the final short page; filtered after the sums."""
    ok = unique_exchanges(
        load(spark, base_dir, "http_exchanges").where((F.col("request_kind") == "page") & (F.col("status_code") == 200))
    )
    ordered = Window.partitionBy("run_id", "source_table").orderBy("requested_at", "exchange_id")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    p = ok.select(
        "run_id",
        "source_table",
        "n_records",
        "param_top",
        F.row_number().over(ordered).alias("page_num"),
        F.sum("n_records").over(running).cast("bigint").alias("cumulative_rows"),
        (
            (
                F.unix_micros("requested_at")
                + F.col("elapsed_ms").cast("bigint") * 1000
                - F.min(F.unix_micros("requested_at")).over(running)
            )
            / F.lit(1_000_000.0)
        ).alias("elapsed_s"),
    )
    keep = (F.col("page_num") == 1) | (F.col("page_num") % every == 0) | (F.col("n_records") < F.col("param_top"))
    return p.where(keep).select(
        "run_id", "source_table", F.col("page_num").cast("int"), "n_records", "cumulative_rows", "elapsed_s"
    )


def merge_batches_of(batches: list[DataFrame], columns: list[str] | None = None) -> DataFrame:
    """UNION ALL by column name; a column absent from a batch is null there.

    Numbers widen to the larger type; a column that is text in one batch only is text in all."""
    text = {name for batch in batches for name, kind in batch.dtypes if kind == "string"}
    batches = [b.withColumns({name: F.col(name).cast("string") for name, kind in b.dtypes if name in text and kind != "string"}) for b in batches]
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), batches)
    return merged.select(*columns) if columns else merged


def merge_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token and page requests, logged with different columns, merged by name."""
    x = load(spark, base_dir, "http_exchanges")
    tokens = x.where(F.col("request_kind") == "token").select("exchange_id", "run_id", "status_code", "elapsed_ms")
    pages = x.where(F.col("request_kind") == "page").select(
        "exchange_id", "run_id", "source_table", "param_skip", "param_top", "status_code", "n_records"
    )
    cols = ["exchange_id", "run_id", "source_table", "param_skip", "param_top", "status_code", "n_records", "elapsed_ms"]
    return merge_batches_of([tokens, pages], cols)


def received_rows(exchanges: DataFrame) -> DataFrame:
    """Rows received per (run, table) on successful pages."""
    return page_outcomes(exchanges).select("run_id", "source_table", F.coalesce("rows_received", F.lit(0)).alias("received"))


def load_times(exchanges: DataFrame, runs: DataFrame) -> DataFrame:
    """Where the time of every table load went: API, back-off, and everything else.

    A load is an unbroken series of page requests of one table within a run. It lasts until
    the run's next load begins, the last one until the run ends; without an end its total is
    null. One shuffle by run serves the deduplicated log, the series and the sums.
    """
    pages = unique_exchanges(exchanges.where(F.col("request_kind") == "page"))
    in_order = Window.partitionBy("run_id").orderBy("requested_at", "exchange_id")
    table = F.struct("source_table")
    begins = ~F.lag(table).over(in_order).eqNullSafe(table)
    loads = (
        pages.withColumn("begins", begins.cast("int")).withColumn("load_num", F.sum("begins").over(in_order).cast("int"))
        .groupBy("run_id", "load_num")
        .agg(F.max("source_table").alias("source_table"), F.min("requested_at").alias("started"), F.sum("elapsed_ms").alias("api_ms"), F.sum(_backoff_seconds()).alias("backoff_s"))
        .withColumn("next", F.lead("started").over(Window.partitionBy("run_id").orderBy("load_num")))
        .join(runs.select("run_id", "ended_at"), "run_id", "left")
    )
    total_us = F.unix_micros(F.coalesce("next", "ended_at")) - F.unix_micros("started")
    other_us = total_us - F.col("api_ms") * 1000 - F.col("backoff_s") * 1_000_000
    return loads.select(
        "run_id", "load_num", "source_table", (total_us / 1e6).alias("total_s"), (F.col("api_ms") / 1e3).alias("api_s"),
        "backoff_s", (other_us / 1e6).alias("other_s"),
    )


# Reference SQL of table_load_times.
TABLE_LOAD_TIMES_SQL = """
WITH x AS (
  SELECT DISTINCT run_id, source_table, exchange_id, requested_at, elapsed_ms, status_code, attempt
  FROM http_exchanges WHERE request_kind = 'page'
), numbered AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY run_id ORDER BY requested_at, exchange_id)
          - ROW_NUMBER() OVER (PARTITION BY run_id, source_table ORDER BY requested_at, exchange_id) AS island
  FROM x
), loads AS (
  SELECT run_id, source_table, MIN(requested_at) AS started, MIN((requested_at, exchange_id)) AS place, SUM(elapsed_ms) / 1000.0 AS api_s,
         CAST(COALESCE(SUM(CASE WHEN status_code IN (502, 503, 504) AND attempt < 4 THEN pow(2, attempt) END), 0) AS BIGINT) AS backoff_s
  FROM numbered GROUP BY run_id, source_table, island
), timed AS (
  SELECT l.*, ROW_NUMBER() OVER w AS load_num,
         epoch_us(COALESCE(LEAD(started) OVER w, r.ended_at)) - epoch_us(started) AS total_us
  FROM loads l LEFT JOIN job_runs r USING (run_id)
  WINDOW w AS (PARTITION BY l.run_id ORDER BY place)
)
SELECT run_id, CAST(load_num AS INT) AS load_num, source_table, total_us / 1e6 AS total_s, CAST(api_s AS DOUBLE) AS api_s, backoff_s,
       round(total_us / 1e6 - api_s - backoff_s, 6) AS other_s
FROM timed
"""


def table_load_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seconds that every table load spent waiting for the API, backing off, and staging and writing."""
    return load_times(load(spark, base_dir, "http_exchanges"), load(spark, base_dir, "job_runs"))
