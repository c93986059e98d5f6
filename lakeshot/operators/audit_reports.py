"""Reports over the shared monitoring table (``load_audit``) and job runs.

Other scripts write to the same table, so statuses are compared exactly
('ok', 'OK ' and null are neither OK nor KO) and table names are compared as
stored.  "Job rows" are the audit rows of runs known to the scheduler, with
exact repeats counted once.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshot.functions import columns as C
from lakeshot.operators.audit import AUDIT_COLUMNS
from lakeshot.operators.manifest import mapping_entries, normalized_env
from lakeshot.operators.requests import received_rows
from lakeshot.session import new_work_dir
from lakeshot.sources.tables import load



def _status_is(value: str) -> F.Column:
    return F.col("statut") == F.lit(value)


def job_rows(audit: DataFrame, runs: DataFrame) -> DataFrame:
    """Audit rows of known runs, exact repeats once (semi join, no row growth)."""
    return audit.distinct().join(runs.select("run_id"), "run_id", "left_semi")


# Reference SQL of run_summary.
RUN_SUMMARY_SQL = """
WITH j AS (SELECT DISTINCT * FROM load_audit WHERE run_id IN (SELECT run_id FROM job_runs))
SELECT r.run_id,
       COUNT(j.run_id) FILTER (WHERE j.statut = 'OK') AS tables_ok,
       COUNT(j.run_id) FILTER (WHERE j.statut = 'KO') AS tables_ko,
       COUNT(j.run_id) AS tables_total,
       (epoch_us(r.ended_at) - epoch_us(r.started_at)) / 1000000.0 AS duration_s,
       COUNT(j.run_id) FILTER (WHERE j.statut = 'KO') > 0 AS any_failed
FROM job_runs r LEFT JOIN j ON j.run_id = r.run_id
GROUP BY r.run_id, r.started_at, r.ended_at
"""


def run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: tables succeeded, failed and in total, duration, any failure."""
    runs = load(spark, base_dir, "job_runs")
    jr = job_rows(load(spark, base_dir, "load_audit"), runs)
    per_run = jr.groupBy("run_id").agg(
        F.count_if(_status_is("OK")).alias("tables_ok"),
        F.count_if(_status_is("KO")).alias("tables_ko"),
        F.count(F.lit(1)).alias("tables_total"),
    )
    j = runs.select("run_id", "started_at", "ended_at").join(per_run, "run_id", "left")
    zero = F.lit(0).cast("bigint")
    return j.select(
        "run_id",
        F.coalesce("tables_ok", zero).alias("tables_ok"),
        F.coalesce("tables_ko", zero).alias("tables_ko"),
        F.coalesce("tables_total", zero).alias("tables_total"),
        C.elapsed_seconds("started_at", "ended_at").alias("duration_s"),
        (F.coalesce("tables_ko", zero) > 0).alias("any_failed"),
    )


def failed_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed tables of each run in processing order, repeats kept.

    The list per run is bounded by the run's manifest, not by the data."""
    runs = load(spark, base_dir, "job_runs")
    ko = job_rows(load(spark, base_dir, "load_audit"), runs).where(_status_is("KO"))
    g = ko.groupBy("run_id").agg(
        F.sort_array(F.collect_list(F.struct("dt_fin_traitement", "date_maj", "nom_table"))).alias("s")
    )
    return g.select("run_id", F.transform("s", lambda x: x["nom_table"]).alias("failed"))


def _loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per (run, table) load with whether it failed and when the run started."""
    runs = load(spark, base_dir, "job_runs")
    jr = job_rows(load(spark, base_dir, "load_audit"), runs)
    loads = jr.groupBy("run_id", "nom_table").agg(F.coalesce(F.max(_status_is("KO")), F.lit(False)).alias("failed"))
    return loads.join(runs.select("run_id", "started_at"), "run_id")


# Reference SQL of failure_streaks.
FAILURE_STREAKS_SQL = """
WITH j AS (SELECT DISTINCT * FROM load_audit WHERE run_id IN (SELECT run_id FROM job_runs)),
loads AS (
  SELECT j.run_id, j.nom_table, COALESCE(bool_or(j.statut = 'KO'), false) AS failed, r.started_at
  FROM j JOIN job_runs r ON r.run_id = j.run_id
  GROUP BY j.run_id, j.nom_table, r.started_at
),
o AS (SELECT *, row_number() OVER (PARTITION BY nom_table ORDER BY started_at DESC) AS rn FROM loads)
SELECT nom_table,
       CAST(COALESCE(MIN(rn) FILTER (WHERE NOT failed), COUNT(*) + 1) - 1 AS INTEGER) AS ko_streak,
       COUNT(*) AS loads
FROM o
GROUP BY nom_table
"""


def failure_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per table, failed loads in a row counted back from its latest load."""
    loads = _loads(spark, base_dir)
    per_table = Window.partitionBy("nom_table")
    marked = loads.withColumn(
        "last_good", F.max(F.when(~F.col("failed"), F.col("started_at"))).over(per_table)
    )
    return marked.groupBy("nom_table").agg(
        F.count_if(
            F.col("failed") & (F.col("last_good").isNull() | (F.col("started_at") > F.col("last_good")))
        ).cast("int").alias("ko_streak"),
        F.count(F.lit(1)).alias("loads"),
    )


# Reference SQL of changed_records.
CHANGED_RECORDS_SQL = """
WITH j AS (SELECT DISTINCT * FROM load_audit WHERE run_id IN (SELECT run_id FROM job_runs)),
loads AS (
  SELECT j.run_id, j.nom_table, r.started_at,
         COALESCE(bool_or(j.statut = 'OK'), false) AS any_ok,
         COALESCE(bool_or(j.statut = 'KO'), false) AS any_ko
  FROM j JOIN job_runs r ON r.run_id = j.run_id
  GROUP BY j.run_id, j.nom_table, r.started_at
),
last_ok AS (
  SELECT nom_table AS source_table, MAX(started_at) AS last_ok_start
  FROM loads WHERE any_ok AND NOT any_ko
  GROUP BY nom_table
)
SELECT a.source_table, l.last_ok_start,
       COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE l.last_ok_start IS NULL OR a.updated_at IS NULL
                              OR a.updated_at > l.last_ok_start) AS n_changed,
       COUNT(*) FILTER (WHERE a.updated_at IS NULL) AS n_undated
FROM api_records a LEFT JOIN last_ok l ON l.source_table = a.source_table
GROUP BY a.source_table, l.last_ok_start
"""


def changed_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per remote table, the records an incremental load would fetch.

    The cut-off is the start of the latest run whose load of the table
    succeeded (an OK row and no KO row in that run).  Records modified after
    it, records without a modification time, and every record of a table never
    loaded successfully count as changed.  The cut-offs are one row per table
    name, so adaptive execution broadcasts them once their size is measured
    and falls back to a shuffle join otherwise; the records are then counted
    per table with map-side partial aggregation.
    """
    runs = load(spark, base_dir, "job_runs")
    jr = job_rows(load(spark, base_dir, "load_audit"), runs)
    loads = (
        jr.groupBy("run_id", "nom_table")
        .agg(
            F.coalesce(F.max(_status_is("OK")), F.lit(False)).alias("any_ok"),
            F.coalesce(F.max(_status_is("KO")), F.lit(False)).alias("any_ko"),
        )
        .join(runs.select("run_id", "started_at"), "run_id")
    )
    cutoffs = (
        loads.where(F.col("any_ok") & ~F.col("any_ko"))
        .groupBy(F.col("nom_table").alias("source_table"))
        .agg(F.max("started_at").alias("last_ok_start"))
    )
    records = load(spark, base_dir, "api_records").select("source_table", "updated_at")
    j = records.join(cutoffs, "source_table", "left")
    updated, cutoff = F.col("updated_at"), F.col("last_ok_start")
    return j.groupBy("source_table", "last_ok_start").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(cutoff.isNull() | updated.isNull() | (updated > cutoff)).alias("n_changed"),
        F.count_if(updated.isNull()).alias("n_undated"),
    )


def table_size_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count of each table per run and its change since the previous successful load."""
    runs = load(spark, base_dir, "job_runs")
    jr = job_rows(load(spark, base_dir, "load_audit"), runs)
    ok = jr.where(_status_is("OK") & F.col("nombre_ligne").isNotNull())
    per = ok.groupBy("run_id", "nom_table").agg(F.max("nombre_ligne").alias("nombre_ligne"))
    per = per.join(runs.select("run_id", "started_at"), "run_id")
    w = Window.partitionBy("nom_table").orderBy("started_at", "run_id")
    prev = F.lag("nombre_ligne").over(w)
    return per.select(
        "run_id",
        "nom_table",
        "nombre_ligne",
        prev.alias("prev"),
        (F.col("nombre_ligne") - prev).alias("delta"),
    )


# Reference SQL of audit_daily_status.
AUDIT_DAILY_STATUS_SQL = """
SELECT dt_jour,
       COUNT(*) FILTER (WHERE statut = 'OK') AS n_ok,
       COUNT(*) FILTER (WHERE statut = 'KO') AS n_ko,
       COUNT(*) FILTER (WHERE statut = 'IS') AS n_is,
       COUNT(*) FILTER (WHERE statut IS NULL OR statut NOT IN ('OK', 'KO', 'IS')) AS n_other
FROM load_audit
GROUP BY dt_jour
"""


def audit_daily_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily audit row counts by exact status."""
    a = load(spark, base_dir, "load_audit")
    return a.groupBy("dt_jour").agg(
        F.count_if(_status_is("OK")).alias("n_ok"),
        F.count_if(_status_is("KO")).alias("n_ko"),
        F.count_if(_status_is("IS")).alias("n_is"),
        F.count_if(F.coalesce(~F.col("statut").isin("OK", "KO", "IS"), F.lit(True))).alias("n_other"),
    )


# Reference SQL of audit_dedupe.
AUDIT_DEDUPE_SQL = "SELECT DISTINCT * FROM load_audit"


def audit_dedupe(spark: SparkSession, base_dir: str) -> DataFrame:
    """The audit table without exactly repeated rows."""
    return load(spark, base_dir, "load_audit").select(*AUDIT_COLUMNS).distinct()


def audit_latest_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest status of every table name, by end time then write time."""
    a = load(spark, base_dir, "load_audit")
    g = a.groupBy("nom_table").agg(
        F.max(F.struct("dt_fin_traitement", "date_maj", "statut", "nombre_ligne")).alias("m")
    )
    return g.select(
        "nom_table",
        F.col("m.dt_fin_traitement").alias("last_fin"),
        F.col("m.statut").alias("statut"),
        F.col("m.nombre_ligne").alias("nombre_ligne"),
    )


def unknown_context_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per script, audit rows lacking at least one run identifier."""
    a = load(spark, base_dir, "load_audit")
    ids = ["run_id", "job_id", "job_name", "task_name", "task_run_id"]
    missing = None
    for c in ids:
        m = F.col(c).isNull() | (F.col(c) == C.UNKNOWN)
        missing = m if missing is None else (missing | m)
    return a.groupBy("nom_script").agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(missing).alias("n_unknown"))


def tables_without_recent_success(spark: SparkSession, base_dir: str, days: int = 7, env: str = "PROD") -> DataFrame:
    """Manifest tables of an environment with no OK load in the last ``days`` of audit history."""
    audit = load(spark, base_dir, "load_audit")
    t_end = audit.select(F.max("date_maj")).scalar()
    tables = (
        mapping_entries(load(spark, base_dir, "manifest_entries"))
        .where((F.col("env") == env) & F.col("source_table").isNotNull())
        .select("source_table")
        .distinct()
    )
    last_ok = audit.where(_status_is("OK")).groupBy(F.col("nom_table").alias("source_table")).agg(
        F.max("date_maj").alias("last_ok")
    )
    j = tables.join(last_ok, "source_table", "left")
    cutoff = F.timestamp_add("DAY", F.lit(-days), t_end)
    return j.select(
        "source_table",
        "last_ok",
        (F.col("last_ok").isNull() | (F.col("last_ok") < cutoff)).alias("stale"),
    )


def row_count_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audited OK counts that disagree with the rows received in the request log."""
    runs = load(spark, base_dir, "job_runs")
    ok = job_rows(load(spark, base_dir, "load_audit"), runs).where(_status_is("OK"))
    rec = received_rows(load(spark, base_dir, "http_exchanges")).withColumnRenamed("source_table", "nom_table")
    j = ok.join(rec, ["run_id", "nom_table"], "left").withColumn("received", F.coalesce("received", F.lit(0).cast("bigint")))
    bad = j.where(F.col("nombre_ligne").isNull() | (F.col("nombre_ligne") != F.col("received")))
    return bad.select("run_id", "nom_table", "nombre_ligne", "received")


def audit_run_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: audit rows it left, OK and KO among them, first and last write."""
    runs = load(spark, base_dir, "job_runs")
    a = load(spark, base_dir, "load_audit")
    per = a.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(_status_is("OK")).alias("n_ok"),
        F.count_if(_status_is("KO")).alias("n_ko"),
        F.min("date_maj").alias("first_write"),
        F.max("date_maj").alias("last_write"),
    )
    j = runs.select("run_id").join(per, "run_id", "left")
    zero = F.lit(0).cast("bigint")
    return j.select(
        "run_id",
        F.coalesce("n_rows", zero).alias("n_rows"),
        F.coalesce("n_ok", zero).alias("n_ok"),
        F.coalesce("n_ko", zero).alias("n_ko"),
        "first_write",
        "last_write",
    )


# Reference SQL of failure_recovery.
FAILURE_RECOVERY_SQL = """
WITH runs AS (SELECT run_id, upper(trim(env_arg)) AS env, started_at FROM job_runs),
loads AS (
  SELECT a.run_id, a.nom_table, r.env, r.started_at,
         COALESCE(bool_or(statut = 'KO'), false) AS failed, COALESCE(bool_or(statut = 'OK'), false) AS loaded
  FROM load_audit a JOIN runs r ON r.run_id = a.run_id WHERE nom_table <> 'API_CONNECTION' GROUP BY ALL
),
errors AS (
  SELECT run_id, nom_table, erreur FROM load_audit WHERE statut = 'KO'
  QUALIFY row_number() OVER (PARTITION BY run_id, nom_table ORDER BY date_maj DESC, erreur DESC NULLS LAST) = 1
),
answers AS (
  SELECT run_id, source_table, status_code FROM http_exchanges WHERE request_kind = 'page'
  QUALIFY row_number() OVER (PARTITION BY run_id, source_table ORDER BY requested_at DESC, exchange_id DESC) = 1
),
fixes AS (
  SELECT f.run_id, f.nom_table, g.run_id AS fixed_by, (epoch_us(g.started_at) - epoch_us(f.started_at)) / 3600000000.0 AS hours_down
  FROM loads f JOIN loads g ON g.nom_table = f.nom_table AND g.env = f.env AND g.started_at > f.started_at
  WHERE f.failed AND g.loaded AND NOT g.failed
  QUALIFY row_number() OVER (PARTITION BY f.run_id, f.nom_table ORDER BY g.started_at, g.run_id) = 1
)
SELECT l.run_id, l.nom_table, e.erreur, h.status_code AS last_status, x.fixed_by, x.hours_down
FROM loads l
JOIN errors e ON e.run_id = l.run_id AND e.nom_table = l.nom_table
LEFT JOIN answers h ON h.run_id = l.run_id AND h.source_table = l.nom_table
LEFT JOIN fixes x ON x.run_id = l.run_id AND x.nom_table = l.nom_table
WHERE l.failed
"""


def failure_recovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every failed table load with its error, the API's last answer, and the run
    that loaded the table again in the same environment.

    The window holds a table's loads in one environment, latest first, so that the
    next success is a running minimum over the loads that started later."""
    runs = load(spark, base_dir, "job_runs").select("run_id", normalized_env("env_arg").alias("env"), "started_at")
    rows = load(spark, base_dir, "load_audit").where(F.col("nom_table") != "API_CONNECTION").join(runs, "run_id")
    loads = rows.groupBy("run_id", "nom_table", "env", "started_at").agg(
        F.coalesce(F.max(_status_is("KO")), F.lit(False)).alias("failed"),
        F.coalesce(F.max(_status_is("OK")), F.lit(False)).alias("loaded"),
        F.max(F.when(_status_is("KO"), F.struct("date_maj", "erreur")))["erreur"].alias("erreur"),
    )
    later = Window.partitionBy("nom_table", "env").orderBy(-F.unix_micros("started_at")).rangeBetween(Window.unboundedPreceding, -1)
    good = F.when(F.col("loaded") & ~F.col("failed"), F.struct("started_at", "run_id"))
    failed = loads.withColumn("fix", F.min(good).over(later)).where("failed")
    answers = load(spark, base_dir, "http_exchanges").where("request_kind = 'page'").groupBy("run_id", F.col("source_table").alias("nom_table")).agg(
        F.max(F.struct("requested_at", "exchange_id", "status_code"))["status_code"].alias("last_status")
    )
    return failed.join(answers, ["run_id", "nom_table"], "left").select(
        "run_id", "nom_table", "erreur", "last_status", F.col("fix.run_id").alias("fixed_by"),
        (C.elapsed_seconds("started_at", "fix.started_at") / 3600).alias("hours_down"),
    )


def conform_to_schema(df: DataFrame, schema: StructType, safe: bool = True) -> DataFrame:
    """Keep and order columns as ``schema`` does and cast each to its type.

    Extra columns are dropped; a missing one raises.  With ``safe`` a value
    that cannot be cast becomes null instead of failing the job (ANSI mode).
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"columns missing from the input: {missing}")
    cast = (lambda c, t: F.col(c).try_cast(t)) if safe else (lambda c, t: F.col(c).cast(t))
    return df.select(*[cast(f.name, f.dataType).alias(f.name) for f in schema.fields])


CONFORM_TARGET = "job_id bigint, nom_table string, dt_jour string, nombre_ligne int, date_maj date"


def conform_to_table(spark: SparkSession, base_dir: str, target_ddl: str = CONFORM_TARGET) -> DataFrame:
    """Audit rows conformed to a target table's columns and types."""
    target = StructType.fromDDL(target_ddl)
    return conform_to_schema(load(spark, base_dir, "load_audit"), target)


#: Columns that tell one attempt's audit row from all others; runs without an id differ by their start.
ATTEMPT_COLUMNS = ("run_id", "nom_script", "dt_debt_traitement", "nom_table", "statut")


def append_to_table(spark: SparkSession, rows: DataFrame, table_name: str, once_per: tuple[str, ...] = ()) -> None:
    """Refresh the target (a failed refresh is ignored), conform the rows to
    its current schema, then append them by position.

    With ``once_per``, rows whose values in these columns the target already holds are left
    out, so that an append which is repeated after a failure leaves one copy. Spark commits
    an append as a whole: a target holds all rows of a batch or none.
    """
    try:
        spark.catalog.refreshTable(table_name)
    except Exception:
        pass
    target = spark.table(table_name).schema
    conformed = conform_to_schema(rows, target)
    if once_per:
        there = spark.table(table_name).select(*[F.col(c).alias(f"_{c}") for c in once_per]).distinct()
        conformed = conformed.join(there, reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in once_per]), "left_anti")
    conformed.write.insertInto(table_name)


def create_audit_table(spark: SparkSession, table_name: str, schema: StructType, location: str) -> None:
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {table_name} ({ddl}) USING parquet LOCATION '{location}'")


def audit_append(spark: SparkSession, base_dir: str, split_day: int = 20260701) -> DataFrame:
    """Append the audit rows in two batches to a fresh table whose columns are
    in reverse order, and read the table back."""
    audit = load(spark, base_dir, "load_audit").select(*AUDIT_COLUMNS)
    reversed_schema = StructType(list(reversed(audit.schema.fields)))
    work = new_work_dir(spark, "audit_append")
    name = "lakeshot_audit_" + work.rsplit("/", 1)[-1]
    create_audit_table(spark, name, reversed_schema, work)
    early = F.coalesce(F.col("dt_jour") < split_day, F.lit(False))
    append_to_table(spark, audit.where(early), name)
    append_to_table(spark, audit.where(~early), name)
    return spark.table(name).select(*AUDIT_COLUMNS)
