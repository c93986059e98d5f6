"""Appending to the audit table, and reports over it, on made-up rows."""

from pyspark.sql.types import StructType

from lakeshot.operators import audit_reports as R
from lakeshot.session import new_work_dir

ROW = "nom_table string, run_id string, nom_script string, dt_debt_traitement timestamp_ntz, statut string, nombre_ligne bigint"


def rows(spark, *values):
    return spark.createDataFrame(values, "nom_table string, run_id string, statut string, nombre_ligne int").selectExpr(
        "nombre_ligne", "statut", "run_id", "nom_table", "'load.py' AS nom_script", "timestamp_ntz'2026-03-01 04:00:00' AS dt_debt_traitement"
    )


def test_a_repeated_append_leaves_one_copy(spark):
    folder = new_work_dir(spark, "test_append")
    name = "audit_append_" + folder.rsplit("/", 1)[-1]
    R.create_audit_table(spark, name, StructType.fromDDL(ROW), folder)
    first = rows(spark, ("a", "1", "OK", 5), ("a", "1", "OK", 5), ("b", None, "KO", None))
    held = lambda: sorted((r.nom_table, r.run_id or "", r.statut, r.nombre_ligne or 0) for r in spark.table(name).collect())
    for _ in range(2):
        R.append_to_table(spark, first, name, once_per=R.ATTEMPT_COLUMNS)
        assert held() == [("a", "1", "OK", 5), ("a", "1", "OK", 5), ("b", "", "KO", 0)]
    R.append_to_table(spark, rows(spark, ("b", None, "OK", 7), ("a", "2", "OK", 5)), name, once_per=R.ATTEMPT_COLUMNS)
    assert held() == [("a", "1", "OK", 5), ("a", "1", "OK", 5), ("a", "2", "OK", 5), ("b", "", "KO", 0), ("b", "", "OK", 7)]


def test_conformed_rows_keep_the_target_order_and_types(spark, sf_small):
    source = spark.read.parquet(f"{sf_small}/load_audit.parquet").collect()
    got = R.conform_to_table(spark, sf_small)
    assert got.dtypes == [("job_id", "bigint"), ("nom_table", "string"), ("dt_jour", "string"), ("nombre_ligne", "int"), ("date_maj", "date")]
    number = lambda text: int(text) if text and text.strip().isdigit() else None
    expected = [(number(r.job_id), r.nom_table, None if r.dt_jour is None else str(r.dt_jour), r.nombre_ligne, r.date_maj and r.date_maj.date()) for r in source]
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, expected))


def test_failed_tables_are_listed_in_processing_order(spark, sf_small):
    known = {r.run_id for r in spark.read.parquet(f"{sf_small}/job_runs.parquet").collect()}
    audit = {tuple(r): r for r in spark.read.parquet(f"{sf_small}/load_audit.parquet").collect()}.values()
    expected = {}
    for r in sorted((r for r in audit if r.statut == "KO" and r.run_id in known), key=lambda r: (r.dt_fin_traitement, r.date_maj, r.nom_table)):
        expected.setdefault(r.run_id, []).append(r.nom_table)
    assert {r.run_id: r.failed for r in R.failed_tables(spark, sf_small).collect()} == expected != {}
