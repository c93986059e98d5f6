"""Streaks of failed loads, counted back from the latest."""

from datetime import datetime

from lakeshot.operators.audit_reports import failure_streaks


def test_load_without_a_status_ends_a_streak(spark, odd_dir, tmp_path):
    # Made-up audit rows: three loads of one table, KO, without status, KO.
    audit, runs = (spark.read.parquet(f"{odd_dir}/{t}.parquet") for t in ("load_audit", "job_runs"))
    days = [datetime(2026, 5, d) for d in (1, 2, 3)]
    row = lambda names, **given: tuple(given.get(n) for n in names)
    spark.createDataFrame([row(runs.columns, run_id=f"r{k}", env_arg="PROD", started_at=d) for k, d in enumerate(days)], runs.schema).write.parquet(f"{tmp_path}/job_runs.parquet")
    rows = [row(audit.columns, nom_script="s", nom_table="t", statut=s, date_maj=d, run_id=f"r{k}") for k, (s, d) in enumerate(zip(("KO", None, "KO"), days))]
    spark.createDataFrame(rows, audit.schema).write.parquet(f"{tmp_path}/load_audit.parquet")
    assert [r.ko_streak for r in failure_streaks(spark, str(tmp_path)).collect()] == [1]
