"""The command-line job list and the JDBC helpers that need no database."""

from __future__ import annotations

import duckdb

from kirana.cli import jobs
from kirana.sources.jdbc import credentials_from_env, hash_slices


def test_every_job_is_listed():
    names = jobs()
    for name in ("customer_revenue", "parallel_customer_revenue", "publish_sale_events",
                 "stream_customer_revenue", "payload_size_report", "daily_revenue"):
        assert name in names
    assert "database_revenue_extract" not in names


def test_hash_slices_cover_the_key_space():
    con = duckdb.connect()
    con.execute("CREATE TABLE t AS SELECT * FROM (VALUES (-2147483648), (-7), (0), (5), (2147483647), (NULL)) v(k)")
    slices = hash_slices("k", 4, "({key} % {n} + {n}) % {n}")
    rows = [r for s in slices for r in con.execute(f"SELECT k FROM t WHERE {s}").fetchall()]
    assert sorted(rows, key=str) == sorted(con.execute("SELECT k FROM t").fetchall(), key=str)
    assert hash_slices("customer_id", 2)[-1] == "customer_id IS NULL"


def test_credentials_come_from_the_environment(monkeypatch):
    # made-up credentials for the test
    monkeypatch.setenv("DB_USER", "reporter")
    monkeypatch.setenv("DB_PASSWORD", "not-a-real-password")
    assert credentials_from_env() == {"user": "reporter", "password": "not-a-real-password"}
    monkeypatch.delenv("DB_PASSWORD")
    assert credentials_from_env() == {"user": "reporter"}


def test_cli_runs_a_job_into_a_new_folder(spark, sf0001, tmp_path):
    from kirana.cli import main
    out = str(tmp_path / "kpis")
    assert main(["sales_kpis", sf0001, "--output", out]) == 0
    row = spark.read.parquet(out).first()
    assert row.orders > 0 and row.revenue > 0
