"""The shared folder jobs write below, and the per-run folders inside it."""

from __future__ import annotations

import os
import subprocess
import sys

from kirana.session import run_dir, shared_dir


def test_run_folders_are_new_and_below_the_shared_folder(spark):
    base = shared_dir(spark)
    assert base == shared_dir(spark)
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(base + "/kirana/job-") and os.path.isdir(a.removeprefix("file:"))
    assert spark.sparkContext.getCheckpointDir() is not None


def test_a_plain_local_session_runs_jobs_that_write(sf0001, tmp_path):
    code = f"""
from pyspark.sql import SparkSession
from kirana.plans.batch import parallel_customer_revenue
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
assert spark.conf.get("spark.checkpoint.dir", None) is None
assert parallel_customer_revenue(spark, {sf0001!r}).count() > 0
"""
    env = {k: v for k, v in os.environ.items() if not k.startswith(("SPARK_", "PYSPARK_"))}
    env |= {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": os.pathsep.join(sys.path)}
    done = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
