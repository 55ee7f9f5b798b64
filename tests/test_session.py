"""A session that names no checkpoint folder still runs jobs that need one."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile
import textwrap

import pytest

from arena_analytics.session import working_dir

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_jobs_run_when_no_checkpoint_folder_is_configured(test_data_dir):
    script = textwrap.dedent(f"""
        import sys
        sys.path.insert(0, {ROOT!r})
        from pyspark.sql import SparkSession
        from arena_analytics.session import working_dir
        from arena_analytics.plans import players
        spark = (SparkSession.builder.master("local[2]")
                 .config("spark.ui.enabled", "false").getOrCreate())
        assert spark.conf.get("spark.checkpoint.dir", None) is None
        folder = working_dir(spark)
        rows = players.rolling_form(spark, {os.path.join(test_data_dir, "sf0.001")!r}).count()
        print("OK", folder, rows)
    """)
    env = dict(os.environ, SPARK_CONF_DIR=tempfile.mkdtemp(prefix="arena-conf-"))
    done = subprocess.run([sys.executable, "-c", script], env=env, capture_output=True,
                          text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "OK" in done.stdout


def test_a_cluster_session_must_name_the_shared_folder():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        working_dir(Session())


def test_stored_results_leave_no_shuffle_files(tmp_path):
    """Run apart, since the folder of the shuffle files is fixed when Spark starts."""
    script = textwrap.dedent(f"""
        import pathlib, sys
        sys.path.insert(0, {ROOT!r})
        from arena_analytics.session import build_session, materialize, store
        spark = build_session("local[2]", extra={{"spark.local.dir": {str(tmp_path)!r}}})
        rows = spark.range(1000).repartition(3).groupBy("id").count()
        kept = materialize(rows), store(rows, "rows")
        print("FILES", len([*pathlib.Path({str(tmp_path)!r}).rglob("shuffle_*.data")]))
        print("ROWS", *[df.count() for df in (*kept, rows)])
    """)
    done = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True,
                          timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "FILES 0\nROWS 1000 1000 1000" in done.stdout
