"""The shared checkpoint folder when a local session has none configured."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile
import textwrap

SCRIPT = textwrap.dedent("""
    from pyspark.sql import SparkSession
    from crashlens.session import checkpoint_root, scratch_path
    spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
    assert spark.conf.get("spark.checkpoint.dir", None) is None
    root = checkpoint_root(spark)
    assert root and checkpoint_root(spark) == root
    assert scratch_path(spark, "x").startswith(root + "/crashlens/x-")
    assert spark.range(10).checkpoint().count() == 10
    print("ok")
""")


def test_local_session_without_checkpoint_setting_gets_a_folder():
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "SPARK_CONF_DIR": tempfile.mkdtemp(prefix="crashlens-noconf-"),
           "PYTHONPATH": repo + os.pathsep + os.environ.get("PYTHONPATH", "")}
    done = subprocess.run([sys.executable, "-c", SCRIPT], env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    assert done.stdout.strip().endswith("ok")
