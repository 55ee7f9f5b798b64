"""Where the jobs find their tables and vocabulary files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from arena_analytics.session import apply_job_settings


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One source table, through Spark's own reader."""
    apply_job_settings(spark)
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def default_tokenizer(name: str) -> str:
    """A public vocabulary file in the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
