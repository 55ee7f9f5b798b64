"""Read the sources with declared schemas, from files or over JDBC.

``Sources`` hands out one lazily read DataFrame per table.  Reading is
declarative: Catalyst prunes columns and pushes filters into the Parquet scan
(or into the JDBC query), so a job that needs three columns of the stat table
reads three columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .schemas import SOURCE_SCHEMAS


def conform(df: DataFrame, schema: T.StructType, table: str = "source") -> DataFrame:
    """Select the declared columns, in order, cast to their declared types.

    Extra columns are dropped.  A missing column raises at once; a value that
    cannot be cast raises when the job runs (ANSI casts), instead of turning
    into NULL.
    """
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise ValueError(f"{table}: missing columns {missing}")
    return df.select([
        F.col(present[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields
    ])


def read_files(spark: SparkSession, path: str, table: str, fmt: str = "parquet",
               options: Mapping[str, str] | None = None) -> DataFrame:
    """Read one source table stored as files (Parquet by default)."""
    reader = spark.read.format(fmt)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return conform(reader.load(path), SOURCE_SCHEMAS[table], table)


def read_jdbc(spark: SparkSession, url: str, table: str, *, db_table: str | None = None,
              properties: Mapping[str, str] | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None,
              fetch_size: int = 10_000) -> DataFrame:
    """Read one source table from a database.

    With ``partition_column`` and bounds, Spark opens ``num_partitions``
    connections that each read one stride of the key range, so the large
    tables load in parallel.  ``db_table`` is the table's name in the
    database when it differs (for example a quoted ``"match"``).
    """
    reader = (spark.read.format("jdbc").option("url", url)
              .option("dbtable", db_table or table).option("fetchsize", str(fetch_size)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned JDBC read needs bounds and num_partitions")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return conform(reader.load(), SOURCE_SCHEMAS[table], table)


class Sources:
    """The source tables of one build, read lazily and at most once each."""

    def __init__(self, loader, tables: Iterable[str] | None = None):
        self._loader = loader
        self._frames: dict[str, DataFrame] = {}
        self.names = tuple(tables or SOURCE_SCHEMAS)

    @classmethod
    def files(cls, spark: SparkSession, source_dir: str, fmt: str = "parquet",
              suffix: str = ".parquet") -> "Sources":
        """Tables stored as ``<source_dir>/<table><suffix>``."""
        base = source_dir.rstrip("/")
        return cls(lambda name: read_files(spark, f"{base}/{name}{suffix}", name, fmt))

    @classmethod
    def jdbc(cls, spark: SparkSession, url: str, properties: Mapping[str, str] | None = None,
             db_tables: Mapping[str, str] | None = None,
             partitioning: Mapping[str, tuple[str, int, int, int]] | None = None) -> "Sources":
        """Tables read over JDBC; ``partitioning`` maps a table to
        (column, lower bound, upper bound, partitions) for parallel reads."""
        def load(name: str) -> DataFrame:
            part = (partitioning or {}).get(name)
            kwargs = {}
            if part:
                kwargs = dict(partition_column=part[0], lower_bound=part[1],
                              upper_bound=part[2], num_partitions=part[3])
            return read_jdbc(spark, url, name, db_table=(db_tables or {}).get(name),
                             properties=properties, **kwargs)
        return cls(load)

    @classmethod
    def frames(cls, frames: Mapping[str, DataFrame]) -> "Sources":
        """Tables given as DataFrames (conformed to the declared schemas)."""
        return cls(lambda name: conform(frames[name], SOURCE_SCHEMAS[name], name), frames.keys())

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._loader(name)
        return self._frames[name]
