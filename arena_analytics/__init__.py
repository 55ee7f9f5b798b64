"""Esports match statistics on Spark.

Reads tournament, match, map and per-player stat tables, builds a star-schema
warehouse (six dimensions and a partitioned fact) and answers questions about
player scoring, form, team strength and fantasy value with DataFrame jobs.

Subpackages:

* ``sources``   -- declared schemas, Parquet and JDBC readers, snapshot staging
* ``functions`` -- column expressions (week numbers, side alignment, scores)
* ``operators`` -- reusable DataFrame operators (enrichment joins, filters,
  dimensions, skew-safe sequence and ranking operators, as-of lookup)
* ``plans``     -- the named jobs, each a function of (spark, source_dir, ...)
* ``streaming`` -- Structured Streaming ingest and running aggregates
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
