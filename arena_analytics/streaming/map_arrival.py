"""Whether the map of each stat row arrives in time, from two live feeds.

Stat rows and maps are joined as streams, within a time limit either way.  Spark
keeps a row only until both feeds have passed it by that limit; a stat row without
a map is then reported as missing, while the streams go on.  State therefore holds
about two days of both feeds, however long they run.

Feeds are expected in order of time, give or take ``delay``.  A feed without news
holds both back, as its next row could still be a match; a row with a time and no
ids (a heartbeat) moves it on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .ingest import run_stream

# A time of arrival and ids; heartbeats have only the time.
STAT_FEED = "stat_id long, match_map_id long, arrived timestamp"
MAP_FEED = "match_map_id long, arrived timestamp"
NO_MAP = -(1 << 63)  # the id that a map feed's heartbeats get
RESULT = "stat_id long, match_map_id long, status string"


def arrival_status(stats: DataFrame, maps: DataFrame, on_time_hours: int = 1,
                   give_up_hours: int = 24, delay: str = "0 seconds") -> DataFrame:
    """One row per stat row: ``on_time`` if its map arrives within the first limit
    of it, ``late`` within the second, else ``missing``; ``undated`` without a time
    of its own.  Limits are inclusive.  Map ids are unique.

    Heartbeats come out as rows without a ``stat_id``.  A filter on ids here, also the
    one that Spark adds for NULL join keys, would be moved ahead of the watermark,
    which would then not see them."""
    dated = stats.where(F.col("arrived").isNotNull()).withWatermark("arrived", delay).alias("s")
    known = maps.where(F.col("arrived").isNotNull()).select(
        F.coalesce("match_map_id", F.lit(NO_MAP)).alias("match_map_id"), "arrived").withWatermark(
        "arrived", delay).alias("m")
    limit = F.expr(f"INTERVAL {int(give_up_hours)} HOURS")
    near = ((F.col("s.match_map_id") == F.col("m.match_map_id"))
            & (F.col("m.arrived") >= F.col("s.arrived") - limit)
            & (F.col("m.arrived") <= F.col("s.arrived") + limit))
    apart = F.abs(F.unix_micros("m.arrived") - F.unix_micros("s.arrived"))
    status = (F.when(F.col("m.arrived").isNull(), "missing")
              .when(apart <= on_time_hours * 3_600_000_000, "on_time").otherwise("late"))
    judged = dated.join(known, near, "left").select(
        "s.stat_id", "s.match_map_id", status.alias("status"))
    undated = stats.where(F.col("arrived").isNull()).select(
        "stat_id", "match_map_id", F.lit("undated").alias("status"))
    return judged.union(undated)


def watch_arrivals(spark: SparkSession, stat_feed: str, map_feed: str, output_dir: str,
                   **limits) -> DataFrame:
    """Process what is new in two feed folders and return all rows settled so far.
    A rerun with the same ``output_dir`` resumes after the last finished batch."""
    result = arrival_status(spark.readStream.schema(STAT_FEED).parquet(stat_feed),
                            spark.readStream.schema(MAP_FEED).parquet(map_feed), **limits)
    run_stream(result.writeStream.format("parquet").outputMode("append")
               .option("path", f"{output_dir}/status"), f"{output_dir}/checkpoint")
    settled = spark.read.schema(RESULT).parquet(f"{output_dir}/status")
    return settled.where(F.col("stat_id").isNotNull())
