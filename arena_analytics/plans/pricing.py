"""Fantasy prices: the weekly price fact, value for price, price movements,
the price in force at each map, and the best lineup under a budget."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.expressions import MICROS_PER_DAY, safe_ratio
from ..operators import sequence as Q
from ..operators.asof import latest_at_or_before
from ..operators.copies import collapse_copies, expand_copies
from ..operators.solvers import lineup_solver
from ..session import materialize
from ..sources.readers import Sources
from .fact import FactBuild
from .players import weekly_lines
from .reference_sql import with_fact


def usable_quotes(quotes: DataFrame) -> DataFrame:
    """Quotes with a person and a price (a price of 0 is kept)."""
    return quotes.where(F.col("person_id").isNotNull() & F.col("price").isNotNull())


def week_starts(dim_time: DataFrame, phases: DataFrame) -> DataFrame:
    """Start of each warehouse week: phase start + 7 * (week_number - 1) days."""
    starts = phases.select(F.col("id").alias("stage_id"), F.col("start_date").alias("_ps"))
    return dim_time.join(starts, "stage_id").select(
        F.col("id").alias("fk_time"), "stage_id", "week_number",
        F.timestamp_micros(F.unix_micros("_ps") + (F.col("week_number") - 1) * 7 * MICROS_PER_DAY)
        .alias("week_start"))


def price_fact(build: FactBuild) -> DataFrame:
    quotes = usable_quotes(build.sources["price_quote"])
    weeks = week_starts(build.dim_time, build.sources["tournament_phase"])
    quoted = quotes.select(F.col("person_id").alias("fk_player"),
                           F.col("tournament_phase_id").alias("stage_id")).distinct()
    # One candidate per (player, week) of each phase the player was quoted in:
    # the grain of the result.
    wanted = quoted.join(weeks, "stage_id")
    right = quotes.select(F.col("person_id").alias("fk_player"),
                          F.col("tournament_phase_id").alias("stage_id"), "quoted_at",
                          F.col("id").alias("quote_id"), "price")
    # A (player, phase) key holds one phase's quotes and weeks: bounded by the
    # phase's length, so one window per key suffices.
    found = latest_at_or_before(wanted, right, ["fk_player", "stage_id"], "week_start",
                                "quoted_at", ["quote_id"], ["price", "quote_id", "quoted_at"],
                                block_micros=None)
    return found.where(F.col("quote_id").isNotNull()).select(
        "fk_player", "fk_time", "stage_id", "week_number", "price", "quote_id", "quoted_at")


def fact_player_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each player's price in force at the start of every week of a phase
    they were quoted in."""
    return price_fact(FactBuild.files(spark, source_dir))


_PRICE_CTE = """
, q AS (SELECT * FROM price_quote WHERE person_id IS NOT NULL AND price IS NOT NULL),
wk AS (SELECT d.id AS fk_time, d.stage_id, d.week_number,
              make_timestamp(epoch_us(tp.start_date)
                             + (d.week_number - 1) * 7 * 86400000000) AS week_start
       FROM dim_time d JOIN tournament_phase tp ON tp.id = d.stage_id),
pp AS (
  SELECT fk_player, fk_time, stage_id, week_number, price, quote_id, quoted_at FROM (
    SELECT q.person_id AS fk_player, wk.fk_time, wk.stage_id, wk.week_number, q.price,
           q.id AS quote_id, q.quoted_at,
           row_number() OVER (PARTITION BY q.person_id, wk.fk_time
                              ORDER BY q.quoted_at DESC, q.id DESC) AS rn
    FROM wk JOIN q ON q.tournament_phase_id = wk.stage_id AND q.quoted_at <= wk.week_start)
  WHERE rn = 1)"""

FACT_PLAYER_PRICE_SQL = with_fact(_PRICE_CTE + "\nSELECT * FROM pp")


def value_table(weekly: DataFrame, prices: DataFrame) -> DataFrame:
    p = prices.select("fk_player", "fk_time", "price")
    v = weekly.join(p, ["fk_player", "fk_time"], "left").select(
        "fk_player", "fk_time", "fantasy_score", "eliminations", "price",
        safe_ratio("fantasy_score", "price").alias("score_per_price"),
        safe_ratio("eliminations", "price").alias("elims_per_price"))
    return Q.rank_desc(v, ["fk_time"], "score_per_price")


def value_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly fantasy output per unit of price, ranked within each week."""
    build = FactBuild.files(spark, source_dir)
    fact = build.extended_fact
    weekly = (fact.where(F.col("fk_time").isNotNull()).groupBy("fk_player", "fk_time")
              .agg(F.sum("fantasy_score").alias("fantasy_score"),
                   F.sum("eliminations").alias("eliminations")))
    return value_table(weekly, price_fact(build))


VALUE_RATING_SQL = with_fact(_PRICE_CTE + """
, w AS (SELECT fk_player, fk_time, sum(fantasy_score) AS fantasy_score,
               CAST(sum(eliminations) AS BIGINT) AS eliminations
        FROM fact_ext WHERE fk_time IS NOT NULL GROUP BY 1, 2),
v AS (SELECT w.*, pp.price, w.fantasy_score / nullif(pp.price, 0) AS score_per_price,
             w.eliminations / nullif(pp.price, 0) AS elims_per_price
      FROM w LEFT JOIN pp USING (fk_player, fk_time))
SELECT *, CASE WHEN score_per_price IS NOT NULL THEN CAST(rank() OVER (PARTITION BY fk_time
            ORDER BY score_per_price DESC NULLS LAST) AS INT) END AS rank
FROM v""")


def movements(quotes: DataFrame) -> DataFrame:
    w = Window.partitionBy("person_id", "tournament_phase_id").orderBy(
        F.col("quoted_at").asc_nulls_first(), "id")
    q = quotes.where(F.col("person_id").isNotNull())
    return q.select(F.col("id").alias("quote_id"), "person_id", "tournament_phase_id",
                    "quoted_at", "price", F.lag("price").over(w).alias("prev_price")).withColumn(
        "change", F.col("price") - F.col("prev_price"))


def price_movement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each quote beside the same player's previous quote in the phase."""
    return movements(Sources.files(spark, source_dir)["price_quote"])


PRICE_MOVEMENT_SQL = """
SELECT id AS quote_id, person_id, tournament_phase_id, quoted_at, price,
       lag(price) OVER w AS prev_price, price - lag(price) OVER w AS change
FROM price_quote WHERE person_id IS NOT NULL
WINDOW w AS (PARTITION BY person_id, tournament_phase_id ORDER BY quoted_at NULLS FIRST, id)"""


def prices_at_maps(fact: DataFrame, quotes: DataFrame) -> DataFrame:
    right = usable_quotes(quotes).select(F.col("person_id").alias("fk_player"), "quoted_at",
                                         F.col("id").alias("quote_id"), "price")
    # Repeated fact rows share their lookup: look up each distinct row once and
    # expand the copies afterwards, so a large group of copies never sits in
    # one time block.
    left = collapse_copies(fact.select("stat_id", "fk_player", "match_start"))
    found = latest_at_or_before(left, right, ["fk_player"], "match_start", "quoted_at",
                                ["quote_id"], ["price", "quote_id"])
    return expand_copies(found).select("stat_id", "fk_player", "match_start", "price",
                                       "quote_id")


def price_at_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every fact row, the player's latest price quoted at or before the
    map's match start."""
    build = FactBuild.files(spark, source_dir)
    return prices_at_maps(build.kept_rows, build.sources["price_quote"])


PRICE_AT_MATCH_SQL = with_fact("""
, q AS (SELECT * FROM price_quote WHERE person_id IS NOT NULL AND price IS NOT NULL)
SELECT f.stat_id, f.fk_player, f.match_start, x.price, x.quote_id
FROM fact_ext f LEFT JOIN LATERAL (
  SELECT q.price, q.id AS quote_id FROM q
  WHERE q.person_id = f.fk_player AND q.quoted_at <= f.match_start
  ORDER BY q.quoted_at DESC, q.id DESC LIMIT 1) x ON true""")


# --------------------------------------------------------------------------
# Lineup optimizer

# Lineup shape: players needed per role.
DEFAULT_SLOTS: dict[str, int] = {"TANK": 1, "DAMAGE": 2, "SUPPORT": 2}
LINEUP_SCHEMA = ("fk_time long, role string, fk_player long, price double, "
                 "fantasy_score double, lineup_score double, lineup_price double")


def weekly_candidates(fact: DataFrame, prices: DataFrame) -> DataFrame:
    """(week, player) with the week's fantasy total, the price in force and
    the role the player played most that week (ties to the smaller name)."""
    # Read twice (roles and weekly totals): computed once.
    fact = materialize(fact.where(F.col("fk_time").isNotNull()).select(
        "fk_player", "fk_time", "role", "region", "tournament_id", "stage_id", "week_number",
        "match_id", "fantasy_score"))
    roles = (fact.where(F.col("fk_time").isNotNull() & F.col("role").isNotNull())
             .groupBy("fk_player", "fk_time", "role").agg(F.count(F.lit(1)).alias("_n")))
    main_role = roles.groupBy("fk_player", "fk_time").agg(
        F.max_by("role", F.struct(F.col("_n"), -F.ascii("role"))).alias("role"))
    weekly = weekly_lines(fact).select("fk_player", "fk_time", "fantasy_score")
    return (weekly.join(main_role, ["fk_player", "fk_time"])
            .join(prices.select("fk_player", "fk_time", "price"), ["fk_player", "fk_time"])
            .where(F.col("fantasy_score").isNotNull() & (F.col("price") > 0)))


def best_lineups(candidates: DataFrame, budget: float = 50.0,
                 slots: Mapping[str, int] = DEFAULT_SLOTS, step: float = 0.5) -> DataFrame:
    """Best-scoring lineup per week with the given players per role and total
    price within ``budget``; no rows for a week that cannot fill every slot.

    Only the top ``need`` scorers of each (week, role, price) can be in an
    optimal lineup (any other is matched by a free one of equal price and at
    least equal score), so each week's solver sees at most
    need x (budget / step + 1) players per role however many played.  The
    exact knapsack then runs per week in pandas.
    """
    priced = candidates.where(F.col("price") <= budget).withColumn(
        "_need", F.coalesce(F.element_at(F.create_map(
            *[x for r, n in slots.items() for x in (F.lit(r), F.lit(n))]), F.col("role")),
            F.lit(0)))
    w = Window.partitionBy("fk_time", "role", "price").orderBy(
        F.col("fantasy_score").desc(), F.col("fk_player"))
    pool = (priced.withColumn("_r", F.row_number().over(w))
            .where(F.col("_r") <= F.col("_need"))
            .select("fk_time", "role", "fk_player", "price", "fantasy_score"))
    # The solver is Python: spread the weeks over all cores explicitly, since
    # adaptive coalescing would pack a small input into a single task.
    parallelism = pool.sparkSession.sparkContext.defaultParallelism
    return (pool.repartition(parallelism, "fk_time").groupBy("fk_time")
            .applyInPandas(lineup_solver(dict(slots), budget, step), LINEUP_SCHEMA))


def lineup_optimizer(spark: SparkSession, source_dir: str, budget: float = 50.0) -> DataFrame:
    """Best fantasy lineup per week (1 tank, 2 damage, 2 support) within a
    price budget, from weekly scores and the prices in force."""
    build = FactBuild.files(spark, source_dir)
    return best_lineups(weekly_candidates(build.extended_fact, price_fact(build)), budget)


# --------------------------------------------------------------------------
# Price trajectory

def price_trajectory(prices: DataFrame, weekly: DataFrame) -> DataFrame:
    """Each priced player-week beside the player's previous priced week of the
    same phase: price change and the weekly fantasy totals of both weeks."""
    scores = weekly.select("fk_player", "fk_time", F.col("fantasy_score").alias("week_score"))
    rows = prices.join(scores, ["fk_player", "fk_time"], "left")
    w = Window.partitionBy("fk_player", "stage_id").orderBy("week_number")
    return rows.select(
        "fk_player", "fk_time", "stage_id", "week_number", "price",
        F.lag("price").over(w).alias("prev_price"), "week_score",
        F.lag("week_score").over(w).alias("prev_week_score"),
    ).withColumn("price_change", F.col("price") - F.col("prev_price"))


def player_price_trajectory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether fantasy prices follow form: each player's weekly price in a
    phase next to the previous priced week's price and both weeks' scores."""
    build = FactBuild.files(spark, source_dir)
    return price_trajectory(price_fact(build), weekly_lines(build.extended_fact))


PLAYER_PRICE_TRAJECTORY_SQL = with_fact(_PRICE_CTE + """
, w AS (SELECT fk_player, fk_time, sum(fantasy_score) AS week_score FROM fact_ext
        WHERE fk_time IS NOT NULL GROUP BY 1, 2),
r AS (SELECT pp.fk_player, pp.fk_time, pp.stage_id, pp.week_number, pp.price,
             lag(pp.price) OVER x AS prev_price, w.week_score,
             lag(w.week_score) OVER x AS prev_week_score
      FROM pp LEFT JOIN w USING (fk_player, fk_time)
      WINDOW x AS (PARTITION BY pp.fk_player, pp.stage_id ORDER BY pp.week_number))
SELECT *, price - prev_price AS price_change FROM r""")
