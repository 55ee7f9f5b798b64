"""Ratings of all teams of a region at once, from every decided match.

A team rated Ra beats one rated Rb with chance 1 / (1 + 10^((Rb - Ra) / 400)).
The ratings are those for which each team's wins equal the sum of its chances.
One imaginary win and loss against an opponent fixed at 1500 keep unbeaten teams
finite and make the solution unique.

A region of bounded size is solved in one task.  Larger ones are solved together by
Newton's method, with each correction found by conjugate gradients: a step is a join
of the pairs of teams with one number per team, and the steps needed depend on how
uneven the teams' schedules are, hardly on how many teams or separate leagues there
are.  Only distinct pairs of teams are joined, so a team with most of the matches has
no more rows than opponents, and only a few sums reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.solvers import solve_region
from ..session import fresh_dir, materialize
from ..sources.readers import Sources
from .teams import rated_matches

MEAN = 1500.0
POINTS = 400 / math.log(10)  # rating points for a factor of e in the odds
TEAM = ["region", "team_id"]
# How far conjugate gradients bring down the squared error of one Newton correction.
CLOSER = 1e-4


def pair_results(matches: DataFrame) -> DataFrame:
    """Matches and wins of each team against each opponent, by region."""
    won = F.col("winning_team_id") == F.col("team1_id")
    sides = F.array(*[F.struct(F.col(a).alias("team_id"), F.col(b).alias("opponent_id"),
                               w.cast("long").alias("win"))
                      for a, b, w in (("team1_id", "team2_id", won), ("team2_id", "team1_id", ~won))])
    return matches.select("region", F.inline(sides)).groupBy(
        "region", "team_id", "opponent_id").agg(F.count(F.lit(1)).alias("matches"),
                                                F.sum("win").alias("wins"))


def _stored(df: DataFrame) -> DataFrame:
    """The rows written and read back, which ends their lineage."""
    path = fresh_dir(df.sparkSession, "ratings")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _with_opponents(pairs: DataFrame, teams: DataFrame, value: str) -> DataFrame:
    """Pairs with the opponent's ``value`` as ``theirs``.  Joined by a shuffle, as a
    broadcast in every step would send all teams through the driver again and again."""
    theirs = teams.select("region", F.col("team_id").alias("opponent_id"),
                          F.col(value).alias("theirs"))
    return pairs.join(theirs.hint("shuffle_hash"), ["region", "opponent_id"])


def _correction(slopes: DataFrame, teams: DataFrame, error: float, steps: int):
    """Conjugate gradients for one Newton correction: the teams with their ``move``,
    and the steps left.  ``left`` is what a team's move does not explain yet."""
    goal = error * CLOSER
    while error > goal and steps > 0:
        others = _with_opponents(slopes, teams, "search").groupBy(*TEAM).agg(
            F.sum(F.col("slope") * F.col("theirs")).alias("others"))
        teams = _stored(teams.join(others.hint("shuffle_hash"), TEAM).withColumn(
            "change", F.col("weight") * F.col("search") - F.col("others")).drop("others"))
        left, change, weight = map(F.col, ("left", "change", "weight"))
        curve, mixed, square = teams.agg(F.sum(F.col("search") * change),
                                         F.sum(left * change / weight),
                                         F.sum(change * change / weight)).first()
        size = error / curve
        before, error = error, max(0.0, error - 2 * size * mixed + size * size * square)
        teams = teams.withColumns({"move": F.col("move") + size * F.col("search"),
                                   "left": left - size * change}).withColumn(
            "search", F.col("left") / weight + error / before * F.col("search"))
        steps -= 1
    return teams, steps


def _large_regions(pairs: DataFrame, teams: DataFrame, tolerance: float,
                   steps: int) -> DataFrame:
    """Ratings of the given teams.  The largest surplus of wins over the least pull
    towards the mean bounds the distance to the solution, so the corrections end when
    that is small enough."""
    won, n = F.col("wins") + 1, F.col("matches")
    teams = _stored(teams.select(*TEAM, won.alias("won"),
                                 F.log(won / (n + 1 - F.col("wins"))).alias("rating")))
    while steps > 0:
        chance = 1 / (1 + F.exp(F.col("theirs") - F.col("rating")))
        slopes = _stored(_with_opponents(pairs, teams, "rating").join(
            teams.hint("shuffle_hash"), TEAM).select(
            *TEAM, "opponent_id", (n * chance).alias("expected"),
            (n * chance * (1 - chance)).alias("slope")))
        fixed = 1 / (1 + F.exp(-F.col("rating")))
        sums = slopes.groupBy(*TEAM).agg(F.sum("expected").alias("expected"),
                                         F.sum("slope").alias("slope"))
        state = _stored(teams.join(sums.hint("shuffle_hash"), TEAM).withColumn(
            "pull", 2 * fixed * (1 - fixed)).select(
            *TEAM, "won", "rating", "pull", (F.col("slope") + F.col("pull")).alias("weight"),
            (F.col("won") - F.col("expected") - 2 * fixed).alias("left"),
            F.lit(0.0).alias("move")).withColumn("search", F.col("left") / F.col("weight")))
        worst, error = state.agg(F.max(F.abs("left")) / F.min("pull"),
                                 F.sum(F.col("left") * F.col("search"))).first()
        if worst is None or worst * POINTS <= tolerance:
            return teams
        moved, steps = _correction(slopes, state, error, steps - 1)
        largest = moved.agg(F.max(F.abs("move"))).first()[0]
        teams = _stored(moved.select(
            *TEAM, "won", (F.col("rating") + F.col("move") / max(1.0, largest)).alias("rating")))
    raise RuntimeError("ratings did not settle")


def joint_ratings(matches: DataFrame, tolerance: float = 0.05, block_teams: int = 1000,
                  max_rounds: int = 1000) -> DataFrame:
    """Ratings within ``tolerance`` points of the solution, from matches with
    region, team1_id, team2_id and winning_team_id.

    A region of up to ``block_teams`` teams is solved in one task, larger ones in at
    most ``max_rounds`` steps over all tasks."""
    pairs = materialize(pair_results(matches))
    teams = materialize(pairs.groupBy(*TEAM).agg(F.sum("matches").alias("matches"),
                                                 F.sum("wins").alias("wins")))
    large = materialize(teams.groupBy("region").count().where(
        F.col("count") > block_teams).select("region"))
    ratings = pairs.join(large, "region", "left_anti").groupBy("region").applyInPandas(
        solve_region, "region string, team_id long, rating double")
    if not large.isEmpty():
        ratings = ratings.unionByName(_large_regions(
            _stored(pairs.join(large, "region", "left_semi")),
            teams.join(large, "region", "left_semi"), tolerance, max_rounds).select(
            *TEAM, "rating"))
    final = _stored(teams.join(ratings.hint("shuffle_hash"), TEAM).select(
        *TEAM, "matches", "wins", (MEAN + POINTS * F.col("rating")).alias("rating")))
    met = _with_opponents(pairs, final, "rating").groupBy(*TEAM).agg(
        (F.sum(F.col("matches") * F.col("theirs")) / F.sum("matches")).alias("opponent_rating"))
    return final.join(met.hint("shuffle_hash"), TEAM)


def joint_team_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rating of every team per region from all decided in-scope matches, in which
    a win counts by the opponent's strength and the order plays no part."""
    return joint_ratings(rated_matches(Sources.files(spark, source_dir)))
