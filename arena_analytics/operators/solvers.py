"""Per-batch Python for the two jobs Spark has no operator for: replaying Elo
ratings in time order and solving the weekly lineup knapsack.

These functions run inside Python workers (``mapInPandas``/``applyInPandas``).
They are pickled by value, so workers need numpy and pandas but not this
package.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def elo_pass(k: float, initial: float):
    """mapInPandas function: replays matches in the order they arrive (the
    partition is sorted by region, date, id) and emits each (region, team)'s
    final rating and match count."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ratings: dict[tuple, float] = {}
        played: dict[tuple, int] = {}
        for pdf in batches:
            for region, a, b, w in zip(pdf["region"], pdf["team1_id"], pdf["team2_id"],
                                       pdf["winning_team_id"]):
                ka, kb = (region, int(a)), (region, int(b))
                ra, rb = ratings.get(ka, initial), ratings.get(kb, initial)
                ea = 1.0 / (1.0 + 10.0 ** ((rb - ra) / 400.0))
                delta = k * (1.0 - ea) if w == a else -k * ea
                ratings[ka], ratings[kb] = ra + delta, rb - delta
                played[ka] = played.get(ka, 0) + 1
                played[kb] = played.get(kb, 0) + 1
        if ratings:
            keys = list(ratings)
            yield pd.DataFrame({"region": [r for r, _ in keys], "team_id": [t for _, t in keys],
                                "rating": [ratings[x] for x in keys],
                                "matches": [played[x] for x in keys]})
    return run


def _role_table(costs: np.ndarray, scores: np.ndarray, need: int, cap: int):
    """0/1 knapsack choosing exactly ``need`` items: best[k, c] is the best
    score of k items costing c; take[i, k, c] marks item i improving (k, c)."""
    best = np.full((need + 1, cap + 1), -np.inf)
    best[0, 0] = 0.0
    take = np.zeros((len(costs), need + 1, cap + 1), dtype=bool)
    for i, (cost, score) in enumerate(zip(costs, scores)):
        if cost > cap:
            continue
        for k in range(need, 0, -1):
            cand = np.full(cap + 1, -np.inf)
            cand[cost:] = best[k - 1, :cap + 1 - cost] + score
            better = cand > best[k]
            best[k] = np.where(better, cand, best[k])
            take[i, k] = better
    return best, take


def _max_plus(total: np.ndarray, role_best: np.ndarray, cap: int):
    """merged[c] = max over c1 of total[c1] + role_best[c - c1], with the
    smallest such c1 in split[c]."""
    merged = np.full(cap + 1, -np.inf)
    split = np.zeros(cap + 1, dtype=int)
    c1 = np.flatnonzero(np.isfinite(total))
    c2 = np.flatnonzero(np.isfinite(role_best))
    if len(c1) == 0 or len(c2) == 0:
        return merged, split
    cost = c1[:, None] + c2[None, :]
    value = total[c1][:, None] + role_best[c2][None, :]
    first = np.broadcast_to(c1[:, None], cost.shape)
    keep = cost <= cap
    cost, value, first = cost[keep], value[keep], first[keep]
    order = np.lexsort((first, -value, cost))
    costs, at = np.unique(cost[order], return_index=True)
    merged[costs] = value[order][at]
    split[costs] = first[order][at]
    return merged, split


def _backtrack(take: np.ndarray, costs: np.ndarray, need: int, cost: int) -> list[int]:
    chosen, k, c = [], need, cost
    for i in range(len(costs) - 1, -1, -1):
        if k > 0 and take[i, k, c]:
            chosen.append(i)
            c -= costs[i]
            k -= 1
    return chosen[::-1]


def lineup_solver(slots: Mapping[str, int], budget: float, step: float):
    """applyInPandas function: the best lineup of one week's candidates, with
    ``slots`` players per role and total price at most ``budget`` (prices in
    steps of ``step``)."""
    cap = int(round(budget / step))
    empty = pd.DataFrame({c: pd.Series(dtype=t) for c, t in [
        ("fk_time", "int64"), ("role", "object"), ("fk_player", "int64"), ("price", "float64"),
        ("fantasy_score", "float64"), ("lineup_score", "float64"),
        ("lineup_price", "float64")]})

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        total = np.full(cap + 1, -np.inf)
        total[0] = 0.0
        stages = []
        for role, need in slots.items():
            cand = pdf[pdf["role"] == role].sort_values("fk_player").reset_index(drop=True)
            costs = np.rint(cand["price"].to_numpy(dtype=float) / step).astype(int)
            best, take = _role_table(costs, cand["fantasy_score"].to_numpy(dtype=float),
                                     need, cap)
            merged, split = _max_plus(total, best[need], cap)
            stages.append((role, need, cand, costs, take, split))
            total = merged
        if not np.isfinite(total).any():
            return empty
        finite = np.flatnonzero(np.isfinite(total))
        cost = int(max(finite, key=lambda c: (total[c], -c)))
        rows, c = [], cost
        for role, need, cand, costs, take, split in reversed(stages):
            c1 = int(split[c])
            for i in _backtrack(take, costs, need, c - c1):
                rows.append((role, int(cand["fk_player"][i]), float(cand["price"][i]),
                             float(cand["fantasy_score"][i])))
            c = c1
        rows.reverse()
        return pd.DataFrame({
            "fk_time": int(pdf["fk_time"].iloc[0]), "role": [r[0] for r in rows],
            "fk_player": [r[1] for r in rows], "price": [r[2] for r in rows],
            "fantasy_score": [r[3] for r in rows], "lineup_score": float(total[cost]),
            "lineup_price": float(sum(r[2] for r in rows))})
    return solve


def _chance(ahead):
    return 1 / (1 + np.exp(-ahead))


def solve_region(pairs: pd.DataFrame) -> pd.DataFrame:
    """Newton's method on all teams of one region, from each team's matches and wins
    against each opponent."""
    teams, team = np.unique(pairs.team_id, return_inverse=True)
    rival, n = np.searchsorted(teams, pairs.opponent_id), pairs.matches.to_numpy()
    wins = np.bincount(team, pairs.wins) + 1.0
    rating = np.zeros(len(teams))
    for _ in range(200):
        chance, fixed = _chance(rating[team] - rating[rival]), _chance(rating)
        slope = n * chance * (1 - chance)
        matrix = np.diag(np.bincount(team, slope) + 2 * fixed * (1 - fixed))
        np.subtract.at(matrix, (team, rival), slope)
        move = np.linalg.solve(matrix, wins - np.bincount(team, n * chance) - 2 * fixed)
        rating = rating + move / max(1.0, np.abs(move).max())
        if np.abs(move).max() < 1e-9:
            break
    return pd.DataFrame({"region": pairs.region.iloc[0], "team_id": teams, "rating": rating})


def keep_last(n: int):
    """applyInPandasWithState function: an account's totals and its last ``n`` rows
    in map order, whenever they arrive.  ``start`` is in microseconds, NULL as the
    least number; a missing score is NaN."""
    order = ["start", "match_id", "match_map_id", "stat_id"]

    def update(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        maps, scored, total, *last = state.get if state.exists else (0, 0, 0.0, *[[]] * 5)
        rows = list(zip(*last))
        for frame in frames:
            scores = frame["fantasy_score"].to_numpy(float, na_value=np.nan)
            maps, scored = maps + len(frame), scored + int(np.isfinite(scores).sum())
            total += float(np.nansum(scores))
            rows += zip(*(frame[c].tolist() for c in order), scores.tolist())
            rows = sorted(rows, key=lambda row: row[:4])[-n:]
        values = (maps, scored, total, *map(list, zip(*rows)))
        state.update(values)
        yield pd.DataFrame([(*key, *values)], columns=[
            "fk_player", "part", "maps", "scored", "total", *order, "score"])

    return update
