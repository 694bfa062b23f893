"""The best fantasy squad that a budget can buy."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SQUAD_PLACES = {"Goalkeeper": 2, "Defender": 5, "Midfielder": 5, "Forward": 3}
NOBODY = -10**15  # points of a choice that can't be made


def best_squad_within_budget(values: DataFrame, budget: float = 100.0,
                             places: Mapping[str, int] = SQUAD_PLACES) -> DataFrame:
    """Per competition and season, the squad with the most points; among equals, the cheapest.

    ``values`` has each player's competition, season, id, position,
    total_points and now_cost.  Prices count in tenths.  Of the players of one
    position and price no more can be picked than there are places, so only
    the best of those are compared, however many players there are: a
    competition's candidates are limited by its distinct prices.  A player
    without points, price or a position in ``places`` can't be picked.
    Competitions in which no squad can be bought have no row.
    """
    limit = round(budget * 10)
    group = ["competition", "season"]
    allowed = F.create_map(*(F.lit(x) for pair in places.items() for x in pair))
    best = Window.partitionBy(*group, "position", "cost").orderBy(F.desc("total_points"), "id")
    candidates = (values.withColumn("cost", F.round(F.round("now_cost", 1) * 10).cast("int"))
                  .where(F.col("position").isin(*places) & F.col("cost").between(0, limit) & F.col("total_points").isNotNull())
                  .select(*group, "position", "cost", "id", "total_points", F.row_number().over(best).alias("place"))
                  .where(F.col("place") <= max(places.values())).where(F.col("place") <= allowed[F.col("position")]))

    def pick(players: pd.DataFrame) -> pd.DataFrame:
        squad = best_choice(players.sort_values("id"), places, limit)
        out = players.iloc[:0 if squad is None else 1][group]
        if squad is None:
            return out.assign(squad_points=0, squad_cost=0.0, player_ids=None)
        return out.assign(squad_points=int(squad.total_points.sum()), squad_cost=squad.cost.sum() / 10,
                          player_ids=[sorted(squad.id)])

    return candidates.groupBy(*group).applyInPandas(
        pick, "competition string, season string, squad_points bigint, squad_cost double, player_ids array<bigint>")


def best_choice(players: pd.DataFrame, places: Mapping[str, int], limit: int) -> pd.DataFrame | None:
    """The rows of ``players`` (position, cost, total_points) that fill all places with the most points."""
    total = np.full(limit + 1, NOBODY)  # most points for every exact sum of costs
    total[0] = 0
    steps = []
    for position, wanted in places.items():
        rows = players[players.position == position]
        points, taken = _choices(rows.cost.to_numpy(), rows.total_points.to_numpy(), wanted, limit)
        joined, spent = np.full(limit + 1, NOBODY), np.zeros(limit + 1, int)
        for cost in np.flatnonzero(points > NOBODY // 2):
            sums = total[:limit + 1 - cost] + points[cost]
            better = sums > joined[cost:]
            joined[cost:][better], spent[cost:][better] = sums[better], cost
        total = joined
        steps.append((rows, taken, wanted, spent))
    cost = int(total.argmax())  # the first of equal sums is the cheapest
    if total[cost] <= NOBODY // 2:
        return None
    picked = []
    for rows, taken, wanted, spent in reversed(steps):
        left, cost = int(spent[cost]), cost - int(spent[cost])
        for i in range(len(rows) - 1, -1, -1):
            if taken[i, wanted, left]:
                picked.append(rows.index[i])
                left, wanted = left - int(rows.cost.iloc[i]), wanted - 1
    return players.loc[picked]


def _choices(costs: np.ndarray, points: np.ndarray, wanted: int, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Most points of ``wanted`` players for every exact cost, and which player was taken last for what."""
    best = np.full((wanted + 1, limit + 1), NOBODY)
    best[0, 0] = 0
    taken = np.zeros((len(costs), wanted + 1, limit + 1), bool)
    for i, (cost, gain) in enumerate(zip(costs, points)):
        sums = best[:-1, :limit + 1 - cost] + gain
        better = (sums > best[1:, cost:]) & (sums > NOBODY // 2)
        taken[i, 1:, cost:] = better
        best[1:, cost:][better] = sums[better]
    return best[wanted], taken
