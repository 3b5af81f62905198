"""Strengths of players from their duels, with a proven bound on every strength's error.

Player ``a`` beats ``b`` with probability ``s(a) / (s(a) + s(b))``.  The strengths ``s`` sought are those for
which everybody's wins equal the sum of their win probabilities.  A made-up win and a made-up loss
against strength 1 keep the strengths of players finite who only ever won or lost.

Each step moves all logarithms of strengths towards balance at once, by Newton's rule for each
alone and with some of the last move added, and then together, so that the made-up duels balance over
all players.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import stored


def _chance(lead: Column) -> Column:
    return 1 / (1 + F.exp(-lead))


def strengths(duels: DataFrame, tolerance: float = 9e-4) -> DataFrame:
    """``player, strength`` for every player of ``duels`` (winner, loser; no nulls, nobody meets themself).

    Every strength is within ``tolerance`` of the exact one, relatively.  Equal duels are counted
    together first, so the work of a step grows with the number of different pairs.
    """
    met = duels.groupBy(F.least("winner", "loser").alias("a"), F.greatest("winner", "loser").alias("b")).agg(F.count("*").alias("n"))
    met = stored(met, "duels")
    sides = F.array(F.struct(F.col("winner").alias("player"), F.lit(1).alias("won")), F.struct(F.col("loser").alias("player"), F.lit(0).alias("won")))
    players = duels.select(F.inline(sides)).groupBy("player").agg(F.sum("won").alias("won"))
    players = stored(players.withColumns({"level": F.lit(0.0), "last": F.lit(0.0)}), "players")
    while True:
        level = lambda side: players.select(F.col("player").alias(side), F.col("level").alias(f"level_{side}"))
        chance = _chance(F.col("level_a") - F.col("level_b"))
        pairs = met.join(level("a"), "a").join(level("b"), "b").select("a", "b", "n", chance.alias("p"))
        shares = [F.struct(F.col(side).alias("player"), (F.col("n") * p).alias("expected"), (F.col("n") * F.col("p") * (1 - F.col("p"))).alias("slope"))
                  for side, p in (("a", F.col("p")), ("b", 1 - F.col("p")))]
        sums = pairs.select(F.inline(F.array(*shares))).groupBy("player").agg(F.sum("expected").alias("expected"), F.sum("slope").alias("slope"))
        own = _chance(F.col("level"))
        excess = F.col("expected") + 2 * own - F.col("won") - 1
        step = excess / (F.col("slope") + 2 * own * (1 - own))
        moved = F.col("level") - F.greatest(F.lit(-2), F.least(F.lit(2), step)) * 0.8 + (F.col("level") - F.col("last")) * 0.1
        # The player who is furthest too high gains no less from others than at the exact solution.  So all of
        # their excess is at least what their made-up duels are off by, which bounds everybody's error.
        balanced = own - excess / 2
        error = F.when((balanced > 0) & (balanced < 1), F.abs(F.col("level") - F.log(balanced / (1 - balanced)))).otherwise(float("inf"))
        players = players.join(sums, "player").select("player", "won", "level", moved.alias("moved"), error.alias("error"))
        players = stored(players, "players")
        chance = _chance(F.col("moved"))
        worst, off, slope = players.agg(F.max("error"), F.sum(chance - 0.5), F.sum(chance * (1 - chance))).first()
        if worst is None or worst <= math.log1p(tolerance):
            return players.select("player", F.exp("level").alias("strength"))
        shift = max(-1.0, min(1.0, off / slope))
        players = players.select("player", "won", (F.col("moved") - shift).alias("level"), F.col("level").alias("last"))
