"""Forecasts of match results from team strengths.

A home side is expected to score ``exp(base + edge + attack - defence)`` goals,
with its own attack and the other side's defence; an away side the same without
``edge``.  The values are those under which the goals of past matches are
likeliest, held back by half the sum of their squares.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalline.operators.joins import lookup_join
from goalline.session import landed

#: Earlier steps that the search for the best values remembers.
MEMORY = 12


@dataclass
class Strengths:
    """``base``, ``edge``, then the attack and the defence of each team in order."""

    teams: list[str]
    values: np.ndarray

    def table(self, spark) -> DataFrame:
        """One row per team: team, attack, defence."""
        attack, defence = self.values[2:].reshape(2, -1).tolist()
        return spark.createDataFrame(list(zip(self.teams, attack, defence, strict=True)),
                                     "team string, attack double, defence double")


def minimise(expected: Callable[[np.ndarray], np.ndarray], scored: np.ndarray, sign: np.ndarray,
             start: np.ndarray, steps: int = 500) -> np.ndarray:
    """The values with the least ``expected - goals x ln(expected)`` plus half their squares, by L-BFGS.

    ``expected`` sums the expected goals that each value takes part in, the first
    one in all.  These sums give the objective, its slope and its curvature along
    each value, so one pass over the matches is enough for a step.
    """
    def judge(at: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        sums = expected(at)
        return sums[0] - (sign * scored) @ at + at @ at / 2, sign * (sums - scored) + at, sums + 1

    now, (cost, slope, curve) = start, judge(start)
    moves: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(steps):
        if np.abs(slope / curve).max() <= 1e-10:
            return now
        way, weights = -slope, []
        for moved, turned in reversed(moves):
            weights.append(moved @ way / (moved @ turned))
            way = way - weights[-1] * turned
        way = way / curve
        for (moved, turned), weight in zip(moves, reversed(weights), strict=True):
            way = way + moved * (weight - turned @ way / (moved @ turned))
        size = 1.0
        while not (found := judge(now + size * way))[0] <= cost + 1e-4 * size * (slope @ way) + 1e-13 * abs(cost):
            size /= 2
            if size < 1e-12:
                return now
        moves = [*moves, (size * way, found[1] - slope)][-MEMORY:]
        now, (cost, slope, curve) = now + size * way, found
    raise RuntimeError(f"team strengths did not settle in {steps} steps")


def fit_strengths(results: DataFrame) -> Strengths:
    """Strengths from played matches: home_team, away_team, and their goals home and away.

    The matches stay in Spark, which sums the expected goals per team at every
    step.  The driver holds the names and two numbers per team, as for any linear
    model.  Matches with a null among these columns are left out; without any
    match all values are 0.
    """
    spark = results.sparkSession
    played = landed(results.select("home_team", "away_team", "home", "away").dropna(), "played-matches")
    names = played.select(F.explode(F.array("home_team", "away_team")).alias("team")).distinct()
    teams = sorted(r.team for r in names.toLocalIterator())
    if not teams:
        return Strengths([], np.zeros(2))
    n = len(teams)
    number = spark.createDataFrame(list(zip(teams, range(n), strict=True)), "team string, number int")
    rows = played
    for side in ("home", "away"):
        rows = lookup_join(rows, number.select(F.col("team").alias(f"{side}_team"), F.col("number").alias(f"{side}_number")),
                           f"{side}_team", "inner")
    rows = landed(rows.select("home_number", "away_number", "home", "away"), "numbered-matches")

    def sums(of: Callable[[pd.DataFrame], tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Goals of each match's two sides by ``of``, summed for every value they depend on."""
        def part(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(2 + 2 * n)
            for f in frames:
                home, away = of(f)
                total[0] += home.sum() + away.sum()
                total[1] += home.sum()
                for goals, scorer, other in ((home, f.home_number, f.away_number), (away, f.away_number, f.home_number)):
                    total[2:2 + n] += np.bincount(scorer, goals, n)
                    total[2 + n:] += np.bincount(other, goals, n)
            at = np.flatnonzero(total)
            yield pd.DataFrame({"at": at, "goals": total[at]})

        found = rows.mapInPandas(part, "at long, goals double").groupBy("at").agg(F.sum("goals").alias("goals")).toPandas()
        total = np.zeros(2 + 2 * n)
        total[found["at"]] = found["goals"]
        return total

    def expected(values: np.ndarray) -> np.ndarray:
        shared = spark.sparkContext.broadcast(values)

        def goals(f: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
            base, edge = shared.value[:2]
            attack, defence = shared.value[2:].reshape(2, -1)
            home, away = f.home_number.to_numpy(), f.away_number.to_numpy()
            return np.exp(base + edge + attack[home] - defence[away]), np.exp(base + attack[away] - defence[home])

        try:
            return sums(goals)
        finally:
            shared.unpersist()

    scored = sums(lambda f: (f.home.to_numpy(float), f.away.to_numpy(float)))
    start = np.zeros(2 + 2 * n)
    start[0] = np.log((scored[0] + 1) / (2 * rows.count() + 1))
    return Strengths(teams, minimise(expected, scored, np.repeat([1.0, -1.0], [2 + n, n]), start))


def result_probabilities(home: Column, away: Column) -> Column:
    """Array of (outcome, probability) for H, D and A, when both sides' goals are independent Poisson counts.

    Sums goal by goal until what is left of either count is below double precision.
    """
    most = F.greatest(home, away)
    last = F.ceil(most + 12 * F.sqrt(most) + 40).cast("int")
    state = lambda log_home, log_away, under_home, under_away, h, d, a: F.struct(
        log_home.alias("log_home"), log_away.alias("log_away"), under_home.alias("under_home"),
        under_away.alias("under_away"), h.alias("h"), d.alias("d"), a.alias("a"))
    zero = F.lit(0.0)

    def add(s: Column, goals: Column) -> Column:
        """Count in results where the side with more goals has ``goals``, then move to the next number."""
        p, q = F.exp(s["log_home"]), F.exp(s["log_away"])
        return state(s["log_home"] + F.log(home / (goals + 1)), s["log_away"] + F.log(away / (goals + 1)),
                     s["under_home"] + p, s["under_away"] + q,
                     s["h"] + p * s["under_away"], s["d"] + p * q, s["a"] + q * s["under_home"])

    result = lambda outcome, p: F.struct(F.lit(outcome).alias("outcome"), p.alias("probability"))
    return F.aggregate(F.sequence(F.lit(0), last), state(-home, -away, zero, zero, zero, zero, zero), add,
                       lambda s: F.array(result("H", s["h"]), result("D", s["d"]), result("A", s["a"])))


def forecast_results(fixtures: DataFrame, strengths: Strengths) -> DataFrame:
    """Three rows per fixture: match, outcome, probability.  Teams without history have strength 0."""
    base, edge = map(float, strengths.values[:2])
    table = strengths.table(fixtures.sparkSession)
    rows = fixtures.select("match", "home_team", "away_team")
    for side in ("home", "away"):
        rows = lookup_join(rows, table.select(F.col("team").alias(f"{side}_team"), F.col("attack").alias(f"{side}_attack"),
                                              F.col("defence").alias(f"{side}_defence")), f"{side}_team")
    rows = rows.fillna(0.0, ["home_attack", "home_defence", "away_attack", "away_defence"]).select(
        "match", F.exp(base + edge + F.col("home_attack") - F.col("away_defence")).alias("home_goals"),
        F.exp(base + F.col("away_attack") - F.col("home_defence")).alias("away_goals"))
    return rows.select("match", F.explode(result_probabilities(F.col("home_goals"), F.col("away_goals"))).alias("r")).select(
        "match", "r.outcome", "r.probability")
