"""Forecasts against a dense Newton solution and Poisson tables in plain Python."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from goalline.operators import forecast
from goalline.plans import accounts, inputs
from tests.helpers import duck


def _solve(results):
    """Teams to their place, and the best values, by Newton's method on the whole matrix."""
    teams = sorted({t for r in results for t in r[:2]})
    place, n = {t: i for i, t in enumerate(teams)}, len(teams)
    design, goals = [], []
    for home, away, scored, conceded in results:
        for scorer, other, edge, g in ((home, away, 1, scored), (away, home, 0, conceded)):
            row = np.zeros(2 + 2 * n)
            row[:2] = 1, edge
            row[2 + place[scorer]] += 1
            row[2 + n + place[other]] -= 1
            design.append(row)
            goals.append(g)
    design, goals, values = np.array(design).reshape(-1, 2 + 2 * n), np.array(goals, float), np.zeros(2 + 2 * n)
    cost = lambda v: np.exp(design @ v).sum() - goals @ (design @ v) + v @ v / 2
    for _ in range(100):
        mean = np.exp(design @ values)
        step = np.linalg.solve(design.T @ (mean[:, None] * design) + np.eye(len(values)), design.T @ (mean - goals) + values)
        size = 1.0
        while cost(values - size * step) > cost(values) and size > 1e-9:
            size /= 2
        values = values - size * step
    return place, values


def _chances(home, away):
    p, q = ([math.exp(k * math.log(m) - m - math.lgamma(k + 1)) for k in range(120)] for m in (home, away))
    return {"H": sum(p[i] * sum(q[:i]) for i in range(120)), "D": sum(a * b for a, b in zip(p, q)),
            "A": sum(q[i] * sum(p[:i]) for i in range(120))}


def test_forecast_equals_dense_solution(spark, data_dir):
    _, fixtures = duck(data_dir, "SELECT match, home_team, away_team, epoch_ms(kickoff) FROM match_list")
    _, scores = duck(data_dir, f"SELECT match, home, away FROM ({inputs.VALID_SCORES_SQL}) ORDER BY timestamp, partition, \"offset\"")
    _, sums = duck(data_dir, f"""SELECT match, outcome, sum(amount), sum(CAST(floor(amount * odds + 0.5) AS BIGINT))
                                 FROM ({inputs.VALID_BETS_SQL}) GROUP BY ALL""")
    finals, taken = {m: (h, a) for m, h, a in scores}, {(m, o): (int(s), int(g)) for m, o, s, g in sums}
    since = accounts.FORECAST_FROM.timestamp() * 1000
    place, values = _solve([(h, a, *finals[m]) for m, h, a, t in fixtures if t < since and m in finals])
    n = len(place)
    attack = lambda t: values[2 + place[t]] if t in place else 0.0
    defence = lambda t: values[2 + n + place[t]] if t in place else 0.0
    want = {}
    for match, home, away, kickoff in fixtures:
        if kickoff >= since:
            chances = _chances(math.exp(values[0] + values[1] + attack(home) - defence(away)),
                               math.exp(values[0] + attack(away) - defence(home)))
            want |= {(match, o): (p, *taken.get((match, o), (0, 0))) for o, p in chances.items()}
    got = {(r.match, r.outcome): r for r in accounts.forecast_book(spark, data_dir).collect()}
    assert want and got.keys() == want.keys()
    for key, (probability, stake, payout) in want.items():
        assert got[key].probability == pytest.approx(probability, abs=1e-9)
        assert (got[key].stake, got[key].payout) == (stake, payout)
        assert got[key].expected_payout == pytest.approx(probability * payout, abs=1e-3)


def test_without_history_all_teams_are_equal(spark, data_dir):
    """Every side then expects one goal, since all values are 0."""
    rows = accounts.forecast_book(spark, data_dir, dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc)).collect()
    want = _chances(1.0, 1.0)
    assert rows and all(r.probability == pytest.approx(want[r.outcome], abs=1e-12) for r in rows)


def test_uneven_and_missing_results(spark):
    """Made-up results: a team that always wins high, one that never scored, a row without goals."""
    results = [("a", "b", 9, 0), ("b", "a", 0, 12), ("a", "c", 7, 1), ("c", "b", 2, 0)]
    table = spark.createDataFrame([*results, ("d", "a", None, 1)], "home_team string, away_team string, home int, away int")
    found, (place, values) = forecast.fit_strengths(table), _solve(results)
    assert found.teams == list(place) and np.allclose(found.values, values, atol=1e-9)
    odds = spark.createDataFrame([(0.001, 30.0), (25.0, 25.0)], "h double, a double").select(
        "h", "a", forecast.result_probabilities(F.col("h"), F.col("a")).alias("p"))
    for row in odds.collect():
        assert {r.outcome: r.probability for r in row.p} == pytest.approx(_chances(row.h, row.a), abs=1e-12)
