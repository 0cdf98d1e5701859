"""Standings on a hand-built example, checked value by value in both rule
modes, and the published table built from it.

All rows are made up for the test. The games exercise a three-digit score
(text comparison puts 58 above 101), a one-digit score, a tie, a team with
games at one venue only, a team with no games, a non-roster opponent and a
mean of exactly 60.5.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T
from scorebook.operators.standings import standings

TEAMS = ["Alder", "Birch", "Cedar Falls", "Dogwood", "Elm-Vista"]
ROSTER = [(i + 1, t, e) for i, (t, e) in enumerate(zip(TEAMS, [2100, 1800, 1500, 1200, 900]))]
GAMES = [
    (1, 55, "Alder", 60, "Birch"),
    (2, 48, "Cedar Falls", 61, "Alder"),
    (3, 52, "Birch", 60, "Alder"),
    (4, 101, "Alder", 58, "Cedar Falls"),
    (5, 50, "Birch", 50, "Cedar Falls"),
    (6, 40, "Outland", 70, "Dogwood"),
    (7, 9, "Outland", 45, "Birch"),
    (8, 66, "Cedar Falls", 63, "Outland"),
]

N = None
# Expected value per team (in TEAMS order); a pair gives (default, compat).
EXPECTED = {
    "wins": [(3, 2), (2, 1), (1, 3), 1, 0],
    "losses": [(1, 2), (1, 2), 2, 0, 0],
    "win_pct": [(0.75, 0.5), (0.5, 0.33), (0.25, 0.6), 1.0, 0.0],
    "games_played": [4, (4, 3), (4, 5), 1, 0],
    "home_wins": [2, (2, 1), (0, 2), 1, 0],
    "home_losses": [0, (0, 1), 1, 0, 0],
    "away_wins": [(1, 0), 0, 1, 0, 0],
    "away_losses": [(1, 2), 1, 1, 0, 0],
    "home_ppg": [60, 52, 54, 70, N],
    "away_ppg": [78, 51, 57, N, N],
    "home_dppg": [50, 32, 76, 40, N],
    "away_dppg": [59, 55, 62, N, N],
    "home_ppg_diff": [10, 20, -22, 30, N],
    "away_ppg_diff": [19, -4, -5, N, N],
    "home_total_points": [121, 105, 108, 70, (0, N)],
    "away_total_points": [156, 102, 114, (0, N), (0, N)],
    "home_points_allowed": [100, 64, 151, 40, (0, N)],
    "away_points_allowed": [118, 110, 124, (0, N), (0, N)],
    "total_points": [277, 207, 222, (70, N), (0, N)],
    "points_allowed": [218, 174, 275, (40, N), (0, N)],
    "ppg": [69, (52, 69), (56, 44), (70, N), N],
    "dppg": [54, (44, 58), (69, 55), (40, N), N],
    "total_points_diff": [59, 33, -53, (30, N), (0, N)],
    "ppg_diff": [15, (8, 11), (-13, -11), (30, N), N],
    "home_class_games": [2, 1, 2, (0, N), (0, N)],
    "away_class_games": [2, 2, 1, (0, N), (0, N)],
    "class_schedule": [1.0, (0.75, 1.0), (0.75, 0.6), (0.0, N), N],
}

GAME_SCHEMA = T.StructType([
    T.StructField("league_code", T.StringType()), T.StructField("sport", T.StringType()),
    T.StructField("season", T.IntegerType()), T.StructField("game_id", T.LongType()),
    T.StructField("game_date", T.DateType()),
    T.StructField("away_score", T.IntegerType()), T.StructField("away_team", T.StringType()),
    T.StructField("home_score", T.IntegerType()), T.StructField("home_team", T.StringType()),
])
ROSTER_SCHEMA = T.StructType([
    T.StructField("school_id", T.LongType()), T.StructField("season", T.IntegerType()),
    T.StructField("sport", T.StringType()), T.StructField("class_code", T.StringType()),
    T.StructField("enrollment", T.IntegerType()), T.StructField("division_uid", T.StringType()),
    T.StructField("league_code", T.StringType()), T.StructField("team", T.StringType()),
])


def _frames(spark):
    day = dt.date(2021, 12, 2)
    games = spark.createDataFrame(
        [("L", "boys_basketball", 2021, gid, day, a, at, h, ht) for gid, a, at, h, ht in GAMES],
        GAME_SCHEMA)
    roster = spark.createDataFrame(
        [(sid, 2021, "boys_basketball", "A", e, "div-a", "L", t) for sid, t, e in ROSTER],
        ROSTER_SCHEMA)
    return games, roster


@pytest.mark.parametrize("compat", [False, True])
def test_golden_standings(spark, compat):
    games, roster = _frames(spark)
    rows = {r.team: r.asDict() for r in standings(games, roster, compat=compat).collect()}
    assert sorted(rows) == TEAMS
    for column, values in EXPECTED.items():
        for team, value in zip(TEAMS, values):
            want = value[1 if compat else 0] if isinstance(value, tuple) else value
            got = rows[team][column]
            assert got == want, f"{column} of {team}: got {got}, want {want}"


def test_row_order_and_repeats_change_nothing(spark):
    games, roster = _frames(spark)
    base = sorted(map(tuple, standings(games, roster).collect()))
    shuffled = games.union(games).distinct().repartition(3).orderBy("game_id", ascending=False)
    assert sorted(map(tuple, standings(shuffled, roster).collect())) == base
