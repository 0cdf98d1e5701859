"""Property tests of the standings aggregation on generated games.

Games are generated by hypothesis over a small made-up roster (plus one
team off the roster); each example runs the Spark aggregation.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from scorebook.operators.standings import standings

TEAMS = ["Alder", "Birch", "Cedar Falls", "Dogwood"]
OUTSIDER = "Outland"
GAME = "league_code string, sport string, season int, game_id long, game_date date, " \
       "away_score int, away_team string, home_score int, home_team string"
ROSTER = "school_id long, season int, sport string, class_code string, enrollment int, " \
         "division_uid string, league_code string, team string"


@st.composite
def game_lists(draw, two_digit_no_ties=False):
    n = draw(st.integers(min_value=0, max_value=14))
    games = []
    for gid in range(n):
        home, away = draw(st.lists(st.sampled_from(TEAMS + [OUTSIDER]), min_size=2, max_size=2,
                                   unique=True))
        low = 10 if two_digit_no_ties else 0
        h = draw(st.integers(min_value=low, max_value=99 if two_digit_no_ties else 130))
        a = draw(st.integers(min_value=low, max_value=99 if two_digit_no_ties else 130)
                 .filter(lambda x, h=h: not two_digit_no_ties or x != h))
        games.append((gid, a, away, h, home))
    return games


def _frames(spark, games):
    day = dt.date(2022, 1, 3)
    g = spark.createDataFrame([("L", "b", 2021, gid, day, a, at, h, ht)
                               for gid, a, at, h, ht in games], GAME)
    r = spark.createDataFrame([(i, 2021, "b", "A", 100, "d", "L", t) for i, t in enumerate(TEAMS)],
                              ROSTER)
    return g, r


SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(games=game_lists())
def test_records_add_up_and_match_direct_sums(spark, games):
    g, r = _frames(spark, games)
    rows = {x.team: x for x in standings(g, r).collect()}
    assert sorted(rows) == sorted(TEAMS)
    for team, x in rows.items():
        mine = [(h, a) if ht == team else (a, h) for _, a, at, h, ht in games if team in (at, ht)]
        assert x.games_played == len(mine)
        assert x.wins == sum(p > q for p, q in mine) == x.home_wins + x.away_wins
        assert x.losses == sum(p < q for p, q in mine) == x.home_losses + x.away_losses
        assert x.total_points == sum(p for p, _ in mine)
        assert x.points_allowed == sum(q for _, q in mine)


@SETTINGS
@given(games=game_lists())
def test_order_and_partitioning_change_nothing(spark, games):
    g, r = _frames(spark, games)
    base = sorted(map(tuple, standings(g, r).collect()))
    shuffled = g.repartition(3).orderBy("game_id", ascending=False)
    assert sorted(map(tuple, standings(shuffled, r.repartition(2)).collect())) == base


@SETTINGS
@given(games=game_lists(two_digit_no_ties=True))
def test_modes_agree_without_ties_on_two_digit_scores(spark, games):
    g, r = _frames(spark, games)
    default = {x.team: x for x in standings(g, r).collect()}
    compat = {x.team: x for x in standings(g, r, compat=True).collect()}
    for team in TEAMS:
        for c in ["wins", "losses", "games_played", "win_pct", "home_wins", "home_losses",
                  "away_wins", "away_losses"]:
            assert default[team][c] == compat[team][c], (team, c)
