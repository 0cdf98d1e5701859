"""Archive standings jobs against their reference SQL."""

from __future__ import annotations

import pytest

from scorebook.plans import standings as P
from scorebook.plans import standings_sql as Q
from scorebook.plans.rosters import roster_frame
from tests.oracle import assert_same, duck, spark_rows

CASES = [
    (P.team_record, Q.TEAM_RECORD_SQL),
    (P.venue_record, Q.VENUE_RECORD_SQL),
    (P.venue_scoring, Q.VENUE_SCORING_SQL),
    (P.season_points, Q.SEASON_POINTS_SQL),
    (P.class_schedule_share, Q.CLASS_SCHEDULE_SHARE_SQL),
    (P.standings_full, Q.STANDINGS_FULL_SQL),
    (P.standings_full_compat, Q.STANDINGS_FULL_COMPAT_SQL),
    (P.game_outcomes, Q.GAME_OUTCOMES_SQL),
    (P.game_outcomes_compat, Q.GAME_OUTCOMES_COMPAT_SQL),
    (P.roster_membership, Q.ROSTER_MEMBERSHIP_SQL),
    (P.ordered_standings, Q.ORDERED_STANDINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_against_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_roster_against_sql(spark, odd_dir):
    assert_same(roster_frame(spark, odd_dir), duck(odd_dir), Q.DIVISION_ROSTER_SQL)


def test_export_round_trip(spark, odd_dir):
    exported = P.standings_export(spark, odd_dir)
    direct = P.standings_frame(spark, odd_dir)
    assert [(f.name, f.dataType) for f in exported.schema] == \
        [(f.name, f.dataType) for f in direct.schema]
    assert spark_rows(exported) == spark_rows(direct)


def test_venue_records_add_up(spark, odd_dir):
    st = P.standings_frame(spark, odd_dir)
    bad = st.where("home_wins + away_wins <> wins OR home_losses + away_losses <> losses "
                   "OR wins + losses > games_played")
    assert bad.count() == 0


def test_division_leaders_are_the_top_positions(spark, small_dir):
    leaders = P.division_leaders(spark, small_dir)
    ordered = P.ordered_standings(spark, small_dir).where("position <= 3")
    assert spark_rows(leaders) == spark_rows(ordered)
    assert leaders.groupBy("league_code", "sport", "season", "class_code").count() \
        .where("count > 3").count() == 0
