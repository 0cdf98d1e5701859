"""Archive, roster-check, crawl and ratings jobs against reference SQL."""

from __future__ import annotations

import pytest

from scorebook.plans import archive as A
from tests.oracle import duck


def test_class_records_mirror(spark, odd_dir):
    rows = {(r.sport, r.season, r.class_code, r.opponent_class): r
            for r in A.class_vs_class_records(spark, odd_dir).collect()}
    for (sport, season, x, y), r in rows.items():
        m = rows[(sport, season, y, x)]
        assert (r.games, r.wins, r.losses, r.ties) == (m.games, m.losses, m.wins, m.ties)
        assert (r.points_for, r.points_against) == (m.points_against, m.points_for)


def test_margin_shares_add_up(spark, odd_dir):
    sums = {}
    for r in A.margin_distribution(spark, odd_dir).collect():
        sums[(r.sport, r.season)] = sums.get((r.sport, r.season), 0.0) + r.share
    assert sums and all(abs(v - 1.0) < 1e-9 for v in sums.values())


def test_approx_opponents_and_quantiles(spark, odd_dir):
    con = duck(odd_dir)
    from scorebook.plans.archive_sql import SIDES_SQL
    exact = {tuple(r[:4]): (r[4], r[5]) for r in con.sql(
        f"SELECT league_code, sport, season, team, count(DISTINCT opp), count(*) "
        f"FROM ({SIDES_SQL}) GROUP BY ALL").fetchall()}
    got = A.approx_distinct_opponents(spark, odd_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        opponents, games = exact[(r.league_code, r.sport, r.season, r.team)]
        assert r.games == games
        assert abs(r.opponents - opponents) <= max(1 if opponents < 20 else 0,
                                                  round(0.05 * opponents))
    from scorebook.plans.standings_sql import ARCHIVE_GAMES_SQL
    totals = {}
    for sport, season, total in con.sql(
            f"SELECT sport, season, home_score + away_score FROM ({ARCHIVE_GAMES_SQL})").fetchall():
        totals.setdefault((sport, season), []).append(total)
    for r in A.approx_score_quantiles(spark, odd_dir).collect():
        values = sorted(totals[(r.sport, r.season)])
        assert r.games == len(values)
        for q, v in [(0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)]:
            target = -(-q * len(values) // 1)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(values) + 1
