"""Ratings and models: laws of each rating and a brute-force recomputation
on the stored archive, and held-out accuracy of the win-probability model."""

from __future__ import annotations

import numpy as np

from scorebook.plans import ratings as RT
from scorebook.plans.standings_sql import ARCHIVE_GAMES_SQL
from tests.oracle import duck


def _games(data_dir):
    return duck(data_dir).sql(
        f"SELECT league_code, sport, season, game_id, game_date, away_team, away_score, "
        f"home_team, home_score FROM ({ARCHIVE_GAMES_SQL})").fetchall()


def _groups(data_dir):
    groups = {}
    for row in _games(data_dir):
        groups.setdefault(tuple(row[:3]), []).append(row[3:])
    return groups


def test_elo_brute_force_and_law(spark, odd_dir):
    got = {(r.league_code, r.sport, r.season, r.team): (r.rating, r.games)
           for r in RT.elo_ratings(spark, odd_dir).collect()}
    for key, games in _groups(odd_dir).items():
        ratings, counts = {}, {}
        for _, _, at, a, ht, h in sorted(games, key=lambda g: (g[1], g[0])):
            rh, ra = ratings.get(ht, 1500.0), ratings.get(at, 1500.0)
            e = 1 / (1 + 10 ** ((ra - rh) / 400))
            s = 1.0 if h > a else 0.5 if h == a else 0.0
            ratings[ht], ratings[at] = rh + 20 * (s - e), ra - 20 * (s - e)
            counts[ht] = counts.get(ht, 0) + 1
            counts[at] = counts.get(at, 0) + 1
        for team, rating in ratings.items():
            r, n = got[(*key, team)]
            assert abs(r - rating) < 1e-9 and n == counts[team]
        assert abs(sum(ratings.values()) - 1500 * len(ratings)) < 1e-6


def _system(games):
    teams = sorted({g[2] for g in games} | {g[4] for g in games})
    idx = {t: i for i, t in enumerate(teams)}
    n = len(teams)
    colley = 2 * np.eye(n)
    b = np.ones(n)
    lap = np.zeros((n, n))
    p = np.zeros(n)
    for _, _, at, a, ht, h in games:
        i, j = idx[ht], idx[at]
        for m in (colley, lap):
            m[i, i] += 1
            m[j, j] += 1
            m[i, j] -= 1
            m[j, i] -= 1
        if h != a:
            w, l = (i, j) if h > a else (j, i)
            b[w] += 0.5
            b[l] -= 0.5
        p[i] += h - a
        p[j] += a - h
    return teams, colley, b, lap, p


def test_colley_and_massey_brute_force(spark, odd_dir):
    colley = {(r.league_code, r.sport, r.season, r.team): r.rating
              for r in RT.colley_ratings(spark, odd_dir).collect()}
    massey = {(r.league_code, r.sport, r.season, r.team): r.rating
              for r in RT.massey_ratings(spark, odd_dir).collect()}
    for key, games in _groups(odd_dir).items():
        teams, c, b, lap, p = _system(games)
        rc = np.linalg.solve(c, b)
        rm = np.linalg.pinv(lap) @ p
        scale = max(1.0, float(np.abs(rm).max()))
        assert abs(rc.mean() - 0.5) < 1e-9
        for t, x, y in zip(teams, rc, rm):
            assert abs(colley[(*key, t)] - x) < 1e-9
            assert abs(massey[(*key, t)] - y) < 1e-6 * scale


def test_win_probability_held_out(spark, small_dir):
    scored = RT.win_probability_model(spark, small_dir).collect()
    assert scored
    assert all(0.0 <= r.p_home_win <= 1.0 for r in scored)
    decided = [r for r in scored if r.home_score != r.away_score]
    hits = sum(1 for r in decided if (r.p_home_win >= 0.5) == (r.home_win == 1))
    assert hits / len(decided) > 0.5


def test_computer_ranking(spark, small_dir):
    ranked = RT.computer_ranking_model(spark, small_dir)
    rows = ranked.collect()
    assert rows and all(r.rating is not None for r in rows)
    by_division = {}
    for r in rows:
        by_division.setdefault((r.league_code, r.sport, r.season, r.class_code), []).append(r)
    for members in by_division.values():
        members.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in members] == list(range(1, len(members) + 1))
        assert all(a.rating >= b.rating for a, b in zip(members, members[1:]))


def test_ranking_model_computes_its_inputs_once(spark, small_dir):
    from scorebook.operators.models import ranking_model
    from scorebook.plans.standings import archive_frame, standings_frame

    def counted(df):
        seen = spark.sparkContext.accumulator(0)

        def count(batches):
            for batch in batches:
                seen.add(batch.num_rows)
                yield batch
        return df.mapInArrow(count, df.schema), seen

    games, standings = archive_frame(spark, small_dir), standings_frame(spark, small_dir)
    (counted_games, seen_games), (counted_standings, seen_standings) = map(counted, (games, standings))
    assert ranking_model(counted_games, counted_standings).count() == standings.count()
    assert seen_games.value == games.count()
    assert seen_standings.value == standings.count()
