"""Contests and typed names with several readings, against brute force. All names and scores are
made up for the test."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F
from scorebook.operators.readings import read_contests
from scorebook.operators.scorebooks import HISTORY_COLUMNS, history_games, link_names, typed_names
from scorebook.plans.pages import scoreboard_elements
from scorebook.sources.tables import read_table

TEAMS = ["Birch", "District 9 Prep", "9 Prep", "Alder", "60 Oaks", "Final Valley"]
TEXTS = [
    "55(#3) District 9 Prep60BirchFinal (2OT)", "55Alder60BirchFinal", "55 Alder\n 60 Birch Final/OT",
    "55Alder60BirchFinal (OT)", "55District 9 Prep60BirchFinal", "55Oak 7 60 Oaks12BirchFinal", "55 60 OaksFinal",
    "1 Nobody 2 No oneFinal", "Alder60BirchFinal", "55Alder60Birch", "55Alder60AlderFinal", "5 Alder 6 (#12)BirchFinal",
    "5 Alder 6 Final Valley Final", "99999999999Alder60BirchFinal", "1Birch2Alder3AlderFinal", "", "55Final",
    "55Alder60Birch Final (x OT)", "7Alder8Final ValleyFinalFinal", "1 Birch 2 x 3 y 4 Alder Final"]


def clean(name):
    name = re.sub(r"[\r\n]", "", name).strip()
    return re.sub(r"^\(#[0-9]+\)", "", name).strip()


def brute_readings(text, teams):
    """Every way to cut the text in five, tried at every place."""
    found = []
    for status in re.finditer(r"Final( \([0-9]*OT\)|/OT)?(?=\s*\Z)", text):
        body = text[:status.start()]
        runs = list(re.finditer("[0-9]+", body))
        if runs and not body[:runs[0].start()].strip():
            for run in runs[1:]:
                away, home = clean(body[runs[0].end():run.start()]), clean(body[run.end():])
                if away and home and away != home and (away in teams or home in teams) \
                        and max(int(runs[0][0]), int(run[0])) < 2**31:
                    found.append((int(runs[0][0]), away, int(run[0]), home))
    return found


def test_readings_equal_brute_force(spark):
    rows = [(1, i, "c", "L", "s", 2021, t) for i, t in enumerate(TEXTS)]
    plain = F.expr("cast(null as struct<away_score: int, away_team: string, home_score: int, home_team: string>)")
    elements = spark.createDataFrame(
        rows, "page_id long, pos int, contest_id string, league_code string, sport string, season int, "
              "text string").withColumn("plain", plain)
    roster = spark.createDataFrame([("L", "s", 2021, t) for t in TEAMS] + [("M", "s", 2021, "Nobody")],
                                   "league_code string, sport string, season int, team string")
    for row in read_contests(elements, roster).collect():
        want = brute_readings(row.text, TEAMS)
        assert row.readings == len(want), (row.text, want)
        if len(want) == 1:
            assert (row.away_score, row.away_team, row.home_score, row.home_team) == want[0]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def fold(name):
    return re.sub(r"\s+", " ", re.sub(r"[\r\n]", "", name).strip()).lower()


def brute_links(names, schools):
    """Nearest school of each (league, folded name), by comparing all."""
    links = {}
    for league, name in names:
        near = sorted((edits(name, fold(s)), i) for i, of, s in schools
                      if of == league and abs(len(name) - len(fold(s))) <= 2)
        near = [n for n in near if n[0] <= 2]
        if not near:
            links[league, name] = (None, None, "unknown")
        elif len(near) > 1 and near[1][0] == near[0][0]:
            links[league, name] = (None, None, "ambiguous")
        else:
            links[league, name] = (near[0][1], near[0][0], None)
    return links


def test_names_equal_brute_force(spark, small_dir):
    schools = [(r.school_id, r.league_code, r.school_name)
               for r in read_table(spark, small_dir, "schools").collect()]
    league = schools[0][1]
    schools += [(1, league, "Ash"), (2, league, "Ask"), (3, league, "É"), (4, league, "Élm  Tree"), (5, "Z", "Ash")]
    typed = ["Ashe", "ash", "As", "x", "", "e", "élm tre", "Elm treee", "lm tree", "Elmtree", " ÉLM TREE ", "Ashen!"]
    names = sorted({(league, fold(t)) for t in typed} | {("Z", "a"), ("Y", "ash")}
                   | {(r.league_code, r.name)
                      for r in typed_names(read_table(spark, small_dir, "scorebook_lines")).collect()})
    links = link_names(spark.createDataFrame(names, "league_code string, name string"),
                       spark.createDataFrame(schools, "school_id long, league_code string, school_name string"))
    got = {(r.league_code, r.name): (r.school_id, r.distance, r.reason) for r in links.collect()}
    assert got == brute_links(names, schools)


def test_history_equals_brute_force(spark, odd_dir):
    lines, schools = read_table(spark, odd_dir, "scorebook_lines"), read_table(spark, odd_dir, "schools")
    links = link_names(typed_names(lines), schools)
    known = {(r.league_code, r.name): (r.school_id, r.distance) for r in links.collect()}
    games = {}
    for r in sorted(lines.collect(), key=lambda r: (r.typed_at, r.line_id)):
        sides = [known[r.league_code, fold(n)] for n in (r.away_name, r.home_name)]
        keys = [s[0] or fold(n) for s, n in zip(sides, (r.away_name, r.home_name))]
        if None not in (r.away_score, r.home_score) and keys[0] != keys[1]:
            games[r.league_code, r.sport, r.game_date, *keys] = (
                r.line_id, r.league_code, r.sport, r.season, r.game_date, r.away_name, r.away_score,
                r.home_name, r.home_score, sides[0][0], sides[1][0], sides[0][1], sides[1][1])
    got = history_games(lines, links)
    assert got.columns == HISTORY_COLUMNS
    assert sorted(map(tuple, got.collect())) == sorted(games.values())


GAMES = "league_code string, sport string, season int, game_id string, game_date date, " \
        "away_team string, away_score int, home_team string, home_score int"


def season_games():
    """Four teams over three months; the later a letter, the better the team."""
    rows, teams = [], "ABCD"
    for k in range(36):
        away, home = teams[k % 4], teams[(k + 1 + k // 12) % 4]
        rows.append(("L", "s", 2021, f"g{k:02}", dt.date(2021, 12, 1) + dt.timedelta(days=2 * k), away,
                     40 + 3 * ord(away) % 50 + k % 2, home, 40 + 3 * ord(home) % 50 + k % 3))
    return [r for r in rows if r[5] != r[7]]


def test_projection_beats_an_even_split(spark, mid_dir):
    from scorebook.plans.scorebooks import season_projection_run
    rows = season_projection_run(spark, mid_dir).collect()
    assert len(rows) >= 100 and all(0 <= r.expected_wins <= r.games for r in rows)
    groups = {}
    for r in rows:
        games, expected = groups.get((r.league_code, r.sport, r.season), (0, 0))
        groups[r.league_code, r.sport, r.season] = (games + r.games, expected + r.expected_wins)
    assert all(abs(games / 2 - expected) < 1e-6 for games, expected in groups.values())
    missed = sum(abs(r.expected_wins - r.wins) for r in rows)
    assert missed <= 0.8 * sum(abs(r.games / 2 - r.wins) for r in rows)


def test_a_season_does_not_change_its_own_projection(spark, mid_dir):
    from scorebook.operators import projection as P
    from scorebook.plans.scorebooks import scorebook_history_run
    games = P.school_games(scorebook_history_run(spark, mid_dir)).cache()
    last = games.agg(F.max("season")).first()[0]
    swapped = games.withColumns({
        "home_score": F.when(F.col("season") == last, F.col("away_score") * 2).otherwise(F.col("home_score"))})
    results = []
    for table in (games, swapped):
        rated = P.with_strength(table, P.strengths(table))
        results.append({(r.school_id, r.sport, r.season): round(r.expected_wins, 9)
                        for r in P.projected_wins(rated, P.fit_model(rated)).collect()})
    assert results[0] == results[1]
