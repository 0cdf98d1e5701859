"""Plain-file inputs: a roster file, saved HTML pages and date urls.

The roster, pages and dates are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os

from scorebook.operators import pages as PG
from scorebook.operators.standings import standings
from scorebook.sources.files import date_urls, read_html_files, read_roster
from scorebook.sources.html import extract_elements
from scorebook.sources.sinks import read_csv, write_csv


def test_roster_file_feeds_standings(spark, scratch):
    folder = os.path.join(scratch, "roster-file")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "roster.csv"), "w") as f:
        f.write("team,enrollment\nAlder,2100\nBirch,1800\nBirch,1800\nCedar Falls,\n")
    roster = read_roster(spark, folder, "L", "boys_basketball", 2021, "A")
    assert sorted(r.team for r in roster.collect()) == ["Alder", "Birch", "Cedar Falls"]
    games = spark.createDataFrame(
        [("L", "boys_basketball", 2021, 1, dt.date(2021, 12, 2), 55, "Alder", 60, "Birch")],
        "league_code string, sport string, season int, game_id long, game_date date, "
        "away_score int, away_team string, home_score int, home_team string")
    rows = {r.team: r for r in standings(games, roster).collect()}
    assert rows["Birch"].wins == 1 and rows["Alder"].losses == 1
    assert rows["Cedar Falls"].games_played == 0 and rows["Cedar Falls"].enrollment is None


def test_saved_pages_are_parsed(spark, scratch):
    folder = os.path.join(scratch, "saved-pages")
    os.makedirs(folder, exist_ok=True)
    for i, body in enumerate(["<li data-contest-state='boxscore'>55Alder60BirchFinal</li>",
                              "<p>No games</p>"]):
        with open(os.path.join(folder, f"page{i}.html"), "w") as f:
            f.write(f"<html><body><ul>{body}</ul></body></html>")
    pages = read_html_files(spark, folder)
    found = extract_elements(pages, PG.STATE_ATTRIBUTE, PG.FINISHED, keep=["url"]).collect()
    assert [(r.pos, r.text) for r in found] == [(0, "55Alder60BirchFinal")]
    assert found[0].url.endswith("page0.html")


def test_date_urls(spark):
    dates = spark.createDataFrame([(dt.date(2021, 12, 2),), (dt.date(2022, 1, 3),),
                                   (dt.date(2022, 1, 3),)], "game_date date")
    got = sorted(r.url for r in date_urls(dates, "https://x.example/list?date=", "&class=a")
                 .collect())
    assert got == ["https://x.example/list?date=1/3/2022&class=a",
                   "https://x.example/list?date=12/2/2021&class=a"]


def test_any_text_survives_a_csv_file(spark, scratch):
    texts = ["a\nb", "a\r\nb", "\r", "", None, 'q"x', "back\\", '\\"', " edge ", "é,;", "\n", '""']
    table = spark.createDataFrame([(i, t, i % 2) for i, t in enumerate(texts)],
                                  "id int, t string, part int")
    path = os.path.join(scratch, "odd-texts")
    write_csv(table, path, ["part"])
    back = read_csv(spark, path, table.drop("part").schema)
    assert {r.id: r.t for r in back.collect()} == dict(enumerate(texts))
