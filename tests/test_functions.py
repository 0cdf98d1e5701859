"""Column functions and the page parser on small rows built by the tests.

All texts and pages are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from scorebook.functions import clean_name, fold_name
from scorebook.functions.contest import with_parsed_contest
from scorebook.operators.pages import manifest
from scorebook.sources.html import find_elements

# text, compat fields (away_score, away_team, home_score, home_team), accepted
CONTESTS = [
    ("55Alder60BirchFinal", (55, "Alder", 60, "Birch"), True),
    ("\r\n 48 Cedar Falls\r\n 61 Alder\t\r\n Final", (48, "Cedar Falls", 61, "Alder"), True),
    ("40Finale Prep42BirchFINAL", (40, "e Prep", 42, "BirchFINAL"), True),
    ("55Alder60BirchFinal (2OT)", (55, "Alder", 60, "Birch ("), False),
    ("55District 66 Prep60BirchFinal", (55, "District", 66, "Prep"), False),
    ("40Al;der42BirchFinal", (40, "Al", None, "42"), False),
    ("55AlderBirchFinal", (55, "AlderBirch", None, None), False),
    ("AlderBirchFinal", (None, None, None, None), False),
    ("50 Brookview High77 Stanton HighFinal", (50, "Brookview High", 77, "Stanton High"),
     True),
    ("70(#3)Alder50BirchFinal", None, False),
]


def test_contest_parsing(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in CONTESTS], "text string")
    rows = {r.text: r for r in with_parsed_contest(df).collect()}
    for text, fields, accepted in CONTESTS:
        r = rows[text]
        assert r.accepted == accepted, text
        if fields is None:
            assert r.reason == "marker"
            continue
        assert (r.away_score, r.away_team, r.home_score, r.home_team) == fields, text
        assert r.reason == (None if accepted else "shape")


def test_cleaning_and_folding(spark):
    df = spark.createDataFrame([("  Alder\tValley \r\n",), ("ALDER  valley",)], "n string")
    rows = df.select(clean_name("n").alias("c"), fold_name("n").alias("f")).collect()
    assert rows[0].c == "Alder\tValley"
    assert rows[0].f == rows[1].f == "alder valley"


def test_manifest_urls(spark):
    rows = [("div-1", dt.date(2021, 12, 2), "NE", "boys_basketball", 2021, "A"),
            ("div-1", dt.date(2021, 12, 2), "NE", "boys_basketball", 2021, "A"),
            ("div-2", dt.date(2022, 1, 3), "NE", "girls_basketball", 2021, "B")]
    schema = ("division_uid string, game_date date, league_code string, sport string, "
              "season int, class_code string")
    got = sorted(r.url for r in manifest(spark.createDataFrame(rows, schema)).collect())
    assert got == [
        "https://scores.example.org/list?date=1/3/2022&sport=girls-basketball&league=NE&division=div-2",
        "https://scores.example.org/list?date=12/2/2021&sport=boys-basketball&league=NE&division=div-1",
    ]


PAGE = """<script>var t = "<li data-contest-state='boxscore'>1X2Y</li>";</script>
<ul>
<li data-contest-state="boxscore" data-contest-id="c1"><b>55</b>Alder<br><b>60</b>Birch<i>Final</i></li>
<li data-contest-state="pregame">Dogwood at Alder</li>
<li data-contest-state='boxscore'><ul><li>40Oak &amp; Ash</li><li>70Dogwood</li></ul>Final</li>
<li data-contest-state="boxscore"><table><tr><td>49</td><td>&nbsp;Elm</td></tr></table><p>Final
<li data-contest-state="Boxscore">1A2B</li>
</ul>"""


def test_element_extraction():
    found = find_elements(PAGE, "data-contest-state", "boxscore", "data-contest-id")
    assert [(v, i, t) for v, i, t in found] == [
        ("boxscore", "c1", "55Alder60BirchFinal"),
        ("boxscore", None, "40Oak & Ash70DogwoodFinal"),
        ("boxscore", None, "49 ElmFinal\n"),
    ]
    states = [v for v, _, _ in find_elements(PAGE, "data-contest-state")]
    assert states == ["boxscore", "pregame", "boxscore", "boxscore", "Boxscore"]
    assert find_elements(None, "data-contest-state") == []
    assert find_elements("", "data-contest-state") == []


@pytest.mark.parametrize("html,expected", [
    ('<div class="ad">Buy &quot;now&quot; &middot; &copy; A&amp;B</div>', ['Buy "now" · © A&B']),
    ('<div class="ad x">no</div><p class="ad">one<p class="ad">two', ["one", "two"]),
    ("<div class='ad'>line\r\nbreak</div>", ["line\nbreak"]),
])
def test_attribute_extraction(html, expected):
    assert [t for _, _, t in find_elements(html, "class", "ad")] == expected
