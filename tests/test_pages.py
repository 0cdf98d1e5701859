"""Page jobs: a render-and-extract round trip on pages built by the test,
coverage laws on the stored pages, and generic extraction against SQL.

The scoreboard pages and games built here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from pyspark.sql import functions as F

from scorebook.operators import pages as PG
from scorebook.plans import pages as P
from scorebook.plans import pages_sql as Q
from scorebook.sources.tables import SCHEMAS
from tests.oracle import assert_same, duck

GAMES = [
    ("c1", 55, "Alder", 60, "Birch"),
    ("c2", 101, "Cedar Falls", 58, "Oak & Ash"),
    ("c3", 9, "Elm-Vista", 45, "St. Mary's"),
    ("c4", 70, "Dogwood", 50, "Ñandú Prep"),
]


def _compact(cid, a, at, h, ht):
    return (f"<li data-contest-state='boxscore' data-contest-id='{cid}'><b>{a}</b>"
            f"{at.replace('&', '&amp;')}<br><b>{h}</b>{ht.replace('&', '&amp;')}<i>Final</i></li>")


def _indented(cid, a, at, h, ht):
    return (f'<li data-contest-id="{cid}" data-contest-state="boxscore">\r\n\t<div>{a}</div>\r\n'
            f"\t<div>{at.replace('&', '&amp;')}</div>\r\n\t<div>{h}</div>\r\n"
            f"\t<div>{ht.replace('&', '&amp;')}</div>\r\n\t<div>Final (2OT)</div>\r\n</li>")


def _table(cid, a, at, h, ht):
    return (f'<li class="c" data-contest-state="boxscore" data-contest-id="{cid}"><table><tr>'
            f"<td>{a}</td><td>&nbsp;{at.replace('&', '&amp;')}</td></tr><tr><td>{h}</td>"
            f"<td>&nbsp;{ht.replace('&', '&amp;')}</td></tr></table><p>Final</li>")


def _page(items):
    noise = ("<script>var t = \"<li data-contest-state='boxscore'>1X2Y</li>\";</script>"
             "<li data-contest-state=\"pregame\"><span>A</span> at <span>B</span></li>")
    return f"<html><body>{noise}<ul>{''.join(items)}</ul><footer>&copy; x</footer></body></html>"


def test_round_trip(spark):
    when = dt.datetime(2022, 1, 3, 23, 0)
    rows = []
    for i, render in enumerate([_compact, _indented, _table]):
        items = [render(*g) for g in GAMES]
        url = f"https://scores.example.org/list?date=1/3/2022&division=d{i}"
        rows.append((10 + i, url, when, 200, _page(items)))
        # An earlier evening fetch of the same url that must not be selected.
        rows.append((i, url, when - dt.timedelta(hours=3), 200, _page(items[:1])))
        # A failed fetch after it, which changes nothing.
        rows.append((20 + i, url, when + dt.timedelta(hours=1), 503, None))
    pages = spark.createDataFrame(rows, SCHEMAS["scoreboard_pages"])
    parsed = PG.selected_boxscores(PG.page_elements(pages))
    got = sorted((r.page_id, r.pos, r.contest_id, r.away_score, r.away_team, r.home_score,
                  r.home_team) for r in PG.page_games(parsed).collect())
    want = sorted((10 + i, pos, *g) for i in range(3) for pos, g in enumerate(GAMES))
    # The indented markup carries "Final (2OT)", which default parsing rejects.
    assert got == [w for w in want if w[0] != 11]
    rejected = PG.rejected_contests(parsed).collect()
    assert sorted((r.page_id, r.pos) for r in rejected) == [(11, p) for p in range(4)]
    assert {r.reason for r in rejected} == {"shape"}
    compat = {(r.page_id, r.pos): r for r in PG.page_games_compat(parsed).collect()}
    assert len(compat) == 12
    assert compat[(11, 0)].home_team == "Birch\t (" and compat[(11, 0)].away_score == 55


def test_games_and_rejects_cover_selected_elements(spark, odd_dir):
    elements = P.scoreboard_elements(spark, odd_dir)
    parsed = PG.selected_boxscores(elements)
    games = PG.page_games(parsed).select("page_id", "pos")
    rejected = PG.rejected_contests(parsed).select("page_id", "pos")
    chosen = PG.selected_fetches(PG.headers(elements)).select("page_id")
    boxes = PG.boxscores(elements).join(chosen, "page_id", "left_semi").select("page_id", "pos")
    union = games.unionByName(rejected)
    assert union.count() == boxes.count() == union.distinct().count()
    assert union.exceptAll(boxes).count() == 0


def test_extract_reads_every_page(spark, small_dir):
    text = P.extract_contest_text(spark, small_dir)
    assert text.where(F.col("text").contains("1X2Y")).count() == 0
    assert text.groupBy("page_id", "pos").count().where("count > 1").count() == 0


def test_element_text_against_sql(spark, small_dir, odd_dir):
    for data_dir in (small_dir, odd_dir):
        assert_same(P.element_text_by_attribute(spark, data_dir), duck(data_dir),
                    Q.ELEMENT_TEXT_BY_ATTRIBUTE_SQL)


def _brute_pages(data_dir):
    """Every page of the stored table, parsed directly, with the manifest
    and each url's selected fetch worked out in plain Python."""
    from scorebook.sources.html import find_elements
    con = duck(data_dir)
    from scorebook.plans.archive_sql import CRAWL_MANIFEST_SQL
    manifest = {url: (div, day) for div, day, url in con.sql(
        f"SELECT division_uid, game_date, url FROM ({CRAWL_MANIFEST_SQL})").fetchall()}
    pages = con.sql("SELECT page_id, url, fetched_at, http_status, html FROM scoreboard_pages") \
        .fetchall()
    best = {}
    for pid, url, at, status, html in pages:
        if status == 200 and html:
            if url not in best or (at, pid) > best[url][:2]:
                best[url] = (at, pid, html)
    parsed = {pid: find_elements(html, "data-contest-state", None, "data-contest-id")
              for _, pid, html in best.values()}
    return manifest, best, parsed


def test_contests_per_page_and_unfinished_brute_force(spark, odd_dir):
    manifest, best, parsed = _brute_pages(odd_dir)
    counts, unfinished = {}, set()
    for url, (div, day) in manifest.items():
        if url not in best:
            continue
        pid = best[url][1]
        states = [v for v, _, _ in parsed[pid]]
        known = ["boxscore", "live", "pregame", "postponed"]
        counts[(div, day)] = (pid, *[states.count(s) for s in known],
                              sum(1 for s in states if s not in known))
        for pos, (state, cid, text) in enumerate(parsed[pid]):
            if state != "boxscore":
                unfinished.add((div, day, pid, pos, cid, state, text))
    got = {(r.division_uid, r.game_date): (r.page_id, r.boxscore, r.live, r.pregame,
                                           r.postponed, r.other)
           for r in P.contests_per_page(spark, odd_dir).collect()}
    assert got == counts
    got_unfinished = {tuple(r) for r in P.unfinished_contests(spark, odd_dir).collect()}
    assert got_unfinished == unfinished


def test_refetch_changes_brute_force(spark, odd_dir):
    from scorebook.sources.html import find_elements
    con = duck(odd_dir)
    good = {}
    for pid, url, at, html in con.sql(
            "SELECT page_id, url, fetched_at, html FROM scoreboard_pages "
            "WHERE http_status = 200 AND length(html) > 0").fetchall():
        good.setdefault(url, []).append((at, pid, html))
    want = {}
    for url, fetches in good.items():
        if len(fetches) < 2:
            continue
        fetches.sort()
        first = find_elements(fetches[0][2], "data-contest-state", "boxscore", "data-contest-id")
        last = find_elements(fetches[-1][2], "data-contest-state", "boxscore", "data-contest-id")
        f_ids, l_ids = {}, {}
        for _, cid, text in first:
            if cid is not None:
                f_ids.setdefault(cid, set()).add(text)
        for _, cid, text in last:
            if cid is not None:
                l_ids.setdefault(cid, set()).add(text)
        want[url] = (len(fetches), fetches[0][1], fetches[-1][1], len(first), len(last),
                     len(set(l_ids) - set(f_ids)), len(set(f_ids) - set(l_ids)),
                     sum(1 for c in set(f_ids) & set(l_ids) if f_ids[c] != l_ids[c]))
    got = {r.url: tuple(r)[1:] for r in P.page_refetch_changes(spark, odd_dir).collect()}
    assert got == want


# Unicode White_Space, as the cleaning rule trims it.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")


def _parse(text):
    """The default parsing rules, written out directly."""
    import re
    if "#" in text:
        return None
    pieces = re.split(r" *; *", re.sub(r"([0-9]+)", r";\1;", text.replace("Final", "")))
    if len(pieces) != 5 or not re.fullmatch(r"[0-9]+", pieces[1]) \
            or not re.fullmatch(r"[0-9]+", pieces[3]):
        return None
    away = re.sub(r"[\r\n]", "", pieces[2]).strip(WHITE_SPACE)
    home = re.sub(r"[\r\n]", "", pieces[4]).strip(WHITE_SPACE)
    if not away or not home:
        return None
    return int(pieces[1]), away, int(pieces[3]), home


def test_page_games_contests_and_divisions_brute_force(spark, odd_dir):
    manifest, best, parsed = _brute_pages(odd_dir)
    games = {}
    for url, (at, pid, _) in best.items():
        boxes = [(cid, text) for state, cid, text in parsed[pid] if state == "boxscore"]
        for pos, (cid, text) in enumerate(boxes):
            fields = _parse(text)
            if fields is not None:
                games[(pid, pos)] = (url, cid, *fields, at)
    got = {(r.page_id, r.pos): (r.url, r.contest_id, r.away_score, r.away_team, r.home_score,
                                r.home_team) for r in P.page_games(spark, odd_dir).collect()}
    assert got == {k: v[:-1] for k, v in games.items()}

    by_contest = {}
    for (pid, pos), (url, cid, a, at_, h, ht, fetched) in games.items():
        if cid is None:
            continue
        rank = (fetched, pid, -pos)
        entry = by_contest.setdefault(cid, [None, set()])
        entry[1].add(pid)
        if entry[0] is None or rank > entry[0][0]:
            entry[0] = (rank, (pid, a, at_, h, ht))
    want = {cid: (*e[0][1], len(e[1])) for cid, e in by_contest.items()}
    got = {r.contest_id: tuple(r)[1:] for r in P.page_games_by_contest(spark, odd_dir).collect()}
    assert got == want

    per_contest = {}
    for (pid, pos), (url, cid, a, at_, h, ht, _) in games.items():
        if cid is None or url not in manifest:
            continue
        entry = per_contest.setdefault(cid, [set(), set(), set()])
        entry[0].add(manifest[url][0])
        entry[1].add(pid)
        entry[2].add((a, at_, h, ht))
    want = {cid: (len(d), len(p), len(r) == 1) for cid, (d, p, r) in per_contest.items()
            if len(d) >= 2}
    got = {r.contest_id: (r.divisions, r.pages, r.same_result)
           for r in P.cross_division_contests(spark, odd_dir).collect()}
    assert got == want


@pytest.mark.parametrize("name", ["extract_contest_text", "page_games", "page_games_compat",
                                  "rejected_page_contests", "page_games_by_contest"])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_page_jobs_against_sql(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    sql = getattr(Q, name.upper() + "_SQL")
    assert_same(getattr(P, name)(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("name,module", [
    
    ("live_standings_stream", "streams")])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_whole_jobs_against_sql(spark, request, which, name, module):
    import importlib
    data_dir = request.getfixturevalue(which)
    job = getattr(importlib.import_module(f"scorebook.plans.{module}"), name)
    assert_same(job(spark, data_dir), duck(data_dir), getattr(Q, name.upper() + "_SQL"))
