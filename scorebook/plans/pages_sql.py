"""Reference SQL (DuckDB dialect) for element extraction and page games.

The statements use regular expressions instead of an HTML tree, so they hold
for pages whose matching elements do not nest inside each other (generic
``div class="ad"`` elements without child tags; scoreboard ``li`` elements
without nested list items), whose look-alike markup sits in ``script``
elements, and which use only the entities decoded here.
"""

from scorebook.plans.archive_sql import CRAWL_MANIFEST_SQL, season_sql
from scorebook.plans.feed_sql import FEED_FINAL_GAMES_SQL, parsed_sql
from scorebook.plans.standings_sql import DIVISION_ROSTER_SQL, STANDINGS_FULL_SQL, standings_sql

# Entities the stored pages use and their characters (as SQL literals);
# ampersands are decoded last.
ENTITIES = [
    ("&nbsp;", "chr(160)"),
    ("&middot;", "'·'"),
    ("&copy;", "'©'"),
    ("&#39;", "chr(39)"),
    ("&quot;", "chr(34)"),
]


def decode_sql(column: str) -> str:
    out = column
    for entity, char in ENTITIES:
        out = f"replace({out}, '{entity}', {char})"
    return f"replace({out}, '&amp;', '&')"


def newlines_sql(column: str) -> str:
    """CR LF and lone CR as LF, as HTML input is normalised."""
    return f"replace(replace({column}, chr(13) || chr(10), chr(10)), chr(13), chr(10))"


ELEMENT_TEXT_BY_ATTRIBUTE_SQL = f"""
WITH m AS (
  SELECT page_id, regexp_extract_all(html, '<div class="ad">([^<]*)</div>', 1) AS texts
  FROM pages WHERE html IS NOT NULL),
e AS (SELECT page_id, unnest(texts) AS t, generate_subscripts(texts, 1) AS k FROM m)
SELECT page_id, CAST(k - 1 AS INTEGER) AS pos, {decode_sql(newlines_sql('t'))} AS text
FROM e
"""

_BOX = "(?s)<li([^>]*data-contest-state=[\"'']boxscore[\"''][^>]*)>(.*?)</li>"

BOXSCORE_ELEMENTS_SQL = f"""
WITH p AS (
  SELECT page_id, url, fetched_at, http_status,
         regexp_replace({newlines_sql('html')}, '(?s)<script.*?</script>', '', 'g') AS h
  FROM scoreboard_pages WHERE html IS NOT NULL AND length(html) > 0),
e AS (
  SELECT page_id, url, fetched_at, http_status,
         regexp_extract_all(h, '{_BOX}', 1) AS attrs, regexp_extract_all(h, '{_BOX}', 2) AS bodies
  FROM p),
u AS (
  SELECT page_id, url, fetched_at, http_status, unnest(attrs) AS attr, unnest(bodies) AS body,
         generate_subscripts(bodies, 1) AS k
  FROM e)
SELECT page_id, url, fetched_at, http_status, CAST(k - 1 AS INTEGER) AS pos,
       nullif(regexp_extract(attr, 'data-contest-id=["'']([^"'']*)["'']', 1), '') AS contest_id,
       {decode_sql("regexp_replace(body, '<[^>]*>', '', 'g')")} AS text
FROM u
"""

EXTRACT_CONTEST_TEXT_SQL = f"""
SELECT page_id, pos, contest_id, text FROM ({BOXSCORE_ELEMENTS_SQL})
"""

_SELECTED = f"""
SELECT b.* FROM ({BOXSCORE_ELEMENTS_SQL}) b
JOIN (SELECT url, arg_max(page_id, (fetched_at, page_id)) AS page_id
      FROM scoreboard_pages WHERE http_status = 200 AND length(html) > 0 GROUP BY url) s
  ON s.page_id = b.page_id
"""

SELECTED_CONTESTS_SQL = parsed_sql(_SELECTED)

PAGE_GAMES_SQL = f"""
SELECT page_id, url, pos, contest_id, away_score, away_team, home_score, home_team
FROM ({SELECTED_CONTESTS_SQL}) WHERE accepted
"""

PAGE_GAMES_COMPAT_SQL = f"""
SELECT page_id, url, pos, contest_id, away_score, away_team, home_score, home_team
FROM ({SELECTED_CONTESTS_SQL}) WHERE NOT contains(text, '#')
"""

REJECTED_PAGE_CONTESTS_SQL = f"""
SELECT page_id, pos, contest_id, text,
       CASE WHEN contains(text, '#') THEN 'marker' ELSE 'shape' END AS reason
FROM ({SELECTED_CONTESTS_SQL}) WHERE NOT accepted
"""

_LATEST = "(fetched_at, page_id, -pos)"

PAGE_GAMES_BY_CONTEST_SQL = f"""
SELECT contest_id,
       arg_max(page_id, {_LATEST}) AS page_id,
       arg_max(away_score, {_LATEST}) AS away_score,
       arg_max(away_team, {_LATEST}) AS away_team,
       arg_max(home_score, {_LATEST}) AS home_score,
       arg_max(home_team, {_LATEST}) AS home_team,
       count(DISTINCT page_id) AS pages
FROM ({SELECTED_CONTESTS_SQL}) WHERE accepted AND contest_id IS NOT NULL
GROUP BY contest_id
"""


# -- whole-job standings ---------------------------------------------------

_DIVISION = "league_code, sport, season, class_code"

_MANIFEST_CONTESTS = parsed_sql(f"""
SELECT b.*, m.division_uid, m.game_date, m.league_code, m.sport, m.season, m.class_code
FROM ({BOXSCORE_ELEMENTS_SQL}) b
JOIN (SELECT url, arg_max(page_id, (fetched_at, page_id)) AS page_id
      FROM scoreboard_pages WHERE http_status = 200 AND length(html) > 0 GROUP BY url) s
  ON s.page_id = b.page_id
JOIN ({CRAWL_MANIFEST_SQL}) m ON m.url = s.url
""")

_RUN_GAMES = f"""
WITH c AS (SELECT * FROM ({_MANIFEST_CONTESTS}) WHERE accepted)
SELECT {_DIVISION}, contest_id AS game_id,
       arg_max(away_score, {_LATEST}) AS away_score, arg_max(away_team, {_LATEST}) AS away_team,
       arg_max(home_score, {_LATEST}) AS home_score, arg_max(home_team, {_LATEST}) AS home_team
FROM c WHERE contest_id IS NOT NULL
GROUP BY division_uid, contest_id, {_DIVISION}
UNION ALL
SELECT {_DIVISION}, 'page:' || page_id || ':' || pos, away_score, away_team, home_score, home_team
FROM c WHERE contest_id IS NULL
"""

_RUN_GAMES_COMPAT = f"""
SELECT {_DIVISION}, 'page:' || page_id || ':' || pos AS game_id,
       away_score, away_team, home_score, home_team
FROM ({_MANIFEST_CONTESTS})
WHERE NOT contains(text, '#') AND away_score IS NOT NULL AND home_score IS NOT NULL
  AND length(away_team) > 0 AND length(home_team) > 0
"""

_RUN_ROSTER = f"""
SELECT * FROM ({DIVISION_ROSTER_SQL})
WHERE season IN (SELECT season FROM ({CRAWL_MANIFEST_SQL}))
"""

_RUN_KEYS = ["league_code", "sport", "season", "class_code"]
DIVISION_STANDINGS_RUN_SQL = standings_sql(_RUN_GAMES, _RUN_ROSTER, _RUN_KEYS)
DIVISION_STANDINGS_COMPAT_RUN_SQL = standings_sql(_RUN_GAMES_COMPAT, _RUN_ROSTER, _RUN_KEYS,
                                                  compat=True)

_RECORD = "school_id, season, sport, league_code, class_code, team, wins, losses, " \
          "games_played, win_pct"

ALL_SEASONS_STANDINGS_SQL = f"""
SELECT {_RECORD}, 'pages' AS source FROM ({DIVISION_STANDINGS_RUN_SQL})
UNION ALL
SELECT {_RECORD}, 'archive' FROM ({STANDINGS_FULL_SQL})
WHERE season NOT IN (SELECT season FROM ({CRAWL_MANIFEST_SQL}))
"""

_FEED_GAMES = f"""
SELECT league_code, sport, {season_sql('game_date')} AS season, contest_id AS game_id,
       away_score, away_team, home_score, home_team
FROM ({FEED_FINAL_GAMES_SQL})
"""

LIVE_STANDINGS_STREAM_SQL = f"""
SELECT {_RECORD} FROM ({standings_sql(
    _FEED_GAMES,
    f"SELECT * FROM ({DIVISION_ROSTER_SQL}) WHERE season IN (SELECT season FROM ({_FEED_GAMES}))",
    ["league_code", "sport", "season"])})
"""


# -- page monitoring and reconciliation -------------------------------------

_STATE = "(?s)<li([^>]*data-contest-state=[\"'']([^\"'']*)[\"''][^>]*)>(.*?)</li>"

STATE_ELEMENTS_SQL = f"""
WITH p AS (
  SELECT page_id, regexp_replace({newlines_sql('html')}, '(?s)<script.*?</script>', '', 'g') AS h
  FROM scoreboard_pages WHERE html IS NOT NULL AND length(html) > 0),
e AS (
  SELECT page_id, regexp_extract_all(h, '{_STATE}', 1) AS attrs,
         regexp_extract_all(h, '{_STATE}', 2) AS states,
         regexp_extract_all(h, '{_STATE}', 3) AS bodies
  FROM p),
u AS (
  SELECT page_id, unnest(attrs) AS attr, unnest(states) AS state, unnest(bodies) AS body,
         generate_subscripts(states, 1) AS k
  FROM e)
SELECT page_id, CAST(k - 1 AS INTEGER) AS pos, {decode_sql('state')} AS state,
       nullif(regexp_extract(attr, 'data-contest-id=["'']([^"'']*)["'']', 1), '') AS contest_id,
       {decode_sql("regexp_replace(body, '<[^>]*>', '', 'g')")} AS text
FROM u
"""

_LOADED = f"""
SELECT m.division_uid, m.game_date, s.page_id
FROM ({CRAWL_MANIFEST_SQL}) m
JOIN (SELECT url, arg_max(page_id, (fetched_at, page_id)) AS page_id
      FROM scoreboard_pages WHERE http_status = 200 AND length(html) > 0 GROUP BY url) s
  ON s.url = m.url
"""

CONTESTS_PER_PAGE_SQL = f"""
SELECT l.division_uid, l.game_date, l.page_id,
       count(e.pos) FILTER (WHERE e.state = 'boxscore') AS boxscore,
       count(e.pos) FILTER (WHERE e.state = 'live') AS live,
       count(e.pos) FILTER (WHERE e.state = 'pregame') AS pregame,
       count(e.pos) FILTER (WHERE e.state = 'postponed') AS postponed,
       count(e.pos) FILTER (WHERE e.state NOT IN ('boxscore', 'live', 'pregame', 'postponed'))
         AS other
FROM ({_LOADED}) l LEFT JOIN ({STATE_ELEMENTS_SQL}) e ON e.page_id = l.page_id
GROUP BY l.division_uid, l.game_date, l.page_id
"""

UNFINISHED_CONTESTS_SQL = f"""
SELECT l.division_uid, l.game_date, l.page_id, e.pos, e.contest_id, e.state, e.text
FROM ({_LOADED}) l JOIN ({STATE_ELEMENTS_SQL}) e ON e.page_id = l.page_id
WHERE e.state <> 'boxscore'
"""

CROSS_DIVISION_CONTESTS_SQL = f"""
SELECT contest_id, count(DISTINCT division_uid) AS divisions, count(DISTINCT page_id) AS pages,
       count(DISTINCT (away_score, away_team, home_score, home_team)) = 1 AS same_result
FROM ({_MANIFEST_CONTESTS}) WHERE accepted AND contest_id IS NOT NULL
GROUP BY contest_id HAVING count(DISTINCT division_uid) >= 2
"""

FEED_PAGE_RECONCILIATION_SQL = f"""
SELECT coalesce(f.contest_id, p.contest_id) AS contest_id,
       f.contest_id IS NOT NULL AS in_feed, p.contest_id IS NOT NULL AS in_pages,
       f.away_score AS feed_away_score, f.home_score AS feed_home_score,
       p.away_score AS page_away_score, p.home_score AS page_home_score,
       coalesce(f.away_score = p.away_score AND f.away_team = p.away_team
                AND f.home_score = p.home_score AND f.home_team = p.home_team, FALSE) AS agree
FROM ({FEED_FINAL_GAMES_SQL}) f FULL JOIN ({PAGE_GAMES_BY_CONTEST_SQL}) p
  ON p.contest_id = f.contest_id
"""

STANDINGS_SOURCE_COMPARISON_SQL = f"""
SELECT p.school_id, p.season, p.sport, p.league_code, p.class_code, p.team,
       p.wins AS page_wins, p.losses AS page_losses, p.games_played AS page_games,
       f.wins AS feed_wins, f.losses AS feed_losses, f.games_played AS feed_games,
       p.wins = f.wins AND p.losses = f.losses AS agree
FROM ({DIVISION_STANDINGS_RUN_SQL}) p JOIN ({LIVE_STANDINGS_STREAM_SQL}) f
  ON f.school_id = p.school_id AND f.season = p.season AND f.sport = p.sport
"""
