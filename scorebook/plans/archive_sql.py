"""Reference SQL (DuckDB dialect) for the archive, roster and crawl jobs.

Statements run over the stored tables registered as views under their
names; the tests compare them with the Spark jobs.
"""

from scorebook.plans.standings_sql import (ARCHIVE_GAMES_SQL, DIVISION_ROSTER_SQL,
                                           STANDINGS_FULL_SQL, clean_sql)


def squeeze_sql(column: str) -> str:
    return f"regexp_replace({clean_sql(column)}, '[\\s\\x0b\\x85\\p{{Z}}]+', ' ', 'g')"


def fold_sql(column: str) -> str:
    return f"lower({squeeze_sql(column)})"


def season_sql(column: str) -> str:
    return f"(CASE WHEN month({column}) >= 7 THEN year({column}) ELSE year({column}) - 1 END)"


SIDES_SQL = f"""
SELECT league_code, sport, season, game_id, game_date, home_team AS team, away_team AS opp,
       TRUE AS is_home, home_score AS pf, away_score AS pa FROM ({ARCHIVE_GAMES_SQL})
UNION ALL
SELECT league_code, sport, season, game_id, game_date, away_team, home_team, FALSE,
       away_score, home_score FROM ({ARCHIVE_GAMES_SQL})
"""

TEAM_SEASON_HISTORY_SQL = f"""
WITH s AS ({STANDINGS_FULL_SQL}),
best AS (
  SELECT school_id, sport, season,
         row_number() OVER (PARTITION BY school_id, sport
                            ORDER BY wins / games_played DESC, season) AS rn
  FROM s WHERE games_played > 0)
SELECT s.school_id, s.sport, count(*) AS seasons, CAST(sum(wins) AS BIGINT) AS wins,
       CAST(sum(losses) AS BIGINT) AS losses,
       CAST(sum(games_played - wins - losses) AS BIGINT) AS ties,
       CAST(sum(games_played) AS BIGINT) AS games_played,
       CASE WHEN sum(games_played) = 0 THEN 0.0
            ELSE round_even(100.0 * sum(wins) / sum(games_played), 0) / 100 END AS win_pct,
       any_value(b.season) AS best_season
FROM s LEFT JOIN best b ON b.school_id = s.school_id AND b.sport = s.sport AND b.rn = 1
GROUP BY s.school_id, s.sport
"""

TEAM_SCHEDULE_RESULTS_SQL = f"""
WITH roster AS ({DIVISION_ROSTER_SQL}),
rows AS (
  SELECT r.school_id, r.season, r.sport, s.game_id, s.game_date,
         CASE WHEN s.is_home THEN 'home' ELSE 'away' END AS venue, s.opp AS opponent,
         s.pf AS team_score, s.pa AS opp_score,
         CASE WHEN s.pf > s.pa THEN 'W' WHEN s.pf < s.pa THEN 'L' ELSE 'T' END AS result
  FROM roster r JOIN ({SIDES_SQL}) s
    ON s.league_code = r.league_code AND s.sport = r.sport AND s.season = r.season
   AND s.team = r.team)
SELECT *,
  CAST(row_number() OVER w AS INTEGER) AS game_number,
  count(*) FILTER (WHERE result = 'W') OVER w AS wins_to_date,
  count(*) FILTER (WHERE result = 'L') OVER w AS losses_to_date
FROM rows
WINDOW w AS (PARTITION BY school_id, season, sport ORDER BY game_date, game_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

HEAD_TO_HEAD_SQL = f"""
WITH p AS (
  SELECT league_code, sport, game_date,
         least(away_team, home_team) AS team_a, greatest(away_team, home_team) AS team_b,
         CASE WHEN away_team < home_team THEN away_score ELSE home_score END AS a,
         CASE WHEN away_team < home_team THEN home_score ELSE away_score END AS b
  FROM ({ARCHIVE_GAMES_SQL}))
SELECT league_code, sport, team_a, team_b, count(*) AS games,
       count(*) FILTER (WHERE a > b) AS a_wins, count(*) FILTER (WHERE a < b) AS b_wins,
       count(*) FILTER (WHERE a = b) AS ties, CAST(sum(a) AS BIGINT) AS a_points,
       CAST(sum(b) AS BIGINT) AS b_points, max(game_date) AS last_date
FROM p GROUP BY ALL
"""

_CLASSES = f"""
SELECT league_code, sport, season, team, min(class_code) AS class_code
FROM ({DIVISION_ROSTER_SQL}) GROUP BY ALL
"""

CLASS_VS_CLASS_RECORDS_SQL = f"""
WITH c AS ({_CLASSES}),
g AS (
  SELECT g.*, h.class_code AS hc, a.class_code AS ac
  FROM ({ARCHIVE_GAMES_SQL}) g
  JOIN c h ON h.league_code = g.league_code AND h.sport = g.sport AND h.season = g.season
          AND h.team = g.home_team
  JOIN c a ON a.league_code = g.league_code AND a.sport = g.sport AND a.season = g.season
          AND a.team = g.away_team
  WHERE h.class_code <> a.class_code),
v AS (
  SELECT sport, season, hc AS class_code, ac AS opponent_class, home_score AS pf,
         away_score AS pa FROM g
  UNION ALL
  SELECT sport, season, ac, hc, away_score, home_score FROM g)
SELECT sport, season, class_code, opponent_class, count(*) AS games,
       count(*) FILTER (WHERE pf > pa) AS wins, count(*) FILTER (WHERE pf < pa) AS losses,
       count(*) FILTER (WHERE pf = pa) AS ties, CAST(sum(pf) AS BIGINT) AS points_for,
       CAST(sum(pa) AS BIGINT) AS points_against
FROM v GROUP BY ALL
"""

HOME_COURT_EDGE_SQL = f"""
SELECT league_code, sport, season, count(*) AS games,
       count(*) FILTER (WHERE home_score > away_score) AS home_wins,
       count(*) FILTER (WHERE home_score < away_score) AS away_wins,
       count(*) FILTER (WHERE home_score = away_score) AS ties,
       count(*) FILTER (WHERE home_score > away_score) / count(*) AS home_win_share,
       avg(home_score - away_score) AS mean_margin
FROM ({ARCHIVE_GAMES_SQL}) GROUP BY ALL
"""

MARGIN_DISTRIBUTION_SQL = f"""
WITH g AS (SELECT sport, season, abs(home_score - away_score) AS m FROM ({ARCHIVE_GAMES_SQL})),
b AS (SELECT * FROM (VALUES ('0', 0, 0), ('1-5', 1, 5), ('6-10', 6, 10), ('11-20', 11, 20),
                            ('21-30', 21, 30), ('31+', 31, 1000000)) t(bucket, lo, hi)),
groups AS (SELECT sport, season, count(*) AS total FROM g GROUP BY ALL)
SELECT gr.sport, gr.season, b.bucket,
       (SELECT count(*) FROM g WHERE g.sport = gr.sport AND g.season = gr.season
          AND g.m BETWEEN b.lo AND b.hi) AS games,
       (SELECT count(*) FROM g WHERE g.sport = gr.sport AND g.season = gr.season
          AND g.m BETWEEN b.lo AND b.hi) / gr.total AS share
FROM groups gr, b
"""

NON_ROSTER_OPPONENTS_SQL = f"""
WITH roster AS ({DIVISION_ROSTER_SQL}),
off AS (
  SELECT s.* FROM ({SIDES_SQL}) s
  WHERE NOT EXISTS (SELECT 1 FROM roster r WHERE r.league_code = s.league_code
                    AND r.sport = s.sport AND r.season = s.season AND r.team = s.team))
SELECT league_code, sport, season, team AS name, count(DISTINCT game_id) AS games,
       count(*) FILTER (WHERE is_home) AS as_home, count(*) FILTER (WHERE NOT is_home) AS as_away
FROM off GROUP BY ALL
"""

NAME_VARIANT_CANDIDATES_SQL = f"""
WITH roster AS ({DIVISION_ROSTER_SQL}),
off AS ({NON_ROSTER_OPPONENTS_SQL}),
folded AS (
  SELECT league_code, sport, season, {fold_sql('team')} AS f,
         arg_min(team, (team, school_id)) AS team, arg_min(school_id, (team, school_id)) AS school_id
  FROM roster GROUP BY ALL)
SELECT o.league_code, o.sport, o.season, o.name, f.team, f.school_id, o.games
FROM off o JOIN folded f ON f.league_code = o.league_code AND f.sport = o.sport
  AND f.season = o.season AND f.f = {fold_sql('o.name')}
"""

_IDENTIFIED = f"""
SELECT *, lower(away_clean) AS away_fold, lower(home_clean) AS home_fold
FROM (SELECT DISTINCT *, {squeeze_sql('away_team')} AS away_clean,
                         {squeeze_sql('home_team')} AS home_clean FROM game_scores)
"""

ARCHIVE_SOURCE_CONFLICTS_SQL = f"""
WITH g AS ({_IDENTIFIED}),
agg AS (
  SELECT sport, game_date, league_code, away_fold, home_fold,
         count(DISTINCT game_id) AS reports,
         count(DISTINCT CASE WHEN away_score IS NOT NULL AND home_score IS NOT NULL
                             THEN (away_score, home_score) END) AS score_versions,
         min(game_id) AS min_game_id, max(game_id) AS max_game_id
  FROM g GROUP BY ALL)
SELECT a.sport, a.game_date, a.league_code, g.away_clean AS away_team, g.home_clean AS home_team,
       a.reports, a.score_versions, a.min_game_id, a.max_game_id
FROM agg a JOIN g ON g.game_id = a.min_game_id
WHERE a.reports >= 2 AND a.score_versions >= 2
"""

ARCHIVE_GAMES_DEDUP_SQL = f"""
WITH g AS ({_IDENTIFIED}),
r AS (
  SELECT *, row_number() OVER (PARTITION BY sport, game_date, league_code, away_fold, home_fold
                               ORDER BY loaded_at DESC, game_id DESC) AS rn,
         count(DISTINCT game_id) OVER (PARTITION BY sport, game_date, league_code, away_fold,
                                       home_fold) AS reports
  FROM g)
SELECT game_id, season, sport, game_date, league_code, away_clean AS away_team, away_score,
       home_clean AS home_team, home_score, source, loaded_at, reports
FROM r WHERE rn = 1
"""

ARCHIVE_GAMES_LOAD_SQL = f"""
SELECT DISTINCT game_id, season, sport, game_date, league_code, away_team, away_score, home_team,
       home_score, source, loaded_at
FROM (SELECT game_id, season, sport, game_date, league_code,
             {clean_sql('away_team')} AS away_team, away_score,
             {clean_sql('home_team')} AS home_team, home_score, source, loaded_at
      FROM game_scores)
WHERE away_score IS NOT NULL AND home_score IS NOT NULL AND away_score >= 0 AND home_score >= 0
  AND length(away_team) > 0 AND length(home_team) > 0 AND away_team <> home_team
  AND season = {season_sql('game_date')}
"""

STRENGTH_OF_SCHEDULE_SQL = f"""
WITH roster AS ({DIVISION_ROSTER_SQL}),
st AS ({STANDINGS_FULL_SQL}),
rec AS (SELECT league_code, sport, season, team, max(wins) AS wins,
               max(games_played) AS games_played FROM st GROUP BY ALL),
rows AS (
  SELECT r.school_id, r.season, r.sport, o.wins / o.games_played AS share
  FROM roster r JOIN ({SIDES_SQL}) s
    ON s.league_code = r.league_code AND s.sport = r.sport AND s.season = r.season
   AND s.team = r.team
  JOIN rec o ON o.league_code = s.league_code AND o.sport = s.sport AND o.season = s.season
   AND o.team = s.opp)
SELECT r.school_id, r.season, r.sport, count(x.share) AS opp_games, avg(x.share) AS sos
FROM roster r LEFT JOIN rows x
  ON x.school_id = r.school_id AND x.season = r.season AND x.sport = r.sport
GROUP BY ALL
"""

RPI_RATINGS_SQL = f"""
WITH s AS ({SIDES_SQL}),
t AS (SELECT league_code, sport, season, team, count(*) AS g,
             count(*) FILTER (WHERE pf > pa) AS w, count(*) FILTER (WHERE pf = pa) AS ti
      FROM s GROUP BY ALL),
p AS (SELECT league_code, sport, season, team, opp, count(*) AS g,
             count(*) FILTER (WHERE pf > pa) AS w, count(*) FILTER (WHERE pf = pa) AS ti
      FROM s GROUP BY ALL),
term AS (
  SELECT s.league_code, s.sport, s.season, s.team,
         CASE WHEN o.g - vs.g > 0
              THEN (o.w - vs.w + (o.ti - vs.ti) / 2) / (o.g - vs.g) END AS x
  FROM s
  JOIN t o ON o.league_code = s.league_code AND o.sport = s.sport AND o.season = s.season
          AND o.team = s.opp
  JOIN p vs ON vs.league_code = s.league_code AND vs.sport = s.sport AND vs.season = s.season
           AND vs.team = s.opp AND vs.opp = s.team),
owp AS (SELECT league_code, sport, season, team, avg(x) AS owp FROM term GROUP BY ALL),
oowp AS (
  SELECT s.league_code, s.sport, s.season, s.team, avg(o.owp) AS oowp
  FROM s LEFT JOIN owp o ON o.league_code = s.league_code AND o.sport = s.sport
    AND o.season = s.season AND o.team = s.opp
  GROUP BY ALL),
r AS (
  SELECT t.league_code, t.sport, t.season, t.team, (t.w + t.ti / 2) / t.g AS wp, owp.owp,
         oowp.oowp
  FROM t LEFT JOIN owp USING (league_code, sport, season, team)
         LEFT JOIN oowp USING (league_code, sport, season, team))
SELECT ro.school_id, ro.season, ro.sport, r.wp, r.owp, r.oowp,
       0.25 * r.wp + 0.5 * r.owp + 0.25 * r.oowp AS rpi
FROM ({DIVISION_ROSTER_SQL}) ro JOIN r ON r.league_code = ro.league_code
  AND r.sport = ro.sport AND r.season = ro.season AND r.team = ro.team
"""

_CURRENT = f"SELECT * FROM ({DIVISION_ROSTER_SQL.replace('JOIN schools s', 'LEFT JOIN schools s')})"

RECLASSIFIED_SCHOOLS_SQL = f"""
WITH c AS ({_CURRENT})
SELECT c.school_id, c.sport, c.season, p.class_code AS previous_class, c.class_code,
       p.enrollment AS previous_enrollment, c.enrollment
FROM c JOIN c p ON p.school_id = c.school_id AND p.sport = c.sport AND p.season = c.season - 1
WHERE p.class_code <> c.class_code
"""

ENROLLMENT_BY_CLASS_SQL = f"""
SELECT league_code, sport, season, class_code, count(*) AS schools,
       min(enrollment) AS min_enrollment, max(enrollment) AS max_enrollment,
       avg(enrollment) AS mean_enrollment,
       count(*) FILTER (WHERE enrollment IS NULL) AS missing_enrollment
FROM ({DIVISION_ROSTER_SQL}) GROUP BY ALL
"""

CLASSIFICATION_CONFLICTS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM classifications),
c AS ({_CURRENT})
SELECT d.school_id, d.season, d.sport, count(*) AS versions,
       count(DISTINCT d.class_code) AS classes, min(d.published_at) AS first_published,
       max(d.published_at) AS last_published, any_value(c.class_code) AS current_class
FROM d JOIN c ON c.school_id = d.school_id AND c.season = d.season AND c.sport = d.sport
GROUP BY d.school_id, d.season, d.sport HAVING count(*) >= 2
"""

DUPLICATE_SCHOOL_NAMES_SQL = """
SELECT league_code, school_name, count(DISTINCT school_id) AS schools,
       min(school_id) AS min_school_id, max(school_id) AS max_school_id
FROM schools GROUP BY ALL HAVING count(DISTINCT school_id) >= 2
"""

CRAWL_DATES_VALIDATION_SQL = f"""
WITH p AS (
  SELECT division_uid, game_date, count(*) AS rows, max(sport) AS sport, max(season) AS season
  FROM crawl_dates GROUP BY ALL),
checks AS (
  SELECT division_uid, game_date, rows, 'wrong_season' AS reason FROM p
  WHERE season <> {season_sql('game_date')}
  UNION ALL
  SELECT division_uid, game_date, rows, 'unknown_division' FROM p
  WHERE NOT EXISTS (SELECT 1 FROM classifications c WHERE c.division_uid = p.division_uid
                    AND c.sport = p.sport AND c.season = p.season)
  UNION ALL
  SELECT division_uid, game_date, rows, 'repeated' FROM p WHERE rows > 1)
SELECT division_uid, game_date, reason, rows FROM checks
"""

_MANIFEST = """
SELECT DISTINCT division_uid, game_date, league_code, sport, season, class_code,
       'https://scores.example.org/list?date=' || strftime(game_date, '%-m/%-d/%Y')
       || '&sport=' || replace(sport, '_', '-') || '&league=' || league_code
       || '&division=' || division_uid AS url
FROM crawl_dates
"""

CRAWL_MANIFEST_SQL = _MANIFEST

_GOOD = "http_status = 200 AND html IS NOT NULL AND length(html) > 0"

LOAD_SCOREBOARD_PAGES_SQL = f"""
WITH sel AS (
  SELECT url, page_id, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM scoreboard_pages WHERE {_GOOD}) WHERE rn = 1)
SELECT m.division_uid, m.game_date, m.url, s.page_id, s.fetched_at
FROM ({_MANIFEST}) m JOIN sel s ON s.url = m.url
"""

PAGE_FETCH_HEALTH_SQL = f"""
WITH u AS (
  SELECT url, count(*) AS fetches, count(*) FILTER (WHERE http_status <> 200) AS failed,
         count(*) FILTER (WHERE http_status = 200 AND NOT ({_GOOD})) AS empty,
         count(*) FILTER (WHERE {_GOOD}) AS good
  FROM scoreboard_pages GROUP BY url)
SELECT m.league_code, m.sport, m.season, count(DISTINCT m.url) AS manifest_urls,
       CAST(coalesce(sum(u.fetches), 0) AS BIGINT) AS fetches,
       CAST(coalesce(sum(u.failed), 0) AS BIGINT) AS failed,
       CAST(coalesce(sum(u.empty), 0) AS BIGINT) AS empty,
       CAST(coalesce(sum(u.good), 0) AS BIGINT) AS good,
       count(*) FILTER (WHERE u.good >= 1) AS urls_with_good,
       count(*) FILTER (WHERE u.good >= 2) AS refetched_urls
FROM ({_MANIFEST}) m LEFT JOIN u ON u.url = m.url
GROUP BY ALL
"""

MISSING_PAGES_SQL = f"""
WITH u AS (
  SELECT url, count(*) AS attempts, count(*) FILTER (WHERE {_GOOD}) AS good,
         arg_max(http_status, (fetched_at, page_id)) AS last_status
  FROM scoreboard_pages GROUP BY url)
SELECT m.division_uid, m.game_date, m.url, coalesce(u.attempts, 0) AS attempts, u.last_status
FROM ({_MANIFEST}) m LEFT JOIN u ON u.url = m.url
WHERE coalesce(u.good, 0) = 0
"""
