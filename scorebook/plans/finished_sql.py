"""Reference SQL (DuckDB dialect) for the jobs over finished games and feed reports."""

from scorebook.plans.archive_sql import ARCHIVE_GAMES_DEDUP_SQL, CRAWL_MANIFEST_SQL, season_sql
from scorebook.plans.feed_sql import CHOSEN_FINALS_SQL, FEED_FINAL_GAMES_SQL, parsed_sql
from scorebook.plans.pages_sql import SELECTED_CONTESTS_SQL
from scorebook.plans.standings_sql import DIVISION_ROSTER_SQL, STANDINGS_FULL_SQL, standings_sql

_GROUP = ["league_code", "sport", "season"]
_FIELDS = "away_team, away_score, home_team, home_score"

LISTED_GAMES_SQL = f"""
SELECT c.*, m.league_code, m.sport, m.season, m.game_date
FROM ({SELECTED_CONTESTS_SQL}) c
JOIN (SELECT DISTINCT url, league_code, sport, season, game_date FROM ({CRAWL_MANIFEST_SQL})) m
  ON m.url = c.url
WHERE c.accepted AND c.contest_id IS NOT NULL
"""

ALL_FINISHED_GAMES_SQL = f"""
WITH roster AS MATERIALIZED ({DIVISION_ROSTER_SQL}),
pages AS MATERIALIZED (
  SELECT 'pages' AS source, contest_id AS game_key, league_code, sport, season, game_date, {_FIELDS}
  FROM ({LISTED_GAMES_SQL})
  QUALIFY row_number() OVER (PARTITION BY contest_id ORDER BY fetched_at DESC, page_id DESC, pos) = 1),
feed AS (
  SELECT 'feed', contest_id, league_code, sport, {season_sql('game_date')}, game_date, {_FIELDS}
  FROM ({FEED_FINAL_GAMES_SQL}) WHERE contest_id NOT IN (SELECT game_key FROM pages)),
archive AS (
  SELECT 'archive', CAST(game_id AS VARCHAR), league_code, sport, season, game_date, {_FIELDS}
  FROM ({ARCHIVE_GAMES_DEDUP_SQL})
  WHERE away_score IS NOT NULL AND home_score IS NOT NULL
    AND season NOT IN (SELECT season FROM crawl_dates)),
games AS (SELECT * FROM pages UNION ALL SELECT * FROM feed UNION ALL SELECT * FROM archive)
SELECT g.*,
       (SELECT min(school_id) FROM roster r WHERE r.league_code = g.league_code AND r.sport = g.sport
          AND r.season = g.season AND r.team = g.away_team) AS away_school_id,
       (SELECT min(school_id) FROM roster r WHERE r.league_code = g.league_code AND r.sport = g.sport
          AND r.season = g.season AND r.team = g.home_team) AS home_school_id
FROM games g WHERE away_team <> home_team
"""

SCHOOL_SIDES_SQL = f"""
WITH g AS MATERIALIZED ({ALL_FINISHED_GAMES_SQL})
SELECT g.*, home_school_id AS school_id, away_school_id AS opp_id, home_team AS side, away_team AS opp,
       TRUE AS is_home, home_score AS pf, away_score AS pa FROM g
UNION ALL
SELECT g.*, away_school_id, home_school_id, away_team, home_team, FALSE, away_score, home_score FROM g
"""

CLASS_ON_GAME_DAY_STANDINGS_SQL = f"""
WITH roster AS MATERIALIZED ({DIVISION_ROSTER_SQL}),
sides AS MATERIALIZED ({SCHOOL_SIDES_SQL}),
days AS (SELECT DISTINCT school_id, season, sport, game_date FROM sides WHERE school_id IS NOT NULL),
held AS MATERIALIZED (
  SELECT d.*, r.league_code, r.team,
         coalesce((SELECT arg_max(c.class_code, (c.effective_on, c.decided_at, c.ruling_id))
                   FROM class_rulings c WHERE c.school_id = d.school_id AND c.season = d.season
                     AND c.sport = d.sport AND c.effective_on <= d.game_date), r.class_code) AS class_code
  FROM days d JOIN roster r USING (school_id, season, sport))
SELECT h.school_id, h.season, h.sport, h.class_code, h.league_code, h.team, count(*) AS games,
       count(*) FILTER (WHERE pf > pa) AS wins, count(*) FILTER (WHERE pf < pa) AS losses,
       count(*) FILTER (WHERE pf = pa) AS ties,
       round_even(100 * count(*) FILTER (WHERE pf > pa) / count(*), 0) / 100 AS win_pct,
       count(*) FILTER (WHERE o.class_code = h.class_code) AS class_games,
       min(s.game_date) AS first_game, max(s.game_date) AS last_game
FROM sides s JOIN held h USING (school_id, season, sport, game_date)
LEFT JOIN held o ON o.school_id = s.opp_id AND o.season = s.season AND o.sport = s.sport
  AND o.game_date = s.game_date
GROUP BY ALL
"""

WEEKLY_STANDINGS_HISTORY_SQL = f"""
WITH roster AS MATERIALIZED ({DIVISION_ROSTER_SQL}),
sides AS MATERIALIZED (SELECT *, CAST(date_trunc('week', game_date) AS DATE) + 6 AS week_end
                       FROM ({SCHOOL_SIDES_SQL}) WHERE league_code IS NOT NULL),
weeks AS (SELECT DISTINCT league_code, sport, season, week_end FROM sides),
totals AS (
  SELECT r.school_id, r.season, r.sport, w.week_end, r.league_code, r.class_code, r.team,
         count(*) FILTER (WHERE pf > pa) AS wins, count(*) FILTER (WHERE pf < pa) AS losses,
         count(s.game_key) AS games_played
  FROM roster r JOIN weeks w USING (league_code, sport, season)
  LEFT JOIN sides s ON s.league_code = r.league_code AND s.sport = r.sport AND s.season = r.season
    AND s.side = r.team AND s.week_end <= w.week_end
  GROUP BY ALL),
shares AS (SELECT *, coalesce(round_even(100 * wins / nullif(games_played, 0), 0) / 100, 0) AS win_pct
           FROM totals),
places AS (SELECT *, CAST(row_number() OVER (
             PARTITION BY league_code, sport, season, class_code, week_end
             ORDER BY win_pct DESC, team, school_id) AS INTEGER) AS position FROM shares)
SELECT *, lag(position) OVER (PARTITION BY school_id, season, sport ORDER BY week_end) - position AS move
FROM places
"""

RECORDS_BY_LEVEL_SQL = f"""
WITH sides AS (
  SELECT r.league_code, r.class_code, r.sport, r.season, r.school_id, s.is_home, s.pf, s.pa
  FROM ({SCHOOL_SIDES_SQL}) s JOIN ({DIVISION_ROSTER_SQL}) r USING (school_id, season, sport))
SELECT league_code, class_code, sport, season, count(DISTINCT school_id) AS schools,
       count(*) AS games, count(*) FILTER (WHERE pf > pa) AS wins,
       count(*) FILTER (WHERE pf < pa) AS losses, count(*) FILTER (WHERE pf = pa) AS ties,
       count(*) FILTER (WHERE is_home) AS home_games,
       count(*) FILTER (WHERE is_home AND pf > pa) AS home_wins,
       CAST(sum(pf) AS BIGINT) AS points_for, CAST(sum(pa) AS BIGINT) AS points_against
FROM sides GROUP BY CUBE (league_code, class_code, sport, season) HAVING count(*) > 0
"""

_CRAWLED_ROSTER = f"SELECT * FROM ({DIVISION_ROSTER_SQL}) WHERE season IN (SELECT season FROM crawl_dates)"
LEAGUE_STANDINGS_SQL = standings_sql(f"""
SELECT league_code, sport, season, contest_id AS game_id, {_FIELDS} FROM (
  SELECT * FROM ({LISTED_GAMES_SQL})
  QUALIFY row_number() OVER (PARTITION BY league_code, sport, season, contest_id
                             ORDER BY fetched_at DESC, page_id DESC, pos) = 1)
WHERE away_team <> home_team""", _CRAWLED_ROSTER, _GROUP)

_LEGACY_FINALS = f"""
SELECT league_code, sport, {season_sql('game_date')} AS season, contest_id AS game_id, {_FIELDS}
FROM ({parsed_sql(CHOSEN_FINALS_SQL)})
WHERE NOT contains(text, '#') AND away_score IS NOT NULL AND home_score IS NOT NULL
  AND length(away_team) > 0 AND length(home_team) > 0 AND away_team <> home_team"""
FEED_GAME_STANDINGS_COMPAT_SQL = standings_sql(
    _LEGACY_FINALS, f"SELECT * FROM ({DIVISION_ROSTER_SQL}) WHERE season IN "
                    f"(SELECT season FROM ({_LEGACY_FINALS}))", _GROUP, compat=True)

STANDINGS_PAGES_SQL = f"""
SELECT position, (position - 1) // 100 + 1 AS page, * EXCLUDE (position) FROM (
  SELECT row_number() OVER (ORDER BY win_pct DESC NULLS LAST, team, school_id, season, sport) AS position,
         school_id, season, sport, league_code, class_code, team, wins, losses, win_pct
  FROM ({STANDINGS_FULL_SQL}))
"""

FEED_CONTEST_BURSTS_SQL = """
WITH m AS (SELECT DISTINCT contest_id, msg_id, status, seq, coalesce(sent_at, received_at) AS moment
           FROM score_feed),
b AS (SELECT *, moment - lag(moment) OVER (PARTITION BY contest_id ORDER BY moment, msg_id) <= INTERVAL 30 MINUTE AS goes_on
      FROM m),
n AS (SELECT *, sum(CASE WHEN goes_on THEN 0 ELSE 1 END)
                OVER (PARTITION BY contest_id ORDER BY moment, msg_id) AS burst FROM b)
SELECT contest_id, min(moment) AS burst_start, max(moment) AS burst_end, count(*) AS messages,
       count(*) FILTER (WHERE status = 'final') AS finals, max(seq) AS max_seq
FROM n GROUP BY contest_id, burst
"""

RANKING_TRAINING_TABLE_SQL = f"""
WITH sides AS MATERIALIZED (SELECT * FROM ({SCHOOL_SIDES_SQL}) WHERE league_code IS NOT NULL),
days AS (SELECT DISTINCT league_code, sport, season, side, game_date FROM sides),
earlier AS MATERIALIZED (
  SELECT d.*, e.game_key, e.pf, e.pa, e.game_date AS played,
         (SELECT avg(CASE WHEN o.pf > o.pa THEN 1.0 ELSE 0.0 END) FROM sides o
          WHERE o.league_code = d.league_code AND o.sport = d.sport AND o.season = d.season
            AND o.side = e.opp AND o.game_date < d.game_date) AS share
  FROM days d LEFT JOIN sides e ON e.league_code = d.league_code AND e.sport = d.sport
    AND e.season = d.season AND e.side = d.side AND e.game_date < d.game_date),
form AS MATERIALIZED (
  SELECT league_code, sport, season, side, game_date, count(game_key) AS games,
         avg(CASE WHEN pf > pa THEN 1.0 WHEN pf <= pa THEN 0.0 END) AS win_share,
         avg(pf) AS ppg, avg(pa) AS dppg, CAST(game_date - max(played) AS INTEGER) AS rest_days,
         avg(share) AS opp_share
  FROM earlier GROUP BY league_code, sport, season, side, game_date)
SELECT g.source, g.game_key, g.league_code, g.sport, g.season, g.game_date, g.pf - g.pa AS home_margin,
       {', '.join(f'{s}.{c} AS {n}_{c}' for n, s in (('home', 'h'), ('away', 'a'))
                  for c in ('games', 'win_share', 'ppg', 'dppg', 'rest_days', 'opp_share'))}
FROM sides g
JOIN form h ON h.league_code = g.league_code AND h.sport = g.sport AND h.season = g.season
  AND h.side = g.side AND h.game_date = g.game_date
JOIN form a ON a.league_code = g.league_code AND a.sport = g.sport AND a.season = g.season
  AND a.side = g.opp AND a.game_date = g.game_date
WHERE g.is_home
"""

STANDINGS_RESTATEMENT_RUN_SQL = f"""
WITH roster AS MATERIALIZED ({DIVISION_ROSTER_SQL}),
latest AS MATERIALIZED (SELECT *, {season_sql('game_date')} AS season FROM ({FEED_FINAL_GAMES_SQL})),
cuts AS MATERIALIZED (
  SELECT DISTINCT season, CAST(date_trunc('month', game_date) + INTERVAL 1 MONTH AS DATE) AS as_of FROM latest),
then_chosen AS (
  SELECT c.as_of, c.season AS of_season, f.* FROM cuts c JOIN score_feed f
    ON f.status = 'final' AND f.received_at < CAST(c.as_of AS TIMESTAMPTZ)
  QUALIFY row_number() OVER (PARTITION BY c.season, c.as_of, f.contest_id
                             ORDER BY f.seq DESC, f.received_at DESC, f.msg_id DESC) = 1),
games AS MATERIALIZED (
  SELECT 'then' AS known, as_of, of_season AS season, league_code, sport, {_FIELDS}
  FROM ({parsed_sql('SELECT * FROM then_chosen')})
  WHERE accepted AND {season_sql('game_date')} = of_season AND game_date < as_of
  UNION ALL
  SELECT 'now', as_of, season, league_code, sport, {_FIELDS} FROM latest JOIN cuts USING (season)
  WHERE game_date < as_of),
sides AS MATERIALIZED (
  SELECT known, as_of, season, league_code, sport, home_team AS team, home_score AS pf, away_score AS pa
  FROM games WHERE home_team <> away_team
  UNION ALL
  SELECT known, as_of, season, league_code, sport, away_team, away_score, home_score
  FROM games WHERE home_team <> away_team),
records AS (
  SELECT k.known, c.as_of, r.school_id, r.season, r.sport, r.league_code, r.class_code, r.team,
         count(*) FILTER (WHERE pf > pa) AS wins, count(*) FILTER (WHERE pf < pa) AS losses,
         coalesce(round_even(100 * count(*) FILTER (WHERE pf > pa) / nullif(count(pf), 0), 0) / 100, 0) AS win_pct
  FROM roster r JOIN cuts c USING (season) CROSS JOIN (SELECT unnest(['then', 'now']) AS known) k
  LEFT JOIN sides s ON s.known = k.known AND s.as_of = c.as_of AND s.season = r.season
    AND s.league_code = r.league_code AND s.sport = r.sport AND s.team = r.team
  GROUP BY ALL),
placed AS MATERIALIZED (
  SELECT *, row_number() OVER (PARTITION BY known, as_of, league_code, sport, season, class_code
                               ORDER BY win_pct DESC, team, school_id) AS position FROM records)
SELECT t.school_id, t.season, t.sport, t.as_of, t.league_code, t.class_code, t.team,
       t.wins AS wins_then, t.losses AS losses_then, t.win_pct AS win_pct_then, t.position AS position_then,
       n.wins AS wins_now, n.losses AS losses_now, n.win_pct AS win_pct_now, n.position AS position_now,
       (t.wins, t.losses, t.position) <> (n.wins, n.losses, n.position) AS changed
FROM placed t JOIN placed n USING (school_id, season, sport, as_of)
WHERE t.known = 'then' AND n.known = 'now'
"""
