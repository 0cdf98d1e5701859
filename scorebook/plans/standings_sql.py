"""Reference SQL (DuckDB dialect) for the archive standings jobs.

Each statement is an independent, row-by-row statement of what the job
returns, over the stored tables registered as views under their names. The
tests run them on DuckDB and compare with the Spark jobs.
"""

# Name cleaning in DuckDB: RE2's \s is ASCII only, so the Unicode White_Space
# characters outside it are listed (\x0b, \x85 and the separators \p{Z}).
_CLEAN = ("regexp_replace(regexp_replace({c}, '[\\r\\n]', '', 'g'), "
          "'^[\\s\\x0b\\x85\\p{{Z}}]+|[\\s\\x0b\\x85\\p{{Z}}]+$', '', 'g')")


def clean_sql(column: str) -> str:
    return _CLEAN.format(c=column)


DIVISION_ROSTER_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY school_id, season, sport
      ORDER BY published_at DESC, enrollment DESC NULLS LAST, class_code DESC, division_uid DESC) AS rn
  FROM classifications)
SELECT r.school_id, r.season, r.sport, r.class_code, r.enrollment, r.division_uid,
       s.league_code, s.school_name AS team
FROM ranked r JOIN schools s ON s.school_id = r.school_id
WHERE r.rn = 1
"""

ARCHIVE_GAMES_SQL = f"""
SELECT game_id, league_code, sport, season, game_date,
       {clean_sql('away_team')} AS away_team, away_score,
       {clean_sql('home_team')} AS home_team, home_score
FROM (SELECT DISTINCT game_id, league_code, sport, season, game_date, away_team, away_score,
                      home_team, home_score FROM game_scores)
WHERE away_score IS NOT NULL AND home_score IS NOT NULL
  AND {clean_sql('away_team')} <> {clean_sql('home_team')}
"""

def standings_sql(games: str, roster: str, keys: list[str], compat: bool = False) -> str:
    """Full standings of the roster rows of ``roster`` over ``games``.

    ``games`` yields ``keys``, game_id, away_team, away_score, home_team and
    home_score; a side matches a roster row when ``keys`` and the team name
    are equal. ``compat`` selects the legacy rules.
    """
    match = " AND ".join(f"s.{k} = r.{k}" for k in keys)
    if compat:
        home_won = "NOT (CAST(away_score AS VARCHAR) > CAST(home_score AS VARCHAR))"
        home_lost = "NOT (CAST(away_score AS VARCHAR) < CAST(home_score AS VARCHAR))"
        away_won = "CAST(away_score AS VARCHAR) > CAST(home_score AS VARCHAR)"
        away_lost = "CAST(away_score AS VARCHAR) < CAST(home_score AS VARCHAR)"
    else:
        home_won, home_lost = "home_score > away_score", "home_score < away_score"
        away_won, away_lost = "away_score > home_score", "away_score < home_score"
    if compat:
        games_played = "wins + losses"
        sums = {c: f"sum({v}) FILTER (WHERE {w})" for c, v, w in [
            ("home_total_points", "pf", "is_home"), ("away_total_points", "pf", "NOT is_home"),
            ("home_points_allowed", "pa", "is_home"), ("away_points_allowed", "pa", "NOT is_home")]}
        counts = {c: f"nullif(count(*) FILTER (WHERE {w}), 0)" for c, w in [
            ("home_class_games", "is_home AND opp_in_class"),
            ("away_class_games", "NOT is_home AND opp_in_class")]}
    else:
        games_played = "all_games"
        sums = {c: f"coalesce(sum({v}) FILTER (WHERE {w}), 0)" for c, v, w in [
            ("home_total_points", "pf", "is_home"), ("away_total_points", "pf", "NOT is_home"),
            ("home_points_allowed", "pa", "is_home"), ("away_points_allowed", "pa", "NOT is_home")]}
        counts = {c: f"count(*) FILTER (WHERE {w})" for c, w in [
            ("home_class_games", "is_home AND opp_in_class"),
            ("away_class_games", "NOT is_home AND opp_in_class")]}
    side_keys = ", ".join(keys)
    return f"""
WITH roster AS ({roster}),
games AS ({games}),
sides AS (
  SELECT {side_keys}, game_id, home_team AS team, away_team AS opp, TRUE AS is_home,
         home_score AS pf, away_score AS pa, {home_won} AS won, {home_lost} AS lost FROM games
  UNION ALL
  SELECT {side_keys}, game_id, away_team, home_team, FALSE, away_score, home_score,
         {away_won}, {away_lost} FROM games),
tg AS (
  SELECT r.school_id, r.season, r.sport, s.game_id, s.is_home, s.pf, s.pa, s.won, s.lost,
         EXISTS (SELECT 1 FROM roster o
                 WHERE o.league_code = r.league_code AND o.sport = r.sport
                   AND o.season = r.season AND o.class_code = r.class_code
                   AND o.team = s.opp) AS opp_in_class
  FROM roster r JOIN sides s ON {match} AND s.team = r.team),
agg AS (
  SELECT r.school_id, r.season, r.sport, r.league_code, r.class_code, r.team, r.enrollment,
         count(*) FILTER (WHERE won) AS wins,
         count(*) FILTER (WHERE lost) AS losses,
         count(game_id) AS all_games,
         count(*) FILTER (WHERE is_home AND won) AS home_wins,
         count(*) FILTER (WHERE is_home AND lost) AS home_losses,
         count(*) FILTER (WHERE NOT is_home AND won) AS away_wins,
         count(*) FILTER (WHERE NOT is_home AND lost) AS away_losses,
         round_even(avg(pf) FILTER (WHERE is_home), 0) AS home_ppg,
         round_even(avg(pf) FILTER (WHERE NOT is_home), 0) AS away_ppg,
         round_even(avg(pa) FILTER (WHERE is_home), 0) AS home_dppg,
         round_even(avg(pa) FILTER (WHERE NOT is_home), 0) AS away_dppg,
         {", ".join(f"CAST({v} AS BIGINT) AS {c}" for c, v in sums.items())},
         {", ".join(f"{v} AS {c}" for c, v in counts.items())}
  FROM roster r LEFT JOIN tg
    ON tg.school_id = r.school_id AND tg.season = r.season AND tg.sport = r.sport
  GROUP BY ALL),
gp AS (SELECT *, {games_played} AS games_played,
              home_total_points + away_total_points AS total_points,
              home_points_allowed + away_points_allowed AS points_allowed FROM agg),
rates AS (
  SELECT *,
         CASE WHEN games_played > 0 THEN round_even(total_points / games_played, 0) END AS ppg,
         CASE WHEN games_played > 0 THEN round_even(points_allowed / games_played, 0) END AS dppg
  FROM gp)
SELECT school_id, season, sport, league_code, class_code, team, enrollment,
       wins, losses,
       CASE WHEN games_played = 0 THEN 0.0
            ELSE round_even(100.0 * wins / games_played, 0) / 100 END AS win_pct,
       games_played, home_wins, home_losses, away_wins, away_losses,
       home_ppg, away_ppg, home_dppg, away_dppg,
       home_ppg - home_dppg AS home_ppg_diff, away_ppg - away_dppg AS away_ppg_diff,
       home_total_points, away_total_points, home_points_allowed, away_points_allowed,
       total_points, points_allowed, ppg, dppg,
       total_points - points_allowed AS total_points_diff, ppg - dppg AS ppg_diff,
       home_class_games, away_class_games,
       CASE WHEN games_played > 0
            THEN round_even(100.0 * (home_class_games + away_class_games) / games_played, 0) / 100
       END AS class_schedule
FROM rates
"""


_ARCHIVE_KEYS = ["league_code", "sport", "season"]
STANDINGS_FULL_SQL = standings_sql(ARCHIVE_GAMES_SQL, DIVISION_ROSTER_SQL, _ARCHIVE_KEYS)
STANDINGS_FULL_COMPAT_SQL = standings_sql(ARCHIVE_GAMES_SQL, DIVISION_ROSTER_SQL, _ARCHIVE_KEYS,
                                          compat=True)

GAME_OUTCOMES_SQL = f"""
SELECT game_id, league_code, sport, season, game_date, away_team, away_score, home_team, home_score,
       CASE WHEN away_score > home_score THEN away_team
            WHEN away_score < home_score THEN home_team END AS winner,
       CASE WHEN away_score < home_score THEN away_team
            WHEN away_score > home_score THEN home_team END AS loser,
       CASE WHEN home_score > away_score THEN home_team END AS home_w,
       CASE WHEN home_score < away_score THEN home_team END AS home_l,
       CASE WHEN away_score > home_score THEN away_team END AS away_w,
       CASE WHEN away_score < home_score THEN away_team END AS away_l,
       abs(home_score - away_score) AS won_by
FROM ({ARCHIVE_GAMES_SQL})
"""

GAME_OUTCOMES_COMPAT_SQL = f"""
WITH g AS (
  SELECT *,
         CASE WHEN CAST(away_score AS VARCHAR) > CAST(home_score AS VARCHAR)
              THEN away_team ELSE home_team END AS winner,
         CASE WHEN CAST(away_score AS VARCHAR) < CAST(home_score AS VARCHAR)
              THEN away_team ELSE home_team END AS loser
  FROM ({ARCHIVE_GAMES_SQL}))
SELECT game_id, league_code, sport, season, game_date, away_team, away_score, home_team, home_score,
       winner, loser,
       CASE WHEN winner = home_team THEN home_team ELSE 'NA' END AS home_w,
       CASE WHEN loser = home_team THEN home_team ELSE 'NA' END AS home_l,
       CASE WHEN winner = away_team THEN away_team ELSE 'NA' END AS away_w,
       CASE WHEN loser = away_team THEN away_team ELSE 'NA' END AS away_l,
       abs(home_score - away_score) AS won_by
FROM g
"""

ROSTER_MEMBERSHIP_SQL = f"""
WITH roster AS ({DIVISION_ROSTER_SQL}),
classes AS (SELECT league_code, sport, season, team, min(class_code) AS class_code
            FROM roster GROUP BY ALL),
games AS (
  SELECT DISTINCT game_id, league_code, sport, season,
         {clean_sql('away_team')} AS away_team, {clean_sql('home_team')} AS home_team
  FROM game_scores)
SELECT g.game_id, h.class_code AS home_class_code, a.class_code AS away_class_code,
       coalesce(h.class_code = a.class_code, FALSE) AS in_class
FROM games g
LEFT JOIN classes h ON h.league_code = g.league_code AND h.sport = g.sport
  AND h.season = g.season AND h.team = g.home_team
LEFT JOIN classes a ON a.league_code = g.league_code AND a.sport = g.sport
  AND a.season = g.season AND a.team = g.away_team
"""

_KEY = "school_id, season, sport, league_code, class_code, team"

TEAM_RECORD_SQL = f"SELECT {_KEY}, wins, losses, games_played, win_pct FROM ({STANDINGS_FULL_SQL})"
VENUE_RECORD_SQL = (f"SELECT {_KEY}, home_wins, home_losses, away_wins, away_losses "
                    f"FROM ({STANDINGS_FULL_SQL})")
VENUE_SCORING_SQL = (f"SELECT {_KEY}, home_ppg, home_dppg, away_ppg, away_dppg, home_ppg_diff, "
                     f"away_ppg_diff FROM ({STANDINGS_FULL_SQL})")
SEASON_POINTS_SQL = (f"SELECT {_KEY}, home_total_points, away_total_points, home_points_allowed, "
                     f"away_points_allowed, total_points, points_allowed, total_points_diff, "
                     f"ppg, dppg, ppg_diff FROM ({STANDINGS_FULL_SQL})")
CLASS_SCHEDULE_SHARE_SQL = (f"SELECT {_KEY}, home_class_games, away_class_games, games_played, "
                            f"class_schedule FROM ({STANDINGS_FULL_SQL})")
ORDERED_STANDINGS_SQL = f"""
SELECT {_KEY}, win_pct,
       CAST(row_number() OVER (PARTITION BY league_code, sport, season, class_code
                               ORDER BY win_pct DESC, team ASC, school_id ASC) AS INTEGER) AS position
FROM ({STANDINGS_FULL_SQL})
"""

DIVISION_LEADERS_SQL = f"SELECT * FROM ({ORDERED_STANDINGS_SQL}) WHERE position <= 3"


def _percent(column: str) -> str:
    return f"CAST(CAST(round_even({column} * 100, 0) AS INTEGER) AS VARCHAR) || '%'"


PUBLISHED_STANDINGS_SQL = f"""
SELECT league_code, sport, season, class_code, team AS "School", wins AS "Wins",
       losses AS "Losses", {_percent('win_pct')} AS "Win %", home_wins AS "Home Wins",
       home_losses AS "Home Losses", away_wins AS "Away Wins", away_losses AS "Away Losses",
       ppg AS "PPG", dppg AS "Def PPG", home_ppg_diff AS "Home PPG Diff",
       away_ppg_diff AS "Away PPG Diff", {_percent('class_schedule')} AS "Class Schedule"
FROM ({STANDINGS_FULL_SQL})
"""
