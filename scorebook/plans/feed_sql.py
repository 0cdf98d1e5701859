"""Reference SQL (DuckDB dialect) for the score-feed jobs.

Statements run over the stored tables registered as views under their
names; the tests compare them with the Spark jobs.
"""

from scorebook.plans.standings_sql import clean_sql

# Positional pieces of a contest text (DuckDB lists are 1-based, so piece k
# of the description is element k + 1).
_PIECES = ("string_split_regex(regexp_replace(replace({t}, 'Final', ''), '([0-9]+)', "
           "';\\1;', 'g'), ' *; *')")


def pieces_sql(text: str) -> str:
    return _PIECES.format(t=text)


def parsed_sql(source: str) -> str:
    """Parsed fields, acceptance and reason of the texts of ``source``."""
    return f"""
    SELECT *,
           NOT contains(text, '#') AND len(pieces) = 5 AND away_score IS NOT NULL
             AND home_score IS NOT NULL AND length(away_team) > 0 AND length(home_team) > 0
             AS accepted
    FROM (
      SELECT *,
             CASE WHEN regexp_full_match(pieces[2], '[0-9]+') THEN TRY_CAST(pieces[2] AS INTEGER) END
               AS away_score,
             {clean_sql('pieces[3]')} AS away_team,
             CASE WHEN regexp_full_match(pieces[4], '[0-9]+') THEN TRY_CAST(pieces[4] AS INTEGER) END
               AS home_score,
             {clean_sql('pieces[5]')} AS home_team
      FROM (SELECT *, {pieces_sql('text')} AS pieces FROM ({source})))
    """


FINALS = "SELECT DISTINCT * FROM score_feed WHERE status = 'final'"

PARSE_FEED_GAMES_SQL = f"""
SELECT msg_id, contest_id, seq, away_score, away_team, home_score, home_team
FROM ({parsed_sql(FINALS)}) WHERE accepted
"""

PARSE_FEED_GAMES_COMPAT_SQL = f"""
SELECT msg_id, contest_id, seq, away_score, away_team, home_score, home_team
FROM ({parsed_sql(FINALS)}) WHERE NOT contains(text, '#')
"""

REJECTED_FEED_CONTESTS_SQL = f"""
SELECT msg_id, contest_id, text,
       CASE WHEN contains(text, '#') THEN 'marker' ELSE 'shape' END AS reason
FROM ({parsed_sql(FINALS)}) WHERE NOT accepted
"""

FEED_LATE_MESSAGES_SQL = """
SELECT msg_id, contest_id, status, game_date, received_at,
       (epoch_us(received_at) - epoch_us(CAST(game_date AS TIMESTAMP))) / 3600000000.0 - 48
         AS hours_late
FROM (SELECT DISTINCT * FROM score_feed)
WHERE epoch_us(received_at) - epoch_us(CAST(game_date AS TIMESTAMP)) >= 48 * 3600000000
"""

FEED_SCORE_CORRECTIONS_SQL = f"""
WITH acc AS (SELECT * FROM ({parsed_sql(FINALS)}) WHERE accepted),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY contest_id ORDER BY seq, received_at, msg_id) AS rf,
    row_number() OVER (PARTITION BY contest_id ORDER BY seq DESC, received_at DESC,
                       msg_id DESC) AS rl
  FROM acc),
c AS (
  SELECT contest_id, count(DISTINCT msg_id) AS finals,
         count(DISTINCT (away_score, away_team, home_score, home_team)) AS versions
  FROM acc GROUP BY contest_id)
SELECT c.contest_id, c.finals,
       f.away_score AS first_away_score, f.home_score AS first_home_score,
       l.away_score AS last_away_score, l.home_score AS last_home_score,
       f.away_team AS first_away_team, f.home_team AS first_home_team,
       l.away_team AS last_away_team, l.home_team AS last_home_team
FROM c JOIN ranked f ON f.contest_id = c.contest_id AND f.rf = 1
       JOIN ranked l ON l.contest_id = c.contest_id AND l.rl = 1
WHERE c.versions >= 2
"""

FEED_VOLUME_WINDOWS_SQL = """
WITH m AS (
  SELECT msg_id, arg_min(contest_id, received_at) AS contest_id,
         arg_min(status, received_at) AS status, min(received_at) AS received_at
  FROM score_feed GROUP BY msg_id)
SELECT time_bucket(INTERVAL 15 MINUTE, CAST(received_at AS TIMESTAMP)) AS window_start,
       time_bucket(INTERVAL 15 MINUTE, CAST(received_at AS TIMESTAMP)) + INTERVAL 15 MINUTE
         AS window_end,
       count(*) AS messages, count(DISTINCT contest_id) AS contests,
       count(*) FILTER (WHERE status = 'final') AS finals
FROM m GROUP BY 1, 2
"""

FEED_STUCK_CONTESTS_SQL = """
SELECT contest_id, count(DISTINCT msg_id) AS messages, max(seq) AS max_seq,
       min(received_at) AS first_received, max(received_at) AS last_received,
       min(game_date) AS game_date
FROM score_feed GROUP BY contest_id
HAVING count(DISTINCT msg_id) > 100
   AND count(*) FILTER (WHERE status IN ('final', 'postponed')) = 0
"""

FEED_DEDUPE_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY contest_id, seq, status, text
                               ORDER BY received_at, msg_id) AS rn,
         count(DISTINCT msg_id) OVER (PARTITION BY contest_id, seq, status, text) AS copies
  FROM score_feed)
SELECT contest_id, seq, status, text, msg_id, received_at, league_code, sport, game_date, copies
FROM r WHERE rn = 1
"""

FEED_LATEST_STATE_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY contest_id
                               ORDER BY seq DESC, received_at DESC, msg_id DESC) AS rn,
         count(DISTINCT msg_id) OVER (PARTITION BY contest_id) AS messages
  FROM score_feed)
SELECT contest_id, msg_id, seq, status, text, received_at, messages FROM r WHERE rn = 1
"""

CHOSEN_FINALS_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY contest_id
                               ORDER BY seq DESC, received_at DESC, msg_id DESC) AS rn
  FROM score_feed WHERE status = 'final')
WHERE rn = 1
"""

FEED_FINAL_GAMES_SQL = f"""
SELECT contest_id, league_code, sport, game_date, msg_id, seq,
       away_score, away_team, home_score, home_team
FROM ({parsed_sql(CHOSEN_FINALS_SQL)}) WHERE accepted
"""
