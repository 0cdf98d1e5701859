"""Team standings: every statistic of every roster team in one aggregation.

The statistics (overall and venue records, scoring means, point totals and
rates, in-class schedule share) are all conditional aggregates over the same
rows: each game seen once from each side. They are computed in a single
``groupBy`` so the games are scanned once and shuffled once, as partial
aggregates, on the roster key. Roster teams without games enter the same
aggregation as rows with no game, which keeps them in the result without a
second join.

Two rule sets share the plan:

* default: scores compare as numbers, a tie is neither a win nor a loss but
  counts as a game, counts and sums of nothing are 0, means of nothing NULL;
* ``compat=True``: the legacy rules, defects included, to reproduce old
  outputs: scores compare as text, a tie books the home team as winner and
  loser, games played is wins plus losses, and only the overall and venue
  records are zero-filled, so sums, totals and in-class counts of nothing
  stay NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.rounding import share_2dp, whole
from scorebook.operators.games import team_sides

ROSTER_OUT = ["school_id", "season", "sport", "league_code", "class_code", "team", "enrollment"]
MATCH_KEYS = ["league_code", "sport", "season"]

STANDINGS_COLUMNS = [
    "school_id", "season", "sport", "league_code", "class_code", "team", "enrollment",
    "wins", "losses", "win_pct", "games_played",
    "home_wins", "home_losses", "away_wins", "away_losses",
    "home_ppg", "away_ppg", "home_dppg", "away_dppg", "home_ppg_diff", "away_ppg_diff",
    "home_total_points", "away_total_points", "home_points_allowed", "away_points_allowed",
    "total_points", "points_allowed", "ppg", "dppg", "total_points_diff", "ppg_diff",
    "home_class_games", "away_class_games", "class_schedule",
]
RECORD_COLUMNS = ["wins", "losses", "games_played", "win_pct"]
VENUE_RECORD_COLUMNS = ["home_wins", "home_losses", "away_wins", "away_losses"]
VENUE_SCORING_COLUMNS = ["home_ppg", "home_dppg", "away_ppg", "away_dppg",
                         "home_ppg_diff", "away_ppg_diff"]
SEASON_POINTS_COLUMNS = ["home_total_points", "away_total_points", "home_points_allowed",
                         "away_points_allowed", "total_points", "points_allowed",
                         "total_points_diff", "ppg", "dppg", "ppg_diff"]
CLASS_SCHEDULE_COLUMNS = ["home_class_games", "away_class_games", "games_played",
                          "class_schedule"]


def roster_games(games: DataFrame, roster: DataFrame, match_keys: list[str] = MATCH_KEYS,
                 compat: bool = False) -> DataFrame:
    """Each game from the view of every roster team that played it.

    A side matches a roster team when the group keys are equal and the
    side's name equals the team exactly. ``opp_in_class`` marks games whose
    opponent is on the team's own division roster (same league, sport,
    season and class). Both joins are to roster-sized tables.
    """
    sides = team_sides(games, match_keys, compat)
    teams = roster.select(*ROSTER_OUT)
    joined = sides.join(teams, on=[*match_keys, "team"], how="inner")
    division = ["league_code", "sport", "season", "class_code"]
    classmates = (roster.select(*division, F.col("team").alias("opp"))
                  .distinct()
                  .withColumn("opp_in_class", F.lit(True)))
    return joined.join(classmates, on=[*division, "opp"], how="left")


def _count(cond: Column) -> Column:
    return F.count_if(cond)


def _sum_if(cond: Column, value: Column) -> Column:
    return F.sum(F.when(cond, value))


def standings(games: DataFrame, roster: DataFrame, match_keys: list[str] = MATCH_KEYS,
              compat: bool = False) -> DataFrame:
    """Full standings, one row per roster row, columns ``STANDINGS_COLUMNS``.

    ``games`` needs ``match_keys``, game_id, game_date, away_team,
    away_score, home_team, home_score, with cleaned names and non-NULL
    scores. ``roster`` is a division roster (see ``operators.rosters``).
    """
    played = roster_games(games, roster, match_keys, compat)
    idle = roster.select(*ROSTER_OUT)
    rows = played.unionByName(idle, allowMissingColumns=True)

    home, away = F.col("is_home"), ~F.col("is_home")
    won, lost = F.col("won"), F.col("lost")
    pf, pa = F.col("pf").cast("long"), F.col("pa").cast("long")
    in_class = F.col("opp_in_class").isNotNull()
    has_game = F.col("game_id").isNotNull()

    agg = rows.groupBy(*ROSTER_OUT).agg(
        _count(won).alias("wins"),
        _count(lost).alias("losses"),
        _count(has_game).alias("all_games"),
        _count(home & won).alias("home_wins"),
        _count(home & lost).alias("home_losses"),
        _count(away & won).alias("away_wins"),
        _count(away & lost).alias("away_losses"),
        _count(home).alias("home_games"),
        _count(away).alias("away_games"),
        _sum_if(home, pf).alias("home_total_points"),
        _sum_if(away, pf).alias("away_total_points"),
        _sum_if(home, pa).alias("home_points_allowed"),
        _sum_if(away, pa).alias("away_points_allowed"),
        _count(home & in_class).alias("home_class_games"),
        _count(away & in_class).alias("away_class_games"),
    )
    return agg.transform(_finish_compat if compat else _finish_default)


def _venue_means(df: DataFrame) -> DataFrame:
    c = F.col
    return (df
            .withColumn("home_ppg", whole(c("home_total_points"), c("home_games")))
            .withColumn("away_ppg", whole(c("away_total_points"), c("away_games")))
            .withColumn("home_dppg", whole(c("home_points_allowed"), c("home_games")))
            .withColumn("away_dppg", whole(c("away_points_allowed"), c("away_games")))
            .withColumn("home_ppg_diff", c("home_ppg") - c("home_dppg"))
            .withColumn("away_ppg_diff", c("away_ppg") - c("away_dppg")))


def _season_totals(df: DataFrame) -> DataFrame:
    c = F.col
    return (df
            .withColumn("total_points", c("home_total_points") + c("away_total_points"))
            .withColumn("points_allowed", c("home_points_allowed") + c("away_points_allowed"))
            .withColumn("total_points_diff", c("total_points") - c("points_allowed"))
            .withColumn("ppg", whole(c("total_points"), c("games_played")))
            .withColumn("dppg", whole(c("points_allowed"), c("games_played")))
            .withColumn("ppg_diff", c("ppg") - c("dppg")))


def _finish_default(df: DataFrame) -> DataFrame:
    c = F.col
    zero = F.lit(0).cast("long")
    sums = ["home_total_points", "away_total_points", "home_points_allowed", "away_points_allowed"]
    out = df.withColumn("games_played", c("all_games"))
    out = out.withColumn("win_pct", F.coalesce(share_2dp(c("wins"), c("games_played")), F.lit(0.0)))
    out = _venue_means(out)
    out = out.withColumns({s: F.coalesce(c(s), zero) for s in sums})
    out = _season_totals(out)
    out = out.withColumn("class_schedule",
                         share_2dp(c("home_class_games") + c("away_class_games"), c("games_played")))
    return out.select(*STANDINGS_COLUMNS)


def _finish_compat(df: DataFrame) -> DataFrame:
    c = F.col
    out = df.withColumn("games_played", c("wins") + c("losses"))
    out = out.withColumn("win_pct", F.coalesce(share_2dp(c("wins"), c("games_played")), F.lit(0.0)))
    out = _venue_means(out)
    out = _season_totals(out)
    out = out.withColumns({
        "home_class_games": F.nullif(c("home_class_games"), F.lit(0).cast("long")),
        "away_class_games": F.nullif(c("away_class_games"), F.lit(0).cast("long")),
    })
    out = out.withColumn("class_schedule",
                         share_2dp(c("home_class_games") + c("away_class_games"), c("games_played")))
    return out.select(*STANDINGS_COLUMNS)
