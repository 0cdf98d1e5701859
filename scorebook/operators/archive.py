"""Statistics over the archive of typed results, beyond the standings table.

Inputs are the archive games of ``operators.games.archive_games`` (one row
per game_id, cleaned names, both scores reported, two different teams) and,
where roster teams matter, the division rosters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorebook.functions.rounding import share_2dp
from scorebook.functions.text import fold_name, squeeze_name
from scorebook.operators.games import team_sides, valid_archive_rows
from scorebook.operators.standings import roster_games

GROUP = ["league_code", "sport", "season"]


def season_history(standings: DataFrame) -> DataFrame:
    """Each school's record over all its roster seasons, per sport.

    ``best_season`` is the season with the highest win share (seasons
    without games skipped; ties go to the earlier season), picked by an
    ordered-struct ``max`` in the same aggregation.
    """
    share = F.try_divide(F.col("wins").cast("double"), F.col("games_played"))
    best = F.max(F.when(F.col("games_played") > 0,
                        F.struct(share.alias("share"), (-F.col("season")).alias("neg_season"))))
    agg = (standings.groupBy("school_id", "sport")
           .agg(F.count(F.lit(1)).alias("seasons"),
                F.sum("wins").alias("wins"),
                F.sum("losses").alias("losses"),
                F.sum(F.col("games_played") - F.col("wins") - F.col("losses")).alias("ties"),
                F.sum("games_played").alias("games_played"),
                best.alias("best")))
    return agg.select(
        "school_id", "sport", "seasons", "wins", "losses", "ties", "games_played",
        F.coalesce(share_2dp(F.col("wins"), F.col("games_played")), F.lit(0.0)).alias("win_pct"),
        (-F.col("best.neg_season")).cast("int").alias("best_season"))


def schedule_results(games: DataFrame, roster: DataFrame) -> DataFrame:
    """Game log of every roster team with its running record.

    The running counts are windows over one team's season, a group bounded
    by the length of a season's schedule.
    """
    rows = roster_games(games, roster)
    ordered = Window.partitionBy("school_id", "season", "sport").orderBy("game_date", "game_id")
    to_date = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    result = F.when(F.col("won"), F.lit("W")).when(F.col("lost"), F.lit("L")).otherwise(F.lit("T"))
    return rows.select(
        "school_id", "season", "sport", "game_id", "game_date",
        F.when(F.col("is_home"), F.lit("home")).otherwise(F.lit("away")).alias("venue"),
        F.col("opp").alias("opponent"),
        F.col("pf").alias("team_score"), F.col("pa").alias("opp_score"),
        result.alias("result"),
        F.row_number().over(ordered).alias("game_number"),
        F.count_if(F.col("won")).over(to_date).alias("wins_to_date"),
        F.count_if(F.col("lost")).over(to_date).alias("losses_to_date"))


def head_to_head(games: DataFrame) -> DataFrame:
    """All-time record of every pair of teams that met, per league and sport."""
    a_is_away = F.col("away_team") < F.col("home_team")
    team_a = F.when(a_is_away, F.col("away_team")).otherwise(F.col("home_team"))
    team_b = F.when(a_is_away, F.col("home_team")).otherwise(F.col("away_team"))
    a_pts = F.when(a_is_away, F.col("away_score")).otherwise(F.col("home_score")).cast("long")
    b_pts = F.when(a_is_away, F.col("home_score")).otherwise(F.col("away_score")).cast("long")
    pairs = games.select("league_code", "sport", "game_date", team_a.alias("team_a"),
                         team_b.alias("team_b"), a_pts.alias("a"), b_pts.alias("b"))
    return (pairs.groupBy("league_code", "sport", "team_a", "team_b")
            .agg(F.count(F.lit(1)).alias("games"),
                 F.count_if(F.col("a") > F.col("b")).alias("a_wins"),
                 F.count_if(F.col("a") < F.col("b")).alias("b_wins"),
                 F.count_if(F.col("a") == F.col("b")).alias("ties"),
                 F.sum("a").alias("a_points"),
                 F.sum("b").alias("b_points"),
                 F.max("game_date").alias("last_date")))


def team_classes(roster: DataFrame) -> DataFrame:
    """Class of each roster name per league, sport and season (the smallest
    class when two schools share a name)."""
    return roster.groupBy(*GROUP, "team").agg(F.min("class_code").alias("class_code"))


def class_vs_class(games: DataFrame, roster: DataFrame) -> DataFrame:
    """Records of each class against each other class, per sport and season."""
    classes = team_classes(roster)
    home = classes.select(*GROUP, F.col("team").alias("home_team"),
                          F.col("class_code").alias("home_class"))
    away = classes.select(*GROUP, F.col("team").alias("away_team"),
                          F.col("class_code").alias("away_class"))
    g = (games.join(home, [*GROUP, "home_team"]).join(away, [*GROUP, "away_team"])
         .where(F.col("home_class") != F.col("away_class")))
    h, a = F.col("home_score").cast("long"), F.col("away_score").cast("long")
    home_view = F.struct(F.col("home_class").alias("class_code"),
                         F.col("away_class").alias("opponent_class"),
                         h.alias("pf"), a.alias("pa"))
    away_view = F.struct(F.col("away_class").alias("class_code"),
                         F.col("home_class").alias("opponent_class"),
                         a.alias("pf"), h.alias("pa"))
    views = g.select("sport", "season", F.inline(F.array(home_view, away_view)))
    return (views.groupBy("sport", "season", "class_code", "opponent_class")
            .agg(F.count(F.lit(1)).alias("games"),
                 F.count_if(F.col("pf") > F.col("pa")).alias("wins"),
                 F.count_if(F.col("pf") < F.col("pa")).alias("losses"),
                 F.count_if(F.col("pf") == F.col("pa")).alias("ties"),
                 F.sum("pf").alias("points_for"),
                 F.sum("pa").alias("points_against")))


def home_court_edge(games: DataFrame) -> DataFrame:
    h, a = F.col("home_score"), F.col("away_score")
    return (games.groupBy(*GROUP)
            .agg(F.count(F.lit(1)).alias("games"),
                 F.count_if(h > a).alias("home_wins"),
                 F.count_if(h < a).alias("away_wins"),
                 F.count_if(h == a).alias("ties"),
                 F.avg((h - a).cast("double")).alias("mean_margin"))
            .withColumn("home_win_share", F.col("home_wins") / F.col("games"))
            .select(*GROUP, "games", "home_wins", "away_wins", "ties", "home_win_share",
                    "mean_margin"))


# Winning-margin buckets: label, lowest and highest margin (None = open).
MARGIN_BUCKETS = [("0", 0, 0), ("1-5", 1, 5), ("6-10", 6, 10), ("11-20", 11, 20),
                  ("21-30", 21, 30), ("31+", 31, None)]


def margin_distribution(games: DataFrame) -> DataFrame:
    """Games per margin bucket per sport and season, empty buckets included.

    One aggregation counts every bucket as a column; ``unpivot`` then turns
    the counts into rows, so empty buckets appear without a join.
    """
    won_by = F.abs(F.col("home_score") - F.col("away_score"))
    counts = []
    for label, low, high in MARGIN_BUCKETS:
        cond = won_by >= low if high is None else won_by.between(low, high)
        counts.append(F.count_if(cond).alias(f"b{len(counts)}"))
    agg = games.groupBy("sport", "season").agg(F.count(F.lit(1)).alias("total"), *counts)
    labelled = agg.select("sport", "season", "total", *[
        F.struct(F.lit(label).alias("bucket"), F.col(f"b{i}").alias("games")).alias(f"b{i}")
        for i, (label, _, _) in enumerate(MARGIN_BUCKETS)])
    rows = labelled.select("sport", "season", "total", F.explode(F.array(*[
        F.col(f"b{i}") for i in range(len(MARGIN_BUCKETS))])).alias("b"))
    return rows.select("sport", "season", "b.bucket", "b.games",
                       (F.col("b.games") / F.col("total")).alias("share"))


def off_roster_sides(games: DataFrame, roster: DataFrame) -> DataFrame:
    """Game sides whose name is no roster team of the game's league, sport
    and season."""
    sides = team_sides(games, GROUP)
    names = roster.select(*GROUP, "team").distinct()
    return sides.join(names, [*GROUP, "team"], "left_anti")


def non_roster_opponents(games: DataFrame, roster: DataFrame) -> DataFrame:
    off = off_roster_sides(games, roster)
    return (off.groupBy(*GROUP, F.col("team").alias("name"))
            .agg(F.count_distinct("game_id").alias("games"),
                 F.count_if("is_home").alias("as_home"),
                 F.count_if(~F.col("is_home")).alias("as_away")))


def name_variants(games: DataFrame, roster: DataFrame) -> DataFrame:
    """Off-roster names equal to a roster team's name once case and spacing
    are folded."""
    off = (non_roster_opponents(games, roster)
           .withColumn("folded", fold_name("name")))
    folded = (roster.withColumn("folded", fold_name("team"))
              .groupBy(*GROUP, "folded")
              .agg(F.min(F.struct("team", "school_id")).alias("t")))
    return off.join(folded, [*GROUP, "folded"]).select(
        *GROUP, "name", "t.team", "t.school_id", "games")


IDENTITY = ["sport", "game_date", "league_code", "away_fold", "home_fold"]


def _identified(game_scores: DataFrame) -> DataFrame:
    g = game_scores.distinct()
    return (g.withColumn("away_team", squeeze_name("away_team"))
             .withColumn("home_team", squeeze_name("home_team"))
             .withColumn("away_fold", F.lower("away_team"))
             .withColumn("home_fold", F.lower("home_team")))


def source_conflicts(game_scores: DataFrame) -> DataFrame:
    """Games reported under several game_ids with disagreeing scores."""
    g = _identified(game_scores)
    pair = F.when(F.col("away_score").isNotNull() & F.col("home_score").isNotNull(),
                  F.struct("away_score", "home_score"))
    agg = (g.groupBy(*IDENTITY)
           .agg(F.count_distinct("game_id").alias("reports"),
                F.count_distinct(pair).alias("score_versions"),
                F.min(F.struct("game_id", "away_team", "home_team")).alias("first"),
                F.max("game_id").alias("max_game_id"))
           .where((F.col("reports") >= 2) & (F.col("score_versions") >= 2)))
    return agg.select("sport", "game_date", "league_code",
                      F.col("first.away_team").alias("away_team"),
                      F.col("first.home_team").alias("home_team"),
                      "reports", "score_versions",
                      F.col("first.game_id").alias("min_game_id"), "max_game_id")


DEDUP_COLUMNS = ["game_id", "season", "sport", "game_date", "league_code", "away_team",
                 "away_score", "home_team", "home_score", "source", "loaded_at", "reports"]


def merged_reports(game_scores: DataFrame) -> DataFrame:
    """One row per real game: the latest-loaded report (ties: larger game_id)."""
    g = _identified(game_scores)
    latest = F.max(F.struct("loaded_at", "game_id", "season", "away_team", "away_score",
                            "home_team", "home_score", "source")).alias("r")
    return (g.groupBy(*IDENTITY)
            .agg(latest, F.count_distinct("game_id").alias("reports"))
            .select("r.game_id", "r.season", "sport", "game_date", "league_code",
                    "r.away_team", "r.away_score", "r.home_team", "r.home_score",
                    "r.source", "r.loaded_at", "reports"))


LOAD_COLUMNS = ["game_id", "season", "sport", "game_date", "league_code", "away_team",
                "away_score", "home_team", "home_score", "source", "loaded_at"]


def load_checked(game_scores: DataFrame) -> DataFrame:
    """Distinct archive rows, names cleaned, with ``reason`` NULL when valid."""
    return valid_archive_rows(game_scores.select(*LOAD_COLUMNS))


def distinct_opponents(games: DataFrame, log_size: int = 14) -> DataFrame:
    """Approximate distinct opponents per team, exact games. The sketch of a team with
    few opponents stays small; ``log_size`` bounds the largest ones."""
    sides = team_sides(games, GROUP)
    return (sides.groupBy(*GROUP, "team")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("opp", log_size)).alias("opponents"),
                 F.count(F.lit(1)).alias("games")))


def score_quantiles(games: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 90th percentile of total points per game."""
    total = F.col("home_score") + F.col("away_score")
    q = F.percentile_approx(total, [0.25, 0.5, 0.75, 0.9], accuracy)
    return (games.groupBy("sport", "season")
            .agg(F.count(F.lit(1)).alias("games"), q.alias("q"))
            .select("sport", "season", "games",
                    *[F.col("q")[i].cast("int").alias(n)
                      for i, n in enumerate(["p25", "p50", "p75", "p90"])]))

