"""Learned models on Spark ML: a win-probability model for games and a
computer ranking of teams fitted from standings statistics.

Both build their training rows with DataFrame operations (windows over one
team's season, joins to roster-sized tables) and fit with distributed
Spark ML estimators; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorebook.operators.games import team_sides
from scorebook.session import cut_lineage

GROUP = ["league_code", "sport", "season"]
FORM_FEATURES = ["games_before", "win_share_before", "margin_before"]


def form_before(games: DataFrame) -> DataFrame:
    """Each team's form before every game of its season: games played,
    win share (smoothed: (wins + 1) / (games + 2)) and mean margin so far.

    The windows run over one team's season, ordered by date and game id, and
    stop at the previous game, so a game's own result never leaks into its
    features.
    """
    sides = team_sides(games, GROUP)
    earlier = (Window.partitionBy(*GROUP, "team").orderBy("game_date", "game_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    played = F.count(F.lit(1)).over(earlier)
    wins = F.coalesce(F.sum(F.col("won").cast("int")).over(earlier), F.lit(0))
    margin = F.coalesce(F.avg((F.col("pf") - F.col("pa")).cast("double")).over(earlier), F.lit(0.0))
    return sides.select(
        *GROUP, "game_id", "is_home",
        played.cast("double").alias("games_before"),
        ((wins + F.lit(1)) / (played + F.lit(2))).alias("win_share_before"),
        margin.alias("margin_before"))


def game_features(games: DataFrame) -> DataFrame:
    """One row per game: both teams' form before it, their differences and
    the label (1 when the home team won)."""
    form = form_before(games)
    per_game = form.groupBy("game_id").agg(*[
        F.max(F.when(F.col("is_home") == flag, F.col(c))).alias(f"{side}_{c}")
        for flag, side in [(True, "home"), (False, "away")] for c in FORM_FEATURES])
    out = games.join(per_game, "game_id")
    for c in FORM_FEATURES:
        out = out.withColumn(f"diff_{c}", F.col(f"home_{c}") - F.col(f"away_{c}"))
    return out.withColumn("label", (F.col("home_score") > F.col("away_score")).cast("double"))


FEATURE_COLUMNS = ([f"home_{c}" for c in FORM_FEATURES] + [f"away_{c}" for c in FORM_FEATURES]
                   + [f"diff_{c}" for c in FORM_FEATURES])


def win_probability(games: DataFrame, holdout_seasons: int = 1) -> DataFrame:
    """Fit P(home win) on earlier seasons; score the latest held-out seasons.

    Ties are left out of training. Returns the held-out games with the
    label, the predicted probability and the predicted outcome.
    """
    # Used by the season lookup, the fit and the scoring.
    rows = game_features(games).persist(StorageLevel.MEMORY_AND_DISK)
    last = rows.agg(F.max("season")).first()[0]
    cut = (last or 0) - holdout_seasons
    train = rows.where((F.col("season") <= cut) & (F.col("home_score") != F.col("away_score")))
    test = rows.where(F.col("season") > cut)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]).fit(train)
    p_home = vector_to_array("probability")[1]
    scored = cut_lineage(model.transform(test).select(
        "game_id", "league_code", "sport", "season", "game_date", "home_team", "away_team",
        "home_score", "away_score", F.col("label").cast("int").alias("home_win"),
        p_home.alias("p_home_win"), F.col("prediction").cast("int").alias("predicted")))
    rows.unpersist()
    return scored


RANKING_FEATURES = ["ppg", "dppg", "home_ppg_diff", "away_ppg_diff", "class_schedule"]


def ranking_model(games: DataFrame, standings: DataFrame) -> DataFrame:
    """A computer ranking fitted from standings statistics.

    Each team's strength is a linear score of its standings statistics; the
    weights are fitted (least squares, Spark ML) so that the difference of
    two teams' scores, plus a home term, predicts the margin of their games.
    Teams are then ranked by score within their division.
    """
    # Used by the fit and the ranking.
    stats = cut_lineage(standings.select(
        *GROUP, "team", "school_id", "class_code",
        *[F.coalesce(F.col(c), F.lit(0.0)).cast("double").alias(c) for c in RANKING_FEATURES]))
    named = stats.groupBy(*GROUP, "team").agg(
        *[F.avg(c).alias(c) for c in RANKING_FEATURES])
    home = named.select(*GROUP, F.col("team").alias("home_team"),
                        *[F.col(c).alias(f"h_{c}") for c in RANKING_FEATURES])
    away = named.select(*GROUP, F.col("team").alias("away_team"),
                        *[F.col(c).alias(f"a_{c}") for c in RANKING_FEATURES])
    rows = games.join(home, [*GROUP, "home_team"]).join(away, [*GROUP, "away_team"])
    rows = rows.select(
        (F.col("home_score") - F.col("away_score")).cast("double").alias("margin"),
        *[(F.col(f"h_{c}") - F.col(f"a_{c}")).alias(c) for c in RANKING_FEATURES])
    # The fit reads its rows several times.
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    fitted = Pipeline(stages=[
        VectorAssembler(inputCols=RANKING_FEATURES, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="margin", regParam=0.01),
    ]).fit(rows)
    rows.unpersist()
    weights = fitted.stages[-1].coefficients.toArray().tolist()
    score = sum((F.col(c) * F.lit(float(w)) for c, w in zip(RANKING_FEATURES, weights)),
                F.lit(0.0))
    division = Window.partitionBy(*GROUP, "class_code").orderBy(F.desc("rating"), "team",
                                                               "school_id")
    ranked = stats.withColumn("rating", score)
    return ranked.select("school_id", "season", "sport", "league_code", "class_code", "team",
                         "rating", F.row_number().over(division).alias("rank"))
