"""Jobs over hand-typed score books of older seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.operators import projection as PJ
from scorebook.operators import scorebooks as SB
from scorebook.session import dataset_dir
from scorebook.sources.sinks import write_and_read, write_parquet
from scorebook.sources.tables import read_table


def scorebook_history_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed score books as one games table, misspelt names linked to their schools. Writes the
    linked names, the names without a school (with the reason) and the games."""
    out = f"{dataset_dir(spark, data_dir)}/scorebooks"
    lines = read_table(spark, data_dir, "scorebook_lines")
    links = write_and_read(SB.link_names(SB.typed_names(lines), read_table(spark, data_dir, "schools")),
                           f"{out}/names")
    linked = F.col("school_id").isNotNull()
    write_parquet(links.where(linked).drop("reason"), f"{out}/linked_names")
    write_parquet(links.where(~linked).select("league_code", "name", "reason"), f"{out}/quarantine/names")
    return write_and_read(SB.history_games(lines, links), f"{out}/games")


def season_projection_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every school's wins as expected before the season, beside its real ones. Writes the
    strengths and the fitted model, those for the coming season included."""
    out = f"{dataset_dir(spark, data_dir)}/projection"
    games = PJ.school_games(scorebook_history_run(spark, data_dir))
    strengths = write_and_read(PJ.strengths(games), f"{out}/strengths")
    rated = PJ.with_strength(games, strengths)
    model = write_and_read(PJ.fit_model(rated), f"{out}/model")
    return write_and_read(PJ.projected_wins(rated, model), f"{out}/seasons")
