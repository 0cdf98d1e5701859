"""Streaming jobs: the maintained tables equal the batch results whatever the
file order, micro-batch size, or a stop and restart in the middle."""

from __future__ import annotations

import datetime
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T
from scorebook.plans import pages as PB
from scorebook.plans import standings
from scorebook.sources.tables import SCHEMAS, read_table
from scorebook.streaming import feed as SF
from scorebook.streaming import pages as SP
from tests.oracle import spark_rows


def _split(df, folder, parts, key):
    """Write ``df`` as ``parts`` files, file k holding rows with hash(key) = k,
    named so that listing order differs from arrival order."""
    os.makedirs(folder, exist_ok=True)
    bucketed = df.withColumn("_b", F.pmod(F.hash(key), F.lit(parts)))
    paths = []
    for k in reversed(range(parts)):
        path = os.path.join(folder, f"part-{parts - k:02d}")
        bucketed.where(F.col("_b") == k).drop("_b").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_page_ingest_equals_batch(spark, odd_dir):
    pages = read_table(spark, odd_dir, "scoreboard_pages")
    scratch = tempfile.mkdtemp(prefix="page-stream-")
    landing = os.path.join(scratch, "landing")
    paths = _split(pages, os.path.join(scratch, "staged"), 4, "page_id")
    os.makedirs(landing)
    out = os.path.join(scratch, "out")
    for p in paths[:2]:
        os.rename(p, os.path.join(landing, os.path.basename(p)))
    SP.run_ingest(SP.pages_stream(spark, landing + "/*", 1), out)
    for p in paths[2:]:
        os.rename(p, os.path.join(landing, os.path.basename(p)))
    got = SP.run_ingest(SP.pages_stream(spark, landing + "/*", 1), out)
    assert spark_rows(got) == spark_rows(PB.page_games(spark, odd_dir))


def _final(number, contest, seq, text, league, day):
    """A made-up final message."""
    at = datetime.datetime(2020, 1, 1, 0, number)
    return {"msg_id": number, "contest_id": contest, "seq": seq, "status": "final", "text": text,
            "league_code": league, "sport": "bb", "game_date": day, "sent_at": at, "received_at": at}


def _message_frame(spark, rows):
    schema = SCHEMAS["score_feed"]
    typed = [tuple(str(r[f.name]) if isinstance(f.dataType, T.StringType) and r[f.name] is not None
                   else r[f.name] for f in schema.fields) for r in rows]
    return spark.createDataFrame(typed, schema)


def test_corrected_game_leaves_its_old_league_and_season(spark):
    scratch = tempfile.mkdtemp(prefix="moved-game-")
    roster = spark.createDataFrame(
        [(1, 2019, "bb", "A", "1", "Alder", 5), (2, 2019, "bb", "B", "1", "Alder", 5),
         (3, 2020, "bb", "A", "1", "Alder", 5)],
        "school_id long, season int, sport string, league_code string, class_code string, "
        "team string, enrollment int")
    old, new = datetime.date(2019, 12, 1), datetime.date(2020, 12, 1)
    batches = [[_final(1, 7, 1, "55Alder60BirchFinal", "A", old)],
               [_final(2, 7, 2, "65Alder60BirchFinal", "B", old)],
               # A season whose only final is rejected has no rows.
               [_final(3, 8, 1, "Alder and Birch", "A", new)]]
    for i, rows in enumerate(batches):
        _message_frame(spark, rows).coalesce(1).write.parquet(f"{scratch}/in/part-{i}")
        got = SF.run_live_standings(SF.feed_stream(spark, f"{scratch}/in/*", 1), roster,
                                    f"{scratch}/finals", f"{scratch}/standings", f"{scratch}/c")
        found = sorted((r.school_id, r.wins, r.losses) for r in got.collect())
        assert found == ([(1, 0, 1), (2, 0, 0)] if i == 0 else [(1, 0, 0), (2, 1, 0)])


def test_replayed_page_batch_keeps_its_quarantine(spark, odd_dir):
    pages = read_table(spark, odd_dir, "scoreboard_pages")
    out = tempfile.mkdtemp(prefix="page-replay-")
    counts = []
    for _ in range(2):
        SP.ingest_batch(pages, 0, f"{out}/games", f"{out}/fetches", f"{out}/quarantine")
        counts.append(spark.read.parquet(f"{out}/quarantine/contests").count())
    assert counts[0] == counts[1] > 0
