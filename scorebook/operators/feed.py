"""The live score feed: parsing, deduplication, current state and monitoring.

Feed messages are redelivered (same msg_id, identical row) and re-sent
(new msg_id, same content), arrive late and out of order, and one stuck
contest can flood the feed. Every per-contest result here is therefore an
aggregation: "latest" and "first" are ``max``/``min`` over an ordered struct
(reduced map-side, so a flooding contest costs one partial row per task),
and distinct-message counts are planned by Spark with a first shuffle on
(contest, msg_id), which spreads a hot contest over all partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.functions.contest import with_parsed_contest
from scorebook.functions.dates import season_of

GAME_FIELDS = ["away_score", "away_team", "home_score", "home_team"]
FINAL = "final"
CLOSED_STATES = ["final", "postponed"]


def distinct_messages(feed: DataFrame) -> DataFrame:
    """One row per msg_id: redeliveries are identical copies, so a row
    ``distinct`` (a hash aggregate, reduced map-side) removes them."""
    return feed.distinct()


def parsed_finals(feed: DataFrame) -> DataFrame:
    """Distinct final messages with the parsed fields, ``accepted`` and ``reason``."""
    finals = distinct_messages(feed.where(F.col("status") == FINAL))
    return with_parsed_contest(finals)


def feed_games(parsed: DataFrame) -> DataFrame:
    return parsed.where("accepted").select("msg_id", "contest_id", "seq", *GAME_FIELDS)


def feed_games_compat(parsed: DataFrame) -> DataFrame:
    keep = F.col("reason").isNull() | (F.col("reason") != "marker")
    return parsed.where(keep).select("msg_id", "contest_id", "seq", *GAME_FIELDS)


def rejected_messages(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("accepted")).select("msg_id", "contest_id", "text", "reason")


CONTENT = ["contest_id", "seq", "status", "text"]


def dedupe(feed: DataFrame) -> DataFrame:
    """One row per message content: its first arrival and the number of copies."""
    first = F.min(F.struct("received_at", "msg_id", "league_code", "sport", "game_date")).alias("f")
    return (feed.groupBy(*CONTENT)
            .agg(first, F.count_distinct("msg_id").alias("copies"))
            .select(*CONTENT, "f.msg_id", "f.received_at", "f.league_code", "f.sport",
                    "f.game_date", "copies"))


def latest_key() -> Column:
    """Newest message first: highest seq, then latest arrival, then larger id."""
    return F.struct("seq", "received_at", "msg_id", "status", "text")


def latest_state(feed: DataFrame) -> DataFrame:
    """Current state of every contest and its number of distinct messages."""
    return (feed.groupBy("contest_id")
            .agg(F.max(latest_key()).alias("m"), F.count_distinct("msg_id").alias("messages"))
            .select("contest_id", "m.msg_id", "m.seq", "m.status", "m.text", "m.received_at",
                    "messages"))


def chosen_finals(feed: DataFrame) -> DataFrame:
    """Per contest, its newest final message (highest seq, latest arrival, larger id)."""
    best = F.max(F.struct("seq", "received_at", "msg_id", "text", "league_code", "sport",
                          "game_date")).alias("m")
    return (feed.where(F.col("status") == FINAL).groupBy("contest_id").agg(best)
            .select("contest_id", "m.league_code", "m.sport", "m.game_date", "m.msg_id",
                    "m.seq", "m.received_at", "m.text"))


FINAL_GAME_COLUMNS = ["contest_id", "league_code", "sport", "game_date", "msg_id", "seq",
                      *GAME_FIELDS]


def final_games(chosen: DataFrame) -> DataFrame:
    """Parse each contest's chosen final; contests whose chosen final is
    rejected give no row."""
    return with_parsed_contest(chosen).where("accepted").select(*FINAL_GAME_COLUMNS)


def final_games_compat(chosen: DataFrame) -> DataFrame:
    """Games of the chosen finals by the legacy parsing: any text without the marker that has
    two scores and two different names. Keyed by game_id, with the season."""
    parsed = with_parsed_contest(chosen)
    marked = F.coalesce(F.col("reason") == "marker", F.lit(False))
    return (parsed.where(~marked & F.col("away_score").isNotNull() & F.col("home_score").isNotNull()
                         & (F.length("away_team") > 0) & (F.length("home_team") > 0)
                         & (F.col("away_team") != F.col("home_team")))
            .withColumn("season", season_of("game_date"))
            .select(F.col("contest_id").alias("game_id"), "league_code", "sport", "season", "game_date",
                    *GAME_FIELDS))


def late_messages(feed: DataFrame, hours: int = 48) -> DataFrame:
    """Messages received ``hours`` or more after the start (00:00 UTC) of
    their game day, with how late they are beyond that, in hours."""
    day_start_us = F.unix_date("game_date").cast("long") * F.lit(86_400_000_000)
    age_h = (F.unix_micros("received_at") - day_start_us).cast("double") / F.lit(3_600_000_000.0)
    late = (feed.select("msg_id", "contest_id", "status", "game_date", "received_at",
                        (age_h - F.lit(float(hours))).alias("hours_late"))
            .where(F.col("hours_late") >= 0))
    return distinct_messages(late)


def score_corrections(parsed: DataFrame) -> DataFrame:
    """Contests whose accepted finals disagree; the first and last result."""
    rows = parsed.where("accepted")
    fields = F.struct(*GAME_FIELDS)
    first = F.min(F.struct("seq", "received_at", "msg_id", *GAME_FIELDS)).alias("first")
    last = F.max(F.struct("seq", "received_at", "msg_id", *GAME_FIELDS)).alias("last")
    agg = (rows.groupBy("contest_id")
           .agg(F.count_distinct("msg_id").alias("finals"), first, last,
                (F.min(fields) != F.max(fields)).alias("changed"))
           .where("changed"))
    return agg.select(
        "contest_id", "finals",
        F.col("first.away_score").alias("first_away_score"),
        F.col("first.home_score").alias("first_home_score"),
        F.col("last.away_score").alias("last_away_score"),
        F.col("last.home_score").alias("last_home_score"),
        F.col("first.away_team").alias("first_away_team"),
        F.col("first.home_team").alias("first_home_team"),
        F.col("last.away_team").alias("last_away_team"),
        F.col("last.home_team").alias("last_home_team"))


def volume_windows(feed: DataFrame, minutes: int = 15) -> DataFrame:
    """Traffic in tumbling windows of arrival time, aligned to 00:00 UTC.

    A message counts once, in the window of its earliest arrival.
    """
    first = (feed.groupBy("msg_id")
             .agg(F.min(F.struct("received_at", "contest_id", "status")).alias("m"))
             .select("msg_id", "m.received_at", "m.contest_id", "m.status"))
    w = F.window("received_at", f"{minutes} minutes")
    return (first.groupBy(w.alias("w"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_distinct("contest_id").alias("contests"),
                 F.count_if(F.col("status") == FINAL).alias("finals"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "messages", "contests", "finals"))


def stuck_contests(feed: DataFrame, threshold: int = 100) -> DataFrame:
    """Contests with more than ``threshold`` messages that never finished."""
    return (feed.groupBy("contest_id")
            .agg(F.count_distinct("msg_id").alias("messages"),
                 F.count_if(F.col("status").isin(CLOSED_STATES)).alias("closed"),
                 F.max("seq").alias("max_seq"),
                 F.min("received_at").alias("first_received"),
                 F.max("received_at").alias("last_received"),
                 F.min("game_date").alias("game_date"))
            .where((F.col("messages") > threshold) & (F.col("closed") == 0))
            .select("contest_id", "messages", "max_seq", "first_received", "last_received",
                    "game_date"))


def delivery_delays(feed: DataFrame) -> DataFrame:
    delay = (F.unix_micros("received_at") - F.unix_micros("sent_at")).cast("double") / 1e6
    rows = feed.where(F.col("sent_at").isNotNull()).select("msg_id", "game_date", delay.alias("delay"))
    return distinct_messages(rows).select("game_date", "delay")


def delivery_latency(feed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 95th percentile of delivery delay per game date.

    ``percentile_approx`` keeps a mergeable sketch per group (partial
    aggregation), so a busy day does not gather its delays in one task.
    """
    q = F.percentile_approx("delay", [0.5, 0.95], accuracy)
    return (delivery_delays(feed).groupBy("game_date")
            .agg(F.count(F.lit(1)).alias("messages"), q.alias("q"))
            .select("game_date", "messages", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p95")))


def contests_per_day(feed: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct contests and messages per game date (HyperLogLog++)."""
    return feed.groupBy("game_date").agg(
        F.approx_count_distinct("contest_id", rsd).alias("contests"),
        F.approx_count_distinct("msg_id", rsd).alias("messages"))


def contest_rows(feed: DataFrame) -> DataFrame:
    """Rows per contest, redeliveries included (reduced map-side)."""
    return feed.groupBy("contest_id").agg(F.count(F.lit(1)).alias("rows"))


def reconcile(feed_side: DataFrame, page_rows: DataFrame) -> DataFrame:
    """Compare feed and page results contest by contest."""
    f = feed_side.select("contest_id", F.lit(True).alias("in_feed"),
                         *[F.col(c).alias(f"feed_{c}") for c in GAME_FIELDS])
    p = page_rows.select("contest_id", F.lit(True).alias("in_pages"),
                         *[F.col(c).alias(f"page_{c}") for c in GAME_FIELDS])
    both = f.join(p, "contest_id", "full")
    agree = F.lit(True)
    for c in GAME_FIELDS:
        agree = agree & F.coalesce(F.col(f"feed_{c}") == F.col(f"page_{c}"), F.lit(False))
    return both.select(
        "contest_id",
        F.coalesce("in_feed", F.lit(False)).alias("in_feed"),
        F.coalesce("in_pages", F.lit(False)).alias("in_pages"),
        "feed_away_score", "feed_home_score", "page_away_score", "page_home_score",
        (F.col("in_feed").isNotNull() & F.col("in_pages").isNotNull() & agree).alias("agree"))


def bursts(messages: DataFrame, minutes: int = 30) -> DataFrame:
    """Runs of each contest's messages without a pause of more than ``minutes``.

    Messages in one slot of that length belong together anyway. They are reduced to one row
    before the slots of a contest are put in order, so a flooding contest has no more rows
    there than a day has slots.
    """
    length = minutes * 60_000_000
    at = F.unix_micros(F.coalesce("sent_at", "received_at"))
    slots = (distinct_messages(messages.select("msg_id", "contest_id", "status", "seq", at.alias("at")))
             .groupBy("contest_id", F.floor(F.col("at") / length).alias("slot"))
             .agg(F.min("at").alias("first"), F.max("at").alias("last"),
                  F.count(F.lit(1)).alias("messages"), F.count_if(F.col("status") == FINAL).alias("finals"),
                  F.max("seq").alias("max_seq")))
    order = Window.partitionBy("contest_id").orderBy("first")
    begins = F.coalesce(F.col("first") - F.lag("last").over(order) > length, F.lit(True))
    return (slots.withColumn("begins", begins.cast("int"))
            .withColumn("burst", F.sum("begins").over(order))
            .groupBy("contest_id", "burst")
            .agg(F.timestamp_micros(F.min("first")).alias("burst_start"),
                 F.timestamp_micros(F.max("last")).alias("burst_end"),
                 F.sum("messages").alias("messages"), F.sum("finals").alias("finals"),
                 F.max("max_seq").alias("max_seq"))
            .drop("burst"))
