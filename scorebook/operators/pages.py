"""Scoreboard pages: the crawl manifest, fetch selection and page contests.

Plan shape. The stored pages are read once: a map-only stage parses every
page and emits one small header row per page (fetch facts) plus one row per
element carrying ``data-contest-state``. Everything after that (which fetch
of a url to use, per-page counts, parsed games, rejects) works on those
small rows, so raw HTML never crosses a shuffle. Picking the fetch of a url
is an aggregation (``max`` of an ordered struct), which reduces repeated
fetches map-side instead of sorting them in a window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.contest import with_parsed_contest
from scorebook.sources.html import extract_elements

# Fixed parts of a scoreboard url: the prefix and the four parameter names.
URL_PREFIX = "https://scores.example.org/list?date="
URL_DATE_FORMAT = "M/d/yyyy"
STATE_ATTRIBUTE = "data-contest-state"
ID_ATTRIBUTE = "data-contest-id"
FINISHED = "boxscore"
UNFINISHED_STATES = ["live", "pregame", "postponed"]

MANIFEST_COLUMNS = ["division_uid", "game_date", "league_code", "sport", "season",
                    "class_code", "url"]
PAGE_GAME_COLUMNS = ["page_id", "url", "pos", "contest_id", "away_score", "away_team",
                     "home_score", "home_team"]
GAME_FIELDS = ["away_score", "away_team", "home_score", "home_team"]


def sport_slug(sport: Column) -> Column:
    """Sport as it appears in urls: boys_basketball -> boys-basketball."""
    return F.replace(sport, F.lit("_"), F.lit("-"))


def manifest(crawl_dates: DataFrame, prefix: str = URL_PREFIX) -> DataFrame:
    """One url per distinct (division_uid, game_date); repeated rows count once."""
    # Rows equal in (division_uid, game_date) are copies: a row distinct
    # removes them with a hash aggregate.
    rows = crawl_dates.select(*MANIFEST_COLUMNS[:-1]).distinct()
    url = F.concat(F.lit(prefix), F.date_format("game_date", URL_DATE_FORMAT),
                   F.lit("&sport="), sport_slug(F.col("sport")),
                   F.lit("&league="), F.col("league_code"),
                   F.lit("&division="), F.col("division_uid"))
    return rows.withColumn("url", url).select(*MANIFEST_COLUMNS)


def good_fetch(status: Column | str = "http_status", html: Column | str = "html") -> Column:
    """A usable fetch: status 200 and non-empty html."""
    s = F.col(status) if isinstance(status, str) else status
    h = F.col(html) if isinstance(html, str) else html
    return (s == 200) & h.isNotNull() & (F.length(h) > 0)


def with_fetch_reason(facts: DataFrame) -> DataFrame:
    """Add ``reason`` ('http_status' or 'empty_html') for unusable fetches."""
    return facts.withColumn("reason", F.when(F.col("http_status") != 200, F.lit("http_status"))
                            .when(~F.col("good"), F.lit("empty_html")))


def fetch_facts(pages: DataFrame) -> DataFrame:
    """Fetch metadata without the page body: page_id, url, fetched_at,
    http_status, good, and reason for fetches that cannot be used."""
    return with_fetch_reason(pages.select("page_id", "url", "fetched_at", "http_status",
                                          good_fetch().alias("good")))


def page_elements(pages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse every stored page once. Each row also has the page's columns in ``keep``.

    Rows: one header row per page (``pos`` NULL) with page_id, url,
    fetched_at, http_status and good; then one row per element carrying the
    state attribute, with ``pos`` (0-based among those elements), ``state``,
    ``contest_id``, ``text`` and ``box_pos`` (0-based among the page's
    boxscore elements, NULL for other states).
    """
    src = pages.withColumn("good", good_fetch())
    rows = extract_elements(src, STATE_ATTRIBUTE, None, ID_ATTRIBUTE,
                            keep=["page_id", "url", "fetched_at", "http_status", "good", *keep],
                            header_rows=True, rank_value=FINISHED)
    return (rows.withColumnRenamed("value", "state")
            .withColumnRenamed("element_id", "contest_id")
            .withColumnRenamed("value_pos", "box_pos"))


def headers(elements: DataFrame) -> DataFrame:
    return elements.where(F.col("pos").isNull()).select(
        "page_id", "url", "fetched_at", "http_status", "good")


def element_rows(elements: DataFrame) -> DataFrame:
    return elements.where(F.col("pos").isNotNull())


def selected_fetches(facts: DataFrame) -> DataFrame:
    """Per url, the good fetch with the latest fetched_at (ties: larger page_id)."""
    best = F.max(F.struct("fetched_at", "page_id")).alias("s")
    return (facts.where("good").groupBy("url").agg(best)
            .select("url", "s.page_id", "s.fetched_at"))


def manifest_pages(manifest_df: DataFrame, selected: DataFrame) -> DataFrame:
    """Manifest rows that have a selected fetch, with that fetch."""
    return manifest_df.join(selected, "url", "inner")


def boxscores(elements: DataFrame) -> DataFrame:
    """Boxscore element rows, ``pos`` renumbered among boxscores."""
    return (element_rows(elements).where(F.col("state") == FINISHED)
            .select("page_id", "url", "fetched_at", F.col("box_pos").alias("pos"),
                    "contest_id", "text"))


def selected_boxscores(elements: DataFrame) -> DataFrame:
    """Boxscore elements of each url's selected fetch, parsed (both modes)."""
    chosen = selected_fetches(headers(elements)).select("page_id")
    return with_parsed_contest(boxscores(elements).join(chosen, "page_id", "left_semi"))


def page_games(parsed: DataFrame) -> DataFrame:
    """Accepted contests, default rules."""
    return parsed.where("accepted").select(*PAGE_GAME_COLUMNS)


def page_games_compat(parsed: DataFrame) -> DataFrame:
    """Every contest without the marker, positional fields (compat rules)."""
    return parsed.where(F.col("reason").isNull() | (F.col("reason") != "marker")) \
        .select(*PAGE_GAME_COLUMNS)


def rejected_contests(parsed: DataFrame) -> DataFrame:
    """Contests the default rules reject, with the reason."""
    return parsed.where(~F.col("accepted")).select("page_id", "pos", "contest_id", "text", "reason")


def state_counts(elements: DataFrame) -> DataFrame:
    """Per page: number of elements in each contest state (0 when none)."""
    state = F.col("state")
    counts = {s: F.count_if(state == s).alias(s) for s in [FINISHED, *UNFINISHED_STATES]}
    known = [FINISHED, *UNFINISHED_STATES]
    other = F.count_if(F.col("pos").isNotNull() & ~state.isin(known)).alias("other")
    return elements.groupBy("page_id").agg(*counts.values(), other)


def fetch_health(manifest_df: DataFrame, facts: DataFrame) -> DataFrame:
    """Fetch outcomes per (league_code, sport, season) of the manifest."""
    per_url = facts.groupBy("url").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(F.col("http_status") != 200).alias("failed"),
        F.count_if((F.col("http_status") == 200) & ~F.col("good")).alias("empty"),
        F.count_if("good").alias("good"))
    joined = manifest_df.select("url", "league_code", "sport", "season") \
        .join(per_url, "url", "left").na.fill(0, ["fetches", "failed", "empty", "good"])
    return joined.groupBy("league_code", "sport", "season").agg(
        F.count_distinct("url").alias("manifest_urls"),
        F.sum("fetches").alias("fetches"),
        F.sum("failed").alias("failed"),
        F.sum("empty").alias("empty"),
        F.sum("good").alias("good"),
        F.count_if(F.col("good") >= 1).alias("urls_with_good"),
        F.count_if(F.col("good") >= 2).alias("refetched_urls"))


def missing_pages(manifest_df: DataFrame, facts: DataFrame) -> DataFrame:
    """Manifest rows whose url was never fetched successfully."""
    per_url = facts.groupBy("url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if("good").alias("good"),
        F.max(F.struct("fetched_at", "page_id", "http_status")).getField("http_status")
        .alias("last_status"))
    return (manifest_df.join(per_url, "url", "left")
            .where(F.coalesce(F.col("good"), F.lit(0)) == 0)
            .select("division_uid", "game_date", "url",
                    F.coalesce("attempts", F.lit(0).cast("long")).alias("attempts"),
                    "last_status"))


def games_by_contest(parsed: DataFrame) -> DataFrame:
    """One league-wide row per contest_id from the accepted page games.

    The row of the latest fetch wins (ties: larger page_id, then smaller
    pos); ``pages`` counts the distinct pages listing the contest.
    """
    rows = parsed.where("accepted").where(F.col("contest_id").isNotNull())
    best = F.max(F.struct("fetched_at", "page_id", (-F.col("pos")).alias("neg_pos"),
                          *GAME_FIELDS)).alias("b")
    return (rows.groupBy("contest_id")
            .agg(best, F.count_distinct("page_id").alias("pages"))
            .select("contest_id", "b.page_id", *[f"b.{c}" for c in GAME_FIELDS], "pages"))


def cross_division(parsed_with_division: DataFrame) -> DataFrame:
    """Contests accepted on selected pages of two or more divisions."""
    rows = parsed_with_division.where("accepted").where(F.col("contest_id").isNotNull())
    result = F.struct(*GAME_FIELDS)
    return (rows.groupBy("contest_id")
            .agg(F.count_distinct("division_uid").alias("divisions"),
                 F.count_distinct("page_id").alias("pages"),
                 (F.min(result) == F.max(result)).alias("same_result"))
            .where(F.col("divisions") >= 2))


def refetch_changes(elements: DataFrame) -> DataFrame:
    """How a url's page changed between its first and last good fetch.

    Fetch order is (fetched_at, page_id). Per url the first and last good
    fetch are found by aggregation; their boxscore elements are then
    compared by contest_id.
    """
    facts = headers(elements).where("good")
    ends = (facts.groupBy("url")
            .agg(F.count(F.lit(1)).alias("fetches"),
                 F.min(F.struct("fetched_at", "page_id")).getField("page_id").alias("first_page_id"),
                 F.max(F.struct("fetched_at", "page_id")).getField("page_id").alias("last_page_id"))
            .where(F.col("fetches") >= 2))
    box = element_rows(elements).where(F.col("state") == FINISHED) \
        .select("page_id", "contest_id", "text")
    first = box.join(ends.select("url", F.col("first_page_id").alias("page_id")), "page_id")
    last = box.join(ends.select("url", F.col("last_page_id").alias("page_id")), "page_id")
    counts_first = first.groupBy("url").agg(F.count(F.lit(1)).alias("first_boxscores"))
    counts_last = last.groupBy("url").agg(F.count(F.lit(1)).alias("last_boxscores"))
    f_ids = first.where(F.col("contest_id").isNotNull()) \
        .groupBy("url", "contest_id").agg(F.collect_set("text").alias("f_texts"))
    l_ids = last.where(F.col("contest_id").isNotNull()) \
        .groupBy("url", "contest_id").agg(F.collect_set("text").alias("l_texts"))
    both = f_ids.join(l_ids, ["url", "contest_id"], "full")
    diff = both.groupBy("url").agg(
        F.count_if(F.col("f_texts").isNull()).alias("added"),
        F.count_if(F.col("l_texts").isNull()).alias("removed"),
        F.count_if(F.col("f_texts").isNotNull() & F.col("l_texts").isNotNull()
                   & (F.array_sort("f_texts") != F.array_sort("l_texts"))).alias("changed"))
    zero = F.lit(0).cast("long")
    return (ends.join(counts_first, "url", "left").join(counts_last, "url", "left")
            .join(diff, "url", "left")
            .select("url", "fetches", "first_page_id", "last_page_id",
                    *[F.coalesce(c, zero).alias(c) for c in
                      ["first_boxscores", "last_boxscores", "added", "removed", "changed"]]))
