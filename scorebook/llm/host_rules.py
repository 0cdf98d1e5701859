"""Quality rules judged per host.

Each document is tested against simple text rules. The share of failing
documents per host is then shrunk towards the overall share with a beta prior
fitted to all hosts, so that a host with few documents needs more evidence, and
a host above ``max_rate`` loses all its documents.

Everything here is a DataFrame or SQL expression, so the rules run inside
Spark's own engine without Python workers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from scorebook.llm.storage import store
from scorebook.session import cut_lineage

SPACES = r"[\\x20\\x09-\\x0D]+"
WINDOW = 5
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Words in windows of five that a text holds more than once. Windows are sorted
# by hash, so equal ones are neighbours; each repeated window adds the words up
# to the next repeated one, five at most.
_REPEATED = f"""
    case when size(_windows) = size(array_distinct(_windows)) then 0L
    else aggregate(
        transform(array(array_sort(transform(_windows, (w, i) -> struct(w, i)))), s ->
            transform(array(array_sort(transform(filter(s, (x, i) ->
                x.w = get(s, i - 1).w or x.w = get(s, i + 1).w), x -> x.i))), at ->
                aggregate(transform(at, (p, i) ->
                    least({WINDOW}, coalesce(get(at, i + 1) - p, {WINDOW}))),
                    0L, (total, n) -> total + n))[0]),
        0L, (total, n) -> total + n) end"""


def measure_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the word and repetition counts of each whole text.

    A null text counts as empty and has zeros. Columns of the same names as
    the measures are replaced.
    """
    window = ", ".join(f"get(_hashes, i + {k})" for k in range(1, WINDOW))
    full = F.coalesce(F.col(text), F.lit(""))
    return (
        docs.withColumn("_text", full)
        .withColumn("_words", F.expr(f"filter(split(_text, '{SPACES}'), w -> w != '')"))
        .withColumn("_hashes", F.expr("transform(_words, w -> xxhash64(w))"))
        .withColumn("_windows", F.expr(
            f"transform(slice(_hashes, 1, greatest(size(_hashes) - {WINDOW - 1}, 0)), "
            f"(h, i) -> xxhash64(h, {window}))"))
        .withColumn("_lines", F.expr(
            rf"filter(split(_text, '\n'), l -> l rlike '[^\\x20\\x09-\\x0D]')"))
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
        .withColumn("n_symbols", F.expr("regexp_count(_text, '[#*$%&|<>]')").cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines")))
                    .cast("long"))
        .withColumn("n_repeat_words", F.expr(_REPEATED))
        .drop("_text", "_words", "_hashes", "_windows", "_lines"))


def fails_rules(min_words: int = 10, max_repeat_percent: int = 20) -> Column:
    """Whether a measured text is too short or repeats itself too much."""
    return ((F.col("n_words") < min_words)
            | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))


def host_rates(measured: DataFrame, host: str, failed: str) -> DataFrame:
    """Documents, failures and shrunk failure rate of each host.

    The prior's mean is the overall failure rate; its weight in documents comes
    from how much more the hosts' rates differ than chance alone explains. Hosts
    that differ no more than that all get the overall rate. Documents without a
    host are left out.
    """
    hosts = cut_lineage(
        measured.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("host"))
        .agg(F.count("*").alias("n_docs"), F.sum(F.col(failed).cast("long")).alias("n_failed")))
    total = hosts.agg(F.count("*"), F.sum("n_docs"), F.sum("n_failed"),
                      F.sum(F.col("n_docs") * F.col("n_docs").cast("double")),
                      F.sum(F.col("n_failed") * F.col("n_failed") / F.col("n_docs"))).first()
    k, n, bad, squares, spread = (float(x or 0) for x in total)
    mean = bad / n if n else 0.0
    chance = mean * (1 - mean)
    beyond = spread - n * mean * mean - (k - 1) * chance
    room = chance * (n - squares / n - (k - 1)) if n else 0.0
    alike = min(1.0, max(1e-9, beyond / room)) if room > 0 else 1e-9
    weight = 1 / alike - 1
    return hosts.withColumn(
        "fail_rate", (F.col("n_failed") + mean * weight) / (F.col("n_docs") + weight))


def judge_hosts(measured: DataFrame, host: str = "source", failed: str = "base_failed",
                max_rate: float = 0.5) -> DataFrame:
    """``measured`` with its host's ``fail_rate`` and whether the row is ``kept``.

    A row goes if it fails itself or its host's rate is above ``max_rate``. A
    row without a host is judged by itself alone.
    """
    rates = host_rates(measured, host, failed).select(F.col("host").alias("_host"), "fail_rate")
    return (measured.drop("fail_rate").join(rates, F.col(host) == F.col("_host"), "left")
            .drop("_host")
            .withColumn("kept", ~F.col(failed)
                        & (F.coalesce(F.col("fail_rate"), F.lit(0.0)) <= max_rate)))


def quality_verdicts(docs: DataFrame, host: str = "source") -> DataFrame:
    """Measures and verdict of every row of ``docs``: ``doc_id``, the host, the
    measures, ``base_failed``, ``fail_rate`` and ``kept``.

    Repeated rows are each judged, and an empty table gives an empty result.
    """
    measured = (measure_texts(docs.select("doc_id", F.col(host).alias("host"), "text"))
                .drop("text").withColumn("base_failed", fails_rules()))
    return judge_hosts(cut_lineage(measured), "host")


def keep_good_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """The rows of ``docs`` that pass the rules and whose host passes too.

    The measured rows are stored once and read for the hosts' rates and for the
    result, so that each text is measured once and none is shuffled.
    """
    # The row travels as one column, so that its names can't clash with those of the measures.
    rows = docs.select(F.struct("*").alias("_row"), "text", F.col(host).alias("_source"))
    measured = store(measure_texts(rows).drop("text").withColumn("base_failed", fails_rules()))
    return judge_hosts(measured, "_source").where("kept").select("_row.*")
