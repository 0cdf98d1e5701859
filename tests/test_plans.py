"""Plan shape: what the physical plans must (not) contain at any scale."""

from __future__ import annotations

import re
from scorebook.plans import pages as PG
from scorebook.plans import standings as ST

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "FlatMapCoGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_standings_scan_games_once_without_python(spark, small_dir):
    plan = _plan(ST.standings_frame(spark, small_dir))
    scans = re.findall(r"FileScan parquet [^\n]*game_scores\.parquet", plan)
    assert len(scans) == 1
    assert not any(node in plan for node in PYTHON_NODES)
    # Column pruning: the report source and load time never leave the scan.
    read_schema = re.search(r"game_scores\.parquet[^\n]*ReadSchema: (struct<[^>]*>)", plan)
    assert read_schema and "source" not in read_schema.group(1) \
        and "loaded_at" not in read_schema.group(1)


def test_score_null_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(ST.standings_frame(spark, small_dir))
    scan = re.search(r"game_scores\.parquet[^\n]*PushedFilters: \[([^\]]*)", plan).group(1)
    assert "IsNotNull(away_score)" in scan and "IsNotNull(home_score)" in scan


def test_page_html_never_shuffled_after_parse(spark, small_dir):
    parsed = PG.scoreboard_elements(spark, small_dir)
    assert "html" not in parsed.columns
    plan = _plan(PG.page_games(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)
