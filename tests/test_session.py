"""Where the jobs write their tables."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from scorebook.session import dataset_dir


@pytest.mark.parametrize("master", ["local[4]", "spark://head:7077", "yarn"])
def test_tables_go_under_the_warehouse_of_any_cluster(master):
    settings = {"spark.sql.warehouse.dir": "file:/shared/jobs/spark-warehouse"}
    session = SimpleNamespace(conf=SimpleNamespace(get=settings.get),
                              sparkContext=SimpleNamespace(master=master))
    folder = dataset_dir(session, "/data/scores")
    assert folder.startswith("file:/shared/jobs/spark-warehouse/scorebook/scores-")
