"""Inputs at the edge: raw-text elements, names with outer spaces, empty first writes."""

from __future__ import annotations

from scorebook.sources import changes
from scorebook.sources.html import find_elements
from scorebook.sources.sinks import read_csv, write_csv


def test_markup_in_raw_text_elements_is_text():
    for tag in ("textarea", "title", "iframe"):
        page = f'<{tag}><li class="x">no</li></{tag}><li class="x">yes &amp; more</li>'
        assert [f[2] for f in find_elements(page, "class", "x")] == ["yes & more"]
    assert find_elements('<textarea class="x">a &lt; b</textarea>', "class", "x")[0][2] == "a < b"


def test_csv_keeps_outer_spaces(spark, scratch):
    names = [" Alder ", "Birch\t", 'The "Oak"']
    table = spark.createDataFrame([(n,) for n in names], "name string")
    back = read_csv(spark, write_csv(table, f"{scratch}/names"), table.schema)
    assert sorted(r[0] for r in back.collect()) == sorted(names)


def test_newest_change_of_a_key_counts(spark, scratch):
    path, schema = f"{scratch}/changes", "id long, value string, gone boolean"
    first = spark.createDataFrame([(1, "a", False), (2, "a", False), (3, None, False)], schema)
    second = spark.createDataFrame([(2, "b", False), (1, None, True)], schema)

    def current():
        rows = changes.newest(changes.read(spark, path, first.schema), ["id"])
        return sorted(tuple(r) for r in rows.where("not gone").select("id", "value").collect())

    assert current() == []
    changes.append(first.limit(0), path, 0)
    assert current() == []
    changes.append(first, path, 1)
    assert current() == [(1, "a"), (2, "a"), (3, None)]
    for _ in range(2):
        changes.append(second, path, 10)
        assert current() == [(2, "b"), (3, None)]
