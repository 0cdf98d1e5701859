"""Element text from stored HTML pages.

Pages are parsed where they are scanned, in a map-only ``mapInPandas`` stage,
and only the small extracted rows leave it: raw HTML is never shuffled. Which text
lies inside which element is decided by the tree builder in ``sources.markup``.

An element's text is all its descendant text in document order, joined with
no separator, whitespace kept.
"""

from __future__ import annotations

import sys
from typing import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from scorebook.sources.markup import matching_texts, parse

# The parser runs in Python workers; its code travels with the task, so the
# workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_elements(html: str | None, attribute: str, value: str | None = None,
                  id_attribute: str | None = None) -> list[tuple[str, str | None, str]]:
    """(attribute value, id attribute value, text) of matching elements, in
    document order. NULL or empty html, or html that cannot hold the
    attribute, gives an empty list."""
    if not html or attribute.lower() not in html.lower():
        return []
    attribute = attribute.lower()
    return [(attrs[attribute], attrs.get(id_attribute.lower()) if id_attribute else None, text)
            for attrs, text in matching_texts(parse(html), attribute, value)]


# Number of tasks that parse pages. Unset, each task parses the pages that it reads, as
# many as ``spark.sql.files.maxPartitionBytes`` gives it. A table of few large row groups
# can't be read by more tasks than it has groups; this setting deals its pages out first.
PARSE_TASKS_CONF = "spark.scorebook.parseTasks"


def spread(df: DataFrame) -> DataFrame:
    """Pages dealt out to the number of parse tasks that the session asks for, if any."""
    tasks = df.sparkSession.conf.get(PARSE_TASKS_CONF, None)
    return df.repartition(int(tasks)) if tasks else df


ELEMENT_FIELDS = [
    T.StructField("pos", T.IntegerType()),
    T.StructField("value", T.StringType()),
    T.StructField("element_id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("value_pos", T.IntegerType()),
]


def extract_elements(df: DataFrame, attribute: str, value: str | None = None,
                     id_attribute: str | None = None, html_col: str = "html",
                     keep: list[str] | None = None, header_rows: bool = False,
                     rank_value: str | None = None) -> DataFrame:
    """One row per element carrying ``attribute`` (equal to ``value`` if given).

    Output: the ``keep`` columns of the page, then ``pos`` (0-based among the
    page's matches in document order), ``value`` (the attribute's value),
    ``element_id`` (the ``id_attribute`` value, NULL if absent) and ``text``.
    With ``header_rows``, every page also gives one row with NULL ``pos``,
    so page-level facts survive for pages without matches. With
    ``rank_value``, ``value_pos`` is the 0-based position among the page's
    matches whose value equals it (NULL for the others). The stage is
    map-only: it runs where the pages are read, unless the session sets
    ``spark.scorebook.parseTasks``.
    """
    keep = list(keep or [])
    src = spread(df.select(*keep, html_col))
    kept_fields = [f for f in src.schema.fields if f.name in keep]
    schema = T.StructType(kept_fields + ELEMENT_FIELDS)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = {name: [] for name in schema.fieldNames()}
            kept_values = [pdf[k].tolist() for k in keep]
            for row, html in enumerate(pdf[html_col].tolist()):
                elements = find_elements(html if isinstance(html, str) else None,
                                         attribute, value, id_attribute)
                if header_rows:
                    elements = [None] + elements
                ranked = 0
                for pos, element in enumerate(elements, start=-1 if header_rows else 0):
                    for k, values in zip(keep, kept_values):
                        out[k].append(values[row])
                    if element is None:
                        out["pos"].append(None)
                        out["value"].append(None)
                        out["element_id"].append(None)
                        out["text"].append(None)
                        out["value_pos"].append(None)
                    else:
                        out["pos"].append(pos)
                        out["value"].append(element[0])
                        out["element_id"].append(element[1])
                        out["text"].append(element[2])
                        if rank_value is not None and element[0] == rank_value:
                            out["value_pos"].append(ranked)
                            ranked += 1
                        else:
                            out["value_pos"].append(None)
            if not out["pos"]:
                continue
            frame = pd.DataFrame(out, columns=schema.fieldNames())
            frame["pos"] = frame["pos"].astype("Int32")
            frame["value_pos"] = frame["value_pos"].astype("Int32")
            yield frame

    return src.mapInPandas(run, schema)
