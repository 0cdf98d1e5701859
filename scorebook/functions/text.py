"""Normalising team names as they arrive from pages, feeds and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space at either end of a string. Java's \s only covers ASCII
# unless the UNICODE_CHARACTER_CLASS flag (?U) is on; \z is the true end.
_EDGE_SPACE = r"(?U)^\s+|\s+\z"
_LINE_BREAKS = r"[\r\n]"
_SPACE_RUN = r"(?U)\s+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_name(c: Column | str) -> Column:
    """Delete CR and LF, then trim Unicode whitespace at both ends.

    Case and inner spacing are kept, so names compare exactly afterwards.
    """
    return F.regexp_replace(F.regexp_replace(_col(c), _LINE_BREAKS, ""), _EDGE_SPACE, "")


def squeeze_name(c: Column | str) -> Column:
    """``clean_name`` plus every inner run of whitespace made one space."""
    return F.regexp_replace(clean_name(c), _SPACE_RUN, " ")


def fold_name(c: Column | str) -> Column:
    """Case- and spacing-insensitive form of a name, for matching variants."""
    return F.lower(squeeze_name(c))
