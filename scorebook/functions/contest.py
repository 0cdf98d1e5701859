"""Parsing scoreboard contest text into typed games.

A finished game's text reads away score, away team, home score, home team and
a status word, e.g. ``55Alder60BirchFinal`` or the same spread over indented
lines. The rules are positional: every ``Final`` is deleted (case-sensitive,
even inside a word), every maximal run of ASCII digits is wrapped in ``;``,
and the text is split at each ``;`` together with the spaces next to it.
Piece 0 is discarded and pieces 1-4 are away score, away team, home score and
home team.

Default mode accepts a text only when that gives exactly five pieces, both
score pieces are digit runs and both team pieces are non-empty after
cleaning; anything else is rejected with a reason. Compatibility mode keeps
every text without the marker and fills what it can, NULL where a piece is
missing or a score piece is not all digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scorebook.functions.text import clean_name

# Rank badges such as "(#3)" shift the positional fields; texts holding the
# marker are dropped before parsing.
MARKER = "#"
# Status word deleted before splitting.
STATUS_WORD = "Final"
_DIGIT_RUN = "([0-9]+)"
_ALL_DIGITS = "^[0-9]+$"
_SEPARATOR = " *; *"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contest_pieces(text: Column | str, status_word: str = STATUS_WORD) -> Column:
    """Array of the positional pieces of a contest text (piece 0 included)."""
    stripped = F.replace(_col(text), F.lit(status_word), F.lit(""))
    delimited = F.regexp_replace(stripped, _DIGIT_RUN, ";$1;")
    return F.split(delimited, _SEPARATOR, -1)


def has_marker(text: Column | str, marker: str = MARKER) -> Column:
    return F.contains(_col(text), F.lit(marker))


def _score(piece: Column) -> Column:
    return F.when(piece.rlike(_ALL_DIGITS), piece.try_cast("int"))


def parsed_fields(pieces: Column) -> dict[str, Column]:
    """Compatibility-mode fields from the pieces: NULL where missing."""
    return {
        "away_score": _score(F.get(pieces, 1)),
        "away_team": clean_name(F.get(pieces, 2)),
        "home_score": _score(F.get(pieces, 3)),
        "home_team": clean_name(F.get(pieces, 4)),
    }


def is_accepted(pieces: Column, fields: dict[str, Column], text: Column | str,
                marker: str = MARKER) -> Column:
    """Default-mode acceptance: five pieces, two scores, two non-empty names."""
    return (
        ~has_marker(text, marker)
        & (F.size(pieces) == 5)
        & fields["away_score"].isNotNull()
        & fields["home_score"].isNotNull()
        & (F.length(fields["away_team"]) > 0)
        & (F.length(fields["home_team"]) > 0)
    )


def reject_reason(text: Column | str, accepted: Column, marker: str = MARKER) -> Column:
    """'marker' for texts holding the marker, 'shape' for other rejects, else NULL."""
    return (F.when(has_marker(text, marker), F.lit("marker"))
            .when(~accepted, F.lit("shape")))


def with_parsed_contest(df, text_col: str = "text", status_word: str = STATUS_WORD,
                        marker: str = MARKER):
    """Add away_score, away_team, home_score, home_team, accepted and reason.

    The pieces are computed once into a helper column so the regular
    expressions run once per row, then dropped.
    """
    pieces = "_pieces"
    out = df.withColumn(pieces, contest_pieces(text_col, status_word))
    fields = parsed_fields(F.col(pieces))
    out = out.withColumns(fields)
    named = {k: F.col(k) for k in fields}
    accepted = is_accepted(F.col(pieces), named, text_col, marker)
    out = out.withColumn("accepted", accepted)
    out = out.withColumn("reason", reject_reason(text_col, F.col("accepted"), marker))
    return out.drop(pieces)
