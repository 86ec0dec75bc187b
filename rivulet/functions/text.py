"""Text column functions: tokenising on spaces, suffixes and bulk-load escaping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EMPTY_MODES = ("drop_trailing", "keep", "collapse")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def tokens(text: Column | str, empty: str = "drop_trailing") -> Column:
    """Split text into an array of words on the single character space.

    ``empty`` says what happens to empty tokens:

    * ``drop_trailing``: keep empty tokens except trailing ones; an all-space line
      gives none and an empty line gives one empty token.
    * ``keep``: keep every empty token.
    * ``collapse``: split on runs of white space and drop empty tokens.

    Null text gives null (no tokens).  Tabs and other characters stay inside
    tokens except under ``collapse``; there is no case folding.
    """
    s = _c(text)
    if empty == "keep":
        return F.split(s, " ", -1)
    if empty == "collapse":
        return F.filter(F.split(s, r"\s+", -1), lambda w: w != "")
    if empty != "drop_trailing":
        raise ValueError(f"empty must be one of {EMPTY_MODES}")
    stripped = F.rtrim(s)
    return (
        F.when(s == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, " ", -1))
    )


def append_suffix(text: Column | str, suffix: str) -> Column:
    """Text followed by ``suffix``; null stays null."""
    return F.concat(_c(text), F.lit(suffix))


def escape_delimited(field: Column | str, delimiter: str = "|") -> Column:
    """Escape one field for a delimited bulk load.

    Backslash, the delimiter, newline and carriage return are escaped with a
    backslash; a null field becomes ``\\N``.
    """
    f = _c(field)
    esc = F.replace(f, F.lit("\\"), F.lit("\\\\"))
    esc = F.replace(esc, F.lit(delimiter), F.lit("\\" + delimiter))
    esc = F.replace(esc, F.lit("\n"), F.lit("\\n"))
    esc = F.replace(esc, F.lit("\r"), F.lit("\\r"))
    return F.coalesce(esc, F.lit("\\N"))


def delimited_line(fields: list[Column | str], delimiter: str = "|") -> Column:
    """Escaped fields joined by the delimiter, without a line terminator."""
    return F.concat_ws(delimiter, *[escape_delimited(f, delimiter) for f in fields])
