"""Column expressions for splitting corpus lines into tokens and normalising them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that survive normalisation: ASCII letters and digits only.
NON_ALNUM_PATTERN = r"[^A-Za-z0-9]"
# Characters that make a line blank.
BLANK_LINE_PATTERN = r"^[ \t\n\x0B\f\r]*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(line: str | Column = "line") -> Column:
    """Tokens of a line split at every single space.

    Leading and repeated spaces give empty tokens, trailing empty tokens are
    dropped, a line of only spaces gives none and an empty line gives one
    empty token. Tabs and other characters stay inside tokens.
    """
    line = _col(line)
    trimmed = F.rtrim(line)
    return F.when((line != "") & (trimmed == ""), F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ", -1)
    )


def normalize(token: str | Column) -> Column:
    """Keep ASCII letters and digits, lower-cased; everything else is removed."""
    return F.lower(F.regexp_replace(_col(token), NON_ALNUM_PATTERN, ""))


def words(line: str | Column = "line") -> Column:
    """Normalised words of a line, in order, the empty word included."""
    return F.transform(tokens(line), normalize)


def nonempty_words(line: str | Column = "line") -> Column:
    """Normalised words of a line without the empty word."""
    return F.filter(words(line), lambda w: w != "")


def is_blank(line: str | Column = "line") -> Column:
    return _col(line).rlike(BLANK_LINE_PATTERN)
