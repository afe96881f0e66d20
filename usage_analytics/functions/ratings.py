"""Column expressions for '::'-delimited rating and catalog lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space allowed around numbers.
SPACE = r"[ \t\n\x0B\f\r]"
# A whole number with an optional sign.
INT_PATTERN = r"^[+-]?[0-9]+$"
# A decimal number with optional sign, fraction and exponent.
FLOAT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# A run of an even number of colons at the end of the line, not preceded by a colon.
# Splitting at '::' from the left turns exactly such a run into separators with
# nothing after them (trailing empty fields); an odd run leaves ':' as a last field.
TRAILING_SEPARATORS = r"(?<!:)(?:::)+\z"


def fields(line: str | Column = "line") -> Column:
    """The line split at every '::' (from the left) with trailing empty fields dropped.

    An empty line gives no fields.
    """
    line = _col(line)
    # Few lines end in a separator; the others need no pattern.
    body = F.when(F.endswith(line, F.lit("::")), F.regexp_replace(line, TRAILING_SEPARATORS, "")).otherwise(line)
    return F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, "::", -1))


def field(parts: Column, i: int) -> Column:
    """The i-th field (1-based), or NULL."""
    return F.get(parts, i - 1)


def _number(text: Column, pattern: str) -> Column:
    """The number matched by ``pattern`` once surrounding white space is ignored, as text, or NULL."""
    body = pattern.lstrip("^").rstrip("$")
    return F.nullif(F.regexp_extract(text, f"^{SPACE}*({body}){SPACE}*$", 1), F.lit(""))


def _plain_or(text: Column, kind: str, number: Column) -> Column:
    """A whole number that is written as Spark writes it is read without a pattern; others are ``number``."""
    plain = text.try_cast("int" if kind == "float" else kind)
    return F.when(plain.cast("string") == text, plain.cast(kind)).otherwise(number)


def parse_int(text: Column) -> Column:
    """A 32-bit integer with white space allowed around it, else NULL."""
    return _plain_or(text, "int", _number(text, INT_PATTERN).try_cast("int"))


def parse_long(text: Column) -> Column:
    """A 64-bit integer with white space allowed around it, else NULL."""
    return _plain_or(text, "bigint", _number(text, INT_PATTERN).try_cast("bigint"))


def parse_float(text: Column) -> Column:
    """A decimal number as FLOAT with white space allowed around it, else NULL; so are numbers too large for FLOAT."""
    number = _number(text, FLOAT_PATTERN).try_cast("float")
    # As the element of an array the number is parsed once, though looked at twice.
    return _plain_or(text, "float", F.get(F.filter(F.array(number), lambda x: F.abs(x) != float("inf")), 0))


def uniform(seed: int | Column, tag: str, user_id: str | Column, item_id: str | Column) -> Column:
    """Reproducible draw in [0, 1): first 8 hex digits of md5('<seed>:<tag>:<user>:<item>') / 2^32."""
    text = F.concat_ws(
        ":", F.lit(str(seed)) if not isinstance(seed, Column) else seed.cast("string"), F.lit(tag),
        _col(user_id).cast("string"), _col(item_id).cast("string"),
    )
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)
