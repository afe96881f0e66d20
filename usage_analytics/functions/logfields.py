"""Column expressions that pull fields out of Common Log Format lines.

Each field has its own expression, so a query that needs only the host never
evaluates the URL or status patterns: Catalyst prunes unused projections.
Each field costs one pattern match; a single final carriage return is ignored
by the line-ending pattern.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Host: the first run of characters that are not ASCII white space.
HOST_PATTERN = r"[^ \t\n\x0B\f\r]+"
# Request: text between the first and the last double quote, at least one character.
REQUEST_PATTERN = r'(?s)"(.+)"'
# URL: the first '/' in the request plus the longest run of these characters.
URL_PATTERN = r"/[A-Za-z0-9@:%./+~#=-]*"
# Hour key: dd/Mon/yyyy:HH as written; the month is any three characters from 'A' to 'z'.
HOUR_KEY_PATTERN = r"[0-9]{2}/[A-z]{3}/[0-9]{4}:[0-9]{2}"
# Line ending: three status digits, one space and a size of digits or '-'; one final
# carriage return is ignored.
ENDING_PATTERN = r"([0-9]{3}) ([0-9-]+)\r?\z"
# Combined Log Format ending: status, size, then the quoted referrer and user agent.
COMBINED_ENDING_PATTERN = r'([0-9]{3}) ([0-9-]+) "([^"]*)" "([^"]*)"\r?\z'
# The request of such a line: up to its own closing quote, not that of the agent.
COMBINED_REQUEST_PATTERN = r'(?s)"(.+)" [0-9]{3} [0-9-]+ "[^"]*" "[^"]*"\r?\z'
# The end of a line that names the linking page: request, status, size, referrer and agent, each quote closed.
LINKED_REQUEST_PATTERN = r'"([^"]*)" ([0-9]{3}) ([0-9]+|-) "([^"]*)" "([^"]*)"\r?\z'
# Host part of an absolute referrer URL.
REFERRER_HOST_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]+)"
# Bracketed local time with its UTC offset: [dd/Mon/yyyy:HH:mm:ss +hhmm] (fixed width).
# English month abbreviations, exact case, in calendar order.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
EVENT_TIME_PATTERN = rf"\[([0-9]{{2}}/(?:{'|'.join(MONTHS)})/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [+-][0-9]{{4}})\]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _nonempty(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def host(line: str | Column = "line") -> Column:
    """First run of non-white-space characters, case kept; NULL if there is none."""
    return _nonempty(F.regexp_extract(_col(line), HOST_PATTERN, 0))


def request(line: str | Column = "line") -> Column:
    """Text between the first and last double quote; NULL if shorter than one character."""
    return _nonempty(F.regexp_extract(_col(line), REQUEST_PATTERN, 1))


def url_of_request(req: str | Column) -> Column:
    """Lower-cased first path of a request; '' without a '/', NULL for a NULL request."""
    return F.lower(F.regexp_extract(_col(req), URL_PATTERN, 0))


def url(line: str | Column = "line") -> Column:
    """URL path of the line's request (see url_of_request)."""
    return url_of_request(request(line))


def hour_key(line: str | Column = "line") -> Column:
    """First 'dd/Mon/yyyy:HH' text of the line as written, or NULL."""
    return _nonempty(F.regexp_extract(_col(line), HOUR_KEY_PATTERN, 0))


def day_of_hour_key(key: str | Column) -> Column:
    return F.substring_index(_col(key), ":", 1)


def hour_of_hour_key(key: str | Column) -> Column:
    return F.substring_index(_col(key), ":", -1)


def status(line: str | Column = "line") -> Column:
    """Status digits before the final size field, as an integer, or NULL."""
    digits = _nonempty(F.regexp_extract(_col(line), ENDING_PATTERN, 1))
    return digits.cast("int")


def size_text(line: str | Column = "line") -> Column:
    """The final size field (digits or '-') when the line has a status ending, else NULL."""
    return _nonempty(F.regexp_extract(_col(line), ENDING_PATTERN, 2))


def size_bytes(line: str | Column = "line") -> Column:
    """Size as a number: NULL for '-' or a field that is not all digits."""
    text = size_text(line)
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast("bigint"))


def referrer(line: str | Column = "line") -> Column:
    """The quoted referrer of a Combined Log Format line; NULL for plain Common Log Format lines."""
    return F.when(_col(line).rlike(COMBINED_ENDING_PATTERN), F.regexp_extract(_col(line), COMBINED_ENDING_PATTERN, 3))


def combined_request(line: str | Column = "line") -> Column:
    """The request of a Combined Log Format line; NULL for others and for an empty request."""
    return _nonempty(F.regexp_extract(_col(line), COMBINED_REQUEST_PATTERN, 1))


def referrer_host(ref: str | Column) -> Column:
    """Lower-cased host of an absolute referrer URL, or NULL ('-', relative or empty referrers)."""
    return _nonempty(F.lower(F.regexp_extract(_col(ref), REFERRER_HOST_PATTERN, 1)))


def event_time(line: str | Column = "line") -> Column:
    """Bracketed local time converted to UTC, or NULL when absent or not a real date and time.

    One pattern match finds the stamp. The month must be an exact English abbreviation and
    the date and time must exist (no 31 June, no hour 24, no second 60).
    """
    return F.try_to_timestamp(F.regexp_extract(_col(line), EVENT_TIME_PATTERN, 1), F.lit("dd/MMM/yyyy:HH:mm:ss Z"))


# Calendar arithmetic on instants, independent of the session time zone.


def utc_floor(ts: str | Column, seconds: int) -> Column:
    """The instant truncated to a multiple of ``seconds`` since the epoch (UTC)."""
    secs = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(seconds)))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def utc_hour_of_day(ts: str | Column) -> Column:
    """Hour of day 0-23 of an instant in UTC."""
    return F.pmod(F.floor(F.unix_seconds(_col(ts)) / 3600), F.lit(24)).cast("int")
