"""Parsing expressions for the raw text fields of the input tables.

Every parser is a column expression, so parsing runs inside the scan's
whole-stage code and never leaves the JVM.  Validity is an explicit
boolean column, which lets a job route bad rows to a quarantine table
instead of failing or silently dropping them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ---------------------------------------------------------------- baskets
# Separators between product codes: runs of spaces and tabs.
BASKET_SEPARATOR = r"[ \t]+"
# A product code is ASCII digits only, however many.
PRODUCT_CODE = r"^[0-9]+\z"


def basket_tokens(items: Column) -> Column:
    """Tokens of a raw basket, outer spaces and tabs ignored."""
    trimmed = F.regexp_replace(items, r"^[ \t]+|[ \t]+$", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, BASKET_SEPARATOR, -1)
    )


def basket_problem(items: Column) -> Column:
    """Why a raw basket is rejected: null, blank, bad_token or out_of_range (a code
    beyond bigint); else null."""
    toks = basket_tokens(items)
    return (
        F.when(items.isNull(), F.lit("null"))
        .when(F.size(toks) == 0, F.lit("blank"))
        .when(~F.forall(toks, lambda t: t.rlike(PRODUCT_CODE)), F.lit("bad_token"))
        .when(F.exists(toks, lambda t: t.try_cast("bigint").isNull()), F.lit("out_of_range"))
    )


def basket_codes(items: Column) -> Column:
    """``array<bigint>`` of a valid basket's codes in scan order, repeats kept.

    The cast cannot fail on a valid basket; ``try_cast`` keeps it from
    raising if the optimizer evaluates it before the validity filter.
    """
    return F.transform(basket_tokens(items), lambda t: t.try_cast("bigint"))


def basket_item_set(items: Column) -> Column:
    """Ascending distinct ``array<bigint>`` of a valid basket's codes."""
    return F.array_sort(F.array_distinct(basket_codes(items)))


# ----------------------------------------------------------- friend lists
# A member id in a friend list: a decimal integer after trimming spaces.
MEMBER_ID = r"^-?[0-9]+\z"


def friend_ids(friends: Column) -> Column:
    """``array<bigint>`` of the valid ids of a comma-separated friend list; null for
    an id beyond bigint."""
    toks = F.transform(F.split(F.coalesce(friends, F.lit("")), ",", -1), lambda t: F.trim(t))
    good = F.filter(toks, lambda t: t.rlike(MEMBER_ID))
    return F.transform(good, lambda t: t.try_cast("bigint"))


# ------------------------------------------------------------ access logs
# Apache combined log format, anchored at both ends:
# client - - [dd/Mon/yyyy:HH:MM:SS +zone] "METHOD target PROTOCOL" status bytes "referrer" "agent"
COMBINED_LOG = (
    r'^([^ ]+) - - \[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] '
    r'"([^ ]+) ([^ ]+) ([^ ]+)" ([0-9]{3}) ([0-9]+|-) "([^"]*)" "([^"]*)"\z'
)
# Timestamp layout inside the brackets, with the numeric zone offset.
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def log_field(line: Column, name: str) -> Column:
    """One raw field of a line that matches ``COMBINED_LOG``; of no use for other lines.

    Spaces separate the fields before the referrer, and quotes the last two, so
    the pattern needn't be matched again.
    """
    parts = F.split(line, " ", 11)
    quoted = F.split(F.get(parts, 10), '"')
    fields = {
        "client": F.get(parts, 0),
        "stamp": F.substring(F.concat_ws(" ", F.get(parts, 3), F.get(parts, 4)), 2, 26),
        "method": F.substring(F.get(parts, 5), 2, 2**31 - 1),
        "target": F.get(parts, 6),
        "protocol": F.left(F.get(parts, 7), F.length(F.get(parts, 7)) - 1),
        "status": F.get(parts, 8),
        "bytes": F.get(parts, 9),
        "referrer": F.get(quoted, 1),
        "agent": F.get(quoted, 3),
    }
    return fields[name]


def log_bytes(line: Column) -> Column:
    """Response size of a combined-format line; null for ``-`` and beyond bigint."""
    return log_field(line, "bytes").try_cast("bigint")


def log_bytes_fit(line: Column) -> Column:
    """Whether the response size is ``-`` or fits a bigint."""
    return (log_field(line, "bytes") == "-") | log_bytes(line).isNotNull()


def log_event_time(line: Column) -> Column:
    """UTC event time of a combined-format line (local time minus zone)."""
    return F.try_to_timestamp(log_field(line, "stamp"), F.lit(LOG_TIME_FORMAT))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
