"""Scalar column functions.

Each returns a ``Column`` built only from Spark SQL built-ins, so Catalyst can fold,
push down and code-generate it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from adshelf.schemas import MAX_ID_LENGTH, METRIC_DECIMALS

# A finite decimal number in plain or exponent form: digits with an optional point
# and fraction, an optional sign and an optional exponent. No white space, no
# 'NaN' or 'Infinity', no type suffix.
DECIMAL_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# A day written YYYY-MM-DD, optionally with a time and a zone.
ISO_MOMENT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?\z"

# A calendar day written YYYY-MM-DD, optionally followed by a midnight time.
STAGED_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def click_flag(type_col: Column | str = "type") -> Column:
    """1 when the ad row is exactly a click, else 0.

    NULL, 'CLICK', 'click ' (trailing space), '' and any other value are
    non-clicks; a null-safe comparison keeps NULL types in the denominator of a CTR.
    """
    return _col(type_col).eqNullSafe(F.lit("click")).cast("int")


def round_metric(metric: Column | str, decimals: int = METRIC_DECIMALS) -> Column:
    """Round a double to ``decimals`` places the way Python's ``round`` does.

    Python rounds the exact binary value and sends exact halves to even.
    ``format_number`` rounds the same way on the JVM (its grouping commas are
    removed before the text is read back), whereas
    ``round`` and ``bround`` round the shortest decimal form and differ on values
    such as 0.123455. One value formats wrongly: a magnitude of exactly half the
    last place (5e-06 for five places) comes out as zero instead of one unit.
    NaN stays NaN, infinities become NULL.
    """
    m = _col(metric)
    formatted = F.regexp_replace(F.format_number(m, decimals), ",", "").try_cast("double")
    half = 0.5 * 10.0 ** (-decimals)
    unit = 10.0 ** (-decimals)
    return (
        F.when(m.isNull(), F.lit(None).cast("double"))
        .when(F.isnan(m), F.lit(float("nan")))
        .when(m == F.lit(half), F.lit(unit))
        .when(m == F.lit(-half), F.lit(-unit))
        .otherwise(formatted)
    )


def parse_metric(text: Column | str) -> Column:
    """Parse metric text as a finite double, NULL when it is not a decimal number.

    Accepts plain and exponent forms ('0.5', '12', '1e-3'); rejects NULL, empty,
    'abc', 'NaN', 'Infinity' and numbers too large for a double.
    """
    t = _col(text)
    value = F.when(t.rlike(DECIMAL_NUMBER), t.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def parse_staged_date(text: Column | str) -> Column:
    """Parse a staged date: 'YYYY-MM-DD' or 'YYYY-MM-DD 00:00:00' to a date.

    Anything else, including impossible days such as 2025-02-30, gives NULL.
    """
    t = _col(text)
    return F.when(t.rlike(STAGED_DAY), F.substring(t, 1, 10).try_cast("date"))


def parse_date(text: Column | str, formats: tuple[str, ...] = ()) -> Column:
    """Parse date or timestamp text to a date, NULL when nothing matches.

    ISO forms ('2024-11-26', '2024-11-26 00:00:00', '2024-11-26T08:00:00') are
    always accepted; each of ``formats`` (Spark datetime patterns such as
    'MM/dd/yyyy') is tried after them, in order. Impossible days give NULL.
    """
    t = _col(text)
    candidates = [F.when(t.rlike(ISO_MOMENT), F.substring(t, 1, 10).try_cast("date"))] + [F.try_to_timestamp(t, F.lit(fmt)).cast("date") for fmt in formats]
    return F.coalesce(*candidates)


def is_long(c: Column | str, limit: int = MAX_ID_LENGTH) -> Column:
    """True when a non-NULL string is longer than the store accepts."""
    return F.coalesce(F.length(_col(c)) > F.lit(limit), F.lit(False))


def has_long_id(*cols: str, limit: int = MAX_ID_LENGTH) -> Column:
    """True when any of ``cols`` is longer than the store accepts."""
    out = F.lit(False)
    for c in cols:
        out = out | is_long(c, limit)
    return out


def untrimmed(c: Column | str) -> Column:
    """True when a non-NULL string has leading or trailing white space."""
    s = _col(c)
    return F.coalesce(s.rlike(r"^\s|\s$"), F.lit(False))


def next_day_label(ds: dt.date) -> dt.date:
    """The label date of the daily run for day ``ds``: a run for a day is labelled
    with the next day (the day its lists are served)."""
    return ds + dt.timedelta(days=1)
