"""Column expressions that turn the raw text of marketplace exports into typed values.

Every function here takes and returns a ``Column`` built only from Spark's built-in
functions, so parsing stays inside whole-stage code generation and never leaves the JVM.
Unparseable text becomes NULL instead of raising, which keeps one bad cell from failing a
whole job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(12,4)"
ROUNDED_MONEY = "decimal(18,2)"

# White space the way Python's str.strip sees it in these exports (Spark's trim only
# removes spaces).
_SPACE = " \t\n\r\x0b\x0c"
# White space and dollar signs at either end of a money cell.
_EDGE_MONEY = r"^[\s$]+|[\s$]+$"
_ISO_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{6})?$"
_US_TIME = r"(?i)^(\d{1,2}/\d{1,2}/\d{4}) (\d{1,2}):(\d{2}):(\d{2}) (AM|PM)$"


def strip(col: Column | str) -> Column:
    """Remove white space (spaces, tabs, line breaks) from both ends of a string."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(_SPACE))


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_money(col: Column | str, dtype: str = MONEY) -> Column:
    """'$4.50', '4.50$', ' 0.37 ' or '$-3.10' to a decimal; empty or non-numeric text gives NULL."""
    return _try_cast(F.regexp_replace(_c(col), _EDGE_MONEY, ""), dtype)


def _try_cast(col: Column, dtype: str) -> Column:
    return col.try_cast(dtype)


def parse_units(col: Column | str) -> Column:
    """Quantity text to a whole number: trimmed, read as a decimal and truncated toward zero.

    '4.0' gives 4, '1.5' gives 1, '-1' gives -1; empty, 'x2' or NULL give NULL.
    """
    return _try_cast(_try_cast(strip(col), "decimal(38,10)"), "bigint")


def normalize_lot(col: Column | str) -> Column:
    """Raw lot text to the lot number it stands for.

    Trim white space, remove every backslash, keep the text before the first '.', and read
    it as an integer. Empty text, 'nan' in any case and NULL mean lot 0; any other
    unreadable text gives NULL. '101.0' is 101, '0\\' is 0, ' 7 ' is 7.
    """
    text = F.substring_index(F.regexp_replace(strip(col), r"\\", ""), ".", 1)
    return (
        F.when(_c(col).isNull(), F.lit(0))
        .when((text == "") | (F.lower(text) == "nan"), F.lit(0))
        .otherwise(_try_cast(text, "int"))
    )


def _iso_time(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss', with or without six digits of a second, as it stands on the clock.

    Spark's own parsing by pattern goes through the session's time zone, where some clock
    times do not exist, so times are cast from ISO text instead.
    """
    return F.when(text.rlike(_ISO_TIME), _try_cast(text, "timestamp_ntz"))


def _us_time(text: Column) -> Column:
    """'M/d/yyyy h:mm:ss AM' as it stands on the clock."""
    day, hour, minute, second, half = (F.regexp_extract(text, _US_TIME, i) for i in range(1, 6))
    hour = _try_cast(hour, "int")
    on_24 = hour % 12 + F.when(F.upper(half) == "PM", 12).otherwise(0)
    clock = F.concat_ws(":", F.lpad(on_24.cast("string"), 2, "0"), minute, second)
    iso = F.concat(F.try_to_date(day, "M/d/yyyy").cast("string"), F.lit(" "), clock)
    return F.when(hour.between(1, 12), _try_cast(iso, "timestamp_ntz"))


def parse_day(col: Column | str) -> Column:
    """Ledger date text to a date: 'yyyy-MM-dd', 'yyyy-MM-dd HH:mm:ss.SSSSSS' or 'M/d/yyyy'."""
    c = _c(col)
    return F.coalesce(
        F.try_to_date(c, "yyyy-MM-dd"),
        F.to_date(F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSS"))),
        F.try_to_date(c, "M/d/yyyy"),
    )


def parse_iso_day(col: Column | str) -> Column:
    """Strict 'yyyy-MM-dd' date text; anything else gives NULL."""
    return F.try_to_date(_c(col), "yyyy-MM-dd")


def parse_run_time(col: Column | str) -> Column:
    """Run-log timestamp text in any of its four spellings to a timestamp without time zone."""
    c = _c(col)
    return F.coalesce(_iso_time(c), _us_time(c), F.try_to_date(c, "M/d/yyyy").cast("timestamp_ntz"))


def parse_release_time(col: Column | str) -> Column:
    """Set release text such as '4/19/2024 12:00:00 AM' to a timestamp without time zone."""
    return _us_time(_c(col))
