"""Strict string parsers. Any value that does not match a documented format is parsed as null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat_ws,
    find_in_set,
    inline,
    lit,
    rint,
    struct,
    trim,
    when,
)

from voltfare.functions.clock import DAY_NAMES
from voltfare.functions.numeric import finite

MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

_INTEGER = r"\A\d{1,18}\z"
_NUMBER = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_YEAR = r"(?!0000)\d{4}"
# Mon, 26 Feb 2024 08:15:03 GMT
_HTTP_TIME = rf"\A(?:{'|'.join(DAY_NAMES)}), \d\d (?:{'|'.join(MONTH_NAMES)}) {_YEAR} \d\d:\d\d:\d\d GMT\z"
# 2024-02-26 08:15:03, with a space or T, and optionally Z or an offset such as +05:30
_ISO_TIME = (
    rf"\A{_YEAR}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
)
_ISO_LENGTH = len("2024-02-26 08:15:03")


def parse_integer(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits as a bigint, ignoring surrounding spaces."""
    text = trim(text)
    return when(text.rlike(_INTEGER), text.try_cast("long"))


def parse_number(text: Column) -> Column:
    """Parse a finite number with optional sign, fraction and exponent. A plain cast would also accept '7d' or 'NaN'."""
    text = trim(text)
    return when(text.rlike(_NUMBER), finite(text.try_cast("double")))


def parse_count(text: Column) -> Column:
    """Parse a whole number as an int, accepting spreadsheet-style values such as '12.0'."""
    number = parse_number(text)
    return when(number == rint(number), number.try_cast("int"))


def parse_utc_time(text: Column) -> Column:
    """Parse an HTTP-style or ISO timestamp as UTC wall-clock time. Values without a time zone are assumed to be UTC."""
    text = trim(text)
    return when(text.rlike(_HTTP_TIME), _parse_http_time(text)).when(
        text.rlike(_ISO_TIME), _parse_iso_time(text)
    )


def pushdown_barrier(**columns: Column) -> Column:
    """Block predicate pushdown by wrapping the columns in a generator that emits one row per input row.

    Spark pushes a filter below the projection that computes its input, which would re-parse the text for every
    column reference. It does not push filters through a generator.
    """
    return inline(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )


def _parse_http_time(text: Column) -> Column:
    day, month_name, year, time_of_day = (
        text.substr(*span) for span in ((6, 2), (9, 3), (13, 4), (18, 8))
    )
    month = find_in_set(month_name, lit(",".join(MONTH_NAMES)))
    return concat_ws(
        " ", concat_ws("-", year, month.cast("string"), day), time_of_day
    ).try_cast("timestamp_ntz")


def _parse_iso_time(text: Column) -> Column:
    local_time = text.substr(1, _ISO_LENGTH).try_cast("timestamp_ntz")
    offset = text.substr(_ISO_LENGTH + 1, len("+05:30"))
    return when(offset.isin("", "Z"), local_time).otherwise(
        local_time - offset.try_cast("interval hour to minute")
    )
