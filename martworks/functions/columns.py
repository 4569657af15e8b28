"""Column helpers: packed strings, decimal commas, dates and JSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

#: Text layout of event and delivery times: seconds with an optional fraction of up to six digits.
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_part(col, pattern: str, index: int, to: DataType | str | None = None) -> Column:
    """Part ``index`` (from 1) of ``col`` split on the regex ``pattern``.

    A missing part is NULL instead of an error, and with ``to`` the part is
    converted with ``try_cast`` so that text that does not convert is NULL.
    """
    part = F.try_element_at(F.split(_col(col), pattern), F.lit(index))
    if to is None:
        return part
    return part.try_cast(to)


def decimal_comma(col, to: DataType | str = "double") -> Column:
    """Number written with a decimal comma (``-33,8688``) as a number."""
    return F.regexp_replace(_col(col), ",", ".").try_cast(to)


def parse_timestamp(col, fmt: str = TIMESTAMP_TEXT) -> Column:
    """Text to timestamp; text that does not match ``fmt`` gives NULL."""
    return F.try_to_timestamp(_col(col), F.lit(fmt))


def full_days_between(start, end) -> Column:
    """Whole 24-hour days from ``start`` to ``end`` (truncated towards zero);
    NULL when either is NULL.  Unlike ``datediff`` this ignores calendar days."""
    micros = F.unix_micros(_col(end).cast("timestamp")) - F.unix_micros(_col(start).cast("timestamp"))
    return (micros / F.lit(MICROS_PER_DAY)).cast("long").cast("int")


def seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    micros = F.unix_micros(_col(end).cast("timestamp")) - F.unix_micros(_col(start).cast("timestamp"))
    return F.floor(micros / F.lit(1_000_000)).cast("long")


def day_id(col) -> Column:
    """Calendar day as the integer ``yyyymmdd``."""
    return F.date_format(_col(col), "yyyyMMdd").cast("int")


def week_start(col) -> Column:
    """Monday on or before the day."""
    return F.date_trunc("week", _col(col)).cast("date")


def month_start(col) -> Column:
    """First day of the month."""
    return F.trunc(_col(col), "month")


def time_of_day(col) -> Column:
    """``HH:mm:ss`` with the fraction dropped."""
    return F.date_format(_col(col), "HH:mm:ss")


def local_time(ts, zone) -> Column:
    """UTC timestamp shown as wall-clock time in the IANA ``zone``; NULL when
    either is NULL."""
    return F.when(_col(zone).isNotNull() & _col(ts).isNotNull(), F.from_utc_timestamp(_col(ts), _col(zone)))


def null_columns(names: list[str]) -> Column:
    """Names of the NULL columns among ``names``, in the given order."""
    return F.array_compact(F.array(*[F.when(F.col(n).isNull(), F.lit(n)) for n in names]))


def any_null(names: list[str]) -> Column:
    """True when at least one of ``names`` is NULL."""
    cond = F.lit(False)
    for n in names:
        cond = cond | F.col(n).isNull()
    return cond


def all_present(names: list[str]) -> Column:
    """True when none of ``names`` is NULL."""
    return ~any_null(names)


def json_array_elements(col, element_schema: DataType | str) -> Column:
    """JSON array text as an array of typed elements (NULL when it does not
    parse); combine with ``posexplode`` or ``inline`` to get one row per element."""
    from pyspark.sql.types import ArrayType, StructType

    if isinstance(element_schema, str):
        return F.from_json(_col(col), f"array<{element_schema}>")
    return F.from_json(_col(col), ArrayType(element_schema) if isinstance(element_schema, StructType) else element_schema)


def to_json_row(*cols) -> Column:
    """Columns as one JSON object text, e.g. for a topic value."""
    return F.to_json(F.struct(*[_col(c) for c in cols]))


def timestamp_literal(value) -> Column:
    """A date, datetime or text as a timestamp literal read in the session
    time zone (Python ``datetime`` literals would be read in the local zone
    of the Python process instead)."""
    import datetime as _dt

    if isinstance(value, Column):
        return value.cast("timestamp")
    if isinstance(value, _dt.datetime):
        text = value.replace(tzinfo=None).isoformat(sep=" ") if value.tzinfo is None else \
            value.astimezone(_dt.timezone.utc).replace(tzinfo=None).isoformat(sep=" ") + "+00:00"
    elif isinstance(value, _dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp")
