"""Strict text-to-type conversions used by the staging layer.

Every conversion turns the empty string into NULL first and then either
yields a typed value or fails the job with an error that names the column
and the offending text. The checks do not depend on the session's ANSI
setting: each one tries the cast and raises when a non-NULL input gives no
value, so bad input never turns silently into NULL.

Conversions are written as Spark SQL expression text. A whole staging
projection is then handed to the JVM in one ``selectExpr`` call, which
keeps plan construction cheap even for wide tables; the ``Column`` forms
below wrap the same text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of an ISO date or date-time: a date alone, or a date with 'T' or a
# space and a time, optionally with fractional seconds and a zone offset
# (the offset is dropped, not applied, by the timestamp_ntz cast).
ISO_TIMESTAMP_PATTERN = (
    r"^\s*\d{4}-\d{2}-\d{2}"
    r"([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?"
    r"(Z|[+-]\d{2}(:?\d{2})?)?\s*$"
)

# Decimal text as accepted for money and rounded integers: optional sign,
# digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def sql_string(value: str) -> str:
    """A Spark SQL string literal holding ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_name(column: str) -> str:
    """A back-quoted column reference."""
    return "`" + column.replace("`", "``") + "`"


def blank_to_null_sql(column: str) -> str:
    return f"nullif({sql_name(column)}, '')"


def _fail_sql(kind: str, column: str, text: str) -> str:
    message = sql_string(f"cannot convert {column} to {kind}: ")
    return f"CASE WHEN {text} IS NOT NULL THEN raise_error(concat({message}, {text})) END"


def _guarded(value: str, text: str, kind: str, column: str, pattern: str | None) -> str:
    if pattern is not None:
        value = f"CASE WHEN {text} RLIKE {sql_string(pattern)} THEN {value} END"
    return f"coalesce({value}, {_fail_sql(kind, column, text)})"


def strict_int_sql(column: str) -> str:
    """Integer literal, surrounding white space allowed; '40.0' fails."""
    t = blank_to_null_sql(column)
    return f"CAST({_guarded(f'try_cast({t} AS INT)', t, 'integer', column, None)} AS INT)"


def rounded_int_sql(column: str) -> str:
    """Decimal text rounded half away from zero: '40.5' gives 41, '-40.5' gives -41."""
    t = blank_to_null_sql(column)
    v = f"try_cast(try_cast({t} AS DECIMAL(38,0)) AS INT)"
    return f"CAST({_guarded(v, t, 'rounded integer', column, DECIMAL_PATTERN)} AS INT)"


def money_sql(column: str) -> str:
    """Decimal text rounded half away from zero to cents as decimal(10,2)."""
    t = blank_to_null_sql(column)
    v = f"try_cast({t} AS DECIMAL(10,2))"
    return f"CAST({_guarded(v, t, 'money', column, DECIMAL_PATTERN)} AS DECIMAL(10,2))"


def timestamp_ntz_sql(column: str) -> str:
    """Zone-less ISO date or date-time; a date alone is midnight."""
    t = blank_to_null_sql(column)
    v = f"try_cast({t} AS TIMESTAMP_NTZ)"
    return f"CAST({_guarded(v, t, 'timestamp', column, ISO_TIMESTAMP_PATTERN)} AS TIMESTAMP_NTZ)"


def accepted_sql(kind: str, column: str) -> str:
    """TRUE when non-empty text converts under ``kind``; NULL for NULL or empty text.

    Used by the cast audit to count rejected values without failing.
    """
    from orderlake import schemas as S

    t = blank_to_null_sql(column)
    if kind == S.STRICT_INT:
        ok = f"try_cast({t} AS INT) IS NOT NULL"
    elif kind == S.ROUNDED_INT:
        ok = f"({t} RLIKE {sql_string(DECIMAL_PATTERN)} AND try_cast(try_cast({t} AS DECIMAL(38,0)) AS INT) IS NOT NULL)"
    elif kind == S.MONEY:
        ok = f"({t} RLIKE {sql_string(DECIMAL_PATTERN)} AND try_cast({t} AS DECIMAL(10,2)) IS NOT NULL)"
    elif kind == S.TIMESTAMP:
        ok = f"({t} RLIKE {sql_string(ISO_TIMESTAMP_PATTERN)} AND try_cast({t} AS TIMESTAMP_NTZ) IS NOT NULL)"
    else:
        ok = "TRUE"
    return f"CASE WHEN {t} IS NOT NULL THEN {ok} END"


def conversion_sql(kind: str, column: str) -> str:
    """SQL text converting raw text column ``column`` by staging kind ``kind``."""
    from orderlake import schemas as S

    if kind == S.TEXT:
        return sql_name(column)
    if kind == S.BLANK_TO_NULL:
        return blank_to_null_sql(column)
    if kind == S.TIMESTAMP:
        return timestamp_ntz_sql(column)
    if kind == S.STRICT_INT:
        return strict_int_sql(column)
    if kind == S.ROUNDED_INT:
        return rounded_int_sql(column)
    if kind == S.MONEY:
        return money_sql(column)
    raise ValueError(f"unknown conversion kind: {kind}")


# Column forms, for use on any DataFrame column by name.
def blank_to_null(c: Column) -> Column:
    """Only the empty string becomes NULL; nothing is trimmed."""
    return F.nullif(c, F.lit(""))


def strict_int(column: str) -> Column:
    return F.expr(strict_int_sql(column))


def rounded_int(column: str) -> Column:
    return F.expr(rounded_int_sql(column))


def money(column: str) -> Column:
    return F.expr(money_sql(column))


def timestamp_ntz(column: str) -> Column:
    return F.expr(timestamp_ntz_sql(column))
