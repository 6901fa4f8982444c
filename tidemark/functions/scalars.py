"""Scalar Column functions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Spark runs with ANSI mode on, hence the ``try_`` variants
wherever an input may be dirty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction.  Text such
# as "nan", "N/A", "-", "" or "1.2.3" does not match and parses to null.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
ANY_DECIMAL = PLAIN_DECIMAL[:-1] + r"([eE][+-]?[0-9]+)?$"
PLAIN_INTEGER = r"^[+-]?[0-9]+$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_usable_price(c: str | Column) -> Column:
    """True for a non-null, non-NaN, strictly positive number."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c) & (c > 0)


def nan_to_null(c: str | Column) -> Column:
    c = col(c)
    return F.when(~F.isnan(c), c)


def mid_price(bid: str | Column, ask: str | Column, digits: int = 5) -> Column:
    """(ask + bid) / 2 rounded half-to-even at ``digits`` decimals.

    Rounding works on the scaled binary value, ``rint(x * 10^d) / 10^d``,
    which is how NumPy rounds; Spark's ``round``/``bround`` round the decimal
    expansion instead and disagree on many half-way mids.
    """
    scale = float(10 ** digits)
    return F.rint((col(ask) + col(bid)) / 2.0 * F.lit(scale)) / F.lit(scale)


def spread(bid: str | Column, ask: str | Column) -> Column:
    return F.abs(col(ask) - col(bid))


def safe_divide(n: str | Column, d: str | Column) -> Column:
    """n / d, 0.0 when d is zero; a missing operand stays missing."""
    n, d = col(n), col(d)
    return F.when(n.isNull() | d.isNull(), F.lit(None).cast("double")).when(
        d == 0, F.lit(0.0)
    ).otherwise(n / d)


def parse_decimal(c: str | Column) -> Column:
    """Text to double when it is a plain decimal number, else null."""
    c = F.trim(col(c))
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast("double"))


def parse_number(c: str | Column) -> Column:
    """Text to a finite double, exponents allowed; anything else is null."""
    c = F.trim(col(c))
    value = F.when(c.rlike(ANY_DECIMAL), c.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def parse_integer(c: str | Column, to: str = "bigint") -> Column:
    c = F.trim(col(c))
    return F.when(c.rlike(PLAIN_INTEGER), c.try_cast(to))


def coerce_numeric(c: str | Column, strict: bool = False, to: str = "double") -> Column:
    """Cast text to a number; ``strict`` raises on bad input, else null."""
    return col(c).cast(to) if strict else col(c).try_cast(to)


#: Seconds since 1970 of the years 1 to 9999.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def from_epoch_ms(c: str | Column) -> Column:
    """Timestamp of epoch milliseconds; null outside the years 1 to 9999, which would end the job."""
    return F.when(col(c).between(1000 * FIRST_SECOND, 1000 * LAST_SECOND), F.timestamp_millis(col(c)))


def from_epoch_s(c: str | Column) -> Column:
    """As :func:`from_epoch_ms`, for seconds."""
    return F.when(col(c).between(FIRST_SECOND, LAST_SECOND), F.timestamp_seconds(col(c)))


def to_epoch_ms(c: str | Column) -> Column:
    return F.unix_millis(col(c))


def compose_code(ticker: str | Column, suffix: str) -> Column:
    """``TICKER.suffix`` with the ticker upper-cased; ``suffix`` is a literal."""
    return F.concat(F.upper(col(ticker)), F.lit("."), F.lit(suffix))


def code_ticker(code: str | Column) -> Column:
    """Text before the first '.', upper-cased."""
    return F.upper(F.substring_index(col(code), ".", 1))


def code_suffix(code: str | Column) -> Column:
    """Text after the first '.', null when there is none."""
    c = col(code)
    pos = F.instr(c, ".")
    return F.when(pos > 0, c.substr(pos + 1, F.length(c)))
