"""Epoch normalisation and bar bucketing as Column expressions.

Trade files carry epochs of 13 digits (ms), 16 (µs) or 19 (ns).  Everything
is normalised to integer microseconds so that bucketing and ordering stay
exact (no floating point on 19-digit values).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MILLI = 1_000
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# Offset that maps any BIGINT id onto [0, 2^64) inside the order key.
_ID_OFFSET = 9223372036854775808
_KEY_SCALE = 100000000000000000000  # 10^20, larger than any shifted id


def epoch_digits(col: Column) -> Column:
    """Number of decimal digits of an integer epoch (sign ignored)."""
    return F.length(F.abs(col).cast("string"))


def _exact_div(col: Column, divisor: Column) -> Column:
    """Floor division of a BIGINT by a power of ten, exact for 19-digit values."""
    return F.floor(col.cast("decimal(20,0)") / divisor.cast("decimal(20,0)")).cast("bigint")


def epoch_to_micros(col: Column) -> Column:
    """Epoch of any precision to integer microseconds.

    Values of at most 13 digits are milliseconds (seconds are not scaled up);
    longer values are divided by ``10^(digits-13)`` keeping the fraction,
    which to the microsecond is a multiply (14, 15 digits) or an exact floor
    division (more than 16 digits).
    """
    d = epoch_digits(col)
    scale_up = F.pow(F.lit(10), F.lit(16) - d).cast("bigint")
    scale_down = F.pow(F.lit(10), d - F.lit(16)).cast("bigint")
    return (F.when(d <= 13, col * MICROS_PER_MILLI)
            .when(d <= 16, col * scale_up)
            .otherwise(_exact_div(col, scale_down)))


def micros_to_ts(col: Column) -> Column:
    return F.timestamp_micros(col)


def ts_to_micros(col: Column) -> Column:
    return F.unix_micros(col.cast("timestamp"))


def floor_micros(col: Column, width: int) -> Column:
    """Start of the ``width``-µs bucket holding ``col`` (floor alignment)."""
    return col - F.pmod(col, F.lit(width))


def nearest_micros(col: Column, width: int) -> Column:
    """Nearest multiple of ``width`` µs, halves to the even multiple."""
    rem = F.pmod(col, F.lit(width))
    base = col - rem
    half = width // 2
    up = (rem > half) | ((rem == half) & (F.pmod(base / width, F.lit(2)) == 1))
    return F.when(up, base + width).otherwise(base)


def order_key(ts_micros: Column, trade_id: Column) -> Column:
    """Single DECIMAL(38,0) key ordering trades by (time, id).

    A scalar key keeps ``min_by``/``max_by`` in hash aggregation with a
    map-side partial step; a struct key would force sort aggregation.
    """
    scale = F.expr(f"CAST({_KEY_SCALE} AS DECIMAL(38,0))")
    shifted = trade_id.cast("decimal(38,0)") + F.expr(f"CAST({_ID_OFFSET} AS DECIMAL(38,0))")
    return (ts_micros.cast("decimal(38,0)") * scale + shifted).cast("decimal(38,0)")


def key_micros(key: Column) -> Column:
    return F.floor(key / F.expr(f"CAST({_KEY_SCALE} AS DECIMAL(38,0))")).cast("bigint")


def key_id(key: Column) -> Column:
    scale = F.expr(f"CAST({_KEY_SCALE} AS DECIMAL(38,0))")
    t = F.floor(key / scale).cast("decimal(38,0)")
    return (key - t * scale - F.expr(f"CAST({_ID_OFFSET} AS DECIMAL(38,0))")).cast("bigint")
