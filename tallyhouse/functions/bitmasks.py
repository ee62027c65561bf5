"""Activity bitmasks: one bit per recent day, with the most recent day in the most significant bit.

A day that is ``age`` days old has weight ``2 ** (top_bit - age)``. The bit string and bit count cover
the low 32 bits, so they include today with ``top_bit=31`` and start at yesterday with ``top_bit=32``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW_BITS = 32
_LOW_BITS = (1 << WINDOW_BITS) - 1


def day_bit_weight(age: Column, top_bit: int) -> Column:
    """Return the bit weight of a day ``age`` days old, or 0 if it is in the future or too old for the mask."""
    if not 0 <= top_bit <= 62:
        raise ValueError(
            "top_bit must lie between 0 and 62 to fit a signed 64-bit integer."
        )
    return F.when(
        age.between(0, top_bit), shift_mask(F.lit(1 << top_bit).cast("long"), age)
    ).otherwise(0)


def shift_mask(mask: Column, days: Column) -> Column:
    """Shift ``mask`` right by ``days`` inactive days, capped at 63 because Spark wraps shifts of 64 or more."""
    return F.call_function("shiftright", mask, F.least(days, F.lit(63)))


def datelist_to_int(dates: Column, as_of: Column, top_bit: int) -> Column:
    """Encode each row's array of dates as a bitmask."""
    return F.aggregate(
        dates,
        F.lit(0).cast("long"),
        lambda mask, day: mask.bitwiseOR(
            day_bit_weight(F.datediff(as_of, day), top_bit)
        ),
    )


def to_bit_string(mask: Column) -> Column:
    """Format the low 32 bits as a binary string, most recent day first."""
    return F.lpad(F.bin(mask.bitwiseAND(_LOW_BITS)), WINDOW_BITS, "0")


def count_bits(mask: Column) -> Column:
    """Count the set bits among the low 32 bits, matching ``to_bit_string``."""
    return F.bit_count(mask.bitwiseAND(_LOW_BITS))


def count_active_days(mask: Column, ages: range, top_bit: int) -> Column:
    """Count the active days in the mask whose age is in ``ages``."""
    return F.bit_count(mask.bitwiseAND(sum(1 << (top_bit - age) for age in ages)))
