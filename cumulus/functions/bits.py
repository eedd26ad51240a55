"""Activity bitmaps: a date list folded into a 32-bit window held in a LONG."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW_DAYS = 32

# Masks over a 32-day bitmap whose bit 31 is the as-of day.
LAST_7_DAYS_MASK = 0xFE000000
PREVIOUS_7_DAYS_MASK = 0x01FC0000
AS_OF_DAY_MASK = 0x80000000


def datelist_bits(
    dates: Column | str, as_of: Column, width: int = WINDOW_DAYS, include_today: bool = True
) -> Column:
    """Bitmap of the dates lying 0..width-1 days before ``as_of``.

    Bit ``width - 1 - d`` is set for a date ``d`` days before ``as_of``, so the
    as-of day is the highest bit.  Older and future dates add nothing.  The fold
    uses OR, so repeated dates are harmless.  Runs per row: no shuffle.

    ``include_today=False`` shifts the window back a day: bit ``width - d`` for
    dates 1..width days before ``as_of``, leaving the as-of day out.
    """
    col = F.col(dates) if isinstance(dates, str) else dates
    lo, hi = (0, width) if include_today else (1, width + 1)
    top = width - 1 if include_today else width
    in_window = F.filter(
        col, lambda d: (F.datediff(as_of, d) >= lo) & (F.datediff(as_of, d) < hi)
    )
    one = F.lit(1).cast("long")
    return F.aggregate(
        F.coalesce(in_window, F.array().cast("array<date>")),
        F.lit(0).cast("long"),
        lambda acc, d: acc.bitwiseOR(
            F.call_function("shiftleft", one, F.lit(top) - F.datediff(as_of, d))
        ),
    )


def bit_count_masked(bits: Column | str, mask: int) -> Column:
    """Number of set bits of ``bits AND mask`` as an INT."""
    col = F.col(bits) if isinstance(bits, str) else bits
    return F.bit_count(col.bitwiseAND(F.lit(mask).cast("long"))).cast("int")
