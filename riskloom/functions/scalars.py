"""Column expressions shared by the jobs.

Each helper pins down one semantic detail once, so that every job agrees on it:
which time texts are valid, how whole days are counted, how rounding breaks ties.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid time text: date, 'T', time, optional fraction of a second, then Z or a +HH:MM / -HH:MM offset.
ISO_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"

MICROS_PER_DAY = 86_400_000_000


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(text: str | Column) -> Column:
    """ISO-8601 text with a Z or numeric offset to a UTC timestamp; anything else gives null.

    The pattern check keeps lenient layouts (a bare date, a space instead of 'T') out; the
    cast then reads the offset, keeps the fraction to the microsecond and rejects impossible
    calendar values such as 30 February.
    """
    t = col_of(text)
    return F.when(t.rlike(ISO_TIME_PATTERN), t.try_cast("timestamp"))


def as_instant(ts: str | Column) -> Column:
    """A timestamp column of either flavour as a session-zone (UTC) timestamp."""
    return col_of(ts).cast("timestamp")


def whole_days(start: str | Column, end: str | Column) -> Column:
    """Elapsed time from start to end in whole 24-hour days, rounded toward negative infinity."""
    diff = F.unix_micros(as_instant(end)) - F.unix_micros(as_instant(start))
    # Whole numbers throughout: a quotient of doubles is a day off over some centuries.
    day = F.lit(MICROS_PER_DAY)
    return F.call_function("div", diff - F.pmod(diff, day), day)


def nan_to_null(c: str | Column) -> Column:
    """NaN is a missing value throughout the project, so it becomes SQL NULL on the way in."""
    x = col_of(c)
    return F.when(~F.isnan(x), x)


def round_half_even(c: str | Column, places: int) -> Column:
    """Round to `places` decimals with ties to the even digit (0.125 -> 0.12).

    Works on the binary value, as NumPy and DuckDB do: rint(x * 10^places) / 10^places.
    """
    scale = float(10**places)
    return F.rint(col_of(c).cast("double") * F.lit(scale)) / F.lit(scale)


def signed_log(c: str | Column) -> Column:
    """sign(x) * ln(1 + |x|): keeps the sign and order, compresses heavy tails."""
    x = nan_to_null(col_of(c).cast("double"))
    return F.signum(x) * F.log1p(F.abs(x))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, null when the denominator is 0 or null."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def ratio_or_zero(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, 0 when the denominator is 0."""
    return F.coalesce(safe_ratio(num, den), F.lit(0.0))
