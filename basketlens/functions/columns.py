"""Column expressions shared by the operators.

Every function returns a ``pyspark.sql.Column`` built from Spark SQL
built-ins, so it stays inside whole-stage code generation and carries no
Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sale-time text formats accepted on invoice lines, with the regular
# expression that recognises each one.
ISO_TS_FORMAT = "yyyy-MM-dd HH:mm:ss"
ISO_TS_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
US_TS_FORMAT = "M/d/yyyy H:mm"
US_TS_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}$"

MICROS_PER_DAY = 86_400_000_000

# Money is carried as an exact decimal so that sums and ranks on revenue do
# not depend on the order in which partitions are added up.
MONEY = "decimal(18,4)"
MONEY_SUM = "decimal(38,4)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def customer_id_from_text(c: str | Column) -> Column:
    """Customer number from its text form; null is a missing customer."""
    return whole_number(c)


def whole_number(c: str | Column) -> Column:
    """Whole number from its text form.

    The text is trimmed; ``'14530'`` and ``'14530.0'`` both give 14530.
    Null, blank, non-numeric or fractional text gives null.
    """
    txt = F.trim(_col(c))
    dec = txt.try_cast("decimal(38,6)")
    # The cast rounds: a fraction is seen in the text alone.
    fraction = txt.rlike(r"^[+-]?\d*\.\d*[1-9]\d*$")
    return F.when(~fraction & (dec == F.floor(dec)), dec.try_cast("bigint"))


def customer_id_from_float(c: str | Column) -> Column:
    """Customer number stored as a float: whole values only; NaN is missing."""
    x = _col(c)
    return F.when(~F.isnan(x) & (x == F.floor(x)), x.try_cast("bigint"))


def parse_invoice_ts(c: str | Column, label: str = "invoice_date") -> Column:
    """Naive sale time from ``YYYY-MM-DD HH:MM:SS`` or ``M/D/YYYY H:MM`` text.

    Null stays null. Text in neither format stops the job with an error
    that quotes the offending value.
    """
    x = _col(c)
    return (
        F.when(x.isNull(), F.lit(None).cast("timestamp_ntz"))
        .when(x.rlike(ISO_TS_PATTERN), F.to_timestamp_ntz(x, F.lit(ISO_TS_FORMAT)))
        .when(x.rlike(US_TS_PATTERN), F.to_timestamp_ntz(x, F.lit(US_TS_FORMAT)))
        .otherwise(
            F.raise_error(F.concat(F.lit(f"{label} text in neither accepted format: "), x))
            .cast("timestamp_ntz")
        )
    )


def ntz_literal(value) -> Column:
    """A naive timestamp literal, independent of any session or driver
    time zone (built from its text form)."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def elapsed_days(start: str | Column, end: str | Column) -> Column:
    """Whole 24-hour days from ``start`` to ``end``, floored (negative when
    ``end`` is earlier)."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint")


def days_before(ts: str | Column, days: int) -> Column:
    """``ts`` minus a whole number of 24-hour days."""
    return _col(ts) - F.make_dt_interval(F.lit(days))


def days_after(ts: str | Column, days: int) -> Column:
    return _col(ts) + F.make_dt_interval(F.lit(days))


def round_half_even(c: str | Column, places: int) -> Column:
    """Round a double to ``places`` decimals by scaling and rounding half to
    even, the way a float ``round`` does (0.25 -> 0.2, 0.545 -> 0.55)."""
    scale = float(10 ** places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def quintile_score(rank: str | Column, n: str | Column, bins: int = 5) -> Column:
    """Equal-count bin 1..bins of a 1-based rank among ``n`` rows.

    Rank r of n lands in ``greatest(1, floor((bins (r-1) + n - 2) / (n - 1)))``,
    the bin an equal-frequency cut of the ranks assigns; a single row gets 1.
    """
    r = _col(rank).cast("bigint")
    total = _col(n).cast("bigint")
    raw = F.floor((F.lit(bins) * (r - 1) + total - 2) / (total - 1))
    return F.when(total <= 1, F.lit(1)).otherwise(F.greatest(F.lit(1), raw)).cast("int")


def is_weekend(ts: str | Column) -> Column:
    """True on Saturday and Sunday, false for a missing time."""
    return F.coalesce(F.weekday(_col(ts)) >= 5, F.lit(False))


def safe_divide(num: str | Column, den: str | Column) -> Column:
    """Double division that yields null for a zero divisor."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def seeded_order_key(key: str | Column, seed: int, salt: str) -> Column:
    """Pseudo-random but reproducible sort key for a row.

    It depends only on the key value, the seed and a salt, never on
    partitioning or row order: the first 15 hex digits of
    ``md5('<salt>:<seed>:<key>')`` read as a number.
    """
    text = F.concat(F.lit(f"{salt}:{seed}:"), _col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")
