"""Time conversions as native column expressions.

Epoch values are seconds held as DOUBLE.  Text times are naive UTC ISO text
``YYYY-MM-DDTHH:MM:SS.ffffff`` with the fraction left out when it is zero.
The session time zone must be UTC (see ``encore.session.ensure_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds that map to years 0001..9999; outside this range an instant
# cannot be represented, so conversions give NULL instead of failing.
MIN_EPOCH_SECONDS = -62135596800.0
MAX_EPOCH_SECONDS = 253402300799.0


def _in_range(seconds: Column) -> Column:
    return (seconds >= F.lit(MIN_EPOCH_SECONDS)) & (seconds <= F.lit(MAX_EPOCH_SECONDS))


def after_epoch(seconds: Column) -> Column:
    """True for a representable instant after the epoch.

    Spark orders NaN above every number, so the upper bound also refuses it.
    """
    return (seconds > 0) & (seconds <= F.lit(MAX_EPOCH_SECONDS))


def epoch_to_instant(seconds: Column) -> Column:
    """Epoch seconds to a TIMESTAMP, truncated to the microsecond."""
    micros = F.floor(seconds * F.lit(1_000_000)).cast("bigint")
    return F.when(_in_range(seconds), F.timestamp_micros(micros))


def epoch_to_instant_rounded(seconds: Column) -> Column:
    """Epoch seconds to a TIMESTAMP, rounded half-even to the microsecond.

    The whole seconds and the fraction are split before scaling, so the
    rounding sees the exact fraction of the double, as ``datetime`` does.
    """
    whole = F.floor(seconds)
    frac_micros = F.bround((seconds - whole) * F.lit(1_000_000), 0)
    micros = (whole.cast("bigint") * F.lit(1_000_000) + frac_micros.cast("bigint"))
    return F.when(_in_range(seconds), F.timestamp_micros(micros))


def iso_text(ts: Column) -> Column:
    """TIMESTAMP to naive UTC ISO text, fraction omitted when zero."""
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    return F.when(frac == 0, base).otherwise(
        F.concat(base, F.lit("."), F.lpad(frac.cast("string"), 6, "0"))
    )


def parse_utc_text(text: Column) -> Column:
    """ISO text read as a UTC TIMESTAMP; NULL when it does not parse."""
    return text.try_cast("timestamp")


def utc_hour(ts: Column) -> Column:
    """UTC hour 0..23 of a TIMESTAMP, as BIGINT."""
    return F.hour(ts).cast("bigint")


def utc_day(seconds: Column) -> Column:
    """UTC calendar day of epoch seconds, as DATE."""
    return F.to_date(epoch_to_instant(seconds))


def minute_of(ts: Column) -> Column:
    """TIMESTAMP truncated to its minute."""
    return F.date_trunc("minute", ts)
