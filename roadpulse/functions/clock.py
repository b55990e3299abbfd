"""Timestamp arithmetic that is independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    dayofweek,
    expr,
    floor,
    format_string,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    translate,
    unix_micros,
    unix_seconds,
    when,
)

from roadpulse.schemas import SLOT_DURATION

EPOCH = datetime.fromtimestamp(0, UTC)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def epoch_micros(time: datetime) -> int:
    return to_micros(time - EPOCH)


def to_interval_string(duration: timedelta) -> str:
    """Format `duration` as an interval string for windows and watermarks."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def floor_time(ts: Column | str, step: timedelta) -> Column:
    """Round `ts` down to a multiple of `step` from the epoch. Also handles timestamps before 1970."""
    ts_micros = unix_micros(ts)
    return timestamp_micros(ts_micros - pmod(ts_micros, lit(to_micros(step))))


def floor_to_slot(ts: Column | str) -> Column:
    return floor_time(ts, SLOT_DURATION)


def shift_timestamp(ts: Column | str, offset: timedelta) -> Column:
    return timestamp_micros(unix_micros(ts) + to_micros(offset))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def time_id_sort_key(ts_col: str, id_col: str) -> Column:
    """Build a numeric sort key that orders by timestamp, then by 64-bit id.

    Selecting a group's first or last row by a numeric key uses hash aggregation; a struct key would force a sort.
    """
    return expr(f"unix_micros({ts_col}) * {2**64}BD + {id_col}")


def steps_since_epoch(ts: Column | str, step: timedelta) -> Column:
    return floor(unix_seconds(ts) / step.total_seconds())


def utc_date(ts: Column | str) -> Column:
    return date_from_unix_date(steps_since_epoch(ts, DAY).cast("int"))


def calendar_features(ts: Column | str, time_zone: str = "UTC") -> dict[str, Column]:
    """Return `hour_of_day` (0 to 23) and `day_of_week` (Sunday 1 to Saturday 7) in `time_zone`."""
    local_ts = ts if time_zone == "UTC" else from_utc_timestamp(ts, time_zone)
    return {
        "hour_of_day": pmod(steps_since_epoch(local_ts, HOUR), lit(24)).cast("int"),
        "day_of_week": dayofweek(utc_date(local_ts)),
    }


def format_iso_timestamp(ts: Column | str) -> Column:
    """Format `ts` as yyyy-MM-ddTHH:mm:ss in UTC, appending six fractional digits only if the fraction is non-zero."""
    utc_ntz = timestamp_add(
        "SECOND", unix_seconds(ts), expr("timestamp_ntz'1970-01-01 00:00:00'")
    )
    fraction_micros = pmod(unix_micros(ts), lit(to_micros(SECOND)))
    return concat(
        translate(utc_ntz.cast("string"), " ", "T"),
        when(fraction_micros > 0, format_string(".%06d", fraction_micros)).otherwise(
            ""
        ),
    )
