"""Helpers for run times, time zones and the timestamps used in batch and report names.

All timestamps are timezone-naive local times. Nothing here depends on the session time zone.
"""

from datetime import date, datetime, time
from enum import Enum
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_ZONE = "Asia/Kolkata"
EPOCH = datetime(1970, 1, 1)

TIMESTAMP_PATTERN = r"(?!0000)(?:\d{8}_\d{6}|\d{4}-\d\d-\d\d_\d\d-\d\d-\d\d)"
_TIMESTAMP_PARTS_PATTERN = r"\A(\d{4})-?(\d\d)-?(\d\d)_(\d\d)-?(\d\d)-?(\d\d)"


class TimestampStyle(Enum):
    """Sortable string formats for a run timestamp."""

    COMPACT = "%Y%m%d_%H%M%S"
    DASHED = "%Y-%m-%d_%H-%M-%S"

    def format(self, moment: datetime) -> str:
        """Format ``moment``, keeping fractional seconds so that timestamps of different runs never collide."""
        fraction = (
            f".{moment.microsecond:06d}".rstrip("0") if moment.microsecond else ""
        )
        return moment.strftime(self.value) + fraction


def local_run_time(moment: datetime | None = None, zone: str = LOCAL_ZONE) -> datetime:
    """Convert a run time to a naive local datetime. Naive input is assumed to be local; ``None`` means now."""
    if moment is None:
        moment = datetime.now(ZoneInfo(zone)).replace(microsecond=0)
    return (
        moment.astimezone(ZoneInfo(zone)).replace(tzinfo=None)
        if moment.tzinfo
        else moment
    )


def month_starts(start_date: date, end_date: date) -> list[datetime]:
    """Return midnight on the first of each month, from the month of ``start_date`` through that of ``end_date``."""
    months = range(
        start_date.year * 12 + start_date.month - 1, end_date.year * 12 + end_date.month
    )
    return [
        datetime.combine(date(month // 12, month % 12 + 1, 1), time())
        for month in months
    ]


def timestamp_literal(moment: datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal. ``lit`` would apply the session time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{moment.isoformat(' ')}'")


def to_local_time(utc_ts: Column, zone: str = LOCAL_ZONE) -> Column:
    """Convert a timezone-naive timestamp from UTC to local time."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_ts)


def to_utc(local_ts: Column, zone: str = LOCAL_ZONE) -> Column:
    """Convert a timezone-naive timestamp from local time to UTC."""
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), local_ts)


def format_timestamp(
    moment: Column, style: TimestampStyle = TimestampStyle.COMPACT
) -> Column:
    """Format a timestamp column to match :meth:`TimestampStyle.format`.

    Avoids ``date_format``, which converts through the session time zone and is affected by its daylight-saving gaps.
    """
    separators, replacements = (
        (" -:", "_") if style is TimestampStyle.COMPACT else (" :", "_-")
    )
    return F.translate(moment.cast("string"), separators, replacements)


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp string in either style, returning null if it is not a valid time."""
    return F.regexp_replace(
        text, _TIMESTAMP_PARTS_PATTERN, "$1-$2-$3 $4:$5:$6"
    ).try_cast("timestamp_ntz")
