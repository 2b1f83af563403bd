"""Column expressions that bucket timestamps into daily report slots.

All timestamps are ``timestamp_ntz`` and every time zone is explicit, so results do not depend on
the session or system time zone.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, time, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from formgrid.functions.text import as_column

# Default schedule: time zone, local slot times, and the hour of the morning report.
DEFAULT_ZONE = "America/Mexico_City"
DEFAULT_TIMES = ("06:00", "11:00", "14:00", "17:00")
MORNING_HOUR = 6


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; plain ``lit`` would shift it by the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def to_naive_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC already."""
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def daypart(slot: Column | str) -> Column:
    """Return ``'morning'`` for the morning report slot and ``'afternoon'`` for every other slot."""
    hour = F.hour(slot)
    return F.when(hour == MORNING_HOUR, "morning").when(
        hour != MORNING_HOUR, "afternoon"
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the wall-clock seconds between two ``timestamp_ntz`` values."""
    return (as_column(end) - as_column(start)).cast("long")


class Schedule:
    """Local times of day at which a report is due. Input times are sorted and deduplicated.

    Slots are numbered consecutively across days, so a range of slots is an integer range and
    needs no join with a calendar table.
    """

    def __init__(
        self, times: Iterable[str | time] = DEFAULT_TIMES, zone: str = DEFAULT_ZONE
    ):
        self.times = sorted(
            {time.fromisoformat(t) if isinstance(t, str) else t for t in times}
        )
        self.zone = ZoneInfo(zone)
        if not self.times:
            raise ValueError("a schedule needs at least one time of day")

    def local_time(self, utc_ts: Column | str) -> Column:
        """Convert UTC to the schedule's local time, using the offset in effect on that date."""
        return F.convert_timezone(F.lit("UTC"), F.lit(self.zone.key), utc_ts)

    def slot_number(self, local_ts: Column | str) -> Column:
        """Return the number of the first slot at or after a local time."""
        day = as_column(local_ts).cast("date")
        time_of_day = as_column(local_ts) - day.cast("timestamp_ntz")
        elapsed_slots = sum(
            (time_of_day > offset).cast("long") for offset in self._offsets()
        )
        return F.unix_date(day).cast("long") * len(self.times) + elapsed_slots

    def slot_time(self, number: Column | str) -> Column:
        """Return the local time for a slot number."""
        day = F.date_from_unix_date(
            F.floor(as_column(number) / len(self.times)).cast("int")
        )
        index_in_day = F.pmod(number, F.lit(len(self.times))).cast("int")
        return day.cast("timestamp_ntz") + F.get(
            F.array(*self._offsets()), index_in_day
        )

    def next_slot(self, local_ts: Column | str) -> Column:
        """Return the first slot at or after a local time, rolling over to the next day if needed."""
        return self.slot_time(self.slot_number(local_ts))

    def following_slot(self, slot: Column | str) -> Column:
        """Return the slot immediately after the given slot."""
        return self.slot_time(self.slot_number(slot) + 1)

    def slots_of(self, day: date) -> list[datetime]:
        """Return the day's slots in chronological order."""
        return [datetime.combine(day, t) for t in self.times]

    def due_slot(self, run_time: datetime) -> datetime:
        """Return the slot that a run should process: the latest one at or before ``run_time``."""
        utc_ts = to_naive_utc(run_time).replace(tzinfo=timezone.utc)
        local_ts = utc_ts.astimezone(self.zone).replace(tzinfo=None)
        candidates = self.slots_of(local_ts.date() - timedelta(days=1)) + self.slots_of(
            local_ts.date()
        )
        return max(slot for slot in candidates if slot <= local_ts)

    def slot_before(self, slot: datetime) -> datetime:
        """Return the latest slot strictly before a local time."""
        candidates = self.slots_of(slot.date() - timedelta(days=1)) + self.slots_of(
            slot.date()
        )
        return max(candidate for candidate in candidates if candidate < slot)

    def _offsets(self) -> list[Column]:
        return [
            F.expr(f"INTERVAL '0 {t.isoformat()}' DAY TO SECOND") for t in self.times
        ]


DEFAULT_SCHEDULE = Schedule()
