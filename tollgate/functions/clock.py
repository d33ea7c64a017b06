"""The run clock.

One instant is fixed per run and shared by every derived field and by the
``validYear`` rule, so two sinks of one run never disagree on the stamp. The
instant is turned into literals on the driver, which lets Catalyst fold them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from zoneinfo import ZoneInfo

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

TIMESTAMP_TEXT_FORMAT = "%Y-%m-%d %H:%M:%S"


@dataclass(frozen=True)
class RunClock:
    """Wall-clock time of a run in one time zone.

    ``wall`` is the zone-less local time the run is stamped with.
    """

    wall: dt.datetime

    @classmethod
    def at_wall_time(cls, text: str) -> RunClock:
        """A clock showing ``text`` (``yyyy-MM-dd HH:mm:ss``) in the session zone."""
        return cls(dt.datetime.strptime(text, TIMESTAMP_TEXT_FORMAT))

    @classmethod
    def at_instant(cls, instant: dt.datetime, zone: str) -> RunClock:
        """A clock for an absolute instant shown in ``zone``. A naive ``instant`` is UTC."""
        if instant.tzinfo is None:
            instant = instant.replace(tzinfo=dt.timezone.utc)
        local = instant.astimezone(ZoneInfo(zone))
        return cls(local.replace(tzinfo=None, microsecond=0))

    @classmethod
    def now(cls, spark: SparkSession, zone: str | None = None) -> RunClock:
        """The current instant, in ``zone`` or else the session time zone."""
        zone = zone or spark.conf.get("spark.sql.session.timeZone")
        return cls.at_instant(dt.datetime.now(dt.timezone.utc), zone)

    @property
    def year(self) -> int:
        return self.wall.year

    def timestamp_text(self) -> Column:
        """The clock as ``yyyy-MM-dd HH:mm:ss`` text."""
        return F.lit(self.wall.strftime(TIMESTAMP_TEXT_FORMAT))

    def date(self) -> Column:
        """The clock's calendar date."""
        return F.lit(self.wall.date())
