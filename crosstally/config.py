"""Run parameters shared by the checks.

Every job takes its dates, thresholds and exclusions from a :class:`RunConfig`
instead of the host clock, so a run is reproducible and can be replayed for
any past day.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

# CRM feeds and the numeric CRM id each is registered under in the credential table.
FEED_IDS = {"Sticky": 1, "VRIO": 2, "Konnektive": 3, "Paysight": 4}
FEEDS = ("Sticky", "Konnektive", "VRIO", "Paysight")

# The zone in which the CRM APIs report wall-clock times.
FEED_ZONE = "America/New_York"

# Sentinel end date that marks the current version of a versioned row.
CURRENT_END_DATE = dt.date(9999, 12, 31)


def as_date(value) -> dt.date:
    """A date, from a date or from text as ``YYYY-MM-DD`` or ``MM/DD/YYYY``; anything else is a ``ValueError``."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = str(value)
    return dt.datetime.strptime(text, "%m/%d/%Y").date() if "/" in text else dt.date.fromisoformat(text)


@dataclass(frozen=True)
class RunConfig:
    """Parameters of one verification, monitoring or billing run.

    ``as_of`` is the run date. The check window is ``days`` dates ending the day
    before ``as_of`` unless ``start`` and ``end`` are given explicitly.
    """

    as_of: dt.date = dt.date(2026, 5, 1)
    days: int = 30
    start: dt.date | None = None
    end: dt.date | None = None
    client_id: int | None = None
    excluded_ids: tuple[int, ...] = (10003, 10019)
    retries: int = 2
    sticky_cap: int = 50000
    coverage_threshold: float = 0.90
    tolerance_rate: float = 0.01
    tolerance_z: float = 1.65
    tolerance_floor: float = 5.0
    profile: str = "unified"
    dry_run: bool = False
    presence_windows: tuple[int, ...] = (3, 7)
    presence_end: dt.date | None = None
    revenue_days: int = 30
    days_ahead: int = 3
    billing_zone: str = "UTC"
    subscription_base_url: str = "https://billing.example.com/subscriptions/"

    def __post_init__(self) -> None:
        """Dates may be given as text, see :func:`as_date`."""
        for name in ("as_of", "start", "end", "presence_end"):
            value = getattr(self, name)
            if value is not None:
                object.__setattr__(self, name, as_date(value))

    def with_(self, **changes) -> "RunConfig":
        return replace(self, **changes)

    @property
    def window(self) -> tuple[dt.date, dt.date]:
        """Inclusive (start, end) of the check window; rejects a reversed window."""
        if self.start is not None or self.end is not None:
            if self.start is None or self.end is None:
                raise ValueError("give both start and end, or neither")
            start, end = self.start, self.end
        else:
            if self.days < 1:
                raise ValueError(f"days must be at least 1, got {self.days}")
            end = self.as_of - dt.timedelta(days=1)
            start = end - dt.timedelta(days=self.days - 1)
        if start > end:
            raise ValueError(f"window start {start} is after its end {end}")
        return start, end

    @property
    def monitor_end(self) -> dt.date:
        """Last day of the presence windows: the day before the run date by default."""
        if self.presence_end is not None:
            return self.presence_end
        return self.as_of - dt.timedelta(days=1)


DEFAULT = RunConfig()
