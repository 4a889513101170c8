"""Date helpers: month bounds, run-date defaults and strict ISO date parsing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def month_start(value: dt.date | str) -> dt.date:
    d = dt.date.fromisoformat(value) if isinstance(value, str) else value
    return d.replace(day=1)


def month_end(month: dt.date) -> dt.date:
    nxt = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return nxt - dt.timedelta(days=1)


def add_months(month: dt.date, n: int) -> dt.date:
    idx = month.year * 12 + month.month - 1 + n
    return dt.date(idx // 12, idx % 12 + 1, 1)


def months_of(first: dt.date, last: dt.date) -> list[dt.date]:
    """First days of the months from ``first`` to ``last``, both included."""
    count = (last.year - first.year) * 12 + last.month - first.month + 1
    return [add_months(first.replace(day=1), i) for i in range(count)]


def require_month(month: dt.date | str | None, today: dt.date | None = None) -> dt.date:
    """Validate a gold month parameter.

    ``None`` means the month before the run date.  Any day other than the 1st
    is rejected, because a snapshot labelled with another day would be
    mislabelled and its rollup empty.
    """
    if month is None:
        return add_months(month_start(today or dt.date.today()), -1)
    d = dt.date.fromisoformat(month) if isinstance(month, str) else month
    if d.day != 1:
        raise ValueError(f"month must be the first day of a month, got {d.isoformat()}")
    return d


def parse_iso_date(text: Column) -> Column:
    """Date from text that is exactly yyyy-MM-dd and a real calendar day, else NULL.

    ``try_cast`` alone also accepts '2024', '2024-01' and timestamps.
    """
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))
