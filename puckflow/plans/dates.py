"""Which days count as done on a given day."""

from __future__ import annotations

import datetime as dt

DEFAULT_AS_OF = dt.date(2026, 1, 10)


def cutoff_of(as_of: dt.date) -> dt.date:
    """Games strictly before the day before `as_of` are final enough to load."""
    return as_of - dt.timedelta(days=1)


def backfill_mark(as_of: dt.date) -> dt.date:
    """The last date a backfill counts as done: the day before its cutoff."""
    return cutoff_of(as_of) - dt.timedelta(days=1)
