"""Periods of steady failure rate in a series of daily counts."""

from __future__ import annotations

from collections.abc import Sequence
from math import sqrt

#: How far cumulated failures may stray from a steady rate, in units of their standard
#: deviation, before a period is split: chance exceeds it in one series of twenty.
STRAY = 1.36


def steady_periods(rows: Sequence[int], failures: Sequence[int], stray: float = STRAY) -> list[tuple[int, int]]:
    """First and last place of each period, in order.

    A period is split after the place where its cumulated failures are furthest from what
    its overall rate gives (the earliest of several), if they stray too far there; the parts are split likewise."""
    periods, todo = [], [(0, len(rows))] if len(rows) else []
    while todo:
        begin, end = todo.pop()
        all_rows, all_failures = sum(rows[begin:end]), sum(failures[begin:end])
        n = k = furthest = 0
        cut = begin
        for i in range(begin, end - 1):
            n, k = n + rows[i], k + failures[i]
            off = abs(k * all_rows - all_failures * n)
            if off > furthest:
                furthest, cut = off, i
        if furthest > stray * sqrt(all_rows * all_failures * (all_rows - all_failures)):
            todo += [(cut + 1, end), (begin, cut + 1)]
        else:
            periods.append((begin, end - 1))
    return periods
