"""Derived (audit) fields from named zero-argument field functions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from tollgate.errors import ConfigError
from pyspark.sql import Column, DataFrame

from tollgate.functions.clock import RunClock

FieldFn = Callable[[RunClock], Column]

# Field functions by their case-sensitive names. Both read the run clock, so
# every row and every output of one run carries the same stamp.
FIELD_FUNCTIONS: dict[str, FieldFn] = {
    "current_timestamp": lambda clock: clock.timestamp_text(),
    "current_date": lambda clock: clock.date(),
}


def field_columns(
    fields: Iterable[Mapping[str, str] | tuple[str, str]],
    clock: RunClock,
    functions: Mapping[str, FieldFn] = FIELD_FUNCTIONS,
) -> dict[str, Column]:
    """Resolve ``[{"name": n, "function": f}, ...]`` (or ``(n, f)`` pairs) to
    columns. An unknown function name raises ``ValueError``."""
    out: dict[str, Column] = {}
    for item in fields:
        name, fn = (item["name"], item["function"]) if isinstance(item, Mapping) else item
        if fn not in functions:
            raise ConfigError(f"Unknown field function '{fn}'. Available: {sorted(functions)}")
        out[name] = functions[fn](clock)
    return out


def add_fields(
    df: DataFrame,
    fields: Iterable[Mapping[str, str] | tuple[str, str]],
    clock: RunClock,
    functions: Mapping[str, FieldFn] = FIELD_FUNCTIONS,
) -> DataFrame:
    """Add the fields in order in one projection; a field named like an
    existing column replaces it in place. An empty list returns ``df``."""
    cols = field_columns(fields, clock, functions)
    return df.withColumns(cols) if cols else df
