"""Corrections of values whose fault is only spelling or format. What can't be corrected stays as it is."""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from tollgate.functions.rules import valid_date_time

#: Year-month-day or day/month/year, alone or with a time of day, whose fraction is dropped.
DATE_FORMS = (
    r"^(?:([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})|([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}))"
    r"(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.[0-9]+)?)?\z"
)


def tidy_plate(value: Column) -> Column:
    """Without outer spaces, a-z in capitals."""
    return F.translate(F.trim(value), ascii_lowercase, ascii_uppercase)


def nearest_valid(value: Column, valid: Sequence[str], most: int = 2) -> Column:
    """The one of ``valid`` that the fewest single-character edits lead to, the case of A-Z aside, if
    these are at most ``most`` and no other is as near."""
    plain = F.translate(value, ascii_uppercase, ascii_lowercase)
    edits = [F.levenshtein(plain, F.lit(v.lower())) for v in valid]
    least = F.least(*edits) if len(edits) > 1 else edits[0]
    ties = functools.reduce(operator.add, [(e == least).cast("int") for e in edits])
    chosen = F.coalesce(*[F.when(e == least, F.lit(v)) for e, v in zip(edits, valid, strict=True)])
    return F.when((least <= most) & (ties == 1), chosen).otherwise(value)


def standard_date_time(value: Column) -> Column:
    """A date, with or without a time of day, as ``yyyy-MM-dd HH:mm:ss`` if that time exists."""
    part = [F.regexp_extract(value, DATE_FORMS, i) for i in range(8)]
    year, month, day = (F.concat(part[a], part[b]) for a, b in ((1, 6), (2, 5), (3, 4)))
    time = F.when(part[7] == "", F.lit("00:00:00")).otherwise(part[7])
    text = F.concat(year, F.lit("-"), F.lpad(month, 2, "0"), F.lit("-"), F.lpad(day, 2, "0"), F.lit(" "), time)
    return F.when((part[0] != "") & valid_date_time(text), text).otherwise(value)
