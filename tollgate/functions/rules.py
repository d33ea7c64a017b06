"""The named validation rules.

A rule maps one field to a boolean verdict column. Verdicts are three-valued:
TRUE (passes), FALSE (fails) and NULL (unknown: the value could not be read,
for example numeric text that is not a number). The validation layer decides
what an unknown verdict means; by default it passes.

Every built-in rule fails a NULL field. All of them are plain Spark
expressions, so a whole check list compiles into one projection inside
whole-stage code generation and no Python runs per row.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from tollgate.errors import ConfigError
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.functions.numbers import as_number

# The one timestamp text format the date rules accept.
DATE_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"
# Shape of that format: four-digit year, month 01-12, day 01-31, hour 00-23,
# minute and second 00-59, one space between date and time, nothing around.
DATE_TIME_SHAPE = r"^[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01]) ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
# Licence plate: 2-3 capital ASCII letters, a hyphen, 3 ASCII digits; one final
# line feed is tolerated.
PLATE_PATTERN = r"^[A-Z]{2,3}-[0-9]{3}\n?\z"
# Vehicle make: ASCII letters, hyphens and white space only.
MAKE_PATTERN = r"^[A-Za-z\s-]+\z"
# Accepted coverage types, variants and deductibles.
COVERAGE_TYPES = ("MTPL", "Limited Casco", "Casco")
VARIANTS = ("Compact", "Basic", "Comfort", "Premium")
DEDUCTIBLES = (100, 200, 500)
# The first car was built in 1886.
FIRST_MODEL_YEAR = 1886


@dataclass(frozen=True)
class RuleContext:
    """What a rule may know besides its field: the input schema, the run year and
    the name of the end-date column that ``startBeforeEnd`` compares against."""

    schema: T.StructType
    run_year: int
    end_field: str = "policy_end_date"
    _types: Mapping[str, T.DataType] = field(default=None, compare=False, repr=False)

    def __post_init__(self):
        object.__setattr__(self, "_types", {f.name: f.dataType for f in self.schema.fields})

    def dtype(self, name: str) -> T.DataType:
        """Type of a top-level column; nested paths are treated as text."""
        return self._types.get(name, T.StringType())

    def number(self, name: str) -> Column:
        return as_number(F.col(name), self.dtype(name))


RuleFn = Callable[[str, RuleContext], Column]


def _not_empty(c: Column) -> Column:
    # trim() strips U+0020 only: a tab is content.
    return c.isNotNull() & (F.trim(c.cast("string")) != F.lit(""))


def valid_date_time(c: Column) -> Column:
    """TRUE when text is exactly a real date and time in ``yyyy-MM-dd HH:mm:ss``;
    never NULL. The shape check settles every day up to the 28th; only days
    29-31 need the calendar, which the date parser supplies."""
    return (
        c.isNotNull()
        & c.rlike(DATE_TIME_SHAPE)
        & ((F.substring(c, 9, 2) <= F.lit("28")) | F.try_to_timestamp(c, F.lit(DATE_TIME_PATTERN)).isNotNull())
    )


def _at_least(bound: float) -> RuleFn:
    return lambda name, ctx: F.col(name).isNotNull() & (ctx.number(name) >= F.lit(bound))


def _at_most(bound: float) -> RuleFn:
    return lambda name, ctx: F.col(name).isNotNull() & (ctx.number(name) <= F.lit(bound))


def _positive(name: str, ctx: RuleContext) -> Column:
    return F.col(name).isNotNull() & (ctx.number(name) > F.lit(0))


def _valid_year(name: str, ctx: RuleContext) -> Column:
    n = ctx.number(name)
    return F.col(name).isNotNull() & (n >= F.lit(FIRST_MODEL_YEAR)) & (n <= F.lit(ctx.run_year))


def _one_of(values: tuple) -> RuleFn:
    return lambda name, ctx: F.col(name).isNotNull() & F.col(name).isin(*values)


def _valid_deductible(name: str, ctx: RuleContext) -> Column:
    # Never unknown: text that is not a number simply fails.
    return F.coalesce(ctx.number(name).isin(*DEDUCTIBLES), F.lit(False))


def _valid_make(name: str, ctx: RuleContext) -> Column:
    c = F.col(name)
    return _not_empty(c) & c.cast("string").rlike(MAKE_PATTERN)


def _start_before_end(name: str, ctx: RuleContext) -> Column:
    start, end = F.col(name), F.col(ctx.end_field)
    # Valid texts of this fixed-width format sort like the wall times they
    # show, so once both sides are valid a text comparison is exact and needs
    # no time zone. An unparseable side gives an unknown verdict.
    return (
        F.when(start.isNull() | end.isNull(), F.lit(False))
        .when(valid_date_time(start) & valid_date_time(end), start < end)
        .otherwise(F.lit(None).cast("boolean"))
    )


# The built-in rules, by their case-sensitive names.
BUILTIN_RULES: dict[str, RuleFn] = {
    "notNull": lambda name, ctx: F.col(name).isNotNull(),
    "notEmpty": lambda name, ctx: _not_empty(F.col(name)),
    "positive": _positive,
    "minAge18": _at_least(18),
    "maxAge100": _at_most(100),
    "validPlate": lambda name, ctx: F.col(name).isNotNull() & F.col(name).cast("string").rlike(PLATE_PATTERN),
    "validYear": _valid_year,
    "validPrice": _at_least(1.0),
    "validCoverage": _one_of(COVERAGE_TYPES),
    "validVariant": _one_of(VARIANTS),
    "validDeductible": _valid_deductible,
    "validMake": _valid_make,
    "validDateFormat": lambda name, ctx: valid_date_time(F.col(name).cast("string")),
    "startBeforeEnd": _start_before_end,
}

# Rules whose verdict can be unknown, and for which column types.
_MAY_BE_UNKNOWN_ON_TEXT = {"positive", "minAge18", "maxAge100", "validYear", "validPrice"}


class RuleRegistry:
    """Name-to-rule lookup. Starts from the built-ins; user rules are added by
    name and may replace nothing silently."""

    def __init__(self, rules: Mapping[str, RuleFn] | None = None):
        self._rules: dict[str, RuleFn] = dict(BUILTIN_RULES if rules is None else rules)
        self._custom: set[str] = set()

    def names(self) -> list[str]:
        return sorted(self._rules)

    def __contains__(self, name: str) -> bool:
        return name in self._rules

    def with_rule(self, name: str, fn: Callable[..., Column]) -> RuleRegistry:
        """A copy of this registry with one more rule.

        ``fn`` takes either the field name, or the field name and a
        :class:`RuleContext`, and returns a boolean column. The framework adds
        the NULL check, so a user rule always fails a NULL field.
        """
        if name in self._rules:
            raise ConfigError(f"Rule '{name}' is already defined")
        takes_ctx = len(inspect.signature(fn).parameters) >= 2
        rule: RuleFn = fn if takes_ctx else (lambda n, ctx, _fn=fn: _fn(n))
        out = RuleRegistry(self._rules)
        out._custom = set(self._custom) | {name}
        out._rules[name] = lambda n, ctx, _r=rule: F.col(n).isNotNull() & _r(n, ctx)
        return out

    def verdict(self, rule: str, name: str, ctx: RuleContext) -> Column:
        if rule not in self._rules:
            raise ConfigError(f"Unknown validation rule '{rule}'. Available rules: {self.names()}")
        return self._rules[rule](name, ctx)

    def may_be_unknown(self, rule: str, name: str, ctx: RuleContext) -> bool:
        """Whether the rule's verdict can be NULL on this column. Used to keep
        NULL guards (which block filter pushdown) off the other checks."""
        if rule in self._custom:
            return True
        if rule == "startBeforeEnd":
            return True
        if rule in _MAY_BE_UNKNOWN_ON_TEXT:
            return not isinstance(ctx.dtype(name), T.NumericType)
        return rule not in BUILTIN_RULES


def default_registry() -> RuleRegistry:
    return RuleRegistry()
