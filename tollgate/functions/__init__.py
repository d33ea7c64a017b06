"""Column builders: text-to-number reading, the named validation rules and the run clock."""

from tollgate.functions.clock import RunClock
from tollgate.functions.numbers import as_number, text_to_number
from tollgate.functions.rules import (
    BUILTIN_RULES,
    DATE_TIME_PATTERN,
    RuleContext,
    RuleRegistry,
    default_registry,
)

__all__ = [
    "BUILTIN_RULES",
    "DATE_TIME_PATTERN",
    "RuleContext",
    "RuleRegistry",
    "RunClock",
    "as_number",
    "default_registry",
    "text_to_number",
]
