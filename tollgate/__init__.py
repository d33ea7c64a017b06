"""tollgate: declarative data ingestion with row-level quality checks on Spark.

Read landed files, check every row against named rules, route rows to
accepted and rejected outputs with the reason for every failure, stamp audit
fields and write the results -- all as ordinary, lazily planned DataFrame
transformations built from native Spark expressions.
"""

from tollgate.errors import ConfigError
from tollgate.functions import RuleRegistry, RunClock, default_registry
from tollgate.operators import Check, CheckList, Validator, add_fields

__all__ = [
    "Check",
    "CheckList",
    "ConfigError",
    "RuleRegistry",
    "RunClock",
    "Validator",
    "add_fields",
    "default_registry",
]
