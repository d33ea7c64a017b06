"""DataFrame-to-DataFrame operators: validation, derived fields, de-duplication,
keyed versions and size-checked joins."""

from tollgate.operators.fields import FIELD_FUNCTIONS, add_fields, field_columns
from tollgate.operators.validate import (
    ACCEPTED_COLUMN,
    ERROR_COLUMN,
    ERROR_MAP_TYPE,
    Check,
    CheckList,
    Validator,
)

__all__ = [
    "ACCEPTED_COLUMN",
    "ERROR_COLUMN",
    "ERROR_MAP_TYPE",
    "FIELD_FUNCTIONS",
    "Check",
    "CheckList",
    "Validator",
    "add_fields",
    "field_columns",
]
