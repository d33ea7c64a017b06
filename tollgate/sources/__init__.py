"""Sources: declared file readers, named tables, check-list tables and JSON
message parsing."""

from tollgate.sources.messages import POLICY_MESSAGE_SCHEMA, parse_json_column, parse_messages
from tollgate.sources.readers import SOURCE_FORMATS, normalize_format, read_source
from tollgate.sources.tables import as_validations, check_list, declared_checks, load_table, table_path

__all__ = [
    "POLICY_MESSAGE_SCHEMA",
    "SOURCE_FORMATS",
    "as_validations",
    "check_list",
    "declared_checks",
    "load_table",
    "normalize_format",
    "parse_json_column",
    "parse_messages",
    "read_source",
    "table_path",
]
