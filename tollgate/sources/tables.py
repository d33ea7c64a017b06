"""Named input tables in one folder, and check lists declared as a table.

A folder of tables holds one ``<name>.parquet`` per table. Check lists are
declared as rows ``(spec_id, dataflow, field, rule, seq)``; they are small
configuration, read to the driver once per dataflow to build expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.errors import ConfigError
from tollgate.functions.rules import RuleRegistry
from tollgate.operators.validate import CheckList


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def declared_checks(specs: DataFrame, dataflow: str) -> list[tuple[str, str]]:
    """(field, rule) pairs of one dataflow in ``seq`` order, repeats kept.

    Raises when the dataflow declares no check.
    """
    return [(field, rule) for _, field, rule in declared_check_rows(specs, dataflow)]


def check_list(specs: DataFrame, dataflow: str, registry: RuleRegistry | None = None) -> CheckList:
    """The validated :class:`CheckList` of one declared dataflow."""
    return CheckList(declared_checks(specs, dataflow), registry)


def as_validations(pairs: list[tuple[str, str]]) -> list[dict]:
    """Check pairs in the dataflow form ``[{"field": f, "validations": [...]}]``,
    one entry per run of consecutive checks on the same field."""
    out: list[dict] = []
    for field, rule in pairs:
        if out and out[-1]["field"] == field:
            out[-1]["validations"].append(rule)
        else:
            out.append({"field": field, "validations": [rule]})
    return out


def declared_check_rows(specs: DataFrame, dataflow: str) -> list[tuple[int, str, str]]:
    """(seq, field, rule) of one dataflow in ``seq`` order, repeats kept."""
    rows = specs.filter(F.col("dataflow") == dataflow).select("seq", "spec_id", "field", "rule").collect()
    if not rows:
        raise ConfigError(f"Dataflow '{dataflow}' declares no checks")
    rows.sort(key=lambda r: (r["seq"], r["spec_id"]))
    return [(r["seq"], r["field"], r["rule"]) for r in rows]
