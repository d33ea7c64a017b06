"""Row-level validation: evaluate a check list, annotate failures, route rows.

A check is a (field, rule) pair keyed ``<field>.<rule>``. Validation never
drops a row: every input row ends up in exactly one of the accepted (OK) and
rejected (KO) sets. Everything here is lazy and narrow -- no shuffle, no
action, no Python per row -- so validation fuses with the scan and the write
into a single stage and scales with the number of input partitions.

Unknown verdicts (NULL) pass by default, as a failure is only recorded when a
rule says FALSE; ``unknown="fail"`` is the strict mode.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from tollgate.errors import ConfigError
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.functions.rules import RuleContext, RuleRegistry, default_registry

ERROR_COLUMN = "validation_errors"
ACCEPTED_COLUMN = "accepted"
ERROR_MAP_TYPE = T.MapType(T.StringType(), T.StringType())
# Bits per failure mask column; a long holds 62 flags without touching the sign.
MASK_WIDTH = 62


@dataclass(frozen=True)
class Check:
    field: str
    rule: str

    @property
    def key(self) -> str:
        return f"{self.field}.{self.rule}"

    @property
    def message(self) -> str:
        return f"Field '{self.field}' failed rule '{self.rule}'"


class CheckList(Sequence):
    """Ordered, de-duplicated checks whose rule names are all known.

    Unknown rule names raise ``ValueError`` here, at construction, so a bad
    configuration fails before anything is read or written. A repeated
    (field, rule) pair keeps its first position.
    """

    def __init__(self, checks: Iterable[Check | tuple[str, str]], registry: RuleRegistry | None = None):
        self.registry = registry or default_registry()
        seen: dict[Check, None] = {}
        for c in checks:
            check = c if isinstance(c, Check) else Check(*c)
            if check.rule not in self.registry:
                raise ConfigError(
                    f"Unknown validation rule '{check.rule}' for field '{check.field}'. "
                    f"Available rules: {self.registry.names()}"
                )
            seen.setdefault(check, None)
        self.checks: tuple[Check, ...] = tuple(seen)

    @classmethod
    def from_config(cls, validations: Iterable[dict], registry: RuleRegistry | None = None) -> CheckList:
        """From the dataflow form ``[{"field": f, "validations": [rule, ...]}, ...]``."""
        return cls(
            ((entry["field"], rule) for entry in validations for rule in entry.get("validations") or []),
            registry,
        )

    def __getitem__(self, i):
        return self.checks[i]

    def __len__(self) -> int:
        return len(self.checks)

    @property
    def fields(self) -> list[str]:
        return list(dict.fromkeys(c.field for c in self.checks))


class Validator:
    """Applies a :class:`CheckList` to DataFrames.

    ``run_year`` feeds ``validYear``; ``end_field`` is the column
    ``startBeforeEnd`` compares with; ``unknown`` is ``"pass"`` or ``"fail"``.
    """

    def __init__(
        self,
        checks: CheckList,
        run_year: int,
        *,
        unknown: str = "pass",
        error_column: str = ERROR_COLUMN,
        end_field: str = "policy_end_date",
    ):
        if unknown not in ("pass", "fail"):
            raise ConfigError("unknown must be 'pass' or 'fail'")
        self.checks = checks
        self.run_year = run_year
        self.unknown = unknown
        self.error_column = error_column
        self.end_field = end_field

    # -- per-check columns -------------------------------------------------

    def _context(self, df: DataFrame) -> RuleContext:
        # Names match as Spark resolves them: in any case, unless the session says otherwise.
        exact = df.sparkSession.conf.get("spark.sql.caseSensitive", "false") == "true"
        top = {f.name if exact else f.name.lower() for f in df.schema.fields}
        for field in self.checks.fields:
            if "." not in field and (field if exact else field.lower()) not in top:
                raise ConfigError(f"Checked column '{field}' is not in the input ({sorted(df.columns)})")
        return RuleContext(df.schema, self.run_year, self.end_field)

    def verdicts(self, df: DataFrame) -> list[tuple[Check, Column, bool]]:
        """(check, three-valued verdict, verdict may be NULL) in check order."""
        ctx = self._context(df)
        reg = self.checks.registry
        return [
            (c, reg.verdict(c.rule, c.field, ctx), reg.may_be_unknown(c.rule, c.field, ctx))
            for c in self.checks
        ]

    def passes(self, df: DataFrame) -> list[tuple[Check, Column]]:
        """(check, never-NULL pass flag). A NULL guard is added only where the
        verdict can be NULL, so plain predicates still push down to the scan."""
        fill = F.lit(self.unknown == "pass")
        return [(c, F.coalesce(v, fill) if nullable else v) for c, v, nullable in self.verdicts(df)]

    def all_pass(self, df: DataFrame) -> Column:
        flags = [p for _, p in self.passes(df)]
        return functools.reduce(operator.and_, flags) if flags else F.lit(True)

    def error_map(self, df: DataFrame) -> Column:
        """Map of every failed check, key ``<field>.<rule>``, in check order;
        empty when nothing fails."""
        entries = [
            F.when(~ok, F.struct(F.lit(c.key).alias("key"), F.lit(c.message).alias("value")))
            for c, ok in self.passes(df)
        ]
        if not entries:
            return F.create_map().cast(ERROR_MAP_TYPE)
        return F.map_from_entries(F.array_compact(F.array(*entries)))

    def failed_keys(self, df: DataFrame) -> Column:
        """Array of failed check keys in check order."""
        keys = [F.when(~ok, F.lit(c.key)) for c, ok in self.passes(df)]
        if not keys:
            return F.array().cast("array<string>")
        return F.array_compact(F.array(*keys))

    def failure_masks(self, df: DataFrame) -> list[Column]:
        """Failed checks as bit flags: check ``i`` is bit ``i % 62`` of mask
        ``i // 62``. Plain arithmetic, so it stays in generated code and makes a
        compact grouping key for reports over failure combinations."""
        passes = self.passes(df)
        masks = []
        for start in range(0, max(len(passes), 1), MASK_WIDTH):
            bits = [
                F.when(~ok, F.lit(1 << (i - start))).otherwise(F.lit(0)).cast("long")
                for i, (_, ok) in enumerate(passes[start : start + MASK_WIDTH], start)
            ]
            masks.append(functools.reduce(operator.add, bits) if bits else F.lit(0).cast("long"))
        return masks

    # -- DataFrame operators -----------------------------------------------

    def annotate(self, df: DataFrame) -> DataFrame:
        """Every row, plus the error map (empty for rows that fail nothing)."""
        return df.withColumn(self.error_column, self.error_map(df))

    def route(self, df: DataFrame, accepted_column: str = ACCEPTED_COLUMN) -> DataFrame:
        """Every row, plus ``accepted`` and the error map (NULL when accepted).
        The map is only built for rejected rows."""
        ok = self.all_pass(df)
        return df.withColumns(
            {accepted_column: ok, self.error_column: F.when(~ok, self.error_map(df))}
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """(accepted rows in the input schema, rejected rows plus the error map).

        An error column already present in the input (a re-validation) is
        dropped from the accepted rows and replaced on the rejected ones.
        """
        ok_flag = self.all_pass(df)
        ok = df.filter(ok_flag)
        if self.error_column in df.columns:
            ok = ok.drop(self.error_column)
        ko = df.filter(~ok_flag).withColumn(self.error_column, self.error_map(df))
        return ok, ko

    def counts(self, df: DataFrame) -> DataFrame:
        """One row: total_rows, ok_rows, ko_rows. A single pass with map-side
        partial aggregation; only one row per task crosses the shuffle."""
        ok_flag = self.all_pass(df)
        return df.agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(ok_flag).alias("ok_rows"),
        ).withColumn("ko_rows", F.col("total_rows") - F.col("ok_rows"))


def empty_error_map() -> Column:
    return F.lit(None).cast(ERROR_MAP_TYPE)
