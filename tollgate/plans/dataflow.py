"""Declared dataflows: sources, then transformations in order, then sinks.

A dataflow is a plain dict (for example loaded from a JSON file)::

    {"name": "policy-intake",
     "sources": [{"name": "policy_inputs", "path": "...", "format": "JSON",
                  "options": {}, "schema": "optional DDL",
                  "schemaStore": "optional folder"}],
     "transformations": [
        {"name": "validation", "type": "validate_fields",
         "params": {"input": "policy_inputs",
                    "validations": [{"field": "policy_number",
                                     "validations": ["notNull", "notEmpty"]}]}},
        {"name": "stamped", "type": "add_fields",
         "params": {"input": "validation_ok",
                    "addFields": [{"name": "ingestion_dt",
                                   "function": "current_timestamp"}]}}],
     "sinks": [{"input": "stamped", "name": "ok", "paths": ["..."],
                "format": "JSON", "saveMode": "OVERWRITE"}]}

``validate_fields`` publishes ``<name>_ok`` and ``<name>_ko`` (its params may
set ``"unknown": "fail"`` for strict mode); ``add_fields`` publishes
``<name>``. A step or sink may consume any dataset published before
it, so one dataflow can validate in stages, enrich rejected rows or fan out.

A JSON source with a ``schemaStore`` keeps its inferred schema there, so that each
run infers from new files only. A JSON or CSV sink with ``fileBytes`` writes files
of about that size.

The whole declaration is checked before any source is read -- unknown rule
or field-function names, unknown inputs, bad formats or save modes, and
overwrites of the dataflow's own sources all fail first. Building the
transformations is lazy; the sinks are the only actions, and each validation
step's accepted/rejected counts are observed during those writes instead of
costing extra passes over the input. Where the two outcomes of a step go to one
JSON sink each, both are written in one pass. Any other write scans the input with its own
filter, which reaches the scan where nothing is observed; no input is cached.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tollgate.errors import ConfigError
from tollgate.functions.clock import RunClock
from tollgate.functions.rules import RuleRegistry, default_registry
from tollgate.operators.fields import FIELD_FUNCTIONS, FieldFn, add_fields, field_columns
from tollgate.operators.validate import ACCEPTED_COLUMN, ERROR_COLUMN, CheckList, Validator
from tollgate.sinks.writers import SinkSpec, can_share_a_write, write_sink, write_split
from tollgate.sources.growing import grown_schema
from tollgate.sources.readers import normalize_format, read_source

TRANSFORMATION_TYPES = ("validate_fields", "add_fields")

log = logging.getLogger("tollgate.dataflow")


def _required(obj: Mapping, key: str, what: str):
    value = obj.get(key)
    if value is None:
        raise ConfigError(f"{what} is missing required key '{key}'")
    return value


@dataclass
class StepCounts:
    """Accepted and rejected rows of one validation step."""

    step: str
    ok_rows: int
    ko_rows: int


@dataclass
class DataflowResult:
    name: str
    datasets: dict[str, DataFrame]
    counts: dict[str, StepCounts] = field(default_factory=dict)


@dataclass(frozen=True)
class Route:
    """A dataset that holds one outcome of a validation step, plus fields ``added`` since.

    ``rows`` has both outcomes of the step."""

    step: str
    accepted: bool
    rows: DataFrame
    added: Mapping[str, Column] = field(default_factory=dict)


class Dataflow:
    """One declared dataflow, checked on construction and run by :meth:`run`.

    ``inputs`` supplies ready DataFrames by source name (for sources that are
    not files, such as a parsed message log); they count as sources.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: Mapping,
        clock: RunClock,
        registry: RuleRegistry | None = None,
        inputs: Mapping[str, DataFrame] | None = None,
        unknown: str = "pass",
        field_functions: Mapping[str, FieldFn] | None = None,
    ):
        self.spark = spark
        self.spec = spec
        self.clock = clock
        self.registry = registry or default_registry()
        self.inputs = dict(inputs or {})
        self.unknown = unknown
        self.field_functions = {**FIELD_FUNCTIONS, **(field_functions or {})}
        self.name = _required(spec, "name", "Dataflow")
        self._check()

    # -- checking ------------------------------------------------------------

    def _check(self) -> None:
        names: set[str] = set(self.inputs)
        steps_of: dict[str, set[str]] = {n: set() for n in names}
        self._source_paths: list[str] = []
        self._sources = []
        for src in self.spec.get("sources") or []:
            name = _required(src, "name", "Source")
            path = _required(src, "path", f"Source '{name}'")
            fmt = normalize_format(src.get("format"))
            store = src.get("schemaStore")
            if store and (fmt != "JSON" or src.get("schema") or not isinstance(path, str)):
                raise ConfigError(f"Source '{name}': schemaStore needs JSON files in one path and no schema")
            self._sources.append((name, path, fmt, dict(src.get("options") or {}), src.get("schema"), store))
            self._source_paths += [path] if isinstance(path, str) else list(path)
            names.add(name)
            steps_of[name] = set()
        self._steps = []
        for step in self.spec.get("transformations") or []:
            name = _required(step, "name", "Transformation")
            kind = _required(step, "type", f"Transformation '{name}'")
            params = step.get("params") or {}
            source = _required(params, "input", f"Transformation '{name}'")
            if source not in names:
                raise ConfigError(f"Transformation '{name}' reads unknown dataset '{source}'")
            if kind == "validate_fields":
                checks = CheckList.from_config(params.get("validations") or [], self.registry)
                unknown = params.get("unknown", self.unknown)
                if unknown not in ("pass", "fail"):
                    raise ConfigError(f"Transformation '{name}': unknown must be 'pass' or 'fail'")
                self._steps.append((name, kind, source, (checks, unknown)))
                names |= {f"{name}_ok", f"{name}_ko"}
                for side in (f"{name}_ok", f"{name}_ko"):
                    steps_of[side] = steps_of[source] | {side}
            elif kind == "add_fields":
                fields = params.get("addFields") or []
                field_columns(fields, self.clock, self.field_functions)
                self._steps.append((name, kind, source, fields))
                names.add(name)
                steps_of[name] = set(steps_of[source])
            else:
                raise ConfigError(
                    f"Unsupported transformation type '{kind}'. Supported: {list(TRANSFORMATION_TYPES)}"
                )
        self._sinks = []
        for sink in self.spec.get("sinks") or []:
            source = _required(sink, "input", "Sink")
            label = sink.get("name") or source
            if source not in names:
                raise ConfigError(f"Sink '{label}' reads unknown dataset '{source}'")
            spec = SinkSpec.of(
                _required(sink, "paths", f"Sink '{label}'"),
                sink.get("format"),
                sink.get("saveMode"),
                sink.get("options"),
                bool(sink.get("singleFile", False)),
                protected=self._source_paths,
                file_bytes=sink.get("fileBytes"),
            )
            self._sinks.append((label, source, spec))
        # The outcomes (``<step>_ok`` or ``<step>_ko``) that some sink reads through.
        self._read = set().union(*(steps_of[source] for _label, source, _spec in self._sinks))

    # -- running ---------------------------------------------------------------

    def build(self) -> tuple[dict[str, DataFrame], dict[str, set[str]], dict[str, tuple]]:
        """Lazily build every dataset. Returns the datasets, the validation
        steps each dataset descends from, and per-step count handles."""
        data: dict[str, DataFrame] = dict(self.inputs)
        lineage: dict[str, set[str]] = {n: set() for n in data}
        for name, path, fmt, options, schema, store in self._sources:
            if store:
                schema = grown_schema(self.spark, path, store, options)
            data[name] = read_source(self.spark, path, fmt, options, schema)
            lineage[name] = set()
        handles: dict[str, tuple] = {}
        self._routes: dict[str, Route] = {}
        for name, kind, source, arg in self._steps:
            df = data[source]
            if kind == "validate_fields":
                checks, unknown = arg
                validator = Validator(checks, self.clock.year, unknown=unknown)
                routed = validator.route(df, ACCEPTED_COLUMN)
                obs = Observation(f"{self.name}:{name}")
                observed = routed.observe(
                    obs, F.count(F.lit(1)).alias("rows"), F.count_if(F.col(ACCEPTED_COLUMN)).alias("ok")
                )
                keep = [c for c in df.columns if c != ERROR_COLUMN]
                # Observing sees every row, so it keeps a filter from the scan: one side is enough.
                counted = "_ko" if f"{name}_ok" not in self._read else "_ok"
                ok, ko = (observed, routed) if counted == "_ok" else (routed, observed)
                data[f"{name}_ok"] = ok.filter(F.col(ACCEPTED_COLUMN)).select(*keep)
                data[f"{name}_ko"] = ko.filter(~F.col(ACCEPTED_COLUMN)).select(*keep, ERROR_COLUMN)
                for suffix in ("_ok", "_ko"):
                    lineage[f"{name}{suffix}"] = lineage[source] | ({name} if suffix == counted else set())
                handles[name] = (obs, validator, df)
                for side in (True, False):
                    self._routes[f"{name}_{'ok' if side else 'ko'}"] = Route(name, side, observed.select(*keep, ACCEPTED_COLUMN, ERROR_COLUMN))
            else:
                data[name] = add_fields(df, arg, self.clock, self.field_functions)
                lineage[name] = set(lineage[source])
                if source in self._routes:
                    route = self._routes[source]
                    added = field_columns(arg, self.clock, self.field_functions)
                    self._routes[name] = replace(route, added={**route.added, **added})
        return data, lineage, handles

    def _shared_writes(self) -> dict[int, tuple | None]:
        """The sinks, by place, that are written in one pass with another: what to
        write at the first of the two, None at the second."""
        of_step: dict[str, list[int]] = {}
        for i, (_label, source, _spec) in enumerate(self._sinks):
            if source in self._routes:
                of_step.setdefault(self._routes[source].step, []).append(i)
        out: dict[int, tuple | None] = {}
        for places in of_step.values():
            routes = [self._routes[self._sinks[i][1]] for i in places]
            specs = [self._sinks[i][2] for i in places]
            if sorted(r.accepted for r in routes) != [False, True] or not can_share_a_write(self.spark, specs):
                continue
            rows = routes[0].rows
            # A field that is added to one side only keeps its own value, or none, on the other.
            if any(n.lower() in map(str.lower, rows.columns) for r in routes for n in r.added):
                continue
            for name in {n: None for r in routes for n in r.added}:
                values = [F.when(F.col(ACCEPTED_COLUMN) == r.accepted, r.added[name]) for r in routes if name in r.added]
                rows = rows.withColumn(name, F.coalesce(*values))
            out[places[0]] = (rows, ACCEPTED_COLUMN, {r.accepted: s for r, s in zip(routes, specs, strict=True)})
            out[places[1]] = None
        return out

    def run(self) -> DataflowResult:
        data, lineage, handles = self.build()
        observed: set[str] = set()
        shared = self._shared_writes()
        for i, (_label, source, spec) in enumerate(self._sinks):
            if i in shared:
                if shared[i]:
                    write_split(*shared[i])
                    observed |= lineage[source] | {self._routes[source].step}
                continue
            write_sink(data[source], spec)
            observed |= lineage[source]
        counts = {}
        for step, (obs, validator, df) in handles.items():
            if step in observed:
                m = obs.get
                counts[step] = StepCounts(step, int(m["ok"]), int(m["rows"]) - int(m["ok"]))
            else:
                row = validator.counts(df).first()
                counts[step] = StepCounts(step, int(row["ok_rows"]), int(row["ko_rows"]))
            log.info("Dataflow '%s', step '%s': %d accepted, %d rejected",
                     self.name, step, counts[step].ok_rows, counts[step].ko_rows)
        return DataflowResult(self.name, data, counts)


@dataclass
class DataflowOutcome:
    name: str
    status: str
    result: DataflowResult | None = None
    error: Exception | None = None


def select_dataflows(specs: Iterable[Mapping], name: str | None = None) -> list[Mapping]:
    """All dataflows in order, or those named ``name``; raises when none match."""
    chosen = [s for s in specs if name is None or s.get("name") == name]
    if name is not None and not chosen:
        raise ConfigError(f"No dataflow named '{name}'")
    return chosen


def run_dataflows(
    spark: SparkSession,
    specs: Iterable[Mapping],
    clock: RunClock,
    *,
    name: str | None = None,
    registry: RuleRegistry | None = None,
    inputs: Mapping[str, Mapping[str, DataFrame]] | None = None,
) -> list[DataflowOutcome]:
    """Run dataflows in declaration order on one session. They share data only
    through storage. The first failure stops the rest, which are reported as
    skipped."""
    outcomes: list[DataflowOutcome] = []
    failed = False
    for spec in select_dataflows(specs, name):
        label = spec.get("name", "?")
        if failed:
            outcomes.append(DataflowOutcome(label, "skipped"))
            continue
        try:
            flow = Dataflow(spark, spec, clock, registry, (inputs or {}).get(label))
            outcomes.append(DataflowOutcome(label, "succeeded", flow.run()))
        except Exception as exc:
            failed = True
            log.error("Dataflow '%s' failed: %s", label, exc)
            outcomes.append(DataflowOutcome(label, "failed", error=exc))
    return outcomes
