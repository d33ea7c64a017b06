"""Run declared dataflows from a JSON file.

    spark-submit -m tollgate --config pipeline.json [--dataflow NAME]
    python -m tollgate --config pipeline.json [--dataflow NAME]

The file holds ``{"dataflows": [...]}`` (see :mod:`tollgate.plans.dataflow`).
Dataflows run in order on one session; the first failure stops the rest and
the exit status is 1. The run clock is read once at start.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from tollgate.errors import ConfigError
from tollgate.functions.clock import RunClock
from tollgate.plans.dataflow import run_dataflows


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="tollgate", description=__doc__.splitlines()[0])
    parser.add_argument("--config", required=True, help="JSON file with the declared dataflows")
    parser.add_argument("--dataflow", help="run only the dataflow with this name")
    return parser.parse_args(argv)


def load_dataflows(path: str) -> list[dict]:
    with open(path, encoding="utf-8") as fh:
        doc = json.load(fh)
    flows = doc.get("dataflows") or []
    if not isinstance(flows, list):
        raise ConfigError("'dataflows' must be a list")
    return flows


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = parse_args(argv)
    # A batch command needs no web UI; keep it off so the run opens no port.
    session = spark or SparkSession.builder.appName("tollgate").config("spark.ui.enabled", "false").getOrCreate()
    try:
        outcomes = run_dataflows(session, load_dataflows(args.config), RunClock.now(session), name=args.dataflow)
    except ConfigError as exc:
        print(f"tollgate: {exc}", file=sys.stderr)
        return 1
    for o in outcomes:
        counts = ", ".join(
            f"{step}: {c.ok_rows} accepted, {c.ko_rows} rejected" for step, c in (o.result.counts.items() if o.result else [])
        )
        print(f"{o.name}: {o.status}" + (f" ({counts})" if counts else "") + (f" -- {o.error}" if o.error else ""))
    return 0 if outcomes and all(o.status == "succeeded" for o in outcomes) else 1


if __name__ == "__main__":
    sys.exit(main())
