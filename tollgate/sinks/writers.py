"""Writing outputs: JSON Lines, CSV, Parquet and Delta, to one or more folders.

Writes go through Spark's commit protocol: a failed or retried task leaves no
partial file visible. An overwrite is first written beside its folder; only
when it is complete does it take the place of the earlier output, so a write
that fails leaves that output as it was.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.errors import ConfigError
from tollgate.sinks.joined import can_join, join_files
from tollgate.sinks.releases import release
from tollgate.sources.readers import DELTA_MISSING, missing_delta_connector, normalize_format

# Save modes, case-insensitive, with the Spark mode each one maps to; ``release`` is for
# Parquet tables whose readers must never see a replacement half done (see ``releases``).
SAVE_MODES = {
    "overwrite": "overwrite",
    "append": "append",
    "ignore": "ignore",
    "error": "error",
    "errorifexists": "error",
    "release": "release",
}

# Timestamps keep their microseconds in text formats.
_TEXT_TIME_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def normalize_mode(mode: str | None) -> str:
    key = (mode or "overwrite").lower()
    if key not in SAVE_MODES:
        raise ConfigError(f"Unsupported save mode '{mode}'. Supported: {sorted(SAVE_MODES)}")
    return SAVE_MODES[key]


def normalize_paths(paths: str | Iterable[str]) -> list[str]:
    """A single path given as text is one folder, never a list of characters."""
    out = [paths] if isinstance(paths, str) else list(paths)
    if not out or not all(isinstance(p, str) and p for p in out):
        raise ConfigError(f"Sink paths must be one or more non-empty strings, got {paths!r}")
    return out


def _norm(path: str) -> str:
    return path.rstrip("/") + "/"


def overlaps(a: str, b: str) -> bool:
    """Whether one folder contains the other (or they are the same)."""
    a, b = _norm(a), _norm(b)
    return a.startswith(b) or b.startswith(a)


@dataclass(frozen=True)
class SinkSpec:
    """A checked sink declaration."""

    paths: tuple[str, ...]
    fmt: str = "JSON"
    mode: str = "overwrite"
    options: Mapping[str, object] = field(default_factory=dict)
    single_file: bool = False
    file_bytes: int | None = None

    @classmethod
    def of(
        cls,
        paths: str | Iterable[str],
        fmt: str | None = "JSON",
        mode: str | None = "overwrite",
        options: Mapping[str, object] | None = None,
        single_file: bool = False,
        protected: Iterable[str] = (),
        file_bytes: int | None = None,
    ) -> SinkSpec:
        """Validate everything that can be checked before writing: format,
        save mode, paths, file size, and that an overwrite does not target a folder the
        same job reads from."""
        spec = cls(
            tuple(normalize_paths(paths)),
            normalize_format(fmt),
            normalize_mode(mode),
            dict(options or {}),
            bool(single_file),
            file_bytes,
        )
        if file_bytes is not None and (file_bytes <= 0 or spec.single_file or spec.fmt not in ("JSON", "CSV")):
            raise ConfigError("A file size must be positive, and is for JSON and CSV outputs of several files")
        if spec.mode == "release" and (spec.fmt != "PARQUET" or spec.single_file or spec.options):
            raise ConfigError("Save mode 'release' is for Parquet outputs without further options")
        if spec.mode == "overwrite":
            for p in spec.paths:
                for src in protected:
                    if overlaps(p, src):
                        raise ConfigError(f"Sink path '{p}' would overwrite source '{src}'")
        return spec


def _csv_ready(df: DataFrame) -> DataFrame:
    """CSV holds no nested values: maps, arrays and structs become JSON text."""
    nested = (T.MapType, T.ArrayType, T.StructType)
    cols = {f.name: F.to_json(F.col(f.name)) for f in df.schema.fields if isinstance(f.dataType, nested)}
    return df.withColumns(cols) if cols else df


def _file_count(df: DataFrame, spec: SinkSpec, options: Mapping[str, object]) -> int:
    """How many files of ``spec.file_bytes`` the rows of ``df`` fill, by the length of their text."""
    to_text = F.to_json if spec.fmt == "JSON" else F.to_csv
    length = F.octet_length(to_text(F.struct("*"), {k: str(v) for k, v in options.items()})) + 1
    return max(1, round((df.agg(F.sum(length)).first()[0] or 0) / spec.file_bytes))


def _writer(df: DataFrame, spec: SinkSpec, joined: bool = False):
    if spec.fmt == "CSV":
        df = _csv_ready(df)
    if spec.single_file and not joined:
        # One output task; the stages before it keep their parallelism.
        df = df.repartition(1)
    opts = {k: str(v).lower() if isinstance(v, bool) else v for k, v in spec.options.items()}
    if spec.fmt in ("JSON", "CSV"):
        opts = {**_TEXT_TIME_OPTIONS, **opts}
    if spec.fmt == "CSV":
        # A header by default, and values written as they are: Spark would
        # otherwise trim leading and trailing white space on write.
        opts = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", **opts}
    if spec.file_bytes:
        # Dealing rows out in turn gives all files the same mix of long and short ones.
        df = df.repartition(_file_count(df, spec, opts))
    return df.write.mode(spec.mode).options(**opts)


def _save(df: DataFrame, spec: SinkSpec, path: str, by: str | None = None) -> None:
    joined = spec.single_file and can_join(df.sparkSession, spec, path)
    w = _writer(df, spec, joined)
    if by:
        w = w.partitionBy(by)
    if spec.fmt == "JSON":
        w.json(path)
        if joined:
            join_files(df.sparkSession, path)
    elif spec.fmt == "CSV":
        w.csv(path)
    elif spec.fmt == "PARQUET":
        w.parquet(path)
    else:
        try:
            w.format("delta").save(path)
        except Exception as exc:
            if missing_delta_connector(exc):
                raise ConfigError(DELTA_MISSING) from exc
            raise


def _replace(df: DataFrame, spec: SinkSpec, path: str) -> None:
    """Write ``df`` beside ``path``, then put its files in the place of the earlier ones."""
    spark = df.sparkSession
    new_path, fs = _files(spark, path)
    if not fs.exists(new_path(path)):
        _save(df, spec, path)
        return
    staged = f"{path.rstrip('/')}.new-{uuid.uuid4().hex}"
    _stage(df, spec, staged)
    _publish(spark, staged, path)
    fs.delete(new_path(staged), True)


def _files(spark: SparkSession, path: str):
    """Hadoop's Path class and the file system that holds ``path``."""
    new_path = spark._jvm.org.apache.hadoop.fs.Path
    return new_path, new_path(path).getFileSystem(spark._jsc.hadoopConfiguration())


def _stage(df: DataFrame, spec: SinkSpec, staged: str, by: str | None = None) -> None:
    """Write ``df`` to the new folder ``staged``, and leave none behind if that fails."""
    try:
        _save(df, replace(spec, mode="error"), staged, by)
    except Exception:
        new_path, fs = _files(df.sparkSession, staged)
        fs.delete(new_path(staged), True)
        raise


def _publish(spark: SparkSession, staged: str, path: str) -> None:
    """Put the files of the complete folder ``staged``, none if it isn't there, in the place of those in ``path``.

    Whoever calls this removes ``staged`` only once all its files have moved, so a
    stop on the way leaves the new output there in full or in two parts."""
    new_path, fs = _files(spark, path)
    target, source = new_path(path), new_path(staged)
    # Spark's own overwrite empties the folder; its one empty file goes, the staged files come.
    spark.createDataFrame([], "value string").write.mode("overwrite").text(path)
    if not fs.exists(source):
        return
    for made in fs.listStatus(target):
        fs.delete(made.getPath(), False)
    files = sorted((f.getPath() for f in fs.listStatus(source)), key=lambda p: p.getName() == "_SUCCESS")
    for file in files:
        if not fs.rename(file, new_path(target, file.getName())):
            raise OSError(f"Could not move {file} to {path}; the complete output is in {staged} and {path}")


def can_share_a_write(spark: SparkSession, specs: Iterable[SinkSpec]) -> bool:
    """Whether :func:`write_split` can write these sinks: JSON Lines alike in all but
    their one folder, each replaced, on one file system.

    Only JSON Lines leave out null fields, so that each output has just its own."""
    specs = list(specs)
    if any(s.file_bytes for s in specs):
        return False
    kinds = {(s.fmt, s.mode, s.single_file, str(sorted(s.options.items())), len(s.paths)) for s in specs}
    stores = {str(_files(spark, s.paths[0])[1].getUri()) for s in specs}
    return len(kinds) == len(stores) == 1 and (specs[0].fmt, specs[0].mode, specs[0].single_file) == ("JSON", "overwrite", False) \
        and len(specs[0].paths) == 1


def write_split(df: DataFrame, by: str, sinks: Mapping[bool, SinkSpec]) -> None:
    """Write the rows of ``df`` to several sinks in one pass: each to the one that ``sinks`` names for its value of ``by``.

    All rows are written beside the outputs first; these are replaced once everything is there."""
    spark = df.sparkSession
    spec = next(iter(sinks.values()))
    staged = f"{spec.paths[0].rstrip('/')}.new-{uuid.uuid4().hex}"
    _stage(df, spec, staged, by)
    for value, sink in sinks.items():
        _publish(spark, f"{staged}/{by}={str(value).lower()}", sink.paths[0])
    new_path, fs = _files(spark, staged)
    fs.delete(new_path(staged), True)


def write_sink(df: DataFrame, spec: SinkSpec) -> None:
    """Write a full copy of ``df`` to each path of ``spec``, in order.

    Each copy scans the input anew; nothing is cached. Copies are not atomic
    across paths; each path commits on its own.
    """
    for p in spec.paths:
        if spec.mode == "overwrite" and spec.fmt != "DELTA":
            _replace(df, spec, p)
        elif spec.mode == "release":
            release(df, p)
        else:
            _save(df, spec, p)


def write(
    df: DataFrame,
    paths: str | Iterable[str],
    fmt: str = "JSON",
    mode: str = "overwrite",
    options: Mapping[str, object] | None = None,
    single_file: bool = False,
    protected: Iterable[str] = (),
    file_bytes: int | None = None,
) -> SinkSpec:
    """Check and write in one call; returns the checked :class:`SinkSpec`.

    With ``file_bytes``, files have about that size before compression. This takes a
    pass over ``df`` to measure its rows, and single rows near that size make files uneven."""
    spec = SinkSpec.of(paths, fmt, mode, options, single_file, protected, file_bytes)
    write_sink(df, spec)
    return spec
