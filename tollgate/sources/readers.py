"""Reading declared sources: JSON Lines, CSV, Parquet and Delta by path."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.errors import ConfigError

SOURCE_FORMATS = ("JSON", "CSV", "PARQUET", "DELTA")


def normalize_format(fmt: str | None, default: str = "JSON") -> str:
    """Upper-cased format name; raises for a format that is not supported."""
    name = (fmt or default).upper()
    if name not in SOURCE_FORMATS:
        raise ConfigError(f"Unsupported format '{fmt}'. Supported: {list(SOURCE_FORMATS)}")
    return name


def read_source(
    spark: SparkSession,
    path: str | list[str],
    fmt: str = "JSON",
    options: Mapping[str, object] | None = None,
    schema: T.StructType | str | None = None,
) -> DataFrame:
    """Read ``path`` (a file, folder or glob, or a list of them) as one table.

    JSON infers its schema from all files unless ``schema`` is given (which
    also saves the inference pass). CSV reads a header row by default and
    keeps every column as text unless ``inferSchema`` or a schema is given.
    Any other reader option is passed through unchanged.
    """
    name = normalize_format(fmt)
    opts = {k: str(v) if isinstance(v, bool) else v for k, v in (options or {}).items()}
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if name == "CSV":
        opts = {"header": "true", **opts}
    reader = reader.options(**opts)
    if name == "JSON":
        return reader.json(path)
    if name == "CSV":
        return reader.csv(path)
    if name == "PARQUET":
        return reader.parquet(path)
    try:
        return reader.format("delta").load(path)
    except Exception as exc:
        if missing_delta_connector(exc):
            raise ConfigError(DELTA_MISSING) from exc
        raise


def read_csv_by_header(
    spark: SparkSession, path: str, columns: list[str], options: Mapping[str, object] | None = None
) -> DataFrame:
    """CSV files in ``path`` and its subfolders as text ``columns``, whatever the order
    and letter case in which each file's own header names them.

    Spark reads all files by position, with the header of one. So the headers,
    one row per file, are found first and sent to the rows of their files, which
    stay where they are read. A file without a header of these columns is an error."""
    cells = T.StructType([T.StructField(f"_{i}", T.StringType()) for i in range(len(columns))])
    opts = {**(options or {}), "header": "false", "recursiveFileLookup": "true"}
    rows = read_source(spark, path, "CSV", opts, cells).select(
        F.array(*cells.names).alias("cells"), F.col("_metadata.file_path").alias("file")
    )
    wanted = F.array(*[F.lit(c.lower()) for c in sorted(columns, key=str.lower)])
    is_header = F.coalesce(F.array_sort(F.transform("cells", F.lower)) == wanted, F.lit(False))
    headers = rows.filter(is_header).groupBy("file").agg(F.max(F.lower(F.array_join("cells", "\n"))).alias("header"))
    missing = F.raise_error(F.concat(F.lit("No header with the expected columns in "), "file")).cast("string")
    found = rows.filter(~is_header).join(F.broadcast(headers), "file", "left")
    found = found.select("cells", F.split(F.coalesce("header", missing), "\n").alias("names"))
    values = [F.get("cells", F.array_position("names", c.lower()).cast("int") - 1).alias(c) for c in columns]
    # As rows of their own: filters on the columns would otherwise look each value up again wherever they use it.
    return found.select(F.inline(F.array(F.struct(*values))))


DELTA_MISSING = (
    "Format 'DELTA' needs the Delta Lake connector on the classpath "
    "(package io.delta:delta-spark and its session extension)"
)


def missing_delta_connector(exc: Exception) -> bool:
    """Whether ``exc`` says Spark found no data source named ``delta``."""
    text = str(exc)
    return "DATA_SOURCE_NOT_FOUND" in text or "delta.DefaultSource" in text


def read_parquet_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parquet files under ``path`` with ``schema``; an empty table when the
    folder was never written (for example, no micro-batch produced a row)."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise
