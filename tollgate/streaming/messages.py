"""Policy submissions from the message log, processed as streams.

Each job reads the log with a fixed schema, keeps its progress in a
checkpoint folder under the shared root, and commits output through Spark's
exactly-once file sink (or an idempotent per-batch write), so a restart
after a stop neither loses nor repeats a message. Every job here runs with
the ``availableNow`` trigger: it processes what the log holds and stops,
which is how a scheduled catch-up run consumes a stream; the same plans run
unchanged with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.functions.clock import RunClock
from tollgate.functions.rules import DATE_TIME_PATTERN, valid_date_time
from tollgate.operators.validate import ACCEPTED_COLUMN, ERROR_COLUMN, Validator
from tollgate.plans.common import AS_OF_CLOCK, POLICY_STREAM, validator_for, validator_with_rows
from tollgate.sources.messages import POLICY_MESSAGE_SCHEMA, parse_json_column, parse_messages, schema_drift
from tollgate.sources.readers import read_parquet_or_empty
from tollgate.sources.tables import load_table, table_path
from tollgate.workspace import job_folder

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("msg_value", T.StringType()),
        T.StructField("msg_ts", T.TimestampNTZType()),
    ]
)
POLICY_COLUMNS = [f.name for f in POLICY_MESSAGE_SCHEMA.fields]


def exact_glob(path: str) -> str:
    """``path`` as a glob matching exactly that name. The file stream source
    only accepts folders unless given a glob, so this lets one stream read a
    log stored as a single file as well as a folder of files."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


#: Log files that one micro-batch reads; a longer backlog takes several batches.
FILES_PER_BATCH = 1000


def read_message_stream(spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The message log at ``path`` (a Parquet file or a folder of them) as a
    stream with a fixed schema."""
    stream = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
    return stream.parquet(exact_glob(path))


def log_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_message_stream(spark, table_path(tables_dir, "policy_messages"))


def with_policy(df: DataFrame) -> DataFrame:
    """Messages plus their parsed policy fields (``_corrupt_record`` for
    malformed payloads)."""
    return df.withColumn("_p", parse_json_column(F.col("msg_value"))).select("*", "_p.*").drop("_p")


def event_time(col: str = "submitted_at"):
    """``submitted_at`` as a zone-less timestamp; NULL unless it is exactly
    ``yyyy-MM-dd HH:mm:ss``."""
    c = F.col(col)
    return F.when(valid_date_time(c), F.to_timestamp_ntz(c, F.lit(DATE_TIME_PATTERN)))


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _run_to_files(df: DataFrame, path: str, checkpoint: str) -> None:
    """Drain ``df`` into Parquet files at ``path``; exactly once across restarts."""
    q = (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    _await(q)


def parse_policy_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch read of the log: each value parsed against the declared schema,
    malformed values kept visible in ``_corrupt_record``."""
    return parse_messages(load_table(spark, tables_dir, "policy_messages"))


def payload_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where message payloads depart from the declared schema, and since when."""
    return schema_drift(load_table(spark, tables_dir, "policy_messages"), "msg_value", "msg_ts")


def routed_messages(stream: DataFrame, v: Validator) -> DataFrame:
    return v.route(with_policy(stream), ACCEPTED_COLUMN)


def policy_stream_ingestion(spark: SparkSession, tables_dir: str, clock: RunClock = AS_OF_CLOCK) -> DataFrame:
    """Validate each submission and append it to the accepted sink or to the
    dead-letter sink, the folders ``accepted=true`` and ``accepted=false`` of one table.

    Each micro-batch is read, checked and written in one pass, under its own
    ``batch_id``, so a replay replaces its files; progress lives in the checkpoint. A restart
    neither loses nor repeats a message. Returns both sinks as one table."""
    v = validator_for(spark, tables_dir, POLICY_STREAM, clock)
    out = job_folder(spark, "policy_stream_ingestion", tables_dir)
    cols = ["msg_offset", *POLICY_COLUMNS, ACCEPTED_COLUMN, ERROR_COLUMN]
    routed_stream = routed_messages(log_stream(spark, tables_dir), v).select(*cols)
    _run_batches(
        routed_stream,
        lambda batch, batch_id: _write_batch(batch, batch_id, f"{out}/routed", ACCEPTED_COLUMN),
        f"{out}/_checkpoints",
    )
    stored = T.StructType([*routed_stream.schema.fields, T.StructField("batch_id", T.LongType())])
    return read_parquet_or_empty(spark, f"{out}/routed", stored).select(*cols)


def stream_dead_letter(spark: SparkSession, tables_dir: str, clock: RunClock = AS_OF_CLOCK) -> DataFrame:
    """Rejected submissions, unchanged, with their failed check keys in check
    order, appended once to the dead-letter sink."""
    v = validator_for(spark, tables_dir, POLICY_STREAM, clock)
    out = job_folder(spark, "stream_dead_letter", tables_dir)
    parsed = with_policy(log_stream(spark, tables_dir))
    dead = parsed.filter(~v.all_pass(parsed)).select(
        "msg_offset", "msg_key", "msg_value", "msg_ts", v.failed_keys(parsed).alias("error_keys")
    )
    _run_to_files(dead, f"{out}/dead_letter", f"{out}/_checkpoints")
    return spark.read.parquet(f"{out}/dead_letter")


def stream_late_arrivals(spark: SparkSession, tables_dir: str, max_lag_seconds: int = 3600) -> DataFrame:
    """Submissions that reached the log more than ``max_lag_seconds`` after
    they were made. Stateless: one filter, no shuffle."""
    out = job_folder(spark, "stream_late_arrivals", tables_dir)
    parsed = with_policy(log_stream(spark, tables_dir)).withColumn("_sub", event_time())
    late = parsed.filter(
        F.col("_sub").isNotNull() & (F.col("msg_ts") > F.col("_sub") + F.expr(f"INTERVAL {int(max_lag_seconds)} SECONDS"))
    ).select(
        "msg_offset", "msg_key", F.col("_sub").alias("submitted_at"), "msg_ts",
        F.timestamp_diff("SECOND", F.col("_sub"), F.col("msg_ts")).cast("long").alias("lag_seconds"),
    )
    _run_to_files(late, f"{out}/late", f"{out}/_checkpoints")
    return spark.read.parquet(f"{out}/late")


# -- update-mode results kept as an idempotent change log ----------------------------


def _write_batch(rows: DataFrame, batch_id: int, path: str, *by: str) -> None:
    """Write one micro-batch's rows to its own ``batch_id`` partition (within one for each value of ``by``), overwritten
    on replay, so a restarted batch replaces its rows instead of adding them again."""
    (rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by, "batch_id").parquet(path))


def _run_batches(df: DataFrame, write_batch, checkpoint: str, output_mode: str = "append") -> None:
    """Hand what the log holds, micro-batch by micro-batch, to ``write_batch``."""
    q = (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _await(q)


def _run_update_query(df: DataFrame, path: str, checkpoint: str) -> None:
    _run_batches(df, lambda batch, batch_id: _write_batch(batch, batch_id, path), checkpoint, "update")


def latest_changes(spark: SparkSession, path: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """Current result of an update-mode query with output ``schema``: the last
    change of each key."""
    changes = read_parquet_or_empty(spark, path, T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())]))
    values = [c for c in changes.columns if c not in keys and c != "batch_id"]
    last = F.max_by(F.struct(*values), F.col("batch_id"))
    return changes.groupBy(*keys).agg(last.alias("_v")).select(*keys, "_v.*")


def stream_hourly_intake_counts(spark: SparkSession, tables_dir: str, clock: RunClock = AS_OF_CLOCK) -> DataFrame:
    """Submitted, accepted and rejected messages per event-time hour. Late
    messages still count: the state is one row per hour, which grows with
    the time span covered, not with the message volume, so it is kept
    without a watermark."""
    v = validator_for(spark, tables_dir, POLICY_STREAM, clock)
    out = job_folder(spark, "stream_hourly_intake_counts", tables_dir)
    routed_stream = routed_messages(log_stream(spark, tables_dir), v).withColumn("_event", event_time())
    hourly = (
        routed_stream.filter(F.col("_event").isNotNull())
        .groupBy(F.window("_event", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col(ACCEPTED_COLUMN)).alias("ok_messages"),
            F.count_if(~F.col(ACCEPTED_COLUMN)).alias("ko_messages"),
        )
        .select(F.col("w.start").alias("window_start"), "messages", "ok_messages", "ko_messages")
    )
    _run_update_query(hourly, f"{out}/changes", f"{out}/_checkpoints")
    return latest_changes(spark, f"{out}/changes", ["window_start"], hourly.schema)


# -- first delivery of each submission ------------------------------------------------


def _deliveries_writer(path: str):
    """foreachBatch sink: the batch's submissions with their first delivery and
    number of copies, under the batch's own partition."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        first = F.min(F.struct("msg_offset", "msg_ts")).alias("first")
        firsts = batch.groupBy("msg_key", "msg_value").agg(first, F.count("*").alias("copies"))
        _write_batch(firsts, batch_id, path)

    return write_batch


def stream_dedup_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First delivery of each submission (same key and value), with its number of
    copies. Each micro-batch is reduced to one row per submission as it is
    written; reading merges the batches, however far apart the copies came."""
    out = job_folder(spark, "stream_dedup_submissions", tables_dir)
    _run_batches(log_stream(spark, tables_dir), _deliveries_writer(f"{out}/deliveries"), f"{out}/_checkpoints")
    schema = "msg_key string, msg_value string, first struct<msg_offset:bigint,msg_ts:timestamp_ntz>, copies bigint"
    stored = read_parquet_or_empty(spark, f"{out}/deliveries", T.StructType.fromDDL(schema))
    merged = stored.groupBy("msg_key", "msg_value").agg(F.min("first").alias("first"), F.sum("copies").alias("copies"))
    return merged.select("first.msg_offset", "msg_key", "msg_value", "first.msg_ts", "copies")


# -- failures per check and event day -------------------------------------------------


def stream_rejection_reasons(spark: SparkSession, tables_dir: str, clock: RunClock = AS_OF_CLOCK) -> DataFrame:
    """Failures per declared check and day of submission, late messages included.

    Messages without a readable time of submission share a NULL day. Each
    micro-batch is reduced to one row per day before it is written, so late
    messages only add to their day when the batches are read."""
    v, specs = validator_with_rows(spark, tables_dir, POLICY_STREAM, clock)
    out = job_folder(spark, "stream_rejection_reasons", tables_dir)
    names = [f"c{i}" for i in range(len(v.checks))]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fails = [F.count_if(~ok).alias(n) for n, (_, ok) in zip(names, v.passes(batch), strict=True)]
        _write_batch(batch.groupBy(F.to_date(event_time()).alias("event_day")).agg(*fails), batch_id, f"{out}/days")

    _run_batches(with_policy(log_stream(spark, tables_dir)), write_batch, f"{out}/_checkpoints")
    schema = T.StructType([T.StructField("event_day", T.DateType()), *[T.StructField(n, T.LongType()) for n in names]])
    days = read_parquet_or_empty(spark, f"{out}/days", schema).groupBy("event_day").agg(*[F.sum(n).alias(n) for n in names])
    seq = {}
    for number, field, rule in specs:
        seq.setdefault(f"{field}.{rule}", number)
    rows = [
        F.struct(F.lit(seq[c.key]).cast("int").alias("seq"), F.lit(c.key).alias("check_key"), F.col(n).alias("failures"))
        for c, n in zip(v.checks, names, strict=True)
    ]
    return days.select("event_day", F.inline(F.array(*rows)))
