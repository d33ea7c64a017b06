"""What policies hold: groups linked through shared vehicles, documents with all
vehicles of a policy, and how premiums develop as deliveries arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate.functions.clock import RunClock
from tollgate.operators.linked import components
from tollgate.operators.versions import merge_latest
from tollgate.plans.common import AS_OF_CLOCK
from tollgate.plans.policies import DELIVERY_ORDER, POLICY_KEY, accepted_records
from tollgate.sinks.writers import write
from tollgate.workspace import job_folder, settle

#: Vehicles in one document; stores limit a document's size.
PAGE = 1000
#: Policy-vehicle pairs that one task sorts at a time. They are short and alike, so by their
#: shuffled size Spark would give a task many millions.
ROWS_PER_TASK = 500_000


def linked_policy_groups(spark: SparkSession, tables_dir: str, clock: RunClock = AS_OF_CLOCK) -> DataFrame:
    """Policies that share vehicles, directly or over other policies, with their group's size.

    Each vehicle links its policies to the smallest of them, so links grow with the
    holdings, not with their pairs."""
    held = settle(accepted_records(spark, tables_dir, clock).select(*POLICY_KEY).distinct())
    held = held.repartition(max(1, -(-held.count() // ROWS_PER_TASK)), "plate_number")
    vehicles = held.groupBy("plate_number").agg(F.min("policy_number").alias("first"))
    groups = settle(components(held.join(vehicles, "plate_number"), "policy_number", "first"))
    policies = groups.groupBy("root").agg(F.count("*").alias("group_policies"))
    plates = vehicles.join(groups, F.col("first") == F.col("node")).groupBy("root").agg(F.count("*").alias("group_vehicles"))
    return groups.join(policies, "root").join(plates, "root").select(
        F.col("node").alias("policy_number"), F.col("root").alias("group_id"), "group_policies", "group_vehicles"
    )


def numbered(rows: DataFrame, by: str, order: str, name: str) -> DataFrame:
    """``rows`` with their place, from 1, within ``by`` in the order of ``order`` (distinct there).

    Rows are sorted over all tasks, so a large group spans several; each task's share of
    a group is numbered on its own and moved by what the tasks before it hold."""
    dealt = settle(rows.repartitionByRange(by, order).withColumn("_task", F.spark_partition_id()))
    shares = dealt.groupBy(by, "_task").agg(F.count("*").alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.partitionBy(by).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    moved = dealt.join(shares.withColumn("_before", before).drop("_n"), [by, "_task"])
    place = F.row_number().over(Window.partitionBy(by, "_task").orderBy(order)) + F.col("_before")
    return moved.withColumn(name, place).drop("_task", "_before")


def policy_documents(spark: SparkSession, tables_dir: str, clock: RunClock = AS_OF_CLOCK) -> DataFrame:
    """Current policies as nested documents with up to ``PAGE`` vehicles each, in order of
    their plates; larger fleets go on in further documents. Each run replaces them."""
    batch = accepted_records(spark, tables_dir, clock).select(*POLICY_KEY, *DELIVERY_ORDER)
    vehicles = numbered(merge_latest(None, batch, POLICY_KEY, DELIVERY_ORDER), "policy_number", "plate_number", "_place")
    fields = ["plate_number", "coverage_type", "variant", "price", "policy_start_date", "policy_end_date"]
    page = (F.floor((F.col("_place") - 1) / PAGE) + 1).cast("int").alias("page")
    pages = vehicles.groupBy("policy_number", page).agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("vehicles"))
    counts = vehicles.groupBy("policy_number").agg(F.count("*").alias("vehicle_count"))
    path = f"{job_folder(spark, 'policy_documents', tables_dir)}/documents"
    write(pages.join(counts, "policy_number").select("policy_number", "page", "vehicle_count", "vehicles"), path, "PARQUET")
    return spark.read.parquet(path)


def premium_development(spark: SparkSession, tables_dir: str, clock: RunClock = AS_OF_CLOCK) -> DataFrame:
    """Policies and premium per start month, as known at the beginning of each calendar month.

    Of a policy's deliveries in one month only the last can be known at the next month's
    beginning. It counts from then on until a later month's delivery replaces it."""
    known_at = F.add_months(F.trunc("file_modified_at", "month"), 1)
    batch = accepted_records(spark, tables_dir, clock).select(*POLICY_KEY, *DELIVERY_ORDER, known_at.alias("since"))
    monthly = settle(merge_latest(None, batch, [*POLICY_KEY, "since"], DELIVERY_ORDER).select(
        *POLICY_KEY, "since", "price", F.to_date(F.concat(F.substring("policy_start_date", 1, 7), F.lit("-01"))).alias("start_month")
    ))
    last = monthly.agg(F.max("since")).first()[0]
    replaced = F.lead("since").over(Window.partitionBy(*POLICY_KEY).orderBy("since"))
    until = F.coalesce(F.add_months(replaced, -1), F.lit(last))
    months = F.explode(F.sequence("since", "until", F.expr("INTERVAL 1 MONTH")))
    return monthly.withColumn("until", until).select(months.alias("known_at"), "start_month", "price").groupBy(
        "known_at", "start_month"
    ).agg(F.count("*").alias("policies"), F.sum("price").alias("premium"))
