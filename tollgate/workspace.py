"""Where jobs keep their outputs and stream state.

Outputs, stream checkpoints and load ledgers live under the shared folder the
cluster names in ``spark.checkpoint.dir``, never in a machine-local temporary
folder: an executor lost mid-job must be able to resume from the same files.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tollgate.errors import ConfigError


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    When the session names none, a single-machine (``local``) session gets a
    folder of its own; any other session must name a shared folder, since a
    machine-local folder would vanish with the machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ConfigError("Set spark.checkpoint.dir to a shared folder before running jobs that write")
        root = tempfile.mkdtemp(prefix="tollgate-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, tables_dir: str) -> str:
    """The lasting folder of ``job`` over the tables in ``tables_dir``: a rerun
    finds, and replaces or continues, what the run before it wrote."""
    tables = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/tollgate/{job}/{tables}"


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for this run of ``job`` alone."""
    return f"{shared_root(spark)}/tollgate/{job}/{uuid.uuid4().hex}"


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from those files,
    so a lost executor costs a re-read, not a re-run."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
