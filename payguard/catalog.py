"""Where tables live and where jobs write.

A *root* is a folder holding one Parquet dataset per table, named
``<table>.parquet``. Jobs that write intermediate or output tables do so
under the shared folder named by ``spark.checkpoint.dir``, one fresh
sub-folder per run, so a lost executor or a restarted job never sees
another run's files.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Tables a fraud deployment reads.
TABLES = (
    "txn_messages",
    "txn_changes",
    "accounts",
    "merchants",
    "places",
    "currency_codes",
    "fraud_labels",
    "model_predictions",
    "erasure_requests",
)


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_table_stream(
    spark: SparkSession, root: str, name: str, schema: StructType | None = None, max_files: int | None = None
) -> DataFrame:
    """Table ``name`` of ``root`` as a file stream, whether it is one file or a folder of files.

    A file stream takes a plain path for a folder, so the table is named by a pattern that only it matches.
    """
    reader = spark.readStream.schema(schema or read_table(spark, root, name).schema).option("basePath", root)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(os.path.join(root, f"{{{name}.parquet}}"))


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared scratch folder, from ``spark.checkpoint.dir``.

    On a local master with no setting, a fresh local folder is made and
    registered; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="payguard-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/payguard/{job}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once under the shared root and read back.

    Steps that use it several times neither repeat the work nor depend on the executors that did it.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
