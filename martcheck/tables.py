"""Loading the bank tables and locating the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

BANK_TABLES = ("bank_users", "bank_companies", "bank_accounts", "bank_operations")
MART_TABLE = "dm_sum_operations"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def register_tables(spark: SparkSession, tables_dir: str, names=BANK_TABLES) -> None:
    """Expose each stored table to SQL as a temporary view under its own name."""
    for name in names:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is the session's checkpoint directory (``spark.checkpoint.dir`` or the one set with
    ``SparkContext.setCheckpointDir``). Jobs that write intermediate output need it, because a
    machine-local folder is not visible to every executor.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
        if found:
            sc.setCheckpointDir(found)
    if not found:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a location every executor can reach"
        )
    return found.rstrip("/")


def resolved_path(spark: SparkSession, path: str) -> tuple[str, bool]:
    """``path`` as the file system that holds it names it (absolute, percent-encoded), and whether it exists."""
    jvm = spark.sparkContext._jvm
    found = jvm.org.apache.hadoop.fs.Path(path)
    store = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.makeQualified(found).toUri().toString(), store.exists(found)


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder below the shared folder, for one run of one job."""
    return f"{shared_dir(spark)}/martcheck/{label}-{uuid.uuid4().hex}"
