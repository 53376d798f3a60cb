"""Session-level settings the jobs read, and where they put intermediate and output data."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Session settings read by the library (all optional).
OUTPUT_DIR_CONF = "spark.adpulse.outputDir"
JDBC_URL_CONF = "spark.adpulse.jdbc.url"
JDBC_USER_CONF = "spark.adpulse.jdbc.user"
JDBC_PASSWORD_CONF = "spark.adpulse.jdbc.password"
JDBC_DRIVER_CONF = "spark.adpulse.jdbc.driver"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for lineage cuts and job output.

    Taken from ``spark.adpulse.outputDir`` when set, else from ``spark.checkpoint.dir``,
    else from the folder given to ``SparkContext.setCheckpointDir``, else from
    ``spark.sql.warehouse.dir``. Executors can be lost at any time, so nothing is ever
    written to a machine-local temporary folder.
    """
    for key in (OUTPUT_DIR_CONF, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    current = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.sql.warehouse.dir")
    return current.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/adpulse/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext`` checkpoints at the shared folder if it has none yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/adpulse/checkpoints")


def write_once(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet to a fresh folder under the shared folder, and read back.

    Cuts lineage like a checkpoint, but columnar: later steps read only what they use.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
