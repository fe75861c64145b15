"""Session helpers: the shared work folder and table loading."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Checkpoints, saved models and job outputs live below it, so every executor
    can read what another wrote.  A local session without the setting gets a
    fresh folder of its own; a cluster session without it is an error, because
    a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        current = sc.getCheckpointDir()
        if current:  # Spark's own folder for this session lies right below the one that was set
            return current.rstrip("/").rpartition("/")[0]
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="prepkit-"))
        return shared_dir(spark)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job, below the shared folder."""
    return f"{shared_dir(spark)}/prepkit/{name}/{uuid.uuid4().hex}"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return the stored copy.

    Used by iterative jobs so that plans stay short and a lost executor
    re-reads stored rows instead of replaying every earlier round.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in a new folder below the shared folder and read it back.

    Unlike a checkpoint it keeps columns apart, so later jobs read only what they need,
    and Spark knows its size.
    """
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
