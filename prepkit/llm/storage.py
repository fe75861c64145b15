"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from prepkit.session import job_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in a new folder below the shared folder and read it back.

    Cuts lineage: a lost executor re-reads the stored rows instead of replaying
    what led to them.  The folder is left to the cluster's clean-up of
    ``spark.checkpoint.dir``, because returned DataFrames may still read it.
    """
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Successive:
    """Tables of an iterative job, each made from the one before: when one is written, the one before is removed."""

    def __init__(self, name: str):
        self.name, self.last = name, None

    def store(self, df: DataFrame) -> DataFrame:
        """Like ``stored``; earlier tables of this object can't be read afterwards."""
        spark, path = df.sparkSession, job_dir(df.sparkSession, self.name)
        df.write.parquet(path)
        if self.last:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.last)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        self.last = path
        return spark.read.schema(df.schema).parquet(path)
