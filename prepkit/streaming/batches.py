"""Streams whose batches write tables of their own, each exactly once however often a batch is repeated."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from prepkit.operators.training import committed


def run_batches(stream: DataFrame, folder: str, write: Callable[[DataFrame, str], None], last: str) -> None:
    """Give every batch of ``stream`` to ``write`` with a new folder for its output, until all input is read.

    The output counts once the table named ``last``, which ``write`` writes at the end, is
    complete.  A batch that is repeated after a stop is left out if it counted before;
    what an interrupted attempt left behind is never read.
    """

    def each(batch: DataFrame, number: int) -> None:
        own = f"{folder}/batches/batch-{number:012d}"
        if not committed(batch.sparkSession, f"{own}/*/{last}"):
            write(batch, f"{own}/{uuid.uuid4().hex}")

    query = stream.writeStream.foreachBatch(each).option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()


def read_batches(spark: SparkSession, folder: str, name: str, last: str, schema: str) -> DataFrame:
    """All rows of the tables ``name`` that the counted batches of a stream wrote."""
    found = [path.removesuffix(f"/{last}") for path in committed(spark, f"{folder}/batches/batch-*/*/{last}")]
    return spark.read.schema(schema).parquet(*[f"{path}/{name}" for path in found]) if found else spark.createDataFrame([], schema)
