"""Text files as numbered lines, however large the files and however Spark splits them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prepkit.session import stored


def numbered_lines(spark: SparkSession, glob: str, within: tuple[str, ...] = ("path",)) -> DataFrame:
    """path, name (without folders), line_no and line of every file matching ``glob`` (Hadoop glob syntax).

    Lines end at LF only; nothing follows the final LF.  line_no counts from 1 within
    each file.  With ``within`` naming the folder's partition columns (or nothing) it
    counts through all files of a partition, in the order of Spark's part numbers, so
    text that several tasks wrote keeps its order.

    Large files are read in many splits.  Lines are stored once with their split and
    place in it; the line counts of earlier splits then give each split its first number.
    """
    text = spark.read.option("lineSep", "\n").text(glob)
    split = F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start")
    folders = [c for c in text.columns if c != "value"]
    lines = stored(text.select(*folders, *split, F.monotonically_increasing_id().alias("place"), F.col("value").alias("line")), "lines")
    splits = lines.groupBy(*{**dict.fromkeys(within), "path": None, "start": None}).agg(F.count("*").alias("n"), F.min("place").alias("first"))
    part = F.regexp_extract("path", r"/part-(\d+)[^/]*$", 1).try_cast("bigint")
    earlier = Window.partitionBy(*within).orderBy(part, "path", "start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(splits.select("path", "start", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("offset")), "line-offsets")
    # Spark gives paths in URL form, where a plus sign stands for itself.
    name = F.url_decode(F.replace(F.substring_index("path", "/", -1), F.lit("+"), F.lit("%2B")))
    return lines.join(offsets, ["path", "start"]).select(*folders, "path", name.alias("name"), (F.col("offset") + F.col("place")).alias("line_no"), "line")
