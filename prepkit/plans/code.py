"""Source-text jobs: read lines of stored files, grep them, and rank imported package prefixes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.operators import ordering
from prepkit.operators import sourcetext as st
from prepkit.session import cut_lineage, job_dir, table
from prepkit.sources.files import numbered_lines

JAVA_SOURCES = "*/src/main/java/**/*.java"


def _files(spark: SparkSession, data_dir: str, glob: str = "**") -> DataFrame:
    return st.matching_files(table(spark, data_dir, "code_files").select("file_id", "path", "content"), glob)


def read_text_lines(spark: SparkSession, data_dir: str, glob: str = "**") -> DataFrame:
    """One row per line of every file whose path matches the glob."""
    return st.file_lines(_files(spark, data_dir, glob))


def _lines(spark: SparkSession, data_dir: str, glob: str = "**") -> DataFrame:
    return st.file_lines(_files(spark, data_dir, glob), keep=("file_id",))


def grep_prefix(spark: SparkSession, data_dir: str, term: str = "import") -> DataFrame:
    """Lines that start with a literal term, case-sensitive and untrimmed."""
    return _lines(spark, data_dir).filter(st.starts_with(F.col("line"), term))


def grep_contains(spark: SparkSession, data_dir: str, term: str = "import") -> DataFrame:
    """Lines that contain a literal term anywhere, case-sensitive."""
    return _lines(spark, data_dir).filter(st.contains(F.col("line"), term))


def grep_files(spark: SparkSession, data_dir: str, glob: str = JAVA_SOURCES, term: str = "import",
               output: str | None = None, single_file: bool = False) -> DataFrame:
    """Lines starting with a term in files matching a glob, written out as text.

    The write is sharded like the input, or one file when ``single_file`` is set.
    """
    kept = read_text_lines(spark, data_dir, glob).filter(st.starts_with(F.col("line"), term))
    lines = kept.select("line")
    if single_file:
        lines = kept.repartition(1).sortWithinPartitions("file_id", "line_no").select("line")
    lines.write.mode("errorifexists").text(output or job_dir(spark, "grep_files"))
    return kept


def extract_imports(spark: SparkSession, data_dir: str, keyword: str = "import") -> DataFrame:
    """Imported name of every line starting with the keyword."""
    return st.extract_imports(_lines(spark, data_dir), keyword).select("file_id", "line_no", "name")


def explode_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dot-separated prefix of every imported name."""
    return st.explode_prefixes(extract_imports(spark, data_dir))


def package_use_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each package prefix is imported across all source lines."""
    return st.count_prefixes(explode_prefixes(spark, data_dir))


def top_k(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k most imported prefixes, ties by ascending prefix."""
    ranked = ordering.top_rows(package_use_counts(spark, data_dir), st.ranked_order(), k)
    return ranked.select("rank", "prefix", "n")


def popular_packages(spark: SparkSession, data_dir: str, glob: str = JAVA_SOURCES, keyword: str = "import",
                     k: int = 5, output: str | None = None) -> DataFrame:
    """The k most imported prefixes of the files matching a glob, written as ranked `prefix,n` lines."""
    lines = st.file_lines(_files(spark, data_dir, glob), keep=("file_id",))
    return rank_packages(lines, keyword, k, output or job_dir(spark, "popular_packages"))


def rank_packages(lines: DataFrame, keyword: str, k: int, path: str) -> DataFrame:
    """The k most imported prefixes of the given lines; writes them to ``path`` as ranked `prefix,n` lines."""
    counts = st.count_prefixes(st.explode_prefixes(st.extract_imports(lines, keyword), keep=()))
    ranked = cut_lineage(ordering.top_rows(counts, st.ranked_order(), k).select("rank", "prefix", "n"))
    (ranked.repartition(1).sortWithinPartitions("rank")
     .select(F.concat_ws(",", "prefix", F.col("n").cast("string")).alias("value"))
     .write.mode("errorifexists").text(path))
    return ranked


def search_source_folder(spark: SparkSession, folder: str, glob: str = "*.java", term: str = "import",
                         keyword: str = "import", k: int = 5, output: str | None = None) -> DataFrame:
    """Lines starting with a term in the files of a folder, and the packages that those files import most.

    Writes the lines as text below ``{output}/lines`` and the k top prefixes as ranked
    `prefix,n` lines below ``{output}/packages``; the files are read once for both.
    """
    base = output or job_dir(spark, "source_folder")
    lines = numbered_lines(spark, f"{folder.rstrip('/')}/{glob}").select(
        "name", F.col("line_no").cast("int").alias("line_no"), F.regexp_replace("line", r"\r\z", "").alias("line"))
    wanted = cut_lineage(lines.filter(st.starts_with(F.col("line"), term) | st.starts_with(F.col("line"), keyword)))
    kept = wanted.filter(st.starts_with(F.col("line"), term)).select(F.col("name").alias("file"), "line_no", "line")
    kept.select("line").write.mode("errorifexists").text(f"{base}/lines")
    rank_packages(wanted.drop("name"), keyword, k, f"{base}/packages")
    return kept


def write_text(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """All prefix counts as one text file of `prefix,n` lines (n descending), read back with line numbers."""
    path = output or job_dir(spark, "prefix_counts")
    counts = package_use_counts(spark, data_dir)
    (counts.repartition(1).sortWithinPartitions(*st.ranked_order())
     .select(F.concat(F.col("prefix"), F.lit(","), F.col("n").cast("string")).alias("value"))
     .write.mode("errorifexists").option("lineSep", "\n").text(path))
    back = spark.read.option("lineSep", "\n").text(path).withColumn("_order", F.monotonically_increasing_id())
    numbered = ordering.with_position(back, [F.col("_order")], "line_no")
    return numbered.select(F.col("line_no").cast("int"), F.col("value").alias("line"))
