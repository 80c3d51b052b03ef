"""Text files and SequenceFiles.

Text folders are read the way Hadoop reads them: every non-hidden file below the folder,
compressed files decompressed by extension, lines ending at LF, CR or CRLF, and a UTF-8
byte-order mark opening a file dropped. Writers refuse a folder that already exists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

INT32_MAX = 2**31 - 1

_SEQUENCE_OUTPUT = "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"
_TEXT_WRITABLE = "org.apache.hadoop.io.Text"
_INT_WRITABLE = "org.apache.hadoop.io.IntWritable"


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per line (column `value`) of the files of a folder, file or glob, recursively.

    Files whose base name starts with '_' or '.' are skipped, empty lines are rows, and
    .gz/.bz2 files are decompressed transparently. Spark's reader also passes over folders with such
    names, so these are found first and read as further inputs.
    """
    paths = [path] if isinstance(path, str) else list(path)
    paths += [folder for p in paths for folder in hidden_folders(spark, p)]
    lines = spark.read.option("recursiveFileLookup", "true").text(paths)
    return lines.where(~F.col("_metadata.file_name").rlike("^[_.]"))


def write_lines(df: DataFrame, column: str | Column, path: str) -> None:
    """Writes one text line per row into a new folder; fails before writing if it exists.

    Lines are written as they are: no quoting or escaping, unlike the CSV writer. Readers take a
    U+FEFF that opens a file for a byte-order mark, so a first line that begins with one gets another.
    """
    col = F.col(column) if isinstance(column, str) else column
    first = F.monotonically_increasing_id() % F.lit(1 << 33) == 0
    line = F.when(first & col.startswith("\ufeff"), F.concat(F.lit("\ufeff"), col)).otherwise(col)
    df.select(line.alias("value")).write.mode("errorifexists").text(path)


def write_pairs_text(df: DataFrame, key: str, value: str, path: str) -> None:
    """Writes `key<TAB>value` lines into a new folder; fails before writing if it exists."""
    write_lines(df, F.concat_ws("\t", F.col(key).cast("string"), F.col(value).cast("string")), path)


def parse_pairs_text(lines: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Splits `key<TAB>value` lines at their last tab into (key, value) strings."""
    return lines.where(F.col("value").contains("\t")).select(
        F.regexp_extract("value", r"(?s)^(.*)\t[^\t]*$", 1).alias(key),
        F.regexp_extract("value", r"\t([^\t]*)$", 1).alias(value),
    )


def write_pairs_seqfile(df: DataFrame, key: str, value: str, path: str) -> None:
    """Writes (string, 32-bit integer) pairs as a SequenceFile of Text and IntWritable.

    A value outside the 32-bit range, or NULL, fails the job with a clear error instead of
    wrapping. Empty input still writes a valid, empty file. Pairs pass through Python, since
    Spark's SequenceFile writer is only reachable through the RDD API.
    """
    checked = df.select(
        F.col(key).cast("string").alias("k"),
        F.when(
            F.col(value).isNull() | (F.col(value) > INT32_MAX) | (F.col(value) < -INT32_MAX - 1),
            F.raise_error(F.concat(F.lit("value does not fit a 32-bit SequenceFile integer for key "), F.col(key).cast("string"))),
        ).otherwise(F.col(value)).cast("int").alias("v"),
    )
    rdd = checked.rdd.map(lambda r: (r[0], int(r[1])))
    if rdd.getNumPartitions() == 0:
        rdd = df.sparkSession.sparkContext.parallelize([], 1)
    rdd.saveAsNewAPIHadoopFile(path, _SEQUENCE_OUTPUT, keyClass=_TEXT_WRITABLE, valueClass=_INT_WRITABLE)


def read_pairs_seqfile(spark: SparkSession, path: str, key: str = "key", value: str = "value") -> DataFrame:
    """Reads a SequenceFile of Text keys and IntWritable values into (key STRING, value BIGINT)."""
    rdd = spark.sparkContext.sequenceFile(path, _TEXT_WRITABLE, _INT_WRITABLE)
    df = spark.createDataFrame(rdd, f"{key} STRING, {value} INT")
    return df.select(key, F.col(value).cast("bigint").alias(value))


def _file_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def hidden_folders(spark: SparkSession, path: str) -> list[str]:
    """Every folder below the folders that `path` names, a glob too, whose own name starts with '_' or '.'."""
    p, fs = _file_system(spark, path)
    found, waiting = [], [s.getPath() for s in fs.globStatus(p) or [] if s.isDirectory()]
    while waiting:
        folders = [s.getPath() for s in fs.listStatus(waiting.pop()) if s.isDirectory()]
        found += [f.toString() for f in folders if f.getName()[0] in "_."]
        waiting += folders
    return found


def complete_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in `path` whose write has finished; none if it does not exist."""
    p, fs = _file_system(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()] if fs.exists(p) else []
    return [n for n in names if path_exists(spark, f"{path}/{n}/_SUCCESS")]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that holds it."""
    p, fs = _file_system(spark, path)
    return fs.exists(p)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Deletes a folder this job created, on whatever file system holds it."""
    p, fs = _file_system(spark, path)
    fs.delete(p, True)
