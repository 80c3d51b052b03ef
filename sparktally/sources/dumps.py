"""Reading the Parquet tables a job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Long-form layout of a keyed-table dump: one row per stored cell version.
CELLS_SCHEMA = "row_key STRING, family STRING, qualifier STRING, value STRING, version BIGINT"


def read_table(spark: SparkSession, folder: str, name: str, partitions: int | None = None) -> DataFrame:
    """Reads `<folder>/<name>.parquet`.

    A file written as one row group is read by one task however large it is; `partitions` deals its
    rows out to more tasks, which costs a shuffle of the table.
    """
    table = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return table if partitions is None else table.repartition(partitions)
