"""Operators over keyed tables in long form.

A keyed table is stored as rows (row_key, family, qualifier, value, version): one row per
stored version of a cell. A cell is (row_key, family, qualifier); its current value is the
stored row with the highest version, ties going to the greatest value, and exact repeats count
once. The unnamed qualifier is ''. Filters on row_key, family and qualifier commute with the
merge to current cells, so Catalyst pushes them down to the Parquet scan; filters on value must
come after the merge, or an overwritten value could match.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktally.session import new_work_folder

CELL_KEY = ["row_key", "family", "qualifier"]
CELL_COLUMNS = ["row_key", "family", "qualifier", "value", "version"]


def newest(version: str | Column = "version", value: str | Column = "value") -> Column:
    """Aggregate picking the newest (version, value): highest version, then greatest value."""
    return F.max(F.struct(F.col(version) if isinstance(version, str) else version,
                          F.col(value) if isinstance(value, str) else value))


def latest_cells(dump: DataFrame) -> DataFrame:
    """Collapses stored versions to one row per cell: its current value and version.

    One hash shuffle on the cell key. The map side keeps only the newest version per cell
    and partition before shuffling, so a row key holding many versions stays cheap. Applying
    it to its own output changes nothing.
    """
    return (
        dump.groupBy(*CELL_KEY)
        .agg(newest().alias("_newest"))
        .select(*CELL_KEY, F.col("_newest.value").alias("value"), F.col("_newest.version").alias("version"))
    )


def scan_column(cells: DataFrame, family: str, qualifier: str = "") -> DataFrame:
    """(row_key, value) of one column of current cells; rows lacking the column are omitted."""
    return cells.where((F.col("family") == family) & (F.col("qualifier") == qualifier)).select("row_key", "value")


def scan_family(cells: DataFrame, family: str) -> DataFrame:
    """(row_key, qualifier, value) of every column of one family, matched exactly."""
    return cells.where(F.col("family") == family).select("row_key", "qualifier", "value")


def get_row(cells: DataFrame, row_key: str) -> DataFrame:
    """All cells of one row key; no rows if it has none."""
    return cells.where(F.col("row_key") == F.lit(row_key))


def in_key_range(begin: str = "", end: str = "", key: str = "row_key") -> Column:
    """begin <= key < end comparing UTF-8 bytes; an empty bound is open, begin == end is empty."""
    cond = F.lit(True)
    if begin:
        cond = cond & (F.col(key) >= F.lit(begin))
    if end:
        cond = cond & (F.col(key) < F.lit(end))
    return cond


def key_range(df: DataFrame, begin: str = "", end: str = "", key: str = "row_key") -> DataFrame:
    """Rows whose key lies in the half-open byte range [begin, end)."""
    if begin and end and begin >= end:
        return df.where(F.lit(False))
    return df.where(in_key_range(begin, end, key))


def value_equals(df: DataFrame, value: str, column: str = "value") -> DataFrame:
    """Rows whose scanned value equals `value` byte for byte."""
    return df.where(F.col(column) == F.lit(value))


def value_any_of(df: DataFrame, values: Iterable[str], column: str = "value") -> DataFrame:
    """Rows whose scanned value equals any of `values`; a row matches once."""
    return df.where(F.col(column).isin(list(values)))


def first_cell(cells: DataFrame) -> DataFrame:
    """Each row key's first cell, by family then qualifier in byte order ('' first)."""
    first = cells.groupBy("row_key").agg(F.min(F.struct("family", "qualifier", "value")).alias("_first"))
    return first.select("row_key", "_first.family", "_first.qualifier", "_first.value")


def to_cells(
    df: DataFrame, key: str | Column, family: str | Column, qualifier: str | Column, value: str | Column
) -> DataFrame:
    """Turns table rows into (row_key, family, qualifier, value) cells, all as strings.

    `family` is a column name or literal column; a NULL qualifier becomes '' (the unnamed column).
    """
    def c(x: str | Column) -> Column:
        return F.col(x) if isinstance(x, str) else x

    return df.select(
        c(key).cast("string").alias("row_key"),
        c(family).cast("string").alias("family"),
        F.coalesce(c(qualifier).cast("string"), F.lit("")).alias("qualifier"),
        c(value).cast("string").alias("value"),
    )


def stored_rows(dump: DataFrame) -> DataFrame:
    """The distinct stored rows of a dump: exact repeats once, every version kept."""
    return dump.select(*CELL_COLUMNS).distinct()


def cell_history(dump: DataFrame, row_key: str, family: str, qualifier: str) -> DataFrame:
    """All stored (version, value) of one cell, newest first, ties by value descending."""
    cell = dump.where(
        (F.col("row_key") == row_key) & (F.col("family") == family) & (F.col("qualifier") == qualifier)
    )
    return cell.select("version", "value").distinct().orderBy(F.col("version").desc(), F.col("value").desc())


def column_census(dump: DataFrame) -> DataFrame:
    """(family, qualifier, row_keys): distinct row keys holding each column."""
    pairs = dump.select("family", "qualifier", "row_key").distinct()
    return pairs.groupBy("family", "qualifier").agg(F.count(F.lit(1)).alias("row_keys"))


def table_census(dump: DataFrame) -> DataFrame:
    """One row: row_keys, cells and distinct stored_rows of a dump."""
    cells = stored_rows(dump).groupBy(*CELL_KEY).agg(F.count("*").alias("n"))
    rows = cells.groupBy("row_key").agg(F.count("*").alias("cells"), F.sum("n").alias("n"))
    return rows.agg(
        F.count("*").alias("row_keys"),
        F.coalesce(F.sum("cells"), F.lit(0)).alias("cells"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("stored_rows"),
    )


def version_trim(dump: DataFrame, max_versions: dict[str, int | None]) -> DataFrame:
    """Keeps the newest `max_versions[family]` distinct versions of every cell.

    Versions order by version descending, then value descending; exact repeats count once. A
    family mapped to None keeps all versions; families not in the mapping are dropped. Each
    family is trimmed with a literal limit on a dense rank, which lets Spark cut every map
    partition to that many versions per cell before the one shuffle by cell; the repeats are
    then removed within that partitioning, without another shuffle.
    """
    from pyspark.sql import Window

    parts = []
    for family, limit in sorted(max_versions.items()):
        fam = dump.select(*CELL_COLUMNS).where(F.col("family") == family)
        if limit is not None:
            w = Window.partitionBy(*CELL_KEY).orderBy(F.col("version").desc(), F.col("value").desc())
            fam = fam.withColumn("_n", F.dense_rank().over(w)).where(F.col("_n") <= F.lit(int(limit))).drop("_n")
        parts.append(fam.distinct())
    if not parts:
        return dump.select(*CELL_COLUMNS).where(F.lit(False))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def keys_by_rows(dump: DataFrame) -> DataFrame:
    """(row_key, stored_rows): stored rows per row key, versions and repeats included."""
    return dump.groupBy("row_key").agg(F.count(F.lit(1)).alias("stored_rows"))


def split_points(dump: DataFrame, parts: int = 16, key: str = "row_key") -> DataFrame:
    """(idx, row_key) for idx 1..parts-1: the key of the row at position floor(idx * R / parts).

    Rows sort by key in byte order; R counts every stored row. Exact and distributed: rows are
    counted per key (a partial aggregate, so a hot key costs one row per partition), the keys
    are range-partitioned and sorted, and a running total inside each range plus the totals of
    the ranges before it gives every key its span of positions [start, end). A key holds
    split idx when start <= floor(idx * R / parts) < end; the idx values follow from the span
    arithmetically, so no join with the split positions is needed.
    """
    from pyspark.sql import Window

    per_key = dump.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    # Stored, so that both uses below see the same ranges.
    folder = new_work_folder(dump.sparkSession, "key-ranges")
    per_key.repartitionByRange(key).withColumn("_part", F.spark_partition_id()).write.parquet(folder)
    ranged = dump.sparkSession.read.parquet(folder)
    within = Window.partitionBy("_part").orderBy(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranged = ranged.withColumn("_upto", F.sum("_n").over(within))
    part_totals = ranged.groupBy("_part").agg(F.sum("_n").alias("_ptotal"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_totals.select(
        "_part",
        F.coalesce(F.sum("_ptotal").over(before), F.lit(0)).alias("_offset"),
        F.sum("_ptotal").over(Window.partitionBy()).alias("_total"),
    )
    spans = ranged.join(offsets, "_part").select(
        key,
        (F.col("_offset") + F.col("_upto") - F.col("_n")).alias("_start"),
        (F.col("_offset") + F.col("_upto")).alias("_end"),
        "_total",
    )
    # idx holds at key iff parts*start <= idx*R < parts*end, that is
    # idx in [ceil(parts*start/R), ceil(parts*end/R) - 1], in exact integer arithmetic.
    lo = F.greatest(F.expr(f"({parts} * _start + _total - 1) div _total"), F.lit(1))
    hi = F.least(F.expr(f"({parts} * _end + _total - 1) div _total") - 1, F.lit(parts - 1))
    return (
        spans.where(lo <= hi)
        .select(F.explode(F.sequence(lo.cast("int"), hi.cast("int"))).alias("idx"), F.col(key).alias("row_key"))
    )


# Rows sampled for estimated split points. The position error of a sampled quantile is about
# R * sqrt(0.25 / n); with a million rows that is 0.05% of R, far inside a tolerance of 1%.
SPLIT_SAMPLE_ROWS = 1_000_000


def approx_split_points(
    dump: DataFrame, parts: int = 16, sample_rows: int = SPLIT_SAMPLE_ROWS, seed: int = 17, key: str = "row_key"
) -> DataFrame:
    """(idx, row_key): estimated split keys from a uniform sample of about `sample_rows` rows.

    The sample is drawn in the scan, with no shuffle; the exact split points of the sample then
    need only a sample-sized aggregation. A sample as large as the table is the table, so small
    tables get exact split points. The row count is one scalar aggregate.
    """
    rows = dump.select(key)
    fraction = min(1.0, sample_rows / max(1, rows.count()))
    return split_points(rows.sample(withReplacement=False, fraction=fraction, seed=seed), parts, key)
