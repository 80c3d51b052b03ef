"""Keyed tables stored as Spark catalog tables.

A keyed table keeps every written version of a cell, like the dumps it is loaded from:
columns (row_key, qualifier, value, version, family), partitioned by family so that a column or
family scan reads only that family's files. Writes append; nothing stored is rewritten by a
put, so a failed put loses no cell. Readers see the current value of each cell: the highest
version, ties going to the greatest value. Compaction builds a new table with the versions that
each family keeps, or the current cells only, and then puts it in the place of the old one.

The declared families, and the versions each family keeps, are recorded as table properties.
All tables of a store live in one catalog database whose files sit in one folder.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sparktally.operators.cells import CELL_COLUMNS, get_row, latest_cells, version_trim

FAMILIES_PROPERTY = "keyed.families"
MAX_VERSIONS_PROPERTY = "keyed.max_versions"
NEWEST_VERSION_PROPERTY = "keyed.newest_version"
# 'true' while the table holds exactly one row per cell: set by a full compaction, cleared before
# any write. Readers then skip the merge to current cells.
CURRENT_ONLY_PROPERTY = "keyed.current_only"
# The last stream batch that was appended to the table, as the id of the stream and a number.
BATCH_PROPERTY = "keyed.last_batch"
# Rows are laid out in this order. It goes on past the row key, so the versions of one busy key can
# lie in several files.
_ORDER = ["family", "row_key", "qualifier", "version"]
_TABLE_COLUMNS = ["row_key", "qualifier", "value", "version", "family"]
# Files carry a Bloom filter of their row keys, sized by how many they hold, so that a get reads only
# files with its key, also where each put has left files that span all keys.
_FILE_OPTIONS = {"parquet.bloom.filter.enabled#row_key": "true", "parquet.bloom.filter.adaptive.enabled": "true"}
_TABLE_DDL = "row_key STRING, qualifier STRING, value STRING, version BIGINT, family STRING"


class KeyedStore:
    """A set of keyed tables in one catalog database located at `folder`."""

    def __init__(self, spark: SparkSession, folder: str, database: str | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.database = database or f"keyed_{uuid.uuid4().hex[:12]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.folder}/{self.database}'")

    def table(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"`{self.database}`.`{name}`")

    def create(self, name: str, families: Iterable[str], max_versions: Mapping[str, int | None] | None = None) -> None:
        """Creates an empty table with the given families, dropping any table of that name first.

        The old table's files go with it, so no older cell survives.
        """
        fams = sorted(set(families))
        if not fams or any(not f or any(ch in f for ch in ",='`\\") for f in fams):
            raise ValueError(f"invalid families for {name}: {fams}")
        versions = ",".join(f"{f}={'' if (max_versions or {}).get(f) is None else int(max_versions[f])}" for f in fams)
        options = ", ".join(f"'{k}' = '{v}'" for k, v in _FILE_OPTIONS.items())
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table(name)}")
        self.spark.sql(
            f"CREATE TABLE {self.table(name)} ({_TABLE_DDL}) USING parquet OPTIONS ({options}) PARTITIONED BY (family) "
            f"TBLPROPERTIES ('{FAMILIES_PROPERTY}' = '{','.join(fams)}', '{MAX_VERSIONS_PROPERTY}' = '{versions}')"
        )

    def _properties(self, name: str) -> dict[str, str]:
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.table(name)}").collect()
        return {r["key"]: r["value"] for r in rows}

    def families(self, name: str) -> list[str]:
        """The declared families of a table."""
        return self._properties(name)[FAMILIES_PROPERTY].split(",")

    def max_versions(self, name: str) -> dict[str, int | None]:
        """Versions each family keeps after compaction; None keeps all."""
        out: dict[str, int | None] = {}
        for item in self._properties(name).get(MAX_VERSIONS_PROPERTY, "").split(","):
            if item:
                fam, _, n = item.partition("=")
                out[fam] = int(n) if n else None
        return out

    def stored(self, name: str) -> DataFrame:
        """Every stored version: (row_key, family, qualifier, value, version)."""
        return self.spark.table(self.table(name)).select(*CELL_COLUMNS)

    def current(self, name: str) -> DataFrame:
        """The current cells: one row per (row_key, family, qualifier) with its value and version.

        Right after a full compaction the stored rows already are the current cells, and they are
        returned as they are, without a shuffle; otherwise the versions are merged.
        """
        if self._properties(name).get(CURRENT_ONLY_PROPERTY) == "true":
            return self.stored(name)
        return latest_cells(self.stored(name))

    def row(self, name: str, key: str) -> DataFrame:
        """The current cells of one row key; row groups that cannot hold the key are not read."""
        return latest_cells(get_row(self.stored(name), key))

    def _set_current_only(self, name: str, flag: bool) -> None:
        if (self._properties(name).get(CURRENT_ONLY_PROPERTY) == "true") != flag:
            self.spark.sql(
                f"ALTER TABLE {self.table(name)} SET TBLPROPERTIES ('{CURRENT_ONLY_PROPERTY}' = '{str(flag).lower()}')"
            )

    def newest_version(self, name: str) -> int:
        """The highest version ever written to the table, kept as a table property."""
        return int(self._properties(name).get(NEWEST_VERSION_PROPERTY, "0") or 0)

    def _set_property(self, name: str, key: str, value: object) -> None:
        self.spark.sql(f"ALTER TABLE {self.table(name)} SET TBLPROPERTIES ('{key}' = '{value}')")

    def _append(self, name: str, rows: DataFrame) -> None:
        """Appends rows and records the highest version among them, in one pass over `rows`.

        Files sorted by row key carry tight min/max statistics, so gets and key ranges skip them
        even before a compaction rewrites the table.
        """
        self._set_current_only(name, False)
        seen = Observation()
        ordered = rows.select(*_TABLE_COLUMNS).observe(seen, F.max("version").alias("newest"))
        ordered.sortWithinPartitions(*_ORDER).write.insertInto(self.table(name))
        newest = seen.get["newest"]
        if newest is not None and newest > self.newest_version(name):
            self._set_property(name, NEWEST_VERSION_PROPERTY, newest)

    def next_version(self, name: str) -> int:
        """A version newer than every stored one: the current time in ms, or the newest plus one."""
        now = int(time.time() * 1000)
        return max(now, self.newest_version(name) + 1)

    def split_batch(self, name: str, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Splits a batch of cells into (valid, rejected); rejected rows carry a `reason`.

        A cell is rejected for an empty or NULL row key ('bad_key'), a family the table does not
        declare, compared exactly ('bad_family'), or a NULL value ('null_value'). A NULL qualifier
        is the unnamed column ''.
        """
        fams = self.families(name)
        cells = batch.withColumn("qualifier", F.coalesce(F.col("qualifier"), F.lit("")))
        reason = (
            F.when(F.col("row_key").isNull() | (F.col("row_key") == ""), F.lit("bad_key"))
            .when(F.col("family").isNull() | ~F.col("family").isin(fams), F.lit("bad_family"))
            .when(F.col("value").isNull(), F.lit("null_value"))
        )
        checked = cells.withColumn("reason", reason)
        return checked.where(F.col("reason").isNull()).drop("reason"), checked.where(F.col("reason").isNotNull())

    def put(self, name: str, batch: DataFrame, version: int | None = None, strict: bool = False) -> DataFrame:
        """Appends the valid cells of `batch` and returns the rejected ones with a reason.

        With `strict`, a batch holding any invalid cell is refused whole: a ValueError names the
        first reasons found and nothing is written.

        `batch` has row_key, family, qualifier and value, and optionally version. Rows without a
        version column get `version`, or a version newer than every stored one. Invalid cells
        change nothing; the valid cells of the same batch are written. The table's current cells
        then follow from the highest version per cell, so a late put with an older version
        loses, and repeating a put changes no value.
        """
        if "version" not in batch.columns:
            batch = batch.withColumn("version", F.lit(version if version is not None else self.next_version(name)))
        valid, rejected = self.split_batch(name, batch.select(*CELL_COLUMNS))
        if strict:
            bad = rejected.select("reason").distinct().limit(3).collect()
            if bad:
                raise ValueError(f"batch for {name} refused: {sorted(r['reason'] for r in bad)}")
        self._append(name, valid)
        return rejected

    def put_many(self, batch: DataFrame, target: str = "target", batch_id: tuple[str, int] | None = None) -> DataFrame:
        """Appends the valid cells addressed to the tables of the store; returns the others.

        `batch` has a `target` column naming the table, plus row_key, family, qualifier, value and
        version. Rejected rows carry a `reason`: 'bad_target' for a table that the store does not
        have, otherwise as for `put`. `batch_id` is the id of a stream and the number of its batch: a
        table whose last batch was that one or a later one of the same stream takes nothing. Only names of existing tables reach the Spark driver.
        """
        existing = [t.name for t in self.spark.catalog.listTables(self.database)]
        known = F.coalesce(F.col(target).isin(existing), F.lit(False))
        rejected = batch.where(~known).select(target, *CELL_COLUMNS, F.lit("bad_target").alias("reason"))
        for (name,) in batch.where(known).select(target).distinct().collect():
            cells = batch.where(F.col(target) == name).select(*CELL_COLUMNS)
            valid, refused = self.split_batch(name, cells)
            rejected = rejected.unionByName(refused.withColumn(target, F.lit(name)))
            stream, _, last = self._properties(name).get(BATCH_PROPERTY, "").partition(" ")
            if batch_id is None or stream != batch_id[0] or int(last) < batch_id[1]:
                self._append(name, valid)
                if batch_id is not None:
                    self._set_property(name, BATCH_PROPERTY, f"{batch_id[0]} {batch_id[1]}")
        return rejected

    def load(self, name: str, dump: DataFrame) -> DataFrame:
        """Bulk-loads stored versions, as a dump holds them; returns the rows of undeclared families."""
        declared = F.coalesce(F.col("family").isin(self.families(name)), F.lit(False))
        self._append(name, dump.where(declared))
        return dump.where(~declared)

    def compact(self, name: str, current_only: bool = False, families: Iterable[str] | None = None) -> None:
        """Rewrites a table to the versions that each family keeps, or to its current cells only.

        The kept rows go into a new table, which then takes the old one's name; the old table is
        dropped last. So a failure leaves a whole table under its own name or beside it, and
        readers never see part of one. With `families`, only those are read and rewritten, through
        a staged copy, and the others stay as they are.
        """
        stored = self.stored(name)
        if families is not None:
            stored = stored.where(F.col("family").isin(list(families)))
        rows = latest_cells(stored) if current_only else version_trim(stored, self.max_versions(name))
        # Range partitioning balances the files even when one family or key holds most rows.
        ordered = rows.select(*_TABLE_COLUMNS).repartitionByRange(*_ORDER).sortWithinPartitions(*_ORDER)
        if families is not None:
            self._replace_families(name, ordered)
            return
        mark = uuid.uuid4().hex[:12]
        fresh, old = f"{name}__new_{mark}", f"{name}__old_{mark}"
        properties = self._properties(name)
        self.create(fresh, self.families(name), self.max_versions(name))
        ordered.write.insertInto(self.table(fresh))
        for key in (NEWEST_VERSION_PROPERTY, BATCH_PROPERTY):
            if key in properties:
                self._set_property(fresh, key, properties[key])
        self._set_current_only(fresh, current_only)
        self.spark.sql(f"ALTER TABLE {self.table(name)} RENAME TO {self.table(old)}")
        self.spark.sql(f"ALTER TABLE {self.table(fresh)} RENAME TO {self.table(name)}")
        self.spark.sql(f"DROP TABLE {self.table(old)}")

    def _replace_families(self, name: str, rows: DataFrame) -> None:
        """Overwrites the family partitions that `rows` holds, from a staged copy that stays."""
        staging = f"{self.folder}/_staging/{name}-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(staging)
        mode = "spark.sql.sources.partitionOverwriteMode"
        previous = self.spark.conf.get(mode)
        self.spark.conf.set(mode, "dynamic")
        try:
            self.spark.read.parquet(staging).select(*_TABLE_COLUMNS).write.insertInto(self.table(name), overwrite=True)
        finally:
            self.spark.conf.set(mode, previous)
