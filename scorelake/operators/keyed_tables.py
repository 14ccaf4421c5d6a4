"""Large stored tables with a key, as Spark catalog tables that loads change in part.

A table is dealt twice.  ``group`` -- a team, a month or a hash of the key --
makes folders, and a load rewrites only the folders that hold keys of its batch.
Within a folder, files are bucketed by the whole key, so that a load shuffles its
batch to the stored rows and never the stored rows.  New columns are added to the
catalog entry; files written before read NULL in them.

``operators.tables`` has the same load rules for small tables that need no catalog.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.config import new_run_dir
from scorelake.operators.tables import LoadResult, TableStore, check_key_columns, conform_types, insert_ignore, upsert_new_columns

GROUP = "key_group"


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@dataclass(frozen=True)
class KeyedTable:
    """A catalog table with a primary key.

    ``group`` is an expression over the key columns; all rows of a key share its
    value, and a table should have few enough groups to list them.  One writer at a
    time is assumed.  A load that stops is repeated: stored keys are never
    inserted twice, and a folder is replaced only once its new files are complete.
    """

    spark: SparkSession
    name: str
    keys: tuple[str, ...]
    group: str

    def create(self, rows: DataFrame, buckets: int, path: str | None = None) -> KeyedTable:
        """Create the empty table for rows like ``rows``; fails if it exists.

        ``buckets`` is the least number of files in a large group, and of tasks in a join with
        the table.  ``path`` places the files outside the warehouse.
        """
        rows = conform_types(rows)
        check_key_columns(rows, self.keys)
        group = rows.select(F.expr(self.group).alias(GROUP)).schema[0].dataType
        columns = [f"{quoted(f.name)} {f.dataType.simpleString()}" for f in rows.schema] + [f"{GROUP} {group.simpleString()}"]
        place = "" if path is None else "LOCATION '" + path.replace("'", "\\'") + "'"
        self.spark.sql(
            f"CREATE TABLE {self.name} ({', '.join(columns)}) USING parquet PARTITIONED BY ({GROUP}) "
            f"CLUSTERED BY ({', '.join(map(quoted, self.keys))}) INTO {buckets} BUCKETS {place}"
        )
        return self

    def read(self) -> DataFrame:
        return self.spark.table(self.name).drop(GROUP)

    def stored_rows(self, groups: Sequence) -> DataFrame:
        """The rows of some groups; Spark lists and reads only their folders."""
        known = [g for g in groups if g is not None]
        wanted = F.col(GROUP).isin(known)
        return self.spark.table(self.name).filter(wanted if len(known) == len(groups) else wanted | F.col(GROUP).isNull()).drop(GROUP)

    def new_rows(self, batch: DataFrame, order: Sequence[Column | str], groups: Sequence) -> DataFrame:
        """The first row of each key of ``batch`` that is not stored."""
        return insert_ignore(self.stored_rows(groups), batch, self.keys, order)

    def _aligned(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the table's columns, dealt by group and bucket.

        A group's bucket is one file, or several where it is large: adaptive execution
        sizes the tasks, so that what a task sorts does not grow with the table.
        """
        spark = rows.sparkSession
        buckets = int(spark.sql(f"DESCRIBE EXTENDED {self.name}").filter("col_name = 'Num Buckets'").first()["data_type"])
        aligned = TableStore._align(rows.withColumn(GROUP, F.expr(self.group)), spark.table(self.name).schema)
        dealt = aligned.withColumn("__bucket", F.pmod(F.hash(*self.keys), F.lit(buckets))).hint("rebalance", GROUP, "__bucket")
        return dealt.drop("__bucket")

    def _replace_groups(self, rows: DataFrame) -> None:
        """Replace the folders of the groups in ``rows``, and no others.

        Spark cannot replace folders that it still reads, so the rows are first
        written elsewhere.  Only a session setting limits an overwrite of a
        catalog table to its own folders; it is made in a session of its own.
        """
        path = new_run_dir(self.spark, "merged-groups")
        rows.write.parquet(path)
        session = self.spark.newSession()
        session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        aligned = self._aligned(session.read.schema(rows.schema).parquet(path))
        aligned.write.insertInto(self.name, overwrite=True)
        self.spark.catalog.refreshTable(self.name)

    def load(self, batch: DataFrame, order: Sequence[Column | str]) -> LoadResult:
        """Insert the keys that are not stored; add and fill columns that are new.

        A stored key keeps its values and takes only the new columns, from its last
        row in ``order``.  A key that is not stored comes from its first row, with
        the new columns from its last.  Rows with a NULL key part never conflict.
        Without new columns nothing stored is rewritten.
        """
        batch = conform_types(batch)
        check_key_columns(batch, self.keys)
        counts = batch.groupBy(F.expr(self.group).alias(GROUP)).count().collect()
        groups, attempted = [r[GROUP] for r in counts], sum(r["count"] for r in counts)
        stored = {c.lower() for c in self.spark.table(self.name).columns}
        added = [f for f in batch.schema if f.name.lower() not in stored]
        if added:
            columns = ", ".join(f"{quoted(f.name)} {f.dataType.simpleString()}" for f in added)
            self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({columns})")
            names = [f.name for f in added]
            self._replace_groups(upsert_new_columns(self.stored_rows(groups), batch, self.keys, names, order))
            return LoadResult(self.name, attempted, attempted, tuple(names))
        before = self.stored_rows(groups).count()
        self._aligned(self.new_rows(batch, order, groups)).write.insertInto(self.name)
        return LoadResult(self.name, attempted, self.stored_rows(groups).count() - before)
