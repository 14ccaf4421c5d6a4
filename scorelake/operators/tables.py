"""Stored tables with declared keys on plain Parquet.

A stored table is a folder below a store root:

* ``_spec/v=N/``   one small JSON document per version of the table's spec:
  columns and types, primary key, foreign keys and the data folder in use;
* ``data-N-ID/``   the Parquet files of that data version, one sub-folder
  ``batch-<id>/`` per append.

Appends add a sub-folder to the current data folder; the rows a load inserted
are counted from its own sub-folder (a Parquet footer read).  A load that must change stored
rows (filling newly added columns, cascading deletes) writes a complete new
data folder and then a new spec version that points at it; readers follow the
newest spec, so an interrupted rewrite leaves the previous version intact.
Every attempt writes to folders of its own, so what a stopped one left behind
is never read and never in the way; columns and the data that fill them are
published together.
Older data folders are left for the operator to clean up.  One writer per
table is assumed.

Loads follow keyed-insert semantics:

* ``insert_ignore``       a stored key beats the batch, and within the batch the
  first row per key (in a caller-given order) wins;
* ``upsert_new_columns``  when a load brings new columns, existing keys keep
  their old values and take only the new columns from their last batch row;
* ``append``              tables without a key keep every row.

Rows with a NULL key part never conflict, as with a SQL primary key.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorelake.functions.columns import normalize_column_names
from scorelake.operators.versions import first_per_key

_SEQ = "__seq"


@dataclass(frozen=True)
class ForeignKey:
    """A declared reference from ``column`` to ``references_table.references_column``.

    ``on_delete`` is ``CASCADE`` or ``NO ACTION`` (refuse deletes that would
    orphan children).  Loads never reject orphans; see ``quality``.
    """

    column: str
    references_table: str
    references_column: str
    on_delete: str = "NO ACTION"


@dataclass
class TableSpec:
    name: str
    schema: T.StructType
    primary_key: list[str] = field(default_factory=list)
    foreign_keys: list[ForeignKey] = field(default_factory=list)
    data: str = "data-1"
    version: int = 1

    def to_json(self) -> str:
        return json.dumps(
            {
                "name": self.name,
                "schema": json.loads(self.schema.json()),
                "primary_key": self.primary_key,
                "foreign_keys": [fk.__dict__ for fk in self.foreign_keys],
                "data": self.data,
                "version": self.version,
            }
        )

    @staticmethod
    def from_json(text: str) -> "TableSpec":
        d = json.loads(text)
        return TableSpec(
            name=d["name"],
            schema=T.StructType.fromJson(d["schema"]),
            primary_key=list(d["primary_key"]),
            foreign_keys=[ForeignKey(**fk) for fk in d["foreign_keys"]],
            data=d["data"],
            version=int(d["version"]),
        )


@dataclass(frozen=True)
class LoadResult:
    """Counts of one load: rows offered and rows inserted or updated."""

    table_name: str
    rows_attempted: int
    rows_affected: int
    new_columns: tuple[str, ...] = ()


LOAD_RESULT_SCHEMA = "table_name string, rows_attempted bigint, rows_affected bigint"


def load_results_frame(spark: SparkSession, results: Sequence[LoadResult]) -> DataFrame:
    """Load counts as a DataFrame (one row per load)."""
    rows = [(r.table_name, r.rows_attempted, r.rows_affected) for r in results]
    return spark.createDataFrame(rows, LOAD_RESULT_SCHEMA)


def conform_types(df: DataFrame) -> DataFrame:
    """Collapse numeric types: every integer type to bigint, every fractional
    type to double.  Strings, booleans, timestamps and nested values stay."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.IntegralType) and not isinstance(f.dataType, T.LongType):
            c = c.cast("bigint")
        elif isinstance(f.dataType, (T.FloatType, T.DecimalType)):
            c = c.cast("double")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def check_key_columns(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Resolve key names against the columns, case ignored.

    Raises ``ValueError`` naming every key column that is absent.
    """
    lookup = {c.lower(): c for c in df.columns}
    missing = [k for k in keys if k.replace(" ", "_").lower() not in lookup]
    if missing:
        raise ValueError(f"key columns not found: {', '.join(missing)}")
    return [lookup[k.replace(" ", "_").lower()] for k in keys]


def merged_type(stored: T.DataType, new: T.DataType) -> T.DataType:
    """The stored type with the fields, at any level, that only the new one has."""
    if isinstance(stored, T.ArrayType) and isinstance(new, T.ArrayType):
        return T.ArrayType(merged_type(stored.elementType, new.elementType), stored.containsNull)
    if not (isinstance(stored, T.StructType) and isinstance(new, T.StructType)):
        return stored
    arriving = {f.name.lower(): f for f in new.fields}
    fields = [
        T.StructField(f.name, merged_type(f.dataType, arriving.pop(f.name.lower(), f).dataType), f.nullable) for f in stored.fields
    ]
    return T.StructType(fields + [T.StructField(f.name, f.dataType, True) for f in arriving.values()])


def as_type(value: Column, have: T.DataType, want: T.DataType) -> Column:
    """``value`` as type ``want``: nested fields matched by name, no fraction cut off."""
    if isinstance(want, T.StructType) and isinstance(have, T.StructType):
        given = {f.name.lower(): f for f in have.fields}
        parts = [
            (as_type(value[given[f.name.lower()].name], given[f.name.lower()].dataType, f.dataType) if f.name.lower() in given else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in want.fields
        ]
        return F.when(value.isNotNull(), F.struct(*parts))
    if isinstance(want, T.ArrayType) and isinstance(have, T.ArrayType):
        return value if have == want else F.transform(value, lambda x: as_type(x, have.elementType, want.elementType))
    if isinstance(want, T.IntegralType) and isinstance(have, T.FractionalType):
        whole = value.isNull() | (value == F.floor(value))
        return F.when(whole, value.cast(want)).otherwise(F.raise_error(F.concat(F.lit("a whole-number column cannot hold "), value.cast("string"))))
    return value.cast(want)


class TableStore:
    """Tables below one root folder, each with a spec and versioned data."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- layout -----------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _spec_root(self, name: str) -> str:
        return f"{self.path(name)}/_spec"

    def _data_path(self, spec: TableSpec) -> str:
        return f"{self.path(spec.name)}/{spec.data}"

    # -- spec ---------------------------------------------------------------
    def spec(self, name: str) -> TableSpec | None:
        """The newest spec of a table, or None when the table does not exist."""
        try:
            specs = self.spark.read.text(self._spec_root(name))
        except AnalysisException as e:
            if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
                return None
            raise
        if "v" not in specs.columns:  # only folders of unfinished writes
            return None
        row = specs.orderBy(F.col("v").desc()).select("value").limit(1).collect()
        return TableSpec.from_json(row[0][0]) if row else None

    def exists(self, name: str) -> bool:
        return self.spec(name) is not None

    def _write_spec(self, spec: TableSpec) -> None:
        (
            self.spark.createDataFrame([(spec.to_json(),)], "value string")
            .coalesce(1)
            .write.mode("errorifexists")
            .text(f"{self._spec_root(spec.name)}/v={spec.version}/attempt=a{uuid.uuid4().hex}")
        )

    # -- reading ------------------------------------------------------------
    def read(self, name: str) -> DataFrame:
        spec = self.spec(name)
        if spec is None:
            raise ValueError(f"table {name!r} does not exist in {self.root}")
        return self._read(spec)

    def _read(self, spec: TableSpec) -> DataFrame:
        return (
            self.spark.read.schema(spec.schema)
            .option("recursiveFileLookup", "true")
            .parquet(self._data_path(spec))
        )

    def _write_batch(self, spec: TableSpec, rows: DataFrame) -> int:
        """Write rows as a new sub-folder of the data version; return how many."""
        part = f"{self._data_path(spec)}/batch-{uuid.uuid4().hex}"
        self._align(rows, spec.schema).write.mode("errorifexists").parquet(part)
        return self.spark.read.parquet(part).count()

    # -- schema management --------------------------------------------------
    def create(
        self,
        name: str,
        schema: T.StructType,
        primary_key: Sequence[str] = (),
        foreign_keys: Sequence[ForeignKey] = (),
    ) -> TableSpec:
        """Create an empty table; its spec records keys and references."""
        names = [f.name for f in schema.fields]
        pk = [k.replace(" ", "_").lower() for k in primary_key]
        missing = [k for k in pk if k not in names]
        if missing:
            raise ValueError(f"key columns not found: {', '.join(missing)}")
        fks = [
            ForeignKey(
                fk.column.replace(" ", "_").lower(),
                fk.references_table,
                fk.references_column.replace(" ", "_").lower(),
                fk.on_delete.upper(),
            )
            for fk in foreign_keys
        ]
        spec = TableSpec(name, schema, pk, fks, data=f"data-1-{uuid.uuid4().hex[:12]}", version=1)
        self._write_batch(spec, self.spark.createDataFrame([], schema))
        self._write_spec(spec)
        return spec

    def extend(self, spec: TableSpec, schema: T.StructType) -> TableSpec:
        """Add the columns and nested fields that only ``schema`` has; stored rows read NULL in them."""
        wider = merged_type(spec.schema, schema)
        if wider == spec.schema:
            return spec
        new = replace(spec, schema=wider, version=spec.version + 1)
        self._write_spec(new)
        return new

    def replace_data(self, spec: TableSpec, rows: DataFrame, schema: T.StructType | None = None) -> TableSpec:
        """Write ``rows`` as a new data version, then publish it (with a new ``schema``, if given)."""
        version = spec.version + 1
        new = replace(spec, schema=schema or spec.schema, data=f"data-{version}-{uuid.uuid4().hex[:12]}", version=version)
        self._write_batch(new, rows)
        self._write_spec(new)
        return new

    def append(self, spec: TableSpec, rows: DataFrame) -> int:
        """Append rows; returns the number appended."""
        return self._write_batch(spec, rows)

    @staticmethod
    def _align(rows: DataFrame, schema: T.StructType) -> DataFrame:
        """Columns and nested fields by name in the table's order and types; absent ones NULL.

        A value that its column's type cannot hold raises an error.
        """
        have = {c.lower(): c for c in rows.columns}
        cols = []
        for f in schema.fields:
            src = have.get(f.name.lower())
            c = F.lit(None).cast(f.dataType) if src is None else as_type(F.col(f"`{src}`"), rows.schema[src].dataType, f.dataType)
            cols.append(c.alias(f.name))
        return rows.select(*cols)

    # -- loads ----------------------------------------------------------------
    def load(
        self,
        name: str,
        batch: DataFrame,
        primary_key: Sequence[str] | None = None,
        foreign_keys: Sequence[ForeignKey] = (),
        order: Sequence[Column | str] | None = None,
        order_only: Sequence[str] = (),
    ) -> LoadResult:
        """Create or evolve the table from the batch, then insert.

        ``order`` decides which batch row is first (and last) per key; when
        omitted the non-key columns are used, so the outcome never depends on
        how the batch happens to be partitioned.  Columns in ``order_only``
        (landing position, page id) serve the order and are not stored.
        """
        if order_only:
            batch = batch.withColumn(
                "__order", F.struct(*[F.col(c) if isinstance(c, str) else c for c in order or []])
            ).drop(*order_only)
            order = ["__order"]
        batch = conform_types(normalize_column_names(batch))
        keys = check_key_columns(batch, primary_key or [])
        schema = T.StructType([f for f in batch.schema.fields if f.name != "__order"])
        spec = self.spec(name)
        new_cols: list[str] = []
        if spec is None:
            spec = self.create(name, schema, keys, foreign_keys)
        else:
            stored = {f.name.lower() for f in spec.schema.fields}
            added = [f for f in schema.fields if f.name.lower() not in stored]
            new_cols = [f.name for f in added]
            if not (keys or spec.primary_key) or not added:
                spec = self.extend(spec, schema)
        keys = spec.primary_key or keys
        order = list(order) if order else ([c for c in schema.names if c not in keys] or list(keys))

        n_attempted = batch.count()
        if keys and new_cols:
            # Every batch row inserts or updates, so all of them count as affected.
            wider = merged_type(spec.schema, schema)
            stored_rows = self._read(replace(spec, schema=wider))
            self.replace_data(spec, upsert_new_columns(stored_rows, batch, keys, new_cols, order), wider)
            n_affected = n_attempted
        elif keys:
            n_affected = self.append(spec, insert_ignore(self._read(spec), batch, keys, order))
        else:
            n_affected = self.append(spec, batch)
        return LoadResult(name, n_attempted, n_affected, tuple(new_cols))


def insert_ignore(
    stored: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """Batch rows to append under keyed-insert semantics.

    First row per key in ``order``; keys already stored are skipped.  Only the
    stored keys that the batch holds too are looked at, so a small batch is sent to
    the stored keys instead of shuffling them.  NULL key parts never match.
    """
    rows = first_per_key(batch, keys, order)
    if stored is not None:
        known = stored.select(*keys).join(batch.select(*keys), on=list(keys), how="left_semi")
        rows = rows.join(known, on=list(keys), how="left_anti")
    return rows


def upsert_new_columns(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    new_columns: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """The whole table after a load that brought ``new_columns``.

    Stored keys keep their old columns and take the new columns from their
    last batch row (NULLs included).  Unstored keys are inserted from their
    first batch row, with the new columns from their last row.  Rows with a
    NULL key part are appended as they are.
    """
    keys = list(keys)
    new = [c for c in new_columns if c not in keys]
    old = [c for c in stored.columns if c not in keys and c not in new]
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    # A row with a NULL key part is its own group, so it is inserted as it is.
    ordered = batch.withColumn(
        _SEQ, F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    ).withColumn("__loose", F.when(null_key, F.monotonically_increasing_id()))
    per_key = ordered.groupBy(*keys, "__loose").agg(
        F.min_by(F.struct(*[F.col(c) for c in old] or [F.lit(None).alias("_")]), F.col(_SEQ)).alias("first"),
        F.max_by(F.struct(*[F.col(c) for c in new] or [F.lit(None).alias("_")]), F.col(_SEQ)).alias("last"),
        F.lit(True).alias("in_batch"),
    )
    s = stored.withColumn("in_store", F.lit(True))
    joined = s.join(per_key, on=keys, how="full_outer")
    cols = [F.col(k) for k in keys]
    for c in old:
        cols.append(F.when(F.col("in_store"), F.col(c)).otherwise(F.col(f"first.{c}")).alias(c))
    for c in new:
        cols.append(F.when(F.col("in_batch"), F.col(f"last.{c}")).otherwise(F.col(c)).alias(c))
    return joined.select(*cols)
