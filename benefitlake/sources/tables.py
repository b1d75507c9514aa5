"""Table storage on Parquet folders: atomic replace and append, keyed upserts, layouts.

A :class:`Warehouse` is a folder of tables, one sub-folder per table. Each write
makes a folder of its own inside it, its *layer*, and one small file,
``current.json``, names the layers that make up the table. A write counts once
that file has been swapped, which is a single rename: a job that dies before
it leaves the table as it was, and readers never see half a write.

An upsert writes its batch as a new layer and touches nothing else. Readers take
each row from the newest layer that holds its key. When the newest layer reaches a
tenth of the one below, both are merged, so a table has few layers and a row is
rewritten seldom, however often small batches arrive. Only rows that replace older
ones count for that; new ones do from half of the layer below. Since layers are only ever
added or merged, they also tell what changed: :meth:`Warehouse.changes` finds the
rows written since a table had certain layers, so tables derived from it can follow.

Writers are single-writer: two jobs must not write the same table at once. Layers
no longer named stay on disk for readers that still use them;
:meth:`Warehouse.unused_layers` lists them for a clean-up job.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field
from functools import reduce
from itertools import takewhile

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from benefitlake.session import checkpoint_root

CURRENT = "current.json"
MERGE_AT = 10
MERGE_NEW_AT = 2
PERIOD_PARTITION = "period_partition"
EMPTY_PERIOD = "__empty__"
# Up to this many keys that several rows share are sent to every task.
SHARED_KEYS = 2_000_000
# Rows of a keyed table for which this column is true hide older rows of their key and are not read.
DELETED = "_deleted"


def null_safe_key_match(left: DataFrame, right: DataFrame, key: str) -> Column:
    return left[key].eqNullSafe(right[key])


def rows_with_keys(df: DataFrame, keys: DataFrame, key: str, how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose key is in ``keys``, NULL matching NULL; those whose key isn't with ``left_anti``."""
    sought = keys.select(F.col(key).alias("_sought"))
    return df.join(sought, F.col(key).eqNullSafe(F.col("_sought")), how)


@dataclass
class Layer:
    """One written folder of a table, with its schema (column labels included) and row count.

    ``replaced`` counts the rows of older layers that hold one of its keys; None if that isn't known.
    """

    folder: str
    schema: dict
    rows: int | None = None
    replaced: int | None = None


@dataclass
class TableState:
    """What a table consists of: its layers, oldest first, their key if upserted, and how far it was loaded.

    ``basis`` says what a derived table was computed from.
    """

    layers: list[Layer] = field(default_factory=list)
    key: str | None = None
    mark: int | None = None
    basis: dict | None = None

    @property
    def folders(self) -> list[str]:
        return [layer.folder for layer in self.layers]


class Warehouse:
    """A folder of Parquet tables addressed by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ------------------------------------------------------- current version
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _hadoop(self, path: str):
        """A path of the storage system, and the file system that holds it."""
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        found = jvm.org.apache.hadoop.fs.Path(path)
        return found, found.getFileSystem(conf)

    def state(self, name: str) -> TableState | None:
        """The table's current layers; None for a table never written, or one written as a plain folder."""
        path, files = self._hadoop(f"{self.path(name)}/{CURRENT}")
        if not files.exists(path):
            return None
        stream = files.open(path)
        try:
            told = json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
        return TableState([Layer(**layer) for layer in told["layers"]], told["key"], told["mark"], told.get("basis"))

    def _publish(self, name: str, state: TableState) -> None:
        """Make ``state`` the table's current version, in one rename."""
        jvm = self.spark._jvm
        current, files = self._hadoop(f"{self.path(name)}/{CURRENT}")
        fresh, _ = self._hadoop(f"{self.path(name)}/.{uuid.uuid4().hex}.json")
        stream = files.create(fresh)
        try:
            stream.write(json.dumps(asdict(state)).encode())
        finally:
            stream.close()
        rename = jvm.org.apache.hadoop.fs.Options.Rename
        overwrite = self.spark.sparkContext._gateway.new_array(rename, 1)
        overwrite[0] = rename.OVERWRITE
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(files.getUri(), self.spark._jsc.hadoopConfiguration())
        context.rename(files.makeQualified(fresh), files.makeQualified(current), overwrite)

    def _write(self, df: DataFrame, name: str, count: bool = False) -> Layer:
        """Write a frame into a folder of its own."""
        layer = Layer(uuid.uuid4().hex, json.loads(df.schema.json()))
        df.write.option("compression", "zstd").parquet(f"{self.path(name)}/{layer.folder}")
        if count:
            # Row counts come from the files' footers.
            layer.rows = self._read_layer(name, layer).count()
        return layer

    def _read_layer(self, name: str, layer: Layer) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(layer.schema)).parquet(f"{self.path(name)}/{layer.folder}")

    def _read_layers(self, name: str, layers: list[Layer], key: str | None) -> DataFrame:
        """The rows of some layers: of rows with one key (NULL matching NULL), those of the newest layer."""
        frames = [self._read_layer(name, layer) for layer in layers]
        if key is not None:
            keys = [frame.select(key) for frame in frames]
            for i in range(len(frames) - 1):
                replacing = [k for k, layer in zip(keys[i + 1 :], layers[i + 1 :]) if layer.replaced != 0]
                if replacing:
                    newer = reduce(DataFrame.union, replacing)
                    frames[i] = frames[i].join(newer, null_safe_key_match(frames[i], newer, key), "left_anti")
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)

    def unused_layers(self, name: str) -> list[str]:
        """Folders that the current version no longer names: replaced ones, and those of writes that died."""
        state, (path, files) = self.state(name), self._hadoop(self.path(name))
        used = set(state.folders) if state else set()
        return [str(f.getPath()) for f in files.listStatus(path) if f.isDirectory() and f.getPath().getName() not in used]

    def exists(self, name: str) -> bool:
        if self.state(name) is not None:
            return True
        try:
            self.spark.read.parquet(self.path(name)).schema
            return True
        except AnalysisException as error:
            # No folder, or one without files: nothing was stored yet. Any other error is the caller's to see.
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return False
            raise

    # ------------------------------------------------------------ full tables
    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """A table's current rows. ``schema`` declares the columns of a table written as a plain folder."""
        state = self.state(name)
        if state is not None:
            rows = self._read_layers(name, state.layers, state.key)
            return rows.where(f"{DELETED} IS NOT TRUE").drop(DELETED) if DELETED in rows.columns else rows
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(name))

    def replace(self, df: DataFrame, name: str, key: str | None = None, basis: dict | None = None) -> DataFrame:
        """Create or replace a full table and return it as read back. ``df`` may read the table itself.

        ``key`` is that of later upserts.
        """
        self._publish(name, TableState([self._write(df, name)], key, basis=basis))
        return self.read(name)

    def create_if_missing(self, name: str, schema: StructType) -> None:
        """Create an empty typed table unless the table already exists."""
        if not self.exists(name):
            self.replace(self.spark.createDataFrame([], schema), name)

    def reload(self, df: DataFrame, name: str, schema: StructType) -> tuple[DataFrame, int]:
        """Truncate and reload a fixed-schema table with the named columns of ``df``.

        Returns the reloaded table and its row count.
        """
        shaped = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        return self.overwrite_counted(shaped, name)

    def append(self, df: DataFrame, name: str) -> None:
        """Add rows to a table."""
        state = self.state(name) or TableState()
        self._add(name, state, self._write(df, name, count=True))

    def overwrite_counted(self, df: DataFrame, name: str) -> tuple[DataFrame, int]:
        """Save a frame and return it read back with its row count.

        The count is taken from the written files, whose footers hold row
        counts, rather than by evaluating the (possibly join-heavy) plan again.
        """
        written = self.replace(df, name)
        return written, written.count()

    # ----------------------------------------------------------- keyed tables
    def upsert(
        self, batch: DataFrame, name: str, key: str, version: str | None = None, basis: dict | None = None
    ) -> None:
        """Replace all target rows whose key (NULL matching NULL) is in ``batch``; insert the rest.

        Nothing is deleted, except by rows whose column ``DELETED`` is true. Columns the
        batch adds to the table are added to every row, old rows getting NULL. The
        greatest time in the column ``version`` is kept as the table's ``mark``,
        in the same step that makes the batch visible, and so is ``basis``.
        """
        state = self.state(name) or TableState()
        state.key, state.basis = key, basis
        layer = self._write(batch, name, count=True)
        if version is not None:
            latest = self._read_layer(name, layer).agg(F.max(F.unix_micros(F.col(version)))).first()[0]
            state.mark = max((m for m in (state.mark, latest) if m is not None), default=None)
        if state.layers and layer.rows:
            stored = reduce(DataFrame.union, [self._read_layer(name, old).select(key) for old in state.layers])
            layer.replaced = rows_with_keys(stored, self._read_layer(name, layer), key, "inner").count()
        self._add(name, state, layer)

    def upsert_newer(self, batch: DataFrame, name: str, key: str, version: str) -> None:
        """Upsert where a batch row wins only with a strictly greater ``version``.

        Target rows win ties, so replaying a batch, or a batch arriving out of
        order, never lets an older or equal version overwrite a newer one. Only
        the two columns of the target are read.
        """
        batch = batch.persist()
        try:
            if self.exists(name):
                stored = self.read(name).select(F.col(key).alias("stored_key"), F.col(version).alias("stored_version"))
                stored = stored.join(batch.select(key), F.col("stored_key").eqNullSafe(F.col(key)), "left_semi")
                older = F.coalesce(F.col("stored_version") >= F.col(version), F.col(version).isNull())
                self.upsert(batch.join(stored, F.col("stored_key").eqNullSafe(F.col(key)) & older, "left_anti"), name, key)
            else:
                self.upsert(batch, name, key)
        finally:
            batch.unpersist()

    def changes(self, name: str, since: list[str]) -> tuple[DataFrame, DataFrame] | None:
        """Rows written to a keyed table since it had the layers ``since``, and the rows that these replaced.

        After a merge, rows of the merged layers are in both. None if the table was
        replaced or older layers were cleaned up; what follows it must then start anew.
        """
        state = self.state(name)
        shared = len(list(takewhile(lambda pair: pair[0] == pair[1], zip(state.folders, since))))
        paths = [f"{self.path(name)}/{folder}" for folder in since[shared:]]
        if state.key is None or not shared or shared == len(state.layers):
            return None
        if not all(files.exists(path) for path, files in map(self._hadoop, paths)):
            return None
        merged = [Layer(path.rsplit("/", 1)[1], json.loads(self.spark.read.parquet(path).schema.json())) for path in paths]
        added = state.layers[shared:]
        came = self._read_layers(name, added, state.key)
        if all(layer.replaced == 0 for layer in added):
            # Nothing below was replaced, so only merged layers can hold these keys.
            before = self._read_layers(name, merged, state.key) if merged else came.limit(0)
        else:
            before = self._read_layers(name, state.layers[:shared] + merged, state.key)
        return came, rows_with_keys(before, came, state.key)

    def _add(self, name: str, state: TableState, layer: Layer) -> None:
        """Put a layer on top of a table, merging layers that have become too many, and make it current."""
        known = {f["name"] for old in state.layers for f in old.schema["fields"]}
        if layer.rows or not state.layers or any(f["name"] not in known for f in layer.schema["fields"]):
            state.layers.append(layer)
        while len(state.layers) > 1:
            below, top = state.layers[-2:]
            if below.rows is None:
                below.rows = self._read_layer(name, below).count()
            replaced = top.rows if top.replaced is None else top.replaced
            if replaced * MERGE_AT < below.rows and top.rows * MERGE_NEW_AT < below.rows:
                break
            both = self._write(self._read_layers(name, [below, top], state.key), name, count=True)
            both.replaced = None if None in (below.replaced, top.replaced) else below.replaced + top.replaced
            state.layers[-2:] = [both]
        self._publish(name, state)

    # --------------------------------------------------------------- layouts
    def write_partitioned(
        self,
        df: DataFrame,
        name: str,
        partition_by: Column,
        cluster_by: list[str],
        partition_name: str,
        files_per_range: int | None = None,
    ) -> None:
        """Partition a table by an expression and cluster rows inside each folder.

        Rows are range-partitioned on the folder and the clustering columns and
        sorted by them, which the writer keeps within each file. One hot value is
        split over several tasks and files instead of landing in one task; there
        are at least as many ranges as input splits, so a range stays near the
        size of a split however large the table.
        """
        n = files_per_range or max(int(self.spark.conf.get("spark.sql.shuffle.partitions")), df.rdd.getNumPartitions())
        (
            df.withColumn(partition_name, partition_by)
            .repartitionByRange(n, partition_name, *cluster_by)
            .sortWithinPartitions(partition_name, *cluster_by)
            .write.mode("overwrite")
            .partitionBy(partition_name)
            .parquet(self.path(name))
        )


def latest_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Keep one row per key (NULL is a key): the one greatest by ``order``.

    Rows equal in ``order`` are told apart by their remaining columns, in
    column order (NULL counting least), so the choice never depends on how the
    rows were partitioned.  An aggregate rather than a window: a hot key is
    reduced map-side before the shuffle instead of being sorted in one task.
    """
    others = [c for c in df.columns if c != key and c not in order]
    packed = F.struct(*[F.col(c) for c in order + others])
    return df.groupBy(key).agg(F.max(packed).alias("_row")).select(key, "_row.*").select(df.columns)


def by_sharing(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows that are alone with their key (NULL is a key), and rows that may share theirs.

    Only the keys are shuffled. Where few are shared, most rows thus need no
    shuffle to get one row per key; where many are, all rows are in the second part.
    """
    checkpoint_root(df.sparkSession)
    shared = df.groupBy(key).count().where("count > 1").select(key).checkpoint()
    if shared.count() > SHARED_KEYS:
        return df.where(F.lit(False)), df
    return rows_with_keys(df, F.broadcast(shared), key, "left_anti"), rows_with_keys(df, F.broadcast(shared), key)


def latest_of_shared(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """The rows of :func:`latest_per_key`, for tables in which few rows share a key."""
    alone, shared = by_sharing(df, key)
    return alone.unionByName(latest_per_key(shared, key, order))
