"""A folder of versioned Parquet tables with atomic replacement.

Every write of a table goes to a new version folder ``<root>/<table>/v<NNNNNNNN>-<tag>.<random>``.
Spark's file committer writes the ``_SUCCESS`` marker only after every task's
output is in place, so a version is *committed* exactly when that marker
exists. Readers always take the newest committed version; a folder left by a
stopped job has no marker and is never read, so no reader sees a half-written
table, and a restarted job simply writes the next version.

``upsert`` merges new rows into the current version by key (a left anti join
plus a union) and publishes the result as a new version; applying the same
rows twice yields the same table. Nothing is ever deleted, so older versions
stay available for audit. Two writers never clash on a folder; if they race on
one table, the later commit wins as a whole.

Folders are listed with the Hadoop ``FileSystem`` of the session, so the root
may be any shared file system the cluster can reach.
"""

from __future__ import annotations

import re
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from staycompare.schemas import STORED

_VERSION = re.compile(r"^v(\d{8})(?:-([0-9A-Za-z_]*))?(?:\.[0-9a-f]+)?$")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for stored tables")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write to the shared folder the session names."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = shared_root(spark)
    spark.sparkContext.setCheckpointDir(root)
    return root


def checkpoint(df: DataFrame) -> DataFrame:
    """The same rows, computed now and stored, so that later steps neither repeat nor lose the work."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


class TableStore:
    """Versioned tables under ``root``, in any file format that Spark reads and writes."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.fmt = fmt
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)

    # -- layout -------------------------------------------------------------
    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self, name: str) -> list[tuple[int, str, str, bool]]:
        """(number, tag, path, committed) of every version folder, oldest first."""
        base = self._Path(self.table_dir(name))
        if not self._fs.exists(base):
            return []
        found = []
        for status in self._fs.listStatus(base):
            if not status.isDirectory():
                continue
            m = _VERSION.match(status.getPath().getName())
            if not m:
                continue
            path = status.getPath().toString()
            committed = self._fs.exists(self._Path(path + "/_SUCCESS"))
            found.append((int(m.group(1)), m.group(2) or "", path, committed))
        return sorted(found)

    def current(self, name: str) -> tuple[int, str, str] | None:
        """(number, tag, path) of the newest committed version, or None."""
        committed = [v for v in self._versions(name) if v[3]]
        return committed[-1][:3] if committed else None

    def uncommitted(self, name: str) -> list[str]:
        """Folders of versions a stopped job left without a commit marker."""
        return [v[2] for v in self._versions(name) if not v[3]]

    def exists(self, name: str) -> bool:
        return self.current(name) is not None

    # -- read and write -------------------------------------------------------
    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        cur = self.current(name)
        if cur is None:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        schema = schema or STORED.get(name)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.format(self.fmt).load(cur[2])
        return df.select(*schema.fieldNames()) if schema is not None else df

    def write(
        self,
        df: DataFrame,
        name: str,
        partition_by: list[str] | None = None,
        tag: str = "",
        fmt: str | None = None,
    ) -> str:
        """Write ``df`` as the next version of ``name`` and return its folder.

        ``partition_by`` lays the table out in one folder per value, so readers
        filtering on it read only that folder. The rows are first rebalanced on
        those columns, so adaptive execution writes a large value as several
        files of the advisory size and packs small values together, instead of
        every task writing a small file for every value.
        """
        versions = self._versions(name)
        number = versions[-1][0] + 1 if versions else 1
        # A random suffix keeps two writers that pick the same number apart.
        path = f"{self.table_dir(name)}/v{number:08d}-{tag}.{uuid.uuid4().hex[:8]}"
        if partition_by:
            df = df.hint("rebalance", *partition_by)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.format(fmt or self.fmt).save(path)
        return path

    def upsert(self, new: DataFrame, name: str, keys: list[str], partition_by: list[str] | None = None,
               tag: str = "") -> str:
        """Replace stored rows whose key occurs in ``new`` and keep the others.

        Keys compare NULL-safely, so a NULL key part matches NULL. The merged
        table becomes a new version.
        """
        if not self.exists(name):
            return self.write(new, name, partition_by=partition_by, tag=tag)
        old = self.read(name, new.schema if name not in STORED else None)
        merged = merge_by_key(old, new, keys)
        return self.write(merged, name, partition_by=partition_by, tag=tag)


def merge_by_key(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``new`` plus rows of ``old`` whose key (NULL-safe) is absent from ``new``."""
    new_keys = new.select(*keys).distinct()
    cond: Column = reduce(lambda a, b: a & b, [old[k].eqNullSafe(new_keys[k]) for k in keys])
    kept = old.join(new_keys, cond, "left_anti")
    return kept.unionByName(new.select(*old.columns))


class KeyedTables:
    """Tables in a keyed store behind a Spark connector.

    ``fmt`` and ``options`` are the connector's; the option ``table`` names the table. The store
    keeps one row per key: appending a row replaces the stored one of that key.
    """

    def __init__(self, spark: SparkSession, fmt: str, options: dict[str, str] | None = None):
        self.spark, self.fmt, self.options = spark, fmt, options or {}

    def append(self, df: DataFrame, name: str) -> None:
        df.write.format(self.fmt).options(**self.options, table=name).mode("append").save()

    def read(self, name: str) -> DataFrame:
        """A stored table, with the columns and types declared for it if it is one of the refresh."""
        df = self.spark.read.format(self.fmt).options(**self.options, table=name).load()
        schema = STORED.get(name)
        return df if schema is None else df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema])


_CHANGE = re.compile(r"^c(\d{12})-([0-9A-Za-z_]+)-(\d+)\.[0-9a-f]+$")
_BASE_TAG = re.compile(r"^upto(\d{12})_([0-9A-Za-z_]+)_(\d+)$")


class ChangeLog:
    """A keyed table kept as a compacted base plus one folder per applied change.

    ``append`` writes only the rows a stream batch changed, so a micro-batch
    costs its own size rather than the table's. Each change carries a sequence
    number and the (source, batch) that produced it; applying the same batch
    again does nothing, which makes replays after a failure exact. ``read``
    keeps, per key, the row of the latest change (a grouped ``max_by``, combined
    on the map side); a row marked deleted removes its key. ``rebase`` writes a
    full snapshot as a new base version, after which readers skip older
    changes, so the number of folders read stays bounded.
    """

    DELETED = "__deleted"
    SEQ = "__seq"

    def __init__(self, store: TableStore, name: str, keys: list[str], schema: T.StructType):
        self.store, self.name, self.keys, self.schema = store, name, keys, schema

    def _changes(self) -> list[tuple[int, str, int, str]]:
        base = self.store._Path(self.store.table_dir(self.name) + "/_changes")
        if not self.store._fs.exists(base):
            return []
        out = []
        for st in self.store._fs.listStatus(base):
            m = _CHANGE.match(st.getPath().getName())
            path = st.getPath().toString()
            if m and self.store._fs.exists(self.store._Path(path + "/_SUCCESS")):
                out.append((int(m.group(1)), m.group(2), int(m.group(3)), path))
        return sorted(out)

    def _base(self) -> tuple[int, str, int, str] | None:
        cur = self.store.current(self.name)
        if cur is None:
            return None
        m = _BASE_TAG.match(cur[1])
        return (int(m.group(1)), m.group(2), int(m.group(3)), cur[2]) if m else None

    def _applied(self, source: str, batch: int) -> bool:
        base = self._base()
        seen = [(s, b) for _, s, b, _ in self._changes()]
        return (source, batch) in seen or (base is not None and (base[1], base[2]) == (source, batch))

    def _next_seq(self) -> int:
        seqs = [c[0] for c in self._changes()]
        base = self._base()
        if base is not None:
            seqs.append(base[0])
        return max(seqs, default=0) + 1

    def empty(self) -> bool:
        """No base and no change written yet."""
        return self._base() is None and not self._changes()

    def pending(self) -> int:
        """Changes newer than the base."""
        base = self._base()
        upto = base[0] if base else 0
        return sum(1 for c in self._changes() if c[0] > upto)

    def append(self, rows: DataFrame, source: str, batch: int, deleted_keys: DataFrame | None = None) -> None:
        """Apply changed ``rows`` (and deletions of ``deleted_keys``) from ``source``'s ``batch``."""
        if self._applied(source, batch):
            return
        seq = self._next_seq()
        from pyspark.sql import functions as F

        out = rows.select(*self.schema.fieldNames()).withColumn(self.DELETED, F.lit(False))
        if deleted_keys is not None:
            gone = deleted_keys.select(
                *[F.col(f.name) if f.name in self.keys else F.lit(None).cast(f.dataType).alias(f.name)
                  for f in self.schema.fields]
            ).withColumn(self.DELETED, F.lit(True))
            out = out.unionByName(gone)
        path = f"{self.store.table_dir(self.name)}/_changes/c{seq:012d}-{source}-{batch}.{uuid.uuid4().hex[:8]}"
        # Rebalance so a small batch lands in a few files and a large one in files
        # of the advisory size, whatever the stream's number of state partitions.
        out = out.withColumn(self.SEQ, F.lit(seq).cast("long")).hint("rebalance")
        out.write.mode("errorifexists").parquet(path)

    def read(self) -> DataFrame:
        from pyspark.sql import functions as F

        spark = self.store.spark
        base = self._base()
        upto = base[0] if base else 0
        parts = []
        if base is not None:
            snap = spark.read.schema(self.schema).parquet(base[3])
            parts.append(snap.withColumn(self.DELETED, F.lit(False)).withColumn(self.SEQ, F.lit(upto).cast("long")))
        paths = [c[3] for c in self._changes() if c[0] > upto]
        if paths:
            full = T.StructType(self.schema.fields + [
                T.StructField(self.DELETED, T.BooleanType()), T.StructField(self.SEQ, T.LongType())])
            parts.append(spark.read.schema(full).parquet(*paths))
        if not parts:
            return spark.createDataFrame([], self.schema)
        rows = reduce(DataFrame.unionByName, parts)
        values = [c for c in self.schema.fieldNames() if c not in self.keys] + [self.DELETED]
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), self.SEQ).alias("__row"))
        return latest.filter(~F.col("__row." + self.DELETED)).select(
            *[F.col(c) if c in self.keys else F.col("__row." + c).alias(c) for c in self.schema.fieldNames()]
        )

    def rebase(self, snapshot: DataFrame, source: str, batch: int) -> None:
        """Write ``snapshot`` (all live rows) as the new base."""
        if self._applied(source, batch):
            return
        seq = self._next_seq()
        self.store.write(snapshot.select(*self.schema.fieldNames()), self.name, tag=f"upto{seq:012d}_{source}_{batch}")

    def compact(self, source: str, batch: int) -> None:
        self.rebase(self.read(), source + "_compact", batch)
