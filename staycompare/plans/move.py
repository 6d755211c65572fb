"""Moving the stored tables to another format, with proof that nothing was lost."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staycompare.plans.refresh import PREPARED
from staycompare.sources.store import TableStore

# All columns of a row as text: NULLs are written, and times keep their microseconds.
AS_TEXT = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def in_key_order(c: Column, kind: T.DataType) -> Column:
    """Maps as lists of entries by key: some formats return a map's entries in another order."""
    if isinstance(kind, T.ArrayType):
        return F.transform(c, lambda x: in_key_order(x, kind.elementType))
    return F.array_sort(F.map_entries(c)) if isinstance(kind, T.MapType) else c


def compare_tables(stored: DataFrame, copy: DataFrame) -> DataFrame:
    """(rows, missing, extra): stored rows, those absent from the copy, and the copy's surplus.

    Repeats count. Rows are grouped by a digest, so that long ones are not shuffled.
    """
    def digest(df: DataFrame, old: int) -> DataFrame:
        row = F.struct(*[in_key_order(F.col(f.name), f.dataType).alias(f.name) for f in df.schema])
        return df.select(F.sha2(F.to_json(row, AS_TEXT), 256).alias("row"), F.lit(old).alias("old"))

    both = digest(stored, 1).union(digest(copy, 0)).groupBy("row").agg(
        F.sum("old").alias("old"), F.sum(1 - F.col("old")).alias("new")
    )
    total = lambda c: F.coalesce(F.sum(c), F.lit(0).cast("bigint"))
    return both.agg(
        total("old").alias("rows"),
        total(F.greatest(F.col("old") - F.col("new"), F.lit(0))).alias("missing"),
        total(F.greatest(F.col("new") - F.col("old"), F.lit(0))).alias("extra"),
    )


def move_tables(store: TableStore, target: TableStore) -> DataFrame:
    """Write the current version of each table of the refresh to ``target`` and compare what is read back.

    ``store`` stays as it is. Moving again writes a new version, which replaces the first copy.
    """
    reports = []
    for name in [*PREPARED, "catalog"]:
        stored = store.read(name)
        target.write(stored, name, partition_by=["province"] if name == "catalog" else None)
        reports.append(compare_tables(stored, target.read(name)).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.union, reports)
