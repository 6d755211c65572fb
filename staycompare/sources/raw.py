"""Reading raw sources under declared types.

Each reader selects only the declared columns and converts each with
``try_cast``, so a value that does not fit becomes NULL instead of failing the
job, and Parquet column pruning and filter pushdown still reach the scan. The
file layout decides read parallelism (``spark.sql.files.maxPartitionBytes``
splits large files); the JDBC reader takes an explicit partition column.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staycompare.schemas import LOGS, RAW


def conform(df: DataFrame, schema: T.StructType, renames: dict[str, str] | None = None) -> DataFrame:
    """Select ``schema``'s columns under their declared types; missing columns are NULL.

    ``renames`` maps a declared column to the name it gets in the output.
    """
    renames = renames or {}
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        src = F.col(field.name) if field.name in present else F.lit(None)
        cols.append(src.try_cast(field.dataType).alias(renames.get(field.name, field.name)))
    return df.select(*cols)


def source_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, base: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read raw source ``name`` from folder ``base`` with its declared schema.

    ``columns`` narrows the declared schema, so the scan reads only those columns.
    """
    schema = RAW[name]
    if columns is not None:
        schema = T.StructType([schema[c] for c in columns])
    return conform(spark.read.parquet(source_path(base, name)), schema)


def load_listing_source(spark: SparkSession, base: str) -> DataFrame:
    """Raw provider listings for the prepare job: ``id`` becomes ``hotel_id`` as text."""
    df = read_source(
        spark,
        base,
        "hotel_mapping",
        [
            "id",
            "domain_id",
            "domain_hotel_id",
            "name",
            "address",
            "star_number",
            "overall_score",
            "checkin_time",
            "checkout_time",
        ],
    )
    return df.select(F.col("id").cast("string").alias("hotel_id"), *df.columns[1:])


def load_price_source(spark: SparkSession, base: str) -> DataFrame:
    """Raw daily prices, repeats, zero and negative prices kept."""
    return read_source(
        spark, base, "hotel_price_daily", ["domain_id", "domain_hotel_id", "price_date", "final_amount_min"]
    )


def load_review_source(spark: SparkSession, base: str) -> DataFrame:
    """Raw reviews narrowed to the columns the refresh uses."""
    return read_source(spark, base, "hotel_review", ["review_id", "domain_id", "domain_hotel_id"])


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a table over JDBC; with a numeric partition column the read is split into
    ``num_partitions`` parallel range queries. Credentials come from the caller."""
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties,
    )


class Sources:
    """The raw sources of one refresh, read lazily from a folder of Parquet files.

    ``filters`` restricts a source before use (for example listings crawled in
    a time range), so an incremental build reads the same code path.

    ``tables`` gives sources as DataFrames by name, from ``scan_jdbc`` or any other
    reader; without ``base`` it must hold every source that is used. Their contents
    cannot be told apart by file, so ``version`` names them: a refresh of the same
    version resumes, and without one every refresh starts anew.
    """

    def __init__(self, spark: SparkSession, base: str | None = None, filters: dict | None = None,
                 tables: dict[str, DataFrame] | None = None, version: str | None = None):
        self.spark = spark
        self.base = base
        self.filters = filters or {}
        self.tables = tables or {}
        self.version = version or uuid.uuid4().hex
        self._files: dict[str, DataFrame] = dict(self.tables)

    def _conformed(self, name: str, columns: list[str] | None) -> DataFrame:
        if name not in self._files:
            self._files[name] = self.spark.read.parquet(source_path(self.base, name))
        schema = RAW[name]
        if columns is not None:
            schema = T.StructType([schema[c] for c in columns])
        return conform(self._files[name], schema)

    def table(self, name: str, columns: list[str] | None = None) -> DataFrame:
        """Source ``name`` under its declared types, narrowed to ``columns``."""
        if name in self.filters and columns is not None:
            needed = list(dict.fromkeys(columns + list(self.filters[name][1])))
            return self._conformed(name, needed).filter(self.filters[name][0]).select(*columns)
        df = self._conformed(name, columns)
        if name in self.filters:
            df = df.filter(self.filters[name][0])
        return df

    def paths(self) -> list[str]:
        """Where the sources that a refresh reads lie; logged searches do not feed it."""
        if self.base is None:
            return []
        return [source_path(self.base, n) for n in sorted(RAW) if n not in LOGS and n not in self.tables]
