"""The refresh with all its tables in a keyed store behind a connector."""

from __future__ import annotations

import json
import os

from pyspark.sql.types import StructType

from staycompare.operators.masters import service_rows
from staycompare.operators.search import search_province
from staycompare.plans import jobs
from staycompare.plans.refresh import PREPARED, TABLE_KEYS, refresh_keyed
from staycompare.sources.raw import Sources
from staycompare.sources.store import KeyedTables
from tests.helpers import diff, spark_rows
from tests.keyed_source import ROWS, KeyedReader, KeyedSource, KeyedWriter


def test_refresh_through_a_connector(spark, odd, scratch):
    spark.dataSource.register(KeyedSource)
    tables = KeyedTables(spark, "keyed", {"folder": scratch, "keys": json.dumps(TABLE_KEYS)})
    refresh_keyed(Sources(spark, odd), tables)
    first = {name: spark_rows(tables.read(name)) for name in [*PREPARED, "catalog"]}
    catalog = refresh_keyed(Sources(spark, odd), tables)
    for name, rows in first.items():
        stored = tables.read(name)
        assert spark_rows(stored) == rows, name
        assert stored.select(*TABLE_KEYS[name]).distinct().count() == stored.count(), name
    wanted = jobs.build_catalog(spark, odd)
    assert catalog.schema.simpleString() == wanted.schema.simpleString()
    assert spark_rows(catalog) == spark_rows(wanted), diff(spark_rows(catalog), spark_rows(wanted))
    assert tables.read("listings").filter("domain_id is null").count() > 0
    assert search_province(catalog, "Hà Nội", 0).collect() == jobs.search_province(spark, odd).collect()


def test_no_process_holds_a_whole_stored_table(scratch):
    """A commit records file names alone, and readers share the rows out by key."""
    folder = f"{scratch}/hotels"
    writer = KeyedWriter(folder, StructType().add("id", "long").add("name", "string"), [0])
    for name in ("old", "new"):
        rows = [(None if i == 0 else i, name) for i in range(2 * ROWS)]
        writer.commit([writer.write(iter(rows[:ROWS + 5])), writer.write(iter(rows[ROWS + 5 :])), writer.write(iter([]))])
    reader = KeyedReader(folder, [0])
    read = [list(reader.read(p)) for p in reader.partitions()]
    assert sorted((r for part in read for r in part), key=lambda r: r[0] or 0) == rows
    assert len(read) > 2 and max(map(len, read)) < ROWS
    assert sum(os.path.getsize(f"{folder}/{f}") for f in os.listdir(folder) if f.startswith("commit-")) < 2000


def test_quality_rows_are_joined_without_a_broadcast(spark, small):
    """Their files are small for their number of rows, which would all be collected by one process."""
    sources = Sources(spark, small)
    joined = service_rows(sources.table("hotel_service"), sources.table("hotel_quality"))
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
