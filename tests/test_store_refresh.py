"""Versioned tables, upserts, refresh reruns and restarts after a stop."""

from __future__ import annotations

import os

from staycompare.plans import jobs
from staycompare.plans.refresh import PREPARED, run_refresh
from staycompare.plans.workspace import Workspace
from staycompare.sources.raw import Sources
from staycompare.sources.store import TableStore, merge_by_key
from tests.helpers import spark_rows


def test_upsert_replaces_keys_and_is_idempotent(spark, scratch):
    store = TableStore(spark, scratch)
    old = spark.createDataFrame([(1, None, "a"), (2, 5, "b"), (3, 6, "c")], "k int, n int, v string")
    new = spark.createDataFrame([(1, None, "A"), (2, 5, "B"), (4, 7, "D")], "k int, n int, v string")
    store.write(old, "t")
    store.upsert(new, "t", ["k", "n"])
    once = spark_rows(store.read("t", old.schema))
    store.upsert(new, "t", ["k", "n"])
    assert spark_rows(store.read("t", old.schema)) == once
    assert sorted(once) == [(1, None, "A"), (2, 5, "B"), (3, 6, "c"), (4, 7, "D")]


def test_uncommitted_version_is_never_read(spark, scratch):
    store = TableStore(spark, scratch)
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    store.write(df, "t")
    # A folder without its commit marker, as a stopped job leaves it.
    half = os.path.join(scratch, "t", "v00000002-x")
    spark.createDataFrame([(9, "z")], "k int, v string").write.parquet(half)
    os.remove(os.path.join(half, "_SUCCESS"))
    assert store.uncommitted("t") and [tuple(r) for r in store.read("t", df.schema).collect()] == [(1, "a")]
    store.write(spark.createDataFrame([(2, "b")], "k int, v string"), "t")
    assert store.current("t")[0] == 3


def test_merge_matches_null_keys(spark):
    old = spark.createDataFrame([(None, 1, "x"), (2, 1, "y")], "a int, b int, v string")
    new = spark.createDataFrame([(None, 1, "z")], "a int, b int, v string")
    assert sorted(map(tuple, merge_by_key(old, new, ["a", "b"]).collect()), key=str) == [(2, 1, "y"), (None, 1, "z")]


def test_refresh_twice_and_restart_leave_the_same_tables(spark, odd, scratch):
    sources = Sources(spark, odd)
    store = TableStore(spark, scratch)
    first = spark_rows(run_refresh(spark, sources, store))
    tables = {n: spark_rows(store.read(n)) for n in PREPARED}
    again = spark_rows(run_refresh(spark, sources, store, resume=False))
    assert again == first and {n: spark_rows(store.read(n)) for n in PREPARED} == tables
    # Stop part-way: a listings version without commit and no catalog version at all.
    fresh = TableStore(spark, os.path.join(scratch, "second"))
    for n in PREPARED[2:]:
        fresh.write(store.read(n), n, tag="other")
    part = os.path.join(fresh.table_dir("listings"), "v00000001-x")
    store.read("listings").write.parquet(part)
    os.remove(os.path.join(part, "_SUCCESS"))
    resumed = spark_rows(run_refresh(spark, sources, fresh))
    assert resumed == first
    assert {n: spark_rows(fresh.read(n)) for n in PREPARED} == tables
    ids = [r.id for r in fresh.read("catalog").select("id").collect()]
    assert len(ids) == len(set(ids))


def test_refresh_matches_separate_jobs(spark, odd):
    ws = Workspace(spark, odd)
    assert spark_rows(jobs.refresh_catalog(spark, odd)) == spark_rows(jobs.build_catalog(spark, odd))
    assert spark_rows(jobs.restart_refresh(spark, odd)) == spark_rows(ws.catalog())
    assert spark_rows(jobs.rebuild_catalog(spark, odd)) == spark_rows(ws.catalog())


def test_upsert_jobs(spark, odd):
    merged = jobs.upsert_listings(spark, odd)
    old, new = jobs._split_workspaces(spark, odd)
    new_rows = new.listings().collect()
    new_keys = {(r.domain_id, r.domain_hotel_id) for r in new_rows}
    want = [tuple(r) for r in new_rows] + [
        tuple(r) for r in old.listings().collect() if (r.domain_id, r.domain_hotel_id) not in new_keys
    ]
    got = merged.collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert len({(r.domain_id, r.domain_hotel_id) for r in got}) == len(got)
    cat = jobs.upsert_catalog(spark, odd)
    new_ids = {r.id for r in new.catalog().collect()}
    old_ids = {r.id for r in old.catalog().collect()}
    assert {r.id for r in cat.collect()} == new_ids | old_ids
    assert spark_rows(jobs.upsert_catalog(spark, odd)) == spark_rows(cat)


def test_change_log_replay_delete_and_compact(spark, scratch):
    from staycompare.sources.store import ChangeLog

    schema = "k int, n int, v string"
    log = ChangeLog(TableStore(spark, scratch), "t", ["k", "n"], spark.createDataFrame([], schema).schema)
    log.append(spark.createDataFrame([(1, None, "a"), (2, 1, "b")], schema), "s", 0)
    log.append(spark.createDataFrame([(1, None, "A")], schema), "s", 1)
    log.append(spark.createDataFrame([(9, 9, "zzz")], schema), "s", 1)  # a replay of batch 1: ignored
    snapshot = sorted(map(tuple, log.read().collect()), key=str)
    assert snapshot == [(1, None, "A"), (2, 1, "b")]
    gone = spark.createDataFrame([(2, 1)], "k int, n int")
    log.append(spark.createDataFrame([], schema), "s", 2, deleted_keys=gone)
    assert [tuple(r) for r in log.read().collect()] == [(1, None, "A")]
    log.compact("s", 2)
    assert log.pending() == 0 and [tuple(r) for r in log.read().collect()] == [(1, None, "A")]
    log.append(spark.createDataFrame([(3, 3, "c")], schema), "s", 3)
    assert sorted(map(tuple, log.read().collect()), key=str) == [(1, None, "A"), (3, 3, "c")]
