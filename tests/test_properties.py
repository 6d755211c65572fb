"""Plan-independent properties: partitioning does not change results, and the
matching and search plans stay free of pairwise and Python operators."""

from __future__ import annotations

from staycompare.operators.catalog import build_catalog
from staycompare.operators.matching import fuzzy_match_hotels
from staycompare.plans.refresh import prepare
from staycompare.plans.workspace import Workspace
from staycompare.sources.raw import Sources
from tests.helpers import spark_rows

PAIRWISE = ("BroadcastNestedLoopJoin", "CartesianProduct")
PYTHON = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_results_do_not_depend_on_partitioning(spark, odd):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            t = prepare(Sources(spark, odd))
            cat = build_catalog(t["masters"], t["listings"], t["service_scores"])
            results.append((spark_rows(t["listings"]), spark_rows(t["service_scores"]), spark_rows(cat)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_matching_plans_have_no_pairwise_or_python_operators(spark, odd):
    ws = Workspace(spark, odd)
    plans = [executed(ws.pairs())]
    for k in (1, 2):
        plans.append(executed(fuzzy_match_hotels(ws.named_masters(), ws.named_listings(), k)))
    plans.append(executed(build_catalog(ws.masters(), ws.listings(), ws.scores())))
    for plan in plans:
        assert not any(op in plan for op in PAIRWISE + PYTHON), plan[:2000]
