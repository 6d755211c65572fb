"""The scheduled refresh: nine raw sources to five prepared tables, then the catalog.

``prepare`` returns the five prepared tables as lazy DataFrames.
``run_refresh`` writes them and the catalog through a ``TableStore``:

* every table is written as a new committed version, so readers never see a
  half-written table;
* versions are tagged with a fingerprint of the inputs, so a refresh that
  stopped part-way resumes by skipping the tables already committed for the
  same inputs, and rerunning a finished refresh changes nothing;
* the catalog is upserted by hotel id (rows of this run replace stored ones,
  stored hotels absent from this run stay) unless a clean rebuild is asked for,
  which writes the catalog whole; it is laid out in one folder per province in
  a single write.

The catalog is built from the prepared tables as stored, which also cuts the
lineage between the two stages.
"""

from __future__ import annotations

import hashlib
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycompare.operators.catalog import build_catalog
from staycompare.operators.listings import prepare_listings
from staycompare.operators.masters import (
    conform_providers,
    conform_provinces,
    prepare_masters,
    prepare_service_scores,
)
from staycompare.sources.raw import Sources
from staycompare.sources.store import KeyedTables, TableStore

log = logging.getLogger(__name__)

PREPARED = ["listings", "masters", "service_scores", "provinces", "providers"]
TABLE_KEYS = {
    "listings": ["domain_id", "domain_hotel_id"],
    "masters": ["id"],
    "service_scores": ["hotel_id"],
    "provinces": ["province_id"],
    "providers": ["domain_id"],
    "catalog": ["id"],
}

LISTING_COLS = [
    "id", "domain_id", "domain_hotel_id", "name", "address", "star_number",
    "overall_score", "checkin_time", "checkout_time",
]


def prepare(sources: Sources, compat: bool = False, aliases: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """The five prepared tables of one refresh, as lazy DataFrames.

    ``aliases`` adds towns and the provinces they belong to.
    """
    listings = sources.table("hotel_mapping", LISTING_COLS)
    provinces = sources.table("province")
    providers = sources.table("provider")
    return {
        "listings": prepare_listings(
            listings,
            sources.table("hotel_url"),
            sources.table("hotel_price_daily", ["domain_id", "domain_hotel_id", "final_amount_min"]),
            provinces,
            providers,
            sources.table("hotel_review", ["review_id", "domain_id", "domain_hotel_id"]),
            compat=compat,
            aliases=aliases,
        ),
        "masters": prepare_masters(sources.table("hotel_master")),
        "service_scores": prepare_service_scores(
            sources.table("hotel_service"), sources.table("hotel_quality"), listings
        ),
        "provinces": conform_provinces(provinces),
        "providers": conform_providers(providers),
    }


def input_fingerprint(spark: SparkSession, sources: Sources, extra: str = "") -> str:
    """A short hash of the refresh's input files (path, size, modification time) and options.

    Spark lists the files and adds up their hashes; contents are not read. Sources given
    as DataFrames count by the version their caller names.
    """
    if sources.tables:
        extra += f":{sources.version}"
    if not sources.paths():
        return hashlib.sha1(f"{extra}:{sorted((k, str(v[0])) for k, v in sources.filters.items())}".encode()).hexdigest()[:16]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(sources.paths())
    listed = files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    h = hashlib.sha1(f"{extra}:{listed[0]}:{listed[1]}".encode())
    h.update(repr(sorted((k, str(v[0])) for k, v in sources.filters.items())).encode())
    return h.hexdigest()[:16]


def _done(store: TableStore, name: str, tag: str) -> bool:
    cur = store.current(name)
    return cur is not None and cur[1] == tag


def run_refresh(
    spark: SparkSession,
    sources: Sources,
    store: TableStore,
    clean: bool = False,
    resume: bool = True,
    compat: bool = False,
    aliases: dict[str, str] | None = None,
) -> DataFrame:
    """Run the refresh into ``store`` and return the catalog it built.

    The build holds exactly the hotels on offer now and is what searches read.
    It is also merged into the table ``catalog``, which keeps hotels of earlier
    builds (with ``clean`` it is overwritten).

    With ``resume`` a table already committed for the same inputs is not
    rewritten, which makes a rerun or a restart after a stop cheap and exact.
    """
    tag = input_fingerprint(spark, sources, f"compat={compat}" + (f":{sorted(aliases.items())}" if aliases else ""))
    for name in PREPARED + ["catalog_build", "catalog"]:
        left = store.uncommitted(name)
        if left:
            log.warning("ignoring %d uncommitted version(s) of %s left by a stopped run", len(left), name)
    tables = prepare(sources, compat=compat, aliases=aliases)
    todo = [n for n in PREPARED if not (resume and _done(store, n, tag))]
    # The prepared tables are independent: submit their writes as concurrent
    # Spark jobs so small tables do not wait behind large ones.
    with ThreadPoolExecutor(max_workers=max(1, len(todo))) as pool:
        for written in [pool.submit(store.write, tables[n], n, None, tag) for n in todo]:
            written.result()
    if not (resume and _done(store, "catalog_build", tag)):
        catalog = build_catalog(
            store.read("masters"), store.read("listings"), store.read("service_scores"), compat=compat
        )
        store.write(catalog, "catalog_build", partition_by=["province"], tag=tag)
    build = store.read("catalog_build")
    if not (resume and _done(store, "catalog", tag)):
        if clean or not store.exists("catalog"):
            store.write(build, "catalog", partition_by=["province"], tag=tag)
        else:
            store.upsert(build, "catalog", TABLE_KEYS["catalog"], partition_by=["province"], tag=tag)
    return build


def refresh_keyed(sources: Sources, tables: KeyedTables, compat: bool = False, aliases: dict[str, str] | None = None) -> DataFrame:
    """Run the refresh with all its tables in a keyed store, and return the catalog as stored there.

    Matching reads the prepared tables back from the store. Appended rows replace stored ones of the
    same key, so a repeated run changes nothing, and hotels of earlier runs stay in the catalog.
    """
    for name, table in prepare(sources, compat=compat, aliases=aliases).items():
        tables.append(table, name)
    tables.append(build_catalog(tables.read("masters"), tables.read("listings"), tables.read("service_scores"), compat=compat), "catalog")
    return tables.read("catalog")
