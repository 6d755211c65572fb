"""A source folder bound to a table store, with the intermediate tables jobs share.

The jobs in ``staycompare.plans.jobs`` take ``(spark, source_dir)``. A
``Workspace`` places their stored tables under the session's shared
``spark.checkpoint.dir``, in a folder named after the library build and the
source folder, and runs the refresh there on first use. Later jobs over the
same inputs resume from the committed tables instead of recomputing them.
"""

from __future__ import annotations

import hashlib
import os
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from staycompare.operators.catalog import match_offers, rank_listings
from staycompare.operators.masters import master_names
from staycompare.operators.matching import match_hotels, with_norm_name
from staycompare.operators.search import all_pages
from staycompare.operators.text_search import index_weights, index_words
from staycompare.plans.refresh import input_fingerprint, run_refresh
from staycompare.sources.raw import Sources
from staycompare.sources.store import TableStore, shared_root


@lru_cache(maxsize=1)
def build_id() -> str:
    """A hash of the library's source files, so stored results never outlive the code."""
    h = hashlib.sha1()
    base = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    for folder, _, files in sorted(os.walk(base)):
        for f in sorted(files):
            if f.endswith((".py", ".sql")):
                with open(os.path.join(folder, f), "rb") as fh:
                    h.update(f.encode() + fh.read())
    return h.hexdigest()[:10]


WORKSPACE_CONF = "spark.staycompare.workspace"


def workspace_root(spark: SparkSession, source_dir: str, label: str = "") -> str:
    """Where the jobs over ``source_dir`` keep their tables.

    ``spark.staycompare.workspace``, when set, names a shared folder that
    outlives library upgrades (a production catalog). Otherwise the tables go
    to a scratch folder under ``spark.checkpoint.dir`` tied to the library build.
    """
    where = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:10]
    chosen = spark.conf.get(WORKSPACE_CONF, None)
    if chosen:
        return f"{chosen.rstrip('/')}/{where}{label}"
    return f"{shared_root(spark)}/staycompare/{build_id()}-{where}{label}"


class Workspace:
    def __init__(self, spark: SparkSession, source_dir: str, label: str = "", filters: dict | None = None,
                 compat: bool = False):
        self.spark = spark
        self.source_dir = source_dir
        self.compat = compat
        self.sources = Sources(spark, source_dir, filters)
        self.store = TableStore(spark, workspace_root(spark, source_dir, label))
        self._fingerprint: str | None = None
        self._fresh = False

    # -- the refresh ------------------------------------------------------------
    def refresh(self, clean: bool = False) -> DataFrame:
        return run_refresh(self.spark, self.sources, self.store, clean=clean, compat=self.compat)

    def fingerprint(self) -> str:
        """Hash of the inputs, taken once per workspace object (one job)."""
        if self._fingerprint is None:
            self._fingerprint = input_fingerprint(self.spark, self.sources, f"compat={self.compat}")
        return self._fingerprint

    def stored(self, name: str) -> DataFrame:
        """A table of the refresh, running the refresh first if it is not committed
        for the current inputs."""
        if not self._fresh:
            cur = self.store.current("catalog")
            if cur is None or cur[1] != self.fingerprint():
                self.refresh()
            self._fresh = True
        return self.store.read(name)

    def listings(self) -> DataFrame:
        return self.stored("listings")

    def masters(self) -> DataFrame:
        return self.stored("masters")

    def scores(self) -> DataFrame:
        return self.stored("service_scores")

    def catalog(self) -> DataFrame:
        """The hotels of the latest build, without those that left every provider."""
        return self.stored("catalog_build")

    def build_version(self) -> str:
        """A name for the stored build that ``catalog`` reads; a rebuild gets a new one."""
        return hashlib.sha1(self.store.current("catalog_build")[2].rsplit("/", 1)[-1].encode()).hexdigest()[:16]

    # -- shared intermediates ------------------------------------------------------
    def named_masters(self) -> DataFrame:
        return master_names(self.masters())

    def named_listings(self) -> DataFrame:
        return with_norm_name(self.listings())

    def offers(self) -> DataFrame:
        """Match pairs with master fields and the listing's ranked offer."""
        ranked = rank_listings(with_norm_name(self.listings()), self.scores())
        return match_offers(self.masters(), ranked, self.compat)

    def pairs(self) -> DataFrame:
        """Match pairs (master id, listing key, province id, name key), without the
        offer columns, so no score or price is read."""
        m = self.named_masters().select("id", "province_id", "norm_name")
        ls = self.named_listings().select("domain_id", "domain_hotel_id", "province_id", "norm_name")
        return match_hotels(m, ls, self.compat).select(
            "id", "domain_id", "domain_hotel_id", "province_id", "norm_name"
        )

    def pages(self) -> DataFrame:
        """Every page of every province, stored once per catalog version."""
        catalog = self.catalog()
        tag = self.build_version()
        cur = self.store.current("search_pages")
        if cur is None or cur[1] != tag:
            self.store.write(all_pages(catalog), "search_pages", partition_by=["province"], tag=tag)
        return self.store.read("search_pages")

    def word_index(self) -> tuple[DataFrame, DataFrame]:
        """The word weights of all searchable hotels and the words' own table, stored once per catalog version."""
        pages = self.pages()
        tag = self.build_version()
        if (self.store.current("search_words") or (0, ""))[1] != tag:
            hotels = pages.select("id").join(self.masters().select("id", "name", "address", "description"), "id")
            self.store.write(index_weights(hotels), "search_weights", tag=tag)
            self.store.write(index_words(self.store.read("search_weights")), "search_words", tag=tag)
        return self.store.read("search_weights"), self.store.read("search_words")

    def table(self, name: str, columns: list[str] | None = None) -> DataFrame:
        return self.sources.table(name, columns)
