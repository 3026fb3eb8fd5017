"""Run all published exports from catalog tables to catalog tables, by name."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from linepulse.config import source_tag, store_root
from linepulse.plans import care, cohorts, export
from linepulse.sources.store import CatalogStore
from linepulse.sources.tables import CATALOG, read_table

INPUTS = ("subscribers", "voice_traffic", "data_traffic", "locations", "recharges", "contracts", "client_snapshots",
          "cohort_keys", "line_months", "care_cases", "care_calls", "case_links", "sim_profiles")

# In this order: masked, enriched and profile extracts use the stored key map.
EXPORTS = {
    "subscriber_export": export.subscriber_export,
    "recharge_profile": export.recharge_profile,
    "care_interactions": care.care_interactions,
    "care_key_map": care.care_key_map,
    "care_masked": care.care_masked,
    "care_enriched": care.care_enriched,
    "care_caller_profile": care.care_caller_profile,
    "cohort_active_4g": cohorts.cohort_active_4g,
    "cohort_wallet_grade": cohorts.cohort_wallet_grade,
}


def run_exports(spark: SparkSession, store: CatalogStore, source: str = CATALOG) -> DataFrame:
    """Run every export on the catalog's tables with standard parameters; each replaces the table named after it.

    Returns ``job``, ``table_name`` and ``row_count``, read back from the table.  An input that is
    unknown or lacks a column stops the run before the output of that export is touched.
    """
    report = []
    for job, run in EXPORTS.items():
        run(spark, source, store=store)
        report.append((job, store.table_name(job), store.read(job).count()))
    return spark.createDataFrame(report, "job string, table_name string, row_count bigint")


def catalog_batch_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Name the tables of a folder in the session's catalog, as temporary views, and run every export on them."""
    for name in INPUTS:
        read_table(spark, source_dir, name).createOrReplaceTempView(name)
    database = re.sub(r"\W", "_", f"linepulse_{source_tag(source_dir)}").lower()
    return run_exports(spark, CatalogStore(spark, f"{store_root(spark, source_dir)}/catalog", database))
