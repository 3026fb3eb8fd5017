"""All exports run by table names and leave the same tables as runs by folder."""

from __future__ import annotations

import pytest

from linepulse.plans import batch, cohorts
from linepulse.sources.store import CatalogStore, Store
from linepulse.sources.tables import MissingColumnsError
from tests.conftest import assert_same_rows, rows_of


def test_exports_run_from_tables_to_tables(spark, sf0001, scratch_dir):
    first = rows_of(batch.catalog_batch_run(spark, sf0001))
    assert [row[0] for row in first] == list(batch.EXPORTS) and all(row[2] for row in first)
    assert rows_of(batch.catalog_batch_run(spark, sf0001)) == first
    for job, table, rows in first:
        assert spark.read.table(table).count() == rows
        by_folder = batch.EXPORTS[job](spark, sf0001, store=Store(spark, scratch_dir))
        assert spark.read.table(table).columns == by_folder.columns and by_folder.count() == rows


def test_a_missing_column_leaves_the_earlier_output(spark, sf0001, scratch_dir):
    store = CatalogStore(spark, scratch_dir, "linepulse_missing_column")
    before = rows_of(cohorts.cohort_active_4g(spark, sf0001, store=store))
    spark.read.parquet(f"{sf0001}/line_months.parquet").drop("parc_actif_4g").createOrReplaceTempView("line_months")
    with pytest.raises(MissingColumnsError):
        cohorts.cohort_active_4g(spark, "catalog:", store=store)
    assert_same_rows(rows_of(store.read("cohort_active_4g")), before)
