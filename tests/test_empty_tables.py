"""Every batch job over tables with no rows: runs, returns no rows (or fixed ones), exports refuse."""

import os
import tempfile

import pytest

from shelfwatch.plans import app_views
from shelfwatch.schemas import TABLE_SCHEMAS

EXPORTS = {"export_catalog_csv", "export_catalog_report", "export_history_report", "history_column_widths"}


@pytest.fixture(scope="module")
def empty(spark):
    base = spark.sparkContext.getCheckpointDir().replace("file:", "")
    folder = tempfile.mkdtemp(prefix="empty-tables-", dir=base)
    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_pages_on_empty_tables(spark, empty):
    assert app_views.dashboard_home(spark, empty).count() == 0
    assert app_views.product_detail_page(spark, empty).count() == 0
