"""Physical plans: top-k pruned before the shuffle, filters and columns pushed to the scan, no Python off the extraction path."""

from shelfwatch.plans import app_views, crawl_views, feed_views, reports, store_views


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def test_top_k_per_book_is_limited_before_the_shuffle(spark, sf0001):
    p = plan(store_views.price_changes(spark, sf0001))
    assert "WindowGroupLimit" in p
    assert "Partial" in p


def test_latest_rows_come_from_a_partial_maximum_without_random_salt(spark, sf0001):
    p = plan(store_views.current_catalog(spark, sf0001))
    assert "partial_max" in p
    assert "Window" not in p and "rand(" not in p


def test_one_book_pages_filter_every_history_scan(spark, sf0001):
    for job in (store_views.product_detail, app_views.product_detail_page):
        scans = [line for line in plan(job(spark, sf0001, 68719476737)).splitlines() if "FileScan" in line and "price_store" in line]
        assert scans and all("EqualTo(book_id,68719476737)" in line for line in scans), job.__name__


def test_detail_lookup_pushes_the_book_filter_into_the_scan(spark, sf0001):
    p = plan(store_views.product_history(spark, sf0001, 68719476737))
    assert "PushedFilters: [IsNotNull(book_id), EqualTo(book_id,68719476737)]" in p


def test_scan_reads_only_needed_columns(spark, sf0001):
    p = plan(store_views.last_seen(spark, sf0001))
    assert "ReadSchema: struct<book_id:bigint,observed_at:string>" in p


def test_no_python_outside_page_extraction(spark, sf0001):
    jobs = [
        store_views.current_catalog, store_views.price_changes, store_views.price_series,
        feed_views.run_summary, feed_views.feed_price_changes, feed_views.catalog_after_ingest,
        crawl_views.observations_from_cards, reports.catalog_report, reports.column_widths,
    ]
    for job in jobs:
        p = plan(job(spark, sf0001))
        assert not any(node in p for node in PYTHON_NODES), job.__name__
    assert "MapInArrow" in plan(crawl_views.extract_cards(spark, sf0001))


def test_pages_are_parsed_where_they_are_read(spark, sf0001):
    for job in (crawl_views.extract_cards, crawl_views.page_yield):
        assert "Exchange" not in plan(job(spark, sf0001)), job.__name__


def test_run_level_facts_aggregate_partially(spark, sf0001):
    p = plan(feed_views.reject_invalid_runs(spark, sf0001))
    assert "partial_count" in p


def test_no_single_partition_step_in_catalogue_and_change_queries(spark, sf0001):
    jobs = [
        store_views.current_catalog, store_views.price_changes, store_views.full_history,
        feed_views.feed_current_catalog, feed_views.feed_price_changes, feed_views.catalog_after_ingest,
        feed_views.first_seen, feed_views.new_products,
    ]
    for job in jobs:
        assert "SinglePartition" not in plan(job(spark, sf0001)), job.__name__
