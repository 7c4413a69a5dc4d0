"""Saved scrape runs show up in every view; figures are kept per request (all rows made up for these tests)."""

import datetime as dt

import pytest

from shelfwatch.plans import app_views, ingest, store_views
from shelfwatch.schemas import BOOK_STORE, CATALOG_PAGES, CRAWL_REQUESTS, PRICE_STORE
from shelfwatch.session import scratch_path

STORED, NOW = "2024-12-01T06:00:00+00:00", dt.datetime(2025, 1, 5, 6)


def rows(spark, schema, *named):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in named], schema)


def page(request_id, page_no, *cards):
    html = "".join(
        f'<article class="product_pod"><p class="star-rating Two"></p><h3><a href="a/index.html" title="{title}">{title}</a></h3>'
        f'<p class="price_color">£{price}</p><p class="instock availability">In stock</p></article>'
        for title, price in cards
    )
    return {"request_id": request_id, "page_no": page_no, "fetched_at": NOW, "status": 200, "html": html}


@pytest.fixture(scope="module")
def folder(spark):
    """One stored book at 10.00, then two web requests made at the same instant."""
    path = scratch_path(spark, "tables")
    request = {"requested_at": NOW, "trigger_kind": "web", "pages_requested": 3, "url_template": "https://shop.test/{n}", "landing": "html"}
    tables = {
        "book_store": rows(spark, BOOK_STORE, {"book_id": 1, "title": "Old", "rating": 2, "first_seen": STORED}),
        "price_store": rows(spark, PRICE_STORE, {"entry_id": 1, "book_id": 1, "price": 10.0, "availability": "In stock", "observed_at": STORED}),
        "crawl_requests": rows(spark, CRAWL_REQUESTS, {**request, "request_id": 1}, {**request, "request_id": 2}),
        "catalog_pages": rows(spark, CATALOG_PAGES, page(1, 1, ("Old", "12.00")), page(2, 1, ("New", "7.00"), ("Newer", "8.00")), page(2, 3, ("Third page", "9.00"))),
    }
    for name, table in tables.items():
        table.write.parquet(f"{path}/{name}.parquet")
    return path


def test_jobs_that_refresh_then_show(spark, folder):
    listing = app_views.refreshed_dashboard(spark, folder).where("panel = 'listing'").collect()
    assert sorted(r.price for r in listing) == [7.0, 8.0, 12.0]
    panels = app_views.scrape_to_dashboard(spark, folder).orderBy("panel", "position").collect()
    assert [(r.title, r.price, r.last_updated) for r in panels if r.panel == "listing"] == [("New", 7.0, NOW), ("Newer", 8.0, NOW), ("Old", 12.0, NOW), ("Third page", 9.0, NOW)]
    assert [(r.book_id, r.previous_price, r.price) for r in panels if r.panel == "change"] == [(1, 10.0, 12.0)]
    assert [r.total for r in panels if r.panel == "summary"] == [4]
    [line] = app_views.scrape_change_messages(spark, folder).collect()
    assert "Old" in line.message


def test_a_folder_without_runs_shows_the_stored_tables(spark, folder):
    store = scratch_path(spark, "store")
    ingest.init_tables(spark, store)
    assert store_views.current_catalog(spark, folder, store).collect() == store_views.current_catalog(spark, folder).collect()
