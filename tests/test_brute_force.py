"""Jobs without reference SQL, checked against plain-Python versions and properties."""

import os
import re
import tempfile

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwatch.functions import cleaning as C
from shelfwatch.plans import app_views, crawl_views, store_views

RATING = {"One": 1, "Two": 2, "Three": 3, "Four": 4, "Five": 5}


def py_price(text):
    """The price rule read literally: keep ASCII digits and dots, then read a decimal number."""
    if text is None:
        return None
    kept = "".join(c for c in text if c in "0123456789.")
    if not re.fullmatch(r"[0-9]*\.?[0-9]*", kept) or not re.search(r"[0-9]", kept):
        return None
    return float(kept)


def py_observation(card):
    if card["anchor_text"] is None or py_price(card["price_text"]) is None:
        return None
    href = card["href"]
    return (
        card["title_attr"] if card["title_attr"] is not None else card["anchor_text"],
        py_price(card["price_text"]),
        card["availability_text"] if card["availability_text"] is not None else "Unknown",
        next((RATING[c] for c in (card["rating_classes"] or []) if c in RATING), 0),
        C.DEFAULT_LINK_PREFIX + href.replace("../", "") if href else "N/D",
    )


def pages_table(folder):
    return pq.read_table(os.path.join(folder, "catalog_pages.parquet")).to_pylist()


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789.,£€Â -a٣", max_size=8)), min_size=1, max_size=20))
def test_price_rule_matches_its_plain_reading(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(C.clean_price("t")).collect()]
    assert got == [py_price(t) for t in texts]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(st.none(), st.lists(st.sampled_from(["One", "two", "Three", "star-rating", "Five", "x"]),
                                              max_size=4)), min_size=1, max_size=10))
def test_rating_rule_matches_its_plain_reading(spark, lists):
    df = spark.createDataFrame([(x,) for x in lists], "c array<string>")
    got = [r[0] for r in df.select(C.clean_rating("c")).collect()]
    assert got == [next((RATING[c] for c in (x or []) if c in RATING), 0) for x in lists]


def test_dashboard_panels_agree_with_the_views(spark, sf0001):
    page = app_views.dashboard_home(spark, sf0001)
    counts = {r.panel: r["count"] for r in page.groupBy("panel").count().collect()}
    assert counts["listing"] == store_views.current_catalog(spark, sf0001).count()
    assert counts["change"] == store_views.price_changes(spark, sf0001).count()
    assert counts["summary"] == counts["dearest"] == counts["cheapest"] == 1
    summary = page.where("panel = 'summary'").first()
    assert summary.total == counts["listing"]
    listing = [r.title for r in page.where("panel = 'listing'").orderBy("position").collect()]
    assert listing == sorted(listing, key=lambda t: [ord(c) for c in t])


def test_product_page_history_is_newest_first(spark, sf0001):
    page = app_views.product_detail_page(spark, sf0001)
    hist = store_views.product_history(spark, sf0001)
    rows = page.where("panel = 'history'").orderBy("position").collect()
    assert [r.entry_id for r in rows] == [r.entry_id for r in hist.orderBy(F.desc("position")).collect()]
    trend = page.where("panel = 'trend'").first()
    assert trend.total == len(rows)


def test_invalid_page_requests_and_manifest_cover_every_request(spark, sf001):
    requests = pq.read_table(os.path.join(sf001, "crawl_requests.parquet")).to_pylist()
    want = sorted(
        (r["request_id"], "error" if r["pages_requested"] < 1 else "clamped")
        for r in requests if r["pages_requested"] < 1 or r["pages_requested"] > 50
    )
    got = sorted((r.request_id, r.severity) for r in crawl_views.invalid_page_requests(spark, sf001).collect())
    assert got == want
    pages = {}
    for r in crawl_views.page_manifest(spark, sf001).collect():
        pages.setdefault(r.request_id, []).append(r.page_no)
    for r in requests:
        n = min(r["pages_requested"], 50)
        assert sorted(pages.get(r["request_id"], [])) == list(range(1, n + 1))
