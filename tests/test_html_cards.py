"""Card extraction: selector cases, and a render-then-extract round trip over landed cards."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfwatch.operators import cards as card_ops
from shelfwatch.operators import pages as page_ops
from shelfwatch.sources import read_listing_cards

# A made-up catalogue card for the tests.
CARD = """<article class="product_pod">
  <p class="star-rating Three"></p>
  <h3><a href="../../salt_1/index.html" title="Salt &amp; Stone">Salt ...</a></h3>
  <p class="price_color">£51.77</p>
  <p class="instock availability"><i></i>
    In stock
  </p>
</article>"""


def _escape(c):
    return F.replace(F.replace(F.replace(F.replace(c, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")),
                               F.lit(">"), F.lit("&gt;")), F.lit('"'), F.lit("&quot;"))


def _attr(name, c):
    return F.when(c.isNotNull(), F.concat(F.lit(f' {name}="'), _escape(c), F.lit('"'))).otherwise(F.lit(""))


def render_pages(cards):
    """Render landed card fields back into catalogue pages (one page per request and page number)."""
    html = F.concat(
        F.lit('<li><article class="product_pod">'),
        F.when(F.col("rating_classes").isNotNull(),
               F.concat(F.lit('<p class="'), _escape(F.array_join("rating_classes", " ")), F.lit('"></p>')))
        .otherwise(F.lit("")),
        F.when(F.col("anchor_text").isNotNull(),
               F.concat(F.lit("<h3><a"), _attr("href", F.col("href")), _attr("title", F.col("title_attr")),
                        F.lit(">"), _escape(F.col("anchor_text")), F.lit("</a></h3>")))
        .otherwise(F.lit("")),
        F.when(F.col("price_text").isNotNull(),
               F.concat(F.lit('<p class="price_color">'), _escape(F.col("price_text")), F.lit("</p>")))
        .otherwise(F.lit("")),
        F.when(F.col("availability_text").isNotNull(),
               F.concat(F.lit('<p class="instock availability"><i></i>\n   '), _escape(F.col("availability_text")),
                        F.lit("\n</p>")))
        .otherwise(F.lit("")),
        F.lit("</article></li>"),
    )
    per_page = cards.groupBy("request_id", "page_no").agg(
        F.sort_array(F.collect_list(F.struct("card_pos", html.alias("h")))).alias("cs"),
        F.max("scraped_at").alias("fetched_at"),
    )
    return per_page.select(
        "request_id", "page_no", F.lit("u").alias("url"), "fetched_at", F.lit(200).alias("status"),
        F.concat(F.lit("<html><body><ol>"), F.array_join(F.transform("cs", lambda c: c["h"]), ""),
                 F.lit("</ol></body></html>")).alias("html"),
    )


def test_round_trip_over_landed_cards(spark, sf0001):
    """Cards rendered from the landed fields come back out of the pages unchanged."""
    landed = read_listing_cards(spark, sf0001).dropDuplicates(["request_id", "page_no", "card_pos"])
    # Renumber positions densely, as extraction numbers cards 1.. in document order.
    from pyspark.sql import Window

    w = Window.partitionBy("request_id", "page_no").orderBy("card_pos")
    landed = landed.withColumn("card_pos", F.row_number().over(w).cast("int"))
    pages = render_pages(landed)
    got = page_ops.extract_cards(pages).drop("fetched_at")
    want = landed.drop("scraped_at").select(*got.columns)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    typed = card_ops.observations_from_cards(got)
    assert typed.count() == card_ops.drop_invalid_cards(want).count()


# Made-up markup fragments, some deliberately broken, for the agreement check below.
FRAGMENTS = [
    CARD, "<p>", "</p>", "<div>", "</div>", "<h3>", "</h3>", '<a href="x" title="T&amp;U">', "</a>",
    "<span>", "</span>", "text &lt; more", " < ", "<br>", "<br/>", "<p/>", "<!-- note -->", "<!DOCTYPE html>",
    '<script>var s = "<p class=\'price_color\'>";</script>', "<style>p{}</style>", '<p class="price_color">',
    '<p class="instock availability">', '<p class="star-rating Two">', '<article class="product_pod">',
    "</article>", "<b>", "</b>", "<a title=x\"y>", "<p class==\"a\">", "</ p>", "<![CDATA[x]]>", "&amp;", "&#169;",
]


def _large_batch(pages: int) -> pa.RecordBatch:
    html = '<article class="product_pod"><h3><a href="x">t</a></h3></article>'
    fetched = pa.array([0] * pages, pa.timestamp("us", tz="UTC"))
    return pa.RecordBatch.from_arrays([pa.array(range(pages)), pa.array([1] * pages, pa.int32()), fetched, pa.array([html] * pages)], names=["request_id", "page_no", "fetched_at", "html"])


def test_cards_of_a_large_batch_are_handed_on_in_small_parts():
    parts = list(page_ops._cards_udf([_large_batch(1000)]))
    assert [r for part in parts for r in part.column("request_id").to_pylist()] == list(range(1000))
    assert max(part.num_rows for part in parts) <= 100


def test_pages_of_a_large_batch_are_counted_in_small_parts():
    parts = list(page_ops._count_udf([_large_batch(1000)]))
    assert [n for part in parts for n in part.column("cards").to_pylist()] == [1] * 1000
    assert max(part.num_rows for part in parts) <= 100
