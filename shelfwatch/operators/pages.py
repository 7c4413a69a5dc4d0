"""Crawl requests and fetched pages.

* :func:`page_manifest` lists the pages a request asks for.
* :func:`drop_failed_pages` keeps fetches with status 200 and a body.
* :func:`extract_cards` cuts every product card out of each page; it is the
  only operator that runs Python in tasks (``mapInArrow``), and it only
  tokenises HTML: every typing rule runs afterwards as a JVM expression.
* :func:`page_yield` counts cards per page and flags pages with none, the sign
  of a changed site layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwatch.schemas import RAW_CARDS

#: Largest number of pages a single request may fetch.
DEFAULT_PAGE_CAP = 50
#: Placeholder for the page number in a request's URL template.
PAGE_PLACEHOLDER = "{n}"
#: Pages whose text and cards are held as Python objects at a time.
PAGES_AT_ONCE = 32


def page_manifest(requests: DataFrame, cap: int = DEFAULT_PAGE_CAP) -> DataFrame:
    """One row per page a request asks for: request_id, page_no (1..min(n, cap)), url.

    Requests asking for fewer than one page give no rows (see
    :func:`invalid_page_requests`).
    """
    valid = requests.where(F.col("pages_requested") >= 1)
    pages = valid.select(
        "request_id",
        "url_template",
        F.explode(F.sequence(F.lit(1), F.least(F.col("pages_requested"), F.lit(cap)))).alias("page_no"),
    )
    return pages.select(
        "request_id",
        F.col("page_no").cast("int").alias("page_no"),
        F.replace(F.col("url_template"), F.lit(PAGE_PLACEHOLDER), F.col("page_no").cast("string")).alias("url"),
    )


def requested_pages(requests: DataFrame, pages: DataFrame, limit: int | None = None) -> DataFrame:
    """Successful fetches of pages that ``requests`` asked for, of each request the first ``limit`` at most.

    Without a limit every fetched page counts: the manifest's cap limits what
    is fetched, not what is read.
    """
    last = F.col("pages_requested") if limit is None else F.least("pages_requested", F.lit(limit))
    asked = requests.select(F.col("request_id").alias("_request"), last.alias("_last"))
    within = (F.col("request_id") == F.col("_request")) & F.col("page_no").between(1, F.col("_last"))
    return drop_failed_pages(pages).join(asked, within, "left_semi")


def invalid_page_requests(requests: DataFrame, cap: int = DEFAULT_PAGE_CAP) -> DataFrame:
    """Requests that cannot run as asked: fewer than one page (error) or more than the cap (clamped)."""
    return requests.where((F.col("pages_requested") < 1) | (F.col("pages_requested") > cap)).select(
        "request_id",
        "pages_requested",
        F.when(F.col("pages_requested") < 1, F.lit("error")).otherwise(F.lit("clamped")).alias("severity"),
        F.when(F.col("pages_requested") < 1, F.lit("fewer than one page requested"))
        .otherwise(F.concat(F.lit("more than "), F.lit(str(cap)), F.lit(" pages requested; clamped")))
        .alias("message"),
    )


def drop_failed_pages(pages: DataFrame) -> DataFrame:
    return pages.where((F.col("status") == 200) & F.col("html").isNotNull())


def _page_slices(batches):
    """The batches in slices of a few pages: a batch may hold thousands, and their cards take far more room than the HTML."""
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield batch.slice(start, PAGES_AT_ONCE)


def _cards_udf(batches):
    import pyarrow as pa

    from shelfwatch.operators.html_cards import page_cards

    schema = _RAW_CARDS_ARROW
    for batch in _page_slices(batches):
        cols = {name: [] for name in schema.names}
        req = batch.column("request_id").to_pylist()
        page = batch.column("page_no").to_pylist()
        fetched = batch.column("fetched_at").to_pylist()
        html = batch.column("html").to_pylist()
        for i in range(batch.num_rows):
            for card in page_cards(html[i]):
                cols["request_id"].append(req[i])
                cols["page_no"].append(page[i])
                cols["fetched_at"].append(fetched[i])
                for k, v in card.items():
                    cols[k].append(v)
        yield pa.RecordBatch.from_pydict(cols, schema=schema)


def _count_udf(batches):
    import pyarrow as pa

    from shelfwatch.operators.html_cards import count_cards

    for batch in _page_slices(batches):
        html = batch.column("html").to_pylist()
        counts = pa.array([count_cards(h) for h in html], type=pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("request_id"), batch.column("page_no"), batch.column("fetched_at"), counts],
            names=["request_id", "page_no", "fetched_at", "cards"],
        )


def _arrow_schema():
    import pyarrow as pa

    return pa.schema([
        ("request_id", pa.int64()),
        ("page_no", pa.int32()),
        ("card_pos", pa.int32()),
        ("fetched_at", pa.timestamp("us", tz="UTC")),
        ("title_attr", pa.string()),
        ("anchor_text", pa.string()),
        ("href", pa.string()),
        ("price_text", pa.string()),
        ("availability_text", pa.string()),
        ("rating_classes", pa.list_(pa.string())),
    ])


try:
    _RAW_CARDS_ARROW = _arrow_schema()
except ImportError:
    _RAW_CARDS_ARROW = None

_PAGE_COLUMNS = ["request_id", "page_no", "fetched_at", "html"]

PAGE_CARD_COUNTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("cards", T.LongType()),
])


def spread(pages: DataFrame) -> DataFrame:
    """Deal pages out evenly over the shuffle partitions.

    Pages are parsed where they are read, so their HTML isn't shuffled. Spread
    them first only if they lie in a few large row groups, which a scan can't
    split, and parsing them in so few tasks would take too long.
    """
    tasks = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pages.repartition(tasks, "request_id", "page_no")


def extract_cards(pages: DataFrame) -> DataFrame:
    """Raw card fields of every page, one row per card in document order.

    Only the four page columns cross into Python; Spark prunes the rest
    before the scan. Arrow batches into the parser are bounded in bytes by
    ``spark.sql.execution.arrow.maxBytesPerBatch`` (64 MB by default), so
    large pages do not make large batches. Cards are handed on every
    ``PAGES_AT_ONCE`` pages, so a task's memory doesn't grow with its pages.
    """
    return pages.select(*_PAGE_COLUMNS).mapInArrow(_cards_udf, RAW_CARDS)


def page_card_counts(pages: DataFrame) -> DataFrame:
    """Cards per page: request_id, page_no, fetched_at, cards."""
    return pages.select(*_PAGE_COLUMNS).mapInArrow(_count_udf, PAGE_CARD_COUNTS)


def page_yield(pages: DataFrame) -> DataFrame:
    """Cards per successful page fetch and a ``no_cards`` flag; repeats kept."""
    counts = page_card_counts(drop_failed_pages(pages))
    return counts.withColumn("no_cards", F.col("cards") == 0)


def layout_change_alerts(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Requests with at least one successful page holding no product cards."""
    per_request = page_yield(pages).groupBy("request_id").agg(
        F.count("*").alias("pages_ok"),
        F.count_if(F.col("no_cards")).alias("pages_without_cards"),
    )
    flagged = per_request.where(F.col("pages_without_cards") > 0)
    return flagged.join(requests.select("request_id", "requested_at"), "request_id").select(
        "request_id", "requested_at", "pages_ok", "pages_without_cards"
    )
