"""Boilerplate lines by their frequency within a site.

A line is boilerplate when it stands on at least ``max_ratio`` of a site's
pages, and on at least ``min_pages`` of them. The ratio holds for lines of up to
``SHORT_WORDS`` words and falls to nothing at ``LONG_WORDS``: a long passage
doesn't repeat by chance, so ``min_pages`` pages are enough. Pages are counted by distinct
text, so a page that was copied many times doesn't make its own lines look
like boilerplate. Lines are compared exactly, by 64-bit hash within a site.

Rows with a null site form one site. A null text stays null and has no lines;
lines without a word are never dropped; a text that consists of boilerplate
alone becomes empty but its row stays. Repeated rows are each cleaned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.sized import measured
from shelfwatch.session import checkpoint_dir

MAX_RATIO = 0.02
MIN_PAGES = 5
SHORT_WORDS = 10
LONG_WORDS = 50

_HAS_WORD = r"[^\x20\x09-\x0D]"


def _site(site: str) -> Column:
    """The site as text; a null one gets a value that no site has."""
    return F.coalesce(F.concat(F.lit("="), F.col(site).cast("string")), F.lit(""))


def _lines(texts: DataFrame) -> DataFrame:
    """(_site, _page, _line, _words): each page's different lines that have words, and how many."""
    return (
        texts.select("_site", "_page", F.explode(F.split("_text", "\n")).alias("_line"))
        .where(F.col("_line").rlike(_HAS_WORD))
        .select("_site", "_page", F.xxhash64("_line").alias("_line"), F.regexp_count("_line", F.lit(f"{_HAS_WORD}+")).alias("_words"))
        .distinct()
    )


def _boilerplate(texts: DataFrame, max_ratio: float, min_pages: int) -> DataFrame:
    """(_site, _line, _common): each site's boilerplate lines, and whether they reach the full ratio.

    Counts are summed in map tasks before rows are shuffled, by site and line,
    so a large site is spread over all tasks.
    """
    totals = texts.select("_site", "_page").distinct().groupBy("_site").agg(F.count("*").alias("_pages"))
    counted = _lines(texts).groupBy("_site", "_line", "_words").agg(F.count("*").alias("_on")).where(F.col("_on") >= min_pages)
    full = F.lit(max_ratio) * F.col("_pages")
    part = F.greatest(F.lit(0.0), F.least(F.lit(1.0), (LONG_WORDS - F.col("_words")) / (LONG_WORDS - SHORT_WORDS)))
    return counted.join(totals, "_site").where(F.col("_on") >= part * full).select("_site", "_line", (F.col("_on") >= full).alias("_common"))


def drop_boilerplate(pages: DataFrame, site: str = "source", text: str = "text", max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """``pages`` without boilerplate lines in ``text``, and ``n_dropped`` (int), how many were cut.

    A site has at most (mean lines per page) / ``max_ratio`` lines that reach
    the full ratio, so they are kept as one list. The longer, rarer ones grow
    with the site and are joined with the pages that hold them.
    """
    texts = pages.where(F.col(text).isNotNull()).select(_site(site).alias("_site"), F.xxhash64(text).alias("_page"), F.col(text).alias("_text"))
    checkpoint_dir(pages.sparkSession)
    found = _boilerplate(texts, max_ratio, min_pages).checkpoint()
    common = measured(found.where("_common").groupBy("_site").agg(F.collect_list("_line").alias("_lines")), 10_000)
    rarer = measured(found.where("not _common").select("_site", "_line"))
    held = _lines(texts).where(F.col("_words") > SHORT_WORDS).join(rarer, ["_site", "_line"])
    own = measured(held.groupBy("_site", "_page").agg(F.collect_set("_line").alias("_own")))

    kept = pages.drop("n_dropped")
    columns = [F.col(f"`{c}`") for c in kept.columns]
    lines = F.split(F.col(text), "\n")

    def without(lines: Column, dropped: str) -> Column:
        return F.when(F.col(dropped).isNull(), lines).otherwise(F.filter(lines, lambda line: ~F.array_contains(dropped, F.xxhash64(line))))

    cleaned = F.when(F.col("_lines").isNotNull() | F.col("_own").isNotNull(), without(without(lines, "_lines"), "_own"))
    keyed = kept.withColumn("_site", _site(site)).withColumn("_page", F.xxhash64(text))
    joined = keyed.join(common, "_site", "left").join(own, ["_site", "_page"], "left").withColumn("_kept", cleaned)
    return joined.select(
        *[F.coalesce(F.array_join("_kept", "\n"), c).alias(name) if name == text else c for name, c in zip(kept.columns, columns, strict=True)],
        F.coalesce(F.size(lines) - F.size("_kept"), F.lit(0)).alias("n_dropped"),
    )


def cleaned_documents(spark, folder: str) -> DataFrame:
    """Every document of ``folder`` without its source's boilerplate lines."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return drop_boilerplate(docs.select("doc_id", "source", "text"))
