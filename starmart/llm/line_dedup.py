"""Removing a site's boilerplate: lines that many of its pages repeat.

For every site, the pages that hold a line are divided by the site's pages;
lines above a given ratio are dropped from all of the site's pages.  Pages
with the same text count as one, so a page that was copied many times doesn't
turn its own content into boilerplate.

Only hashes of lines are shuffled, after partial counts.  A site has at most
(distinct lines per page / ratio) such lines, so they fit in one row per site,
and the pages themselves are read once more and rewritten in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import stored
from starmart.llm.words import WHITE_SPACE

# A site may mix languages and sections, each with its own headers and footers,
# so one of these is often on no more than a few percent of the pages.
MAX_RATIO = 0.01
MIN_PAGES = 5


def _line_key(line: Column) -> Column:
    """Hash of a line without surrounding white space; NULL for a blank line."""
    inner = F.btrim(line, F.lit(WHITE_SPACE))
    return F.when(inner != "", F.xxhash64(inner))


def boilerplate_lines(
    pages: DataFrame, site: str, text: str = "text", max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES
) -> DataFrame:
    """One row per site that has boilerplate: ``site`` and ``lines``, the hashes of its boilerplate lines."""
    per_page = pages.select(F.col(site).alias("site"), F.xxhash64(text).alias("page"), F.col(text).alias("text"))
    totals = per_page.groupBy("site").agg(F.countDistinct("page").alias("n_pages"))
    lines = per_page.select(
        "site", "page", F.explode(F.array_distinct(F.transform(F.split("text", "\n"), _line_key))).alias("line")
    )
    counts = (
        lines.where(F.col("line").isNotNull())
        .groupBy("site", "line")
        .agg(F.countDistinct("page").alias("n"))
        .where(F.col("n") >= min_pages)
    )
    return (
        counts.alias("c")
        .join(totals.alias("t"), F.col("c.site").eqNullSafe(F.col("t.site")))
        .where(F.col("n") > max_ratio * F.col("n_pages"))
        .groupBy("c.site")
        .agg(F.collect_list("line").alias("lines"))
    )


def drop_boilerplate_lines(
    pages: DataFrame, site: str, text: str = "text", max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES
) -> DataFrame:
    """``pages`` without the lines found on more than ``max_ratio`` of their site's pages.

    A line must also be on ``min_pages`` different pages, so small sites keep
    their text.  Lines are compared without surrounding white space; blank
    lines always stay.  Pages with a NULL site form a site of their own, a
    NULL text stays NULL, and a page that has only boilerplate keeps its row
    with empty text.  Column ``n_lines_dropped`` is added (or replaced); all
    other columns and rows, repeated ones too, are returned as they came.
    """
    marked = stored(boilerplate_lines(pages, site, text, max_ratio, min_pages), "boilerplate-lines")
    marked = marked.select(F.col("site").alias("_site"), F.col("lines").alias("_boilerplate"))
    kept = F.filter(
        F.split(text, "\n"), lambda line: ~F.coalesce(F.array_contains("_boilerplate", _line_key(line)), F.lit(False))
    )
    joined = pages.join(marked, F.col(site).eqNullSafe(F.col("_site")), "left").withColumn(
        "_kept", F.when(F.col("_boilerplate").isNotNull(), kept)
    )
    return joined.withColumns(
        {
            "n_lines_dropped": F.when(
                F.col("_kept").isNotNull(), F.size(F.split(text, "\n")) - F.size("_kept")
            ).otherwise(0).cast("long"),
            text: F.when(F.col("_kept").isNotNull(), F.array_join("_kept", "\n")).otherwise(F.col(text)),
        }
    ).drop("_site", "_boilerplate", "_kept")
