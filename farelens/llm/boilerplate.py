"""Remove lines that a site repeats on many of its pages.

A line is boilerplate when more than ``RATIO`` of the site's pages hold it, and at least
``MIN_PAGES`` of them, which guards sites of fewer than ``MIN_PAGES / RATIO`` pages. Length
plays no part: a menu entry is boilerplate and may be one word. Exact copies of a page count as
one page, else the lines of a page that was fetched often would look like boilerplate.

Only hashes of lines are counted, by site and line, so that a large site is spread over its
lines. A site's list of boilerplate is short: fewer hashes than its pages' mean number of lines
divided by ``RATIO``, however large the site. Spark sends the lists to the texts if they are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.tables import RunTables, documents

RATIO = 0.02
MIN_PAGES = 5

_WORD = r"[^\x20\x09-\x0D]"


def _lines() -> Column:
    return F.split("text", "\n")


def _site(site: str) -> Column:
    return F.coalesce(F.col(site).cast("string"), F.lit(""))


def site_boilerplate(docs: DataFrame, ratio: float = RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """Per site, the hashes of its boilerplate lines: ``site, boilerplate``. ``docs`` has ``site, text``."""
    tables = RunTables(docs.sparkSession, "boilerplate")
    hashes = F.transform(F.filter(_lines(), lambda line: line.rlike(_WORD)), lambda line: F.xxhash64(line))
    pages = docs.where("text IS NOT NULL").select("site", F.xxhash64("text").alias("page"), F.array_distinct(hashes).alias("lines"))
    pages = tables.save(pages.dropDuplicates(["site", "page"]))
    totals = pages.groupBy("site").agg(F.count("*").alias("pages"))
    counts = pages.select("site", F.explode("lines").alias("line")).groupBy("site", "line").agg(F.count("*").alias("n"))
    frequent = counts.where(F.col("n") >= min_pages).join(totals, "site").where(F.col("n") > ratio * F.col("pages"))
    return tables.save(frequent.groupBy("site").agg(F.collect_list("line").alias("boilerplate")))


def drop_boilerplate(docs: DataFrame, site: str = "source", ratio: float = RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """Replace ``text`` by its lines that aren't boilerplate and add ``n_dropped_lines``.

    All documents stay, even if no line is left. Null texts stay null, blank lines stay, and
    documents without a site form a site of their own. Other columns are kept, but for one
    named ``n_dropped_lines``.
    """
    found = site_boilerplate(docs.select(_site(site).alias("site"), "text"), ratio, min_pages)
    found = found.select(F.struct("site", "boilerplate").alias("_of_site"))
    kept = F.filter(_lines(), lambda line: ~F.array_contains(F.col("_of_site.boilerplate"), F.xxhash64(line)))
    out = docs.join(found, _site(site) == F.col("_of_site.site"), "left").withColumn("_kept", F.when(F.col("_of_site").isNotNull(), kept))
    return (
        out.withColumn("n_dropped_lines", F.coalesce(F.size(_lines()) - F.size("_kept"), F.lit(0)))
        .withColumn("text", F.when(F.col("n_dropped_lines") > 0, F.array_join("_kept", "\n")).otherwise(F.col("text")))
        .drop("_kept", "_of_site")
    )


def clean_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the boilerplate lines of its source."""
    return drop_boilerplate(documents(spark, root).select("doc_id", "source", "text"))
