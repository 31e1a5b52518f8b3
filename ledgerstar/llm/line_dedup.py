"""Remove boilerplate lines: lines that too many pages of one site contain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.llm.storage import save

#: Boilerplate lines, over all sites, up to which they are sent to every task.
BROADCAST_LINES = 200_000


def boilerplate_lines(docs: DataFrame, site: str = "source", ratio: float = 0.02, least_pages: int = 3) -> DataFrame:
    """Lines that more than ``ratio`` of a site's pages contain.

    Returns ``site``, ``line`` (a hash of the trimmed line), ``pages`` and ``site_pages``.
    Copies of a page aren't evidence of boilerplate, so pages with the same lines count as one
    page, both for a line and for the site. ``least_pages`` only guards small sites against lines
    that repeat by chance. Each line counts once a page; empty lines don't count. Rows with a null
    site form one site; null texts have no lines.
    """
    lines = F.array_distinct(F.filter(F.transform(F.split("text", "\n"), lambda line: F.trim(line)), lambda line: line != ""))
    pages = docs.select(F.col(site).alias("site"), lines.alias("lines")).where("size(lines) > 0")
    pages = pages.select("site", F.transform("lines", lambda line: F.xxhash64(line)).alias("lines"), F.xxhash64("lines").alias("page"))
    totals = pages.select("site", "page").distinct().groupBy("site").agg(F.count("*").alias("site_pages"))
    counts = (
        pages.select("site", "page", F.explode("lines").alias("line"))
        .distinct()
        .groupBy("site", "line")
        .agg(F.count("*").alias("pages"))
        .where(F.col("pages") >= least_pages)
    )
    return (
        counts.alias("c")
        .join(totals.alias("t"), F.col("c.site").eqNullSafe(F.col("t.site")))
        .where(F.col("pages") > ratio * F.col("site_pages"))
        .select("c.site", "line", "pages", "site_pages")
    )


def remove_boilerplate(docs: DataFrame, site: str = "source", ratio: float = 0.02, least_pages: int = 3) -> DataFrame:
    """``docs`` without the boilerplate lines of their site.

    Every row stays and keeps its columns; only ``text`` changes. A text that has nothing but
    boilerplate lines is kept as it is, since there they are the content. Null and empty texts stay
    as they are. A column ``n_chars``, if there is one, follows the new text.
    """
    lines = save(boilerplate_lines(docs, site, ratio, least_pages), "boilerplate")
    by_site = lines.groupBy("site").agg(F.collect_set("line").alias("_lines")).withColumnRenamed("site", "_site")
    few = lines.count() <= BROADCAST_LINES
    joined = docs.join(F.broadcast(by_site) if few else by_site, docs[site].eqNullSafe(by_site["_site"]), "left")
    kept = F.filter(F.split(docs["text"], "\n"), lambda line: ~F.array_contains(by_site["_lines"], F.xxhash64(F.trim(line))))
    shorter = F.array_join(kept, "\n")
    text = F.when(by_site["_lines"].isNull() | (F.trim(shorter, F.lit(" \n")) == ""), docs["text"]).otherwise(shorter)
    out = []
    for name, kind in docs.dtypes:
        if name == "text":
            out.append(text.alias("text"))
        elif name == "n_chars":
            out.append(F.length(text).cast(kind).alias("n_chars"))
        else:
            out.append(docs[name])
    return joined.select(*out)
