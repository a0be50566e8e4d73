"""Remove boilerplate lines that a site repeats across many pages, such as menus, banners and footers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetloom.functions.columns import evaluate_once
from fleetloom.llm.frames import column, stage, unique_column_name
from fleetloom.llm.texts import row_key

MAX_LISTED_LINES = 20_000
"""Maximum boilerplate hashes to inline as an IN list, which avoids shuffling text. Larger sets are joined by page."""

_WHITE_SPACE = " \t\x0b\x0c\r"


def url_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    return F.lower(F.try_parse_url(url, F.lit("HOST")))


def remove_boilerplate(
    pages: DataFrame,
    host: Column | str = "source",
    *,
    max_ratio: float = 0.02,
    min_pages: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove boilerplate from the text of `pages` and add n_lines (the original count) and n_lines_removed.

    A line is boilerplate for a host if it appears on more than `max_ratio` of the host's pages and on at least
    `min_pages` pages, which protects small sites. Lines are split on \\n and compared by a 64-bit hash, ignoring
    surrounding whitespace. Blank lines are never removed, and retained lines keep their order and exact bytes.

    Rows with the same host and text count as one page, so a repeatedly crawled article is not treated as boilerplate.
    A line counts once per page, but all its occurrences are removed. Every row is returned, even if duplicated or
    left empty. Pages without a host are grouped as one site. Null text stays null and has no lines. Ids may be null
    or duplicated, and empty input produces empty output.
    """
    site_col, lines_col, removal_col = (
        unique_column_name(pages, name) for name in ("site", "lines", "cut")
    )
    keyed = pages.withColumn(
        site_col, F.xxhash64(column(host) if isinstance(host, str) else host)
    )
    page_key = F.struct(
        F.col(site_col).alias("site"), row_key(id_column, text_column).alias("row")
    )
    lines = F.col(lines_col)
    hashes = _line_hashes(site_col, lines_col)

    def with_lines(df: DataFrame) -> DataFrame:
        return evaluate_once(df, **{lines_col: F.split(column(text_column), "\n")})

    hashed = stage(
        with_lines(keyed).select(page_key.alias("page"), F.expr(hashes).alias("lines")),
        "line-hashes",
    )
    frequent = _find_frequent_lines(hashed, max_ratio, min_pages)
    if frequent.count() <= MAX_LISTED_LINES:
        in_list = ", ".join(
            ["NULL", *(f"{line_hash}L" for (line_hash,) in frequent.collect())]
        )
        marked = with_lines(keyed)
        indices = F.expr(
            f"array_compact(transform({hashes}, (hash, place) -> if(hash IN ({in_list}), place, NULL)))"
        )
    else:
        marked = with_lines(
            keyed.join(
                _cuts(hashed, frequent, removal_col),
                page_key == F.col(removal_col)["page"],
                "left",
            )
        )
        indices = F.col(removal_col)["places"]

    indices_col = unique_column_name(pages, "places")
    marked = evaluate_once(marked, **{indices_col: indices})
    indices = F.col(indices_col)
    content_lines = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), indices),
        lambda i: lines[i],
    )
    outputs = {
        text_column: F.when(
            F.array_size(indices) > 0, F.array_join(content_lines, "\n")
        ).otherwise(column(text_column)),
        "n_lines": F.zeroifnull(F.array_size(lines)).cast("long"),
        "n_lines_removed": F.zeroifnull(F.array_size(indices)).cast("long"),
    }
    return marked.withColumns(outputs).drop(
        site_col, lines_col, removal_col, indices_col
    )


def _line_hashes(site: str, lines: str) -> str:
    """Build a SQL expression that hashes each line together with its site, yielding null for blank lines."""
    return f"transform({lines}, line -> nullif(xxhash64({site}, btrim(line, '{_WHITE_SPACE}')), xxhash64({site}, '')))"


def _cuts(hashed: DataFrame, frequent: DataFrame, name: str) -> DataFrame:
    """Return a single struct column, `name`, with the key and boilerplate line indices of each affected page."""
    matches = hashed.select("page", F.posexplode("lines").alias("place", "line")).join(
        frequent, "line", "left_semi"
    )
    removals = matches.groupBy("page").agg(F.collect_set("place").alias("places"))
    return stage(removals.select(F.struct("page", "places").alias(name)), "line-cuts")


def _find_frequent_lines(
    hashed: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return all boilerplate line hashes. Both counts use map-side aggregation to avoid skew from large sites."""
    pages = hashed.select(
        "page.site", "page.row.text", F.array_distinct("lines").alias("lines")
    ).distinct()
    site_lines = pages.select("site", F.explode("lines").alias("line")).where(
        "line IS NOT NULL"
    )
    repeated = (
        site_lines.groupBy("site", "line").count().where(F.col("count") >= min_pages)
    )
    page_counts = (
        pages.groupBy("site").agg(F.count("*").alias("total")).hint("rebalance")
    )
    frequent = repeated.join(page_counts, "site").where(
        F.col("count") / F.col("total") > max_ratio
    )
    return stage(frequent.select("line"), "boilerplate")
