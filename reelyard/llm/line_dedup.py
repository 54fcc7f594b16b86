"""Line-level boilerplate removal: drops lines that appear on too large a fraction of a host's pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelyard.functions.columns import as_column, bind, with_pushdown_barrier
from reelyard.llm.columns import unwrap_rows, wrap_rows
from reelyard.operators.joins import skew_aware_join
from reelyard.sources.scratch import materialize, scratch_scope

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_PAGE = ["page", "page_tag"]
# Above this size, attaching a host's boilerplate array to every page costs more than a line-level join.
_MAX_LISTED_LINES = 20_000


def url_host(url: Column | str) -> Column:
    """Extract a URL's lowercase host without the ``www.`` prefix; null if there is none."""
    return F.regexp_replace(
        F.lower(F.try_parse_url(as_column(url), F.lit("HOST"))), r"^www\.", ""
    )


def remove_boilerplate_lines(
    docs: DataFrame,
    host: Column | str = "source",
    max_ratio: float = 0.01,
    min_pages: int = 5,
) -> DataFrame:
    """Remove ``text`` lines found on more than ``max_ratio`` of their host's pages and on at least ``min_pages``.

    Lines are split on line feeds, trimmed and compared by a 64-bit hash. Blank lines are preserved.
    A line counts once per page. Pages are deduplicated by host and text before counting, so a page that was fetched
    many times does not become boilerplate. Rows with a null host are grouped as one host.

    Every row is returned, with ``n_lines_removed``. Null text stays null, and text that loses all lines becomes empty.

    Each host's boilerplate is joined to its pages, so texts are shuffled at most once, and only if the boilerplate
    is too large to broadcast.
    """
    if not 0 <= max_ratio <= 1:
        raise ValueError("max_ratio must be between 0 and 1")
    host = as_column(host)
    page_keys = {
        "page": F.xxhash64(host, F.lit(0), "text"),
        "page_tag": F.hash("text", F.lit(0), host),
    }
    with scratch_scope(docs.sparkSession) as keep:
        pages = wrap_rows(
            docs.filter(F.col("text").isNotNull()),
            **page_keys,
            host=host,
            lines=_line_hashes("text"),
        ).drop("row")
        pages = materialize(pages.dropDuplicates(_PAGE))
        boilerplate = materialize(_find_boilerplate(pages, max_ratio, min_pages))
        by_host = boilerplate.groupBy("host")
        if by_host.count().filter(F.col("count") > _MAX_LISTED_LINES).isEmpty():
            hashes_by_host = keep(
                by_host.agg(F.sort_array(F.collect_list("line")).alias("boilerplate"))
            )
            return _drop_lines_by_hash(wrap_rows(docs, host=host), hashes_by_host)
        return _drop_lines_by_position(
            wrap_rows(docs, **page_keys),
            keep(_find_boilerplate_positions(pages, boilerplate)),
        )


def _drop_lines_by_hash(
    wrapped_docs: DataFrame, hashes_by_host: DataFrame
) -> DataFrame:
    """Drop lines whose hashes are in their host's sorted ``boilerplate`` array."""

    def should_keep(line: Column) -> Column:
        return ~bind(
            _line_hash(line),
            lambda line_hash: _sorted_array_contains(line_hash, F.col("boilerplate")),
        )

    text = F.col("row.text")
    lines = F.split("row.text", "\n")
    kept_lines = F.col("kept")
    filtered_docs = skew_aware_join(
        wrapped_docs, hashes_by_host, ["host"], "left", nulls_match=True
    ).select(
        "row",
        with_pushdown_barrier(
            F.when(F.isnotnull("boilerplate"), F.filter(lines, should_keep))
        ).alias("kept"),
    )
    return unwrap_rows(
        filtered_docs,
        text=F.coalesce(F.array_join(kept_lines, "\n"), text),
        n_lines_removed=F.when(kept_lines.isNull(), 0)
        .otherwise(F.size(lines) - F.size(kept_lines))
        .cast("bigint"),
    )


def _drop_lines_by_position(
    wrapped_docs: DataFrame, positions_by_page: DataFrame
) -> DataFrame:
    """Drop the lines at the ``positions`` listed for each page."""

    def remove_lines(lines: Column) -> Column:
        kept_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "positions"
        )
        return F.array_join(
            F.transform(kept_positions, lambda position: lines[position]), "\n"
        )

    text = F.col("row.text")
    is_clean = F.col("positions").isNull()
    return unwrap_rows(
        skew_aware_join(wrapped_docs, positions_by_page, _PAGE, "left"),
        text=F.when(is_clean, text).otherwise(bind(F.split(text, "\n"), remove_lines)),
        n_lines_removed=F.when(is_clean, 0)
        .otherwise(F.size("positions"))
        .cast("bigint"),
    )


def _line_hashes(text: str) -> Column:
    return F.transform(F.split(text, "\n"), _line_hash)


def _line_hash(line: Column) -> Column:
    """Hash the trimmed line; null if it is blank."""
    return bind(
        F.btrim(line, F.lit(_WHITE_SPACE)),
        lambda trimmed: F.when(trimmed != "", F.xxhash64(trimmed)),
    )


def _sorted_array_contains(value: Column, sorted_array: Column) -> Column:
    """Binary search a non-empty ascending array for ``value``. A null value never matches."""

    def advance(index: Column, exponent: Column) -> Column:
        next_index = index + F.call_function("shiftleft", F.lit(1), exponent)
        return F.when(F.get(sorted_array, next_index) <= value, next_index).otherwise(
            index
        )

    exponents = F.sequence(F.log2(F.size(sorted_array)).cast("int"), F.lit(0))
    return F.get(sorted_array, F.aggregate(exponents, F.lit(0), advance)).eqNullSafe(
        value
    )


def _find_boilerplate(pages: DataFrame, max_ratio: float, min_pages: int) -> DataFrame:
    """Return the ``host`` and ``line`` hash of each boilerplate line. Counts are pre-aggregated before the shuffle.

    Regardless of page count, a host yields fewer rows than its average lines per page divided by ``max_ratio``.
    """
    host_totals = pages.groupBy("host").agg(F.count("*").alias("host_pages"))
    line_totals = (
        pages.select(
            "host", F.explode(F.array_distinct(F.array_compact("lines"))).alias("line")
        )
        .groupBy("host", "line")
        .agg(F.count("*").alias("line_pages"))
        .filter(F.col("line_pages") >= min_pages)
    )
    line_stats = skew_aware_join(
        materialize(line_totals), materialize(host_totals), ["host"], nulls_match=True
    )
    return line_stats.filter(
        F.col("line_pages") / F.col("host_pages") > max_ratio
    ).select("host", "line")


def _find_boilerplate_positions(pages: DataFrame, boilerplate: DataFrame) -> DataFrame:
    """Return the ``positions`` of boilerplate lines for each page that has any."""
    lines = pages.select(
        *_PAGE, "host", F.posexplode("lines").alias("position", "line")
    ).dropna(subset="line")
    matches = skew_aware_join(lines, boilerplate, ["host", "line"], nulls_match=True)
    return matches.groupBy(*_PAGE).agg(F.collect_list("position").alias("positions"))
