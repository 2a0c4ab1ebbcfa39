"""Reports on the raw link table: size, skew, consistency checks and links dropped during resolution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

from linkloom.operators.joins import SALT_COLUMN, lookup_join, salts_per_key
from linkloom.operators.sizing import choose_partition_count
from linkloom.operators.sketches import estimate_distinct_counts, find_frequent_items
from linkloom.workspace import materialize


def count_link_outcomes(
    pagelinks: DataFrame, pages: DataFrame, resolved_redirects: DataFrame
) -> DataFrame:
    """Count links, titles and sources per ``outcome``: how a link resolved to an edge, or why it was dropped."""
    title_candidates = pages.selectExpr(
        "title", "if(is_redirect, 3, 1) AS precedence"
    ).union(resolved_redirects.selectExpr("title", "2 AS precedence"))
    title_precedence = materialize(
        title_candidates.groupBy(col("title").alias("pl_title")).agg(
            F.min("precedence").alias("precedence")
        )
    )
    is_content = expr("pl_from_namespace = 0 AND pl_namespace = 0")
    content_links = lookup_join(
        pagelinks.filter(is_content), title_precedence, "pl_title", "left"
    ).selectExpr(
        """CASE precedence WHEN 1 THEN 'direct' WHEN 2 THEN 'via_redirect' WHEN 3 THEN 'dead_redirect'
                ELSE 'no_page' END AS outcome""",
        "pl_title",
        "pl_from",
    )
    non_content_links = pagelinks.filter(~is_content).selectExpr(
        "if(pl_from_namespace != 0, 'source_namespace', 'target_namespace') AS outcome",
        "pl_title",
        "pl_from",
    )
    return (
        content_links.union(non_content_links)
        .groupBy("outcome")
        .agg(
            expr("count(*) AS n_links"),
            expr("count(DISTINCT pl_title) AS n_titles"),
            expr("count(DISTINCT pl_from) AS n_sources"),
        )
    )


def find_missing_titles(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Return linked titles with no matching page, with their distinct source count and smallest source id."""
    return (
        links.groupBy(col("target_title").alias("title"))
        .agg(
            expr("count(DISTINCT source_id) AS n_sources"),
            expr("min(source_id) AS first_source_id"),
        )
        .join(pages.select("title").distinct(), "title", "left_anti")
    )


def rank_wanted_pages(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Rank missing titles by the number of distinct pages that link to them."""
    missing_titles = materialize(find_missing_titles(links, pages))
    # Ranks come from the histogram of counts, which has at most sqrt(2 * links) rows.
    ranks = (
        missing_titles.groupBy("n_sources")
        .agg(count("*").alias("n_titles"))
        .selectExpr(
            "n_sources",
            "1 + sum(n_titles) OVER (ORDER BY n_sources DESC) - n_titles AS rank",
        )
    )
    return lookup_join(missing_titles, ranks, "n_sources").select(
        "title", "n_sources", "first_source_id", "rank"
    )


def find_snapshot_problems(
    page: DataFrame, redirect: DataFrame, pagelinks: DataFrame
) -> DataFrame:
    """Return ``(problem, page_id, n_rows)`` for each inconsistency in a snapshot's three tables.

    Nearly all titles and links are distinct, so map-side aggregation would hold whole files in memory.
    They are repartitioned first, with partition counts derived from the row counts.
    """
    n_page_partitions = choose_partition_count(
        page.sparkSession, page.count() + redirect.count()
    )
    n_link_partitions = choose_partition_count(page.sparkSession, pagelinks.count())
    return (
        _find_duplicate_titles(page, n_page_partitions)
        .union(_find_redirect_problems(page, redirect, n_page_partitions))
        .union(
            _find_source_problems(
                page, pagelinks, max(n_page_partitions, n_link_partitions)
            )
        )
        .union(_find_duplicate_links(pagelinks, n_link_partitions))
    )


def _count_rows(df: DataFrame, keys: list[str], n_partitions: int) -> DataFrame:
    """Count rows per key. Hot keys are salted into several partial counts and flagged with ``is_hot``."""
    n_salts = salts_per_key(df, keys, n_partitions)
    n_salts = lit(1) if n_salts is None else n_salts
    salted = df.select(*keys, (spark_partition_id() % n_salts).alias(SALT_COLUMN))
    partial_counts = (
        salted.repartition(n_partitions, *keys, SALT_COLUMN)
        .groupBy(*keys, SALT_COLUMN)
        .count()
    )
    return partial_counts.select(*keys, "count", (n_salts > 1).alias("is_hot"))


def _find_duplicate_keys(
    df: DataFrame, keys: list[str], n_partitions: int
) -> DataFrame:
    """Return the keys that occur more than once, with their ``count``."""
    candidates = (
        _count_rows(df, keys, n_partitions)
        .filter("count > 1 OR is_hot")
        .repartition(n_partitions, *keys)
    )
    return (
        candidates.groupBy(keys).agg(F.sum("count").alias("count")).filter("count > 1")
    )


def _find_duplicate_titles(page: DataFrame, n_partitions: int) -> DataFrame:
    title_keys = ["page_namespace", "page_title"]
    duplicates = materialize(_find_duplicate_keys(page, title_keys, n_partitions))
    return lookup_join(
        page.select(*title_keys, "page_id"), duplicates, title_keys, "left_semi"
    ).selectExpr("'shared_title' AS problem", "page_id", "1L AS n_rows")


def _find_redirect_problems(
    page: DataFrame, redirect: DataFrame, n_partitions: int
) -> DataFrame:
    candidate_pages = page.filter(
        "page_is_redirect IS NULL OR page_is_redirect = 1"
    ).repartition(n_partitions, "page_id")
    joined = candidate_pages.join(
        redirect.repartition(n_partitions, "rd_from"), expr("page_id = rd_from"), "full"
    )
    problem_counts = joined.selectExpr(
        "coalesce(page_id, rd_from) AS page_id",
        "bigint(page_id IS NOT NULL AND page_is_redirect IS NULL) AS null_flag",
        "bigint(page_is_redirect <=> 1 AND rd_from IS NULL) AS no_redirect_row",
        "bigint(NOT page_is_redirect <=> 1 AND rd_from IS NOT NULL) AS stray_redirect_row",
    )
    return _unpivot_problems(problem_counts)


def _find_source_problems(
    page: DataFrame, pagelinks: DataFrame, n_partitions: int
) -> DataFrame:
    sources = page.selectExpr("page_id AS pl_from", "page_namespace").repartition(
        n_partitions, "pl_from"
    )
    problem_counts = (
        _count_rows(pagelinks, ["pl_from", "pl_from_namespace"], n_partitions)
        .repartition(n_partitions, "pl_from")
        .join(sources.hint("merge"), "pl_from", "left")
        .groupBy("pl_from")
        .agg(
            expr("sum(count) FILTER (WHERE page_namespace IS NULL) AS unknown_source"),
            expr(
                "sum(count) FILTER (WHERE page_namespace != pl_from_namespace) AS stale_namespace"
            ),
        )
    )
    return _unpivot_problems(problem_counts.withColumnRenamed("pl_from", "page_id"))


def _find_duplicate_links(pagelinks: DataFrame, n_partitions: int) -> DataFrame:
    duplicates = _find_duplicate_keys(
        pagelinks, ["pl_from", "pl_namespace", "pl_title"], n_partitions
    )
    problem_counts = duplicates.groupBy(col("pl_from").alias("page_id")).agg(
        expr("sum(count - 1) AS repeated_link")
    )
    return _unpivot_problems(problem_counts)


def _unpivot_problems(problem_counts: DataFrame) -> DataFrame:
    problems = problem_counts.unpivot("page_id", None, "problem", "n_rows")
    return problems.filter("n_rows > 0").select("problem", "page_id", "n_rows")


def profile_links(pagelinks: DataFrame) -> DataFrame:
    """Return link and source counts, approximate distinct titles and links-per-source quantiles per namespace pair."""
    namespace_keys = ["pl_from_namespace", "pl_namespace"]
    source_stats = (
        pagelinks.groupBy(*namespace_keys, "pl_from")
        .agg(count("*").alias("n_own"))
        .groupBy(namespace_keys)
        .agg(
            expr("sum(n_own) AS n_links"),
            expr("count(*) AS n_sources"),
            expr("percentile_approx(n_own, array(0.5, 0.99), 10000) AS quantiles"),
        )
    )
    title_counts = estimate_distinct_counts(
        pagelinks, namespace_keys, "pl_title", "n_titles"
    )
    return source_stats.join(title_counts, namespace_keys).selectExpr(
        *namespace_keys,
        "n_links",
        "n_sources",
        "n_titles",
        "quantiles[0] AS median_links",
        "quantiles[1] AS p99_links"
    )


def find_frequent_targets(pagelinks: DataFrame, min_share: float) -> DataFrame:
    """Use a sketch to find all targets with at least ``min_share`` of the links, and none with less than half that."""
    return find_frequent_items(
        pagelinks, "concat(pl_namespace, ':', pl_title)", min_share
    ).selectExpr(
        "CAST(substring_index(item, ':', 1) AS INT) AS pl_namespace",
        "substr(item, instr(item, ':') + 1) AS pl_title",
        "count AS n_links",
    )
