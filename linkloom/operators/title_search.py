"""Title search: prefix autocomplete, case-insensitive matching and fuzzy matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    concat,
    explode,
    expr,
    length,
    posexplode,
    struct,
    substring,
)

from linkloom.functions.titles import (
    edit_index_keys,
    edit_probe_keys,
    normalize_title,
    half_keys,
)
from linkloom.operators.joins import lookup_join
from linkloom.operators.ordering import top_per_group
from linkloom.operators.sizing import repartition_for_parallelism
from linkloom.workspace import materialize, materialize_with_metrics

TITLES_PER_HALF = 100


def find_title_collisions(dictionary: DataFrame) -> DataFrame:
    """Return normalized titles that map to more than one article, with their original titles and page ids."""
    normalized = materialize(
        dictionary.withColumn("folded_title", normalize_title("title"))
    )
    ambiguous = (
        normalized.groupBy("folded_title")
        .agg(expr("min(page_id) < max(page_id) AS is_ambiguous"))
        .filter("is_ambiguous")
    )
    return (
        lookup_join(normalized, ambiguous, "folded_title", "left_semi")
        .groupBy("folded_title")
        .agg(
            expr("sort_array(collect_set(title)) AS titles"),
            expr("sort_array(collect_set(page_id)) AS page_ids"),
        )
    )


def build_autocomplete_index(
    dictionary: DataFrame,
    articles: DataFrame,
    max_prefix_length: int,
    n_suggestions: int,
) -> DataFrame:
    """Return the top ``articles`` by in-degree for each normalized title prefix up to ``max_prefix_length``.

    ``articles`` has ``page_id``, ``title`` and ``in_degree``. Redirect titles map to their target article.
    The top results for a short prefix are among those for the longest prefixes, so only those are expanded.
    """
    article_cols = ["page_id", "title", "in_degree"]

    def get_top_suggestions(candidates: DataFrame) -> DataFrame:
        deduplicated = candidates.select("prefix", *article_cols).distinct()
        return top_per_group(
            deduplicated, ["prefix"], "in_degree DESC, page_id", n_suggestions
        )

    longest_prefixes = dictionary.select(
        "page_id",
        substring(normalize_title("title"), 1, max_prefix_length).alias("prefix"),
    )
    all_prefixes = (
        get_top_suggestions(
            lookup_join(
                longest_prefixes,
                articles.select(article_cols),
                "page_id",
                skewed_like=dictionary,
            )
        )
        .withColumn("n_typed", expr("explode(sequence(0, length(prefix)))"))
        .filter("n_typed > 0")
        .withColumn("prefix", expr("left(prefix, n_typed)"))
    )
    return get_top_suggestions(all_prefixes).select("prefix", "rank", *article_cols)


def find_nearest_titles(queries: DataFrame, title_ids: DataFrame) -> DataFrame:
    """Return the nearest known title for each query with a match within one edit, breaking ties by byte order."""
    matches, probes, index = _prepare_fuzzy_search(queries, title_ids)
    if index is not None:
        first_entries = materialize(
            index.groupBy("edit").agg(F.min("entry").alias("entry"))
        )
        matches = matches.union(
            lookup_join(probes, first_entries, "edit").select(matches.columns)
        )
    distance = (
        (normalize_title("title") != normalize_title("entry.title"))
        .cast("long")
        .alias("distance")
    )
    nearest = matches.groupBy("title").agg(
        F.min(struct(distance, "entry")).alias("best")
    )
    return nearest.selectExpr(
        "title", "best.entry.title AS suggestion", "best.entry.page_id", "best.distance"
    )


def near_pages(
    queries: DataFrame, known_titles: DataFrame, max_page_ids: int
) -> DataFrame:
    """Count the known rows within one edit of each distinct query ``title``, and list their smallest ``page_ids``.

    The full set of matching pairs is never enumerated, however many titles differ by just one character.
    """
    matches, probes, index = _prepare_fuzzy_search(queries, known_titles)
    match_groups = matches.distinct().selectExpr(
        "title", "1L AS n_near", "array(entry.page_id) AS page_ids"
    )
    if index is not None:
        index = materialize(index.select("edit", "entry.page_id", "starts_run"))
        edit_counts = index.groupBy("edit").agg(
            expr("count(*) AS n_pages"), expr("count_if(starts_run) AS n_runs")
        )
        smallest_ids = top_per_group(index, ["edit"], "page_id", max_page_ids)
        edit_stats = materialize(
            smallest_ids.groupBy("edit")
            .agg(collect_list("page_id").alias("page_ids"))
            .join(edit_counts, "edit")
        )
        # Avoid double counting: an exact match is also found by substituting any character, and a doubled letter
        # by inserting at either position.
        match_count_sql = """CASE WHEN place = 0 THEN n_pages * (1 - length(folded))
                         WHEN place <= length(folded) THEN n_pages
                         ELSE n_runs END"""
        match_groups = match_groups.union(
            lookup_join(probes, edit_stats, "edit").selectExpr(
                "title", match_count_sql, "page_ids"
            )
        )
    return match_groups.groupBy("title").agg(
        expr("sum(n_near) AS n_near"),
        expr(
            f"slice(sort_array(array_distinct(flatten(collect_list(page_ids)))), 1, {max_page_ids:d}) AS page_ids"
        ),
    )


def _prepare_fuzzy_search(
    queries: DataFrame, known_titles: DataFrame
) -> tuple[DataFrame, DataFrame | None, DataFrame | None]:
    """Prepare the search for known titles within one edit of each query ``title``, after normalizing both.

    Title halves serve as blocking keys: titles that share one are compared directly, giving ``(title, entry)`` rows
    that may appear twice. A hot key shared by many known titles, such as ``list_of_``, would make that quadratic.
    Those titles, if there are any, are returned as probes and an index for the caller to join on ``edit``.
    """
    normalized = col("folded")
    blocking_keys = concat(
        *(
            half_keys(normalized, length(normalized) + length_delta)
            for length_delta in (-1, 0, 1)
        )
    )
    query_halves = queries.select(
        "title", normalize_title("title").alias("folded")
    ).withColumn("half", explode(blocking_keys))
    known_halves = materialize(
        repartition_for_parallelism(known_titles)
        .select(
            struct("title", "page_id").alias("entry"),
            normalize_title("title").alias("folded"),
        )
        .withColumn("half", explode(half_keys(normalized, length(normalized))))
    )
    hot_keys, n_hot_keys = materialize_with_metrics(
        known_halves.groupBy("half").count().filter(f"count > {TITLES_PER_HALF}"),
        "count(*)",
    )
    non_skewed_halves = known_halves
    probes = None
    index = None
    if n_hot_keys:
        skewed_titles = materialize(
            lookup_join(known_halves, hot_keys, "half", "left_semi")
            .drop("half")
            .distinct()
        )
        non_skewed_halves = known_halves.join(skewed_titles, "entry", "left_anti")
        skewed_halves = skewed_titles.select(
            explode(half_keys(normalized, length(normalized))).alias("half")
        ).distinct()
        skewed_queries = lookup_join(
            query_halves, skewed_halves, "half", "left_semi", sized_like=skewed_titles
        )
        probe_keys = posexplode(array_distinct(edit_probe_keys(normalized))).alias(
            "place", "edit"
        )
        probes = skewed_queries.drop("half").distinct().select("*", probe_keys)
        index = repartition_for_parallelism(skewed_titles).select(
            "*", posexplode(edit_index_keys(normalized)).alias("place", "edit")
        )
        starts_run = expr(
            "place < 2 OR substr(folded, place - 1, 1) != substr(folded, place, 1)"
        )
        index = index.withColumn("starts_run", starts_run)
    candidate_pairs = lookup_join(
        query_halves,
        non_skewed_halves.withColumnRenamed("folded", "other"),
        "half",
        sized_like=known_halves,
    )
    return (
        candidate_pairs.filter("levenshtein(folded, other, 1) >= 0").select(
            "title", "entry"
        ),
        probes,
        index,
    )


def suggest_titles(lookups: DataFrame, title_ids: DataFrame) -> DataFrame:
    """Return each unmatched lookup title with its nearest known title, or nulls if none is within one edit."""
    queries = lookups.select("title").filter("title IS NOT NULL").distinct()
    unmatched = materialize(queries.join(title_ids, "title", "left_anti"))
    return unmatched.join(find_nearest_titles(unmatched, title_ids), "title", "left")
