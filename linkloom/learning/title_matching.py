"""Fuzzy matching of unseen title spellings to articles.

Candidates are generated by equi-joins on several normalized match keys. A logistic regression model, trained
on existing redirects, learns how reliable each match type is.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, create_map, explode, expr, lit

from linkloom.functions.titles import (
    are_within_one_edit,
    normalize_title,
    sort_title_words,
    strip_qualifier,
)
from linkloom.learning.linear import LinearModel, fit_log_odds
from linkloom.operators.joins import lookup_join
from linkloom.operators.sizing import repartition_for_parallelism
from linkloom.operators.title_search import near_pages
from linkloom.workspace import materialize

_PRIOR = LinearModel(
    -2.0,
    {
        "same_folded": 2.0,
        "same_words": 2.0,
        "added_qualifier": 2.0,
        "same_stem": 1.0,
        "one_edit": 2.0,
        "rivals": -1.0,
    },
)
_MATCH_FEATURES = [name for name in _PRIOR.weights if name != "rivals"]


def generate_candidates(queries: DataFrame, articles: DataFrame) -> DataFrame:
    """Return candidate articles and their match features for each distinct ``title`` in ``queries``.

    Each match key yields its smallest article id; the other articles count towards the ``rivals`` ambiguity feature.
    The ``n_near`` articles within one edit likewise compete with each other. Those not produced by a match key have
    identical features and ties go to the smaller id, so keeping one more than the number of match keys never drops
    the best candidate. ``near_ids`` lists the near matches that were kept.
    """
    query_titles = materialize(queries.select("title").distinct())
    article_keys = (
        repartition_for_parallelism(articles)
        .select("page_id", _explode_match_keys(qualified=col("title")))
        .filter("reading != ''")
        .groupBy("agreement", "reading")
        .agg(expr("min(page_id) AS page_id"), expr("count(*) AS n_articles"))
    )
    query_keys = query_titles.select(
        "title", _explode_match_keys(qualified=strip_qualifier("title"))
    )
    key_matches = lookup_join(
        query_keys, materialize(article_keys), ["agreement", "reading"]
    )
    near_matches = materialize(near_pages(query_titles, articles, len(_MATCH_FEATURES)))
    candidates = materialize(
        key_matches.select("title", "page_id", "agreement", "n_articles")
        .union(
            near_matches.selectExpr(
                "title", "explode(page_ids)", "'one_edit'", "n_near"
            )
        )
        .groupBy("title", "page_id")
        .agg(
            *(
                expr(f"bool_or(agreement = '{name}') AS {name}")
                for name in _MATCH_FEATURES
            ),
            expr("min(n_articles) AS n_articles"),
        )
    )
    features = _with_article_title(candidates, articles).withColumn(
        "one_edit", are_within_one_edit("title", "article_title")
    )
    ambiguity_expr = "ln(least(n_articles, if(one_edit, n_near, NULL))) AS rivals"
    near_ids_expr = "sort_array(collect_list(if(one_edit, page_id, NULL)) OVER (PARTITION BY title)) AS near_ids"
    output_columns = [
        "title",
        "page_id AS candidate_id",
        *_MATCH_FEATURES,
        ambiguity_expr,
        "n_near",
        near_ids_expr,
    ]
    return materialize(
        features.join(near_matches, "title", "left").selectExpr(output_columns)
    )


def train(
    examples: DataFrame, articles: DataFrame, candidates: DataFrame
) -> LinearModel:
    """Fit a model on ``(title, page_id)`` examples to predict which of the ``candidates`` is correct.

    Near matches omitted from the candidates are included as weighted rows: one for the correct article and
    one for all the others.
    """
    example_candidates = lookup_join(examples, candidates, "title")
    truncated = example_candidates.filter(
        "candidate_id = array_min(near_ids) AND n_near > size(near_ids)"
    )
    is_omitted = are_within_one_edit("title", "article_title") & ~array_contains(
        "near_ids", col("page_id")
    )
    omitted = (
        _with_article_title(truncated, articles, skewed_like=examples)
        .withColumn("n_right", is_omitted.cast("long"))
        .selectExpr(
            *(f"{name == 'one_edit'} AS {name}" for name in _MATCH_FEATURES),
            "ln(n_near) AS rivals",
            "stack(2, true, n_right, false, n_near - size(near_ids) - n_right) AS (label, weight)",
        )
    )
    labelled = example_candidates.selectExpr(
        *_PRIOR.weights, "candidate_id = page_id AS label", "1L AS weight"
    )
    return fit_log_odds(labelled.unionByName(omitted.filter("weight > 0")), _PRIOR)


def guess(queries: DataFrame, candidates: DataFrame, model: LinearModel) -> DataFrame:
    """Add each query's most likely article as ``predicted_id`` with its ``confidence``, or nulls if unmatched."""
    predictions = (
        candidates.withColumn("chance", expr(f"1 / (1 + exp(-{model.formula}))"))
        .groupBy("title")
        .agg(
            expr("min(struct(-chance, candidate_id)).candidate_id AS predicted_id"),
            expr("max(chance) AS confidence"),
        )
    )
    return lookup_join(queries, predictions, "title", "left").select(
        *queries.columns, "predicted_id", "confidence"
    )


def evaluate(predictions: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Return one row with the prediction coverage and accuracy on the held-out redirects."""
    return predictions.join(ground_truth, "redirect_id").selectExpr(
        "count(*) AS n_held_out",
        "try_divide(count(predicted_id), count(*)) AS coverage",
        "try_divide(count_if(predicted_id = page_id), count(*)) AS accuracy",
    )


def _with_article_title(
    df: DataFrame, articles: DataFrame, skewed_like: DataFrame | None = None
) -> DataFrame:
    titles = articles.selectExpr("page_id", "title AS article_title")
    return lookup_join(df, titles, "page_id", skewed_like=skewed_like)


def _explode_match_keys(qualified: Column) -> Column:
    """Explode a title into one row per match type (``agreement``) and join key (``reading``).

    The ``added_qualifier`` key is built from ``qualified`` because it differs between the two sides of the join.
    """
    match_keys = {
        "same_folded": normalize_title("title"),
        "same_words": sort_title_words("title"),
        "added_qualifier": normalize_title(qualified),
        "same_stem": sort_title_words(strip_qualifier("title")),
    }
    map_args = (
        arg for match_type, key in match_keys.items() for arg in (lit(match_type), key)
    )
    return explode(create_map(*map_args)).alias("agreement", "reading")
