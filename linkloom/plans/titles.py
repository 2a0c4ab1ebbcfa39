"""Jobs that process titles and redirects from the loaded tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from linkloom.graph.degrees import compute_page_degrees
from linkloom.operators import dictionary, lookups, redirects, title_search
from linkloom.operators.membership import TitleFilter
from linkloom.sources.stages import Stage
from linkloom.wiki import WikiTables
from linkloom.workspace import materialize, resolve_output_dir


def direct_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the title and ID of every article (a content page whose redirect flag isn't 1)."""
    return WikiTables(spark, tables_dir).articles


def redirect_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the title and ID of every content page that is a redirect."""
    return dictionary.redirect_pages(WikiTables(spark, tables_dir).pages)


def redirect_resolution_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the fraction of redirect pages that resolve to an article in one hop."""
    wiki = WikiTables(spark, tables_dir)
    return dictionary.resolution_rate(
        dictionary.redirect_pages(wiki.pages), wiki.followed_redirects
    )


def sorted_position(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the dictionary numbered in title order for lookups by title or position, writing it if missing."""
    stage = Stage(
        spark,
        f"{resolve_output_dir(spark, out_dir)}/numbered_dictionary",
        lookups.NUMBERED_SCHEMA,
    )
    return stage.read_or_write(
        lambda: lookups.number_dictionary(WikiTables(spark, tables_dir).dictionary)
    )


def lookup_key(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    titles: Sequence[str] = ("Ostrevane", "ostrevane", "NULL"),
) -> DataFrame:
    """Look up each title in the stored dictionary and return its ID and position, or a miss."""
    dictionary_df = sorted_position(spark, tables_dir, out_dir)
    return reduce(
        DataFrame.union,
        (lookups.lookup_title(dictionary_df, title) for title in titles),
    )


def lookup_position(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, position: int = 0
) -> DataFrame:
    """Fetch the stored dictionary's row at a position; negative positions count from the end."""
    return lookups.get_row_at(sorted_position(spark, tables_dir, out_dir), position)


def lookup_keys(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Look up all rows of ``title_lookups`` in the stored dictionary, keeping unmatched rows."""
    dictionary_df = sorted_position(spark, tables_dir, out_dir)
    return lookups.lookup_batches(
        dictionary_df, WikiTables(spark, tables_dir)["title_lookups"]
    )


def title_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the titles that would become ambiguous if lookups ignored case and spacing."""
    return title_search.find_title_collisions(WikiTables(spark, tables_dir).dictionary)


def title_autocomplete(
    spark: SparkSession, tables_dir: str, max_typed: int = 5, n_suggestions: int = 5
) -> DataFrame:
    """Build an autocomplete index that maps title prefixes to highly linked articles."""
    wiki = WikiTables(spark, tables_dir)
    return title_search.build_autocomplete_index(
        wiki.dictionary,
        materialize(compute_page_degrees(wiki.graph)),
        max_typed,
        n_suggestions,
    )


def title_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggest the closest known title for each lookup with no match in the dictionary."""
    wiki = WikiTables(spark, tables_dir)
    return title_search.suggest_titles(wiki["title_lookups"], wiki.title_ids)


def title_membership_filter(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a compact membership filter for the dictionary and check ``title_lookups`` using only the filter."""
    wiki = WikiTables(spark, tables_dir)
    path = f"{resolve_output_dir(spark, out_dir)}/title_filter"
    TitleFilter.write(wiki.dictionary, path)
    return TitleFilter.read(spark, path).probe(wiki["title_lookups"])


def redirect_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report whether each redirect page resolves and, if not, why."""
    wiki = WikiTables(spark, tables_dir)
    return redirects.audit_redirects(wiki.pages, wiki["wiki_redirect"])


def redirect_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve redirect chains to their final targets, which single-hop resolution misses, and detect cycles."""
    wiki = WikiTables(spark, tables_dir)
    return redirects.follow_chains(wiki.pages, wiki["wiki_redirect"])


def article_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each article's redirect aliases and the number of links that target them."""
    wiki = WikiTables(spark, tables_dir)
    return redirects.get_article_aliases(
        wiki.articles, wiki.followed_redirects.drop("redirect_id"), wiki.links
    )
