"""Datasets derived from the loaded wiki tables, and helpers to read and write the edge list."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from linkloom.graph.model import ARC_COLUMNS, ArticleGraph, LinkGraph
from linkloom.operators import dictionary
from linkloom.operators.dictionary import EDGES_SCHEMA, TITLES_SCHEMA
from linkloom.sources.stages import Stage
from linkloom.sources.tables import Tables
from linkloom.workspace import materialize, run_concurrently


class WikiTables(Tables):
    """A directory of loaded wiki tables, with derived datasets built lazily on first access."""

    @cached_property
    def pages(self) -> DataFrame:
        """Content pages as ``(title, page_id, is_redirect)``."""
        return dictionary.content_pages(self["wiki_page"])

    @cached_property
    def articles(self) -> DataFrame:
        """Non-redirect content pages as ``(title, page_id)``."""
        return dictionary.direct_pages(self.pages)

    @cached_property
    def followed_redirects(self) -> DataFrame:
        """Redirects that resolve to an article, as ``(redirect_id, title, page_id)``."""
        targets = dictionary.redirect_targets(self["wiki_redirect"])
        return dictionary.follow_redirects(
            dictionary.redirect_pages(self.pages), targets, self.articles
        )

    @cached_property
    def dictionary(self) -> DataFrame:
        """Articles and resolved redirects as ``(title, page_id)``, including duplicates."""
        return self.articles.union(self.followed_redirects.drop("redirect_id"))

    @cached_property
    def title_ids(self) -> DataFrame:
        """The title dictionary, deduplicated by title and materialized."""
        return materialize(dictionary.get_min_id_per_title(self.dictionary))

    @cached_property
    def links(self) -> DataFrame:
        """Links between content pages as ``(target_title, source_id)``."""
        return dictionary.content_links(self["wiki_pagelinks"])

    @cached_property
    def edges(self) -> DataFrame:
        """Resolved content links with their ``target_id``."""
        return dictionary.resolve_links(self.links, self.title_ids)

    @cached_property
    def uncleaned_graph(self) -> LinkGraph:
        """The graph of articles and raw edges. Skipping cleanup avoids a shuffle when only paths are needed."""
        return LinkGraph(
            self.articles, self.title_ids, materialize(self.edges.select(ARC_COLUMNS))
        )

    @cached_property
    def graph(self) -> ArticleGraph:
        """The article graph, without duplicate edges or self-loops."""
        return self.graph_of(self.links)

    def graph_of(self, links: DataFrame) -> ArticleGraph:
        """Build an article graph from these pages and the given content links."""
        return ArticleGraph.from_links(self.articles, self.title_ids, links)

    def store_edges(self, out_dir: str, file_format: str = "parquet") -> DataFrame:
        """Write the title dictionary and then the edge list, skipping completed stages, and return the edges."""
        titles = Stage(
            self.spark, f"{out_dir}/title_dictionary", TITLES_SCHEMA
        ).read_or_write(lambda: self.dictionary)
        stage = Stage(self.spark, f"{out_dir}/edges", EDGES_SCHEMA)
        return stage.read_or_write(
            lambda: dictionary.edges(self.links, titles), file_format
        )

    def store_graph(self, out_dir: str) -> None:
        """Write any tables required by ``open_graph`` that are missing from ``out_dir``."""
        articles_stage = Stage(self.spark, f"{out_dir}/direct_pages", TITLES_SCHEMA)
        run_concurrently(
            self.spark,
            lambda: articles_stage.read_or_write(lambda: self.articles),
            lambda: self.store_edges(out_dir),
        )


@dataclass(frozen=True)
class _StoredGraph(LinkGraph):
    index_folder: str

    def _index_folder(self) -> str:
        return self.index_folder


def open_graph(spark: SparkSession, graph_dir: str) -> LinkGraph:
    """Load the articles, title dictionary and edges written by the snapshot job or ``store_graph``.

    The first search writes an index for these table versions alongside them; later searches read only part of it.
    """
    articles_stage = Stage(spark, f"{graph_dir}/direct_pages", TITLES_SCHEMA)
    titles_stage = Stage(spark, f"{graph_dir}/title_dictionary", TITLES_SCHEMA)
    edges_stage = Stage(spark, f"{graph_dir}/edges", EDGES_SCHEMA)
    index_dir = f"{graph_dir}/search_index/{articles_stage.current().name}+{edges_stage.current().name}"
    return _StoredGraph(
        articles_stage.read(),
        dictionary.get_min_id_per_title(titles_stage.read()),
        edges_stage.read(),
        index_dir,
    )
