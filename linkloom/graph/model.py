"""Data model for the article link graph."""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from linkloom.graph.step_index import StepIndex
from linkloom.operators.dictionary import resolve_links
from linkloom.operators.joins import lookup_join
from linkloom.workspace import materialize, materialize_with_metrics, make_scratch_path

ARC_COLUMNS = ["source_id", "target_id"]


@dataclass(frozen=True)
class LinkGraph:
    """Articles and a raw edge list, which may contain duplicates, self-loops and unknown sources.

    None of these affect shortest paths, so path searches can use the edge list without cleaning it.

    Attributes:
        nodes: ``(page_id, title)`` of the articles.
        title_ids: ``(title, page_id)``, one row per title that resolves to an article.
        arcs: ``(source_id, target_id)``, read from files.
    """

    nodes: DataFrame
    title_ids: DataFrame
    arcs: DataFrame

    @property
    def spark(self) -> SparkSession:
        """The SparkSession that the graph belongs to."""
        return self.arcs.sparkSession

    @cached_property
    def degrees(self) -> DataFrame:
        """Materialized ``(page_id, in_degree, out_degree)`` for every node."""
        return materialize(self.count_degrees())

    def count_degrees(self) -> DataFrame:
        """Return ``(page_id, in_degree, out_degree)`` for every node, without materializing it."""
        endpoints = (
            self.both_ways()
            .select("page_id", "forward")
            .union(self.nodes.selectExpr("page_id", "NULL"))
        )
        return endpoints.groupBy("page_id").agg(
            expr("count_if(NOT forward) AS in_degree"),
            expr("count_if(forward) AS out_degree"),
        )

    @cached_property
    def index(self) -> StepIndex:
        """The index of arcs and degrees used by searches, written on first use."""
        return StepIndex(
            self._index_folder(), self.arcs, self.both_ways(), self.count_degrees
        )

    def _index_folder(self) -> str:
        return make_scratch_path(self.spark, "index")

    def resolve(self, title: str) -> DataFrame:
        """Resolve a title to its ``page_id``, returning one row, or no rows if the title is unknown."""
        return self.title_ids.filter(col("title") == title).select("page_id")

    def forward(self) -> DataFrame:
        """Return the arcs as ``(page_id, next_id)``."""
        return self.arcs.selectExpr("source_id AS page_id", "target_id AS next_id")

    def backward(self) -> DataFrame:
        """Return the reversed arcs as ``(page_id, next_id)``."""
        return self.arcs.selectExpr("target_id AS page_id", "source_id AS next_id")

    def both_ways(self) -> DataFrame:
        """Return each arc in both directions as ``(forward, page_id, next_id)``."""
        return self.arcs.selectExpr(
            "stack(2, true, source_id, target_id, false, target_id, source_id) AS (forward, page_id, next_id)"
        )


@dataclass(frozen=True)
class ArticleGraph(LinkGraph):
    """A simple directed graph of unique articles, with ``n_arcs`` deduplicated arcs and no self-loops."""

    n_arcs: int

    @classmethod
    def from_links(
        cls, articles: DataFrame, title_ids: DataFrame, links: DataFrame
    ) -> "ArticleGraph":
        """Resolve ``(target_title, source_id)`` links, dropping duplicates, self-loops and non-article sources."""
        edges = (
            resolve_links(links, title_ids)
            .select(ARC_COLUMNS)
            .filter("source_id != target_id")
        )
        sources = articles.selectExpr("page_id AS source_id")
        arcs = lookup_join(
            edges, sources, "source_id", "left_semi", skewed_like=links
        ).distinct()
        return cls(
            articles.select("page_id", "title"),
            title_ids,
            *materialize_with_metrics(arcs, "count(*)"),
        )

    @cached_property
    def n_nodes(self) -> int:
        """The number of articles."""
        return self.nodes.count()

    def with_arcs(self, arcs: DataFrame) -> "ArticleGraph":
        """Return a copy of the graph with its arcs replaced."""
        materialized_arcs, n_arcs = materialize_with_metrics(
            arcs.select(ARC_COLUMNS), "count(*)"
        )
        return replace(self, arcs=materialized_arcs, n_arcs=n_arcs)

    def undirected(self) -> DataFrame:
        """Return one ``(page_id, next_id)`` row per page and neighbour, ignoring arc direction."""
        return self.both_ways().drop("forward").distinct()


def join_endpoint_attributes(
    arcs: DataFrame,
    pages: DataFrame,
    how: str = "inner",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join page attributes to both endpoints of each arc, as ``source_<name>`` and ``target_<name>``."""
    attribute_cols = [name for name in pages.columns if name != "page_id"]
    joined = arcs
    for side in ("source", "target"):
        renamed = pages.selectExpr(
            f"page_id AS {side}_id",
            *(f"{name} AS {side}_{name}" for name in attribute_cols),
        )
        joined = lookup_join(
            joined, renamed, f"{side}_id", how, skewed_like=skewed_like or arcs
        )
    return joined
