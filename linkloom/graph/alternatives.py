"""K shortest paths between two pages, using Yen's algorithm with Lawler's partitioning."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame

from linkloom.graph.model import LinkGraph
from linkloom.graph.pair_search import find_shortest_paths
from linkloom.graph.paths import resolve_title_pair
from linkloom.workspace import create_small_df

_PAIR_SCHEMA = "pair_id BIGINT, start_id BIGINT, end_id BIGINT, max_hops INT, behind ARRAY<BIGINT>, barred ARRAY<BIGINT>"
_STAYS_IN_BRANCH = """NOT array_contains(behind, next_id) AND NOT (
    if(forward, page_id, next_id) = start_id AND array_contains(barred, if(forward, next_id, page_id))
)"""


@dataclass(frozen=True, order=True)
class _SearchBranch:
    """The set of paths with prefix ``stem`` whose next page is not in ``barred``."""

    stem: tuple[int, ...]
    barred: tuple[int, ...] = ()


@dataclass(frozen=True, order=True)
class _CandidatePath:
    """The shortest path within a search branch."""

    hops: int
    page_ids: tuple[int, ...]
    branch: _SearchBranch

    def other_branches(self) -> Iterator[_SearchBranch]:
        """Partition the branch's remaining paths by where they deviate from this path."""
        for prefix_length in range(len(self.branch.stem), len(self.page_ids)):
            excluded_ids = (
                self.branch.barred if prefix_length == len(self.branch.stem) else ()
            )
            yield _SearchBranch(
                self.page_ids[:prefix_length],
                (*excluded_ids, self.page_ids[prefix_length]),
            )


def alternative_paths(
    graph: LinkGraph, start_title: str, end_title: str, k: int
) -> DataFrame:
    """Return the ``k`` shortest simple paths, breaking ties lexicographically by page id.

    All branches of the current best paths are searched in one batch. Only one path per branch is collected
    to the driver, so the number collected depends on ``k`` and path length, not on graph size.
    """
    endpoints = resolve_title_pair(graph, start_title, end_title).first()
    best_paths: list[_CandidatePath] = []
    expanded: set[_CandidatePath] = set()
    branches = [_SearchBranch((endpoints.start_id,))] if endpoints else []
    while branches:
        max_hops = best_paths[-1].hops if len(best_paths) == k else None
        best_paths = sorted(
            [
                *best_paths,
                *_find_candidate_paths(graph, branches, endpoints.end_id, max_hops),
            ]
        )[:k]
        unexpanded = [path for path in best_paths[: k - 1] if path not in expanded]
        expanded.update(unexpanded)
        branches = [branch for path in unexpanded for branch in path.other_branches()]
    ranked = [
        (rank, path.hops, path.page_ids)
        for rank, path in enumerate(best_paths, start=1)
    ]
    return create_small_df(
        graph.spark, ranked, "rank BIGINT, hops BIGINT, page_ids ARRAY<BIGINT>"
    )


def _find_candidate_paths(
    graph: LinkGraph, branches: list[_SearchBranch], end_id: int, max_hops: int | None
) -> Iterator[_CandidatePath]:
    rows = []
    for pair_id, branch in enumerate(branches):
        *prefix_ids, spur_id = branch.stem
        remaining_hops = None if max_hops is None else max_hops - len(prefix_ids)
        rows.append(
            (pair_id, spur_id, end_id, remaining_hops, prefix_ids, branch.barred)
        )
    pairs = create_small_df(graph.spark, rows, _PAIR_SCHEMA)
    for row in find_shortest_paths(
        graph, pairs, ties_from_start=True, allowed=_STAYS_IN_BRANCH
    ).collect():
        page_ids = (*row.behind, *row.page_ids)
        yield _CandidatePath(len(page_ids) - 1, page_ids, branches[row.pair_id])
