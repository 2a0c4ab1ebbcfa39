"""Simple Python reference implementations of the article graph and its metrics, written to be easy to verify."""

from collections import Counter, defaultdict
from functools import cached_property

import numpy as np
import pyarrow.parquet as pq


def read_rows(tables_dir, table):
    return pq.read_table(f"{tables_dir}/{table}.parquet").to_pylist()


def read_redirect_targets(tables_dir):
    rows = read_rows(tables_dir, "wiki_redirect")
    return {row["rd_from"]: row["rd_title"] for row in rows if row["rd_namespace"] == 0}


def link_events(tables_dir):
    """Return deduplicated link additions and removals, ordered by event time and change ID."""
    rows = read_rows(tables_dir, "link_changes")
    events_by_key = {
        (row["changed_at"], row["change_id"]): row
        for row in rows
        if row["op"] in ("add", "remove")
    }
    return [events_by_key[key] for key in sorted(events_by_key)]


def fold(title):
    return title.strip(" ").replace(" ", "_").lower()


def within_one_edit(left, right):
    if abs(len(left) - len(right)) > 1:
        return False
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(left, right, strict=False)) if a != b),
        min(len(left), len(right)),
    )
    left, right = left[prefix_len:], right[prefix_len:]
    return left[1:] == right[1:] or left[1:] == right or left == right[1:]


def search(adjacency, *starts):
    """Run a multi-source BFS and return each reachable node's distance from the nearest start, in BFS order."""
    distances = dict.fromkeys(starts, 0)
    queue = list(starts)
    for page in queue:
        for neighbour in adjacency[page]:
            if neighbour not in distances:
                distances[neighbour] = distances[page] + 1
                queue.append(neighbour)
    return distances


def count_shortest_paths(adjacency, start):
    """Return the distance and number of shortest paths from ``start`` to each reachable node."""
    distances = search(adjacency, start)
    n_paths = Counter({start: 1})
    for page in distances:
        for neighbour in adjacency[page]:
            if distances[neighbour] == distances[page] + 1:
                n_paths[neighbour] += n_paths[page]
    return distances, n_paths


class Graph:
    def __init__(self, titles, title_ids, arcs):
        self.titles = titles
        self.title_ids = title_ids
        self.arcs = set(arcs)
        self.nodes = sorted(titles)
        self.targets = defaultdict(set)
        self.sources = defaultdict(set)
        self.neighbours = defaultdict(set)
        for source, target in self.arcs:
            self.targets[source].add(target)
            self.sources[target].add(source)
            self.neighbours[source].add(target)
            self.neighbours[target].add(source)

    @classmethod
    def of(cls, tables_dir):
        pages = [
            page
            for page in read_rows(tables_dir, "wiki_page")
            if page["page_namespace"] == 0
        ]
        redirect_targets = read_redirect_targets(tables_dir)
        titles = {
            page["page_id"]: page["page_title"]
            for page in pages
            if page["page_is_redirect"] != 1
        }
        article_ids = {
            title: page_id for page_id, title in sorted(titles.items(), reverse=True)
        }
        title_ids = dict(article_ids)
        for page in pages:
            target = article_ids.get(redirect_targets.get(page["page_id"]))
            if page["page_is_redirect"] == 1 and target is not None:
                title_ids[page["page_title"]] = min(
                    target, title_ids.get(page["page_title"], target)
                )
        return cls(titles, title_ids, []).with_links(
            read_rows(tables_dir, "wiki_pagelinks")
        )

    def with_links(self, links):
        content_links = [
            link
            for link in links
            if link["pl_namespace"] == 0 == link["pl_from_namespace"]
        ]
        edges = [
            (link["pl_from"], self.title_ids.get(link["pl_title"]))
            for link in content_links
        ]
        arcs = [
            (source, target)
            for source, target in edges
            if source in self.titles and target not in (None, source)
        ]
        return self.with_arcs(arcs)

    def with_arcs(self, arcs):
        return Graph(self.titles, self.title_ids, arcs)

    def degree(self, page):
        return len(self.targets[page]) + len(self.sources[page])

    def hops_from_title(self, title):
        return (
            search(self.targets, self.title_ids[title])
            if title in self.title_ids
            else {}
        )

    def parent(self, distances, page):
        predecessors = [
            source
            for source in self.sources[page]
            if page in distances and distances.get(source) == distances[page] - 1
        ]
        return min(predecessors, default=None)

    def path(self, start_title, end_title, max_hops=None):
        distances = self.hops_from_title(start_title)
        end = self.title_ids.get(end_title)
        if end not in distances or (max_hops is not None and distances[end] > max_hops):
            return []
        path = [end]
        while distances[path[0]]:
            path.insert(0, self.parent(distances, path[0]))
        return path

    def simple_paths(self, start, end, k):
        distances_to_end = search(self.sources, end)

        def extend_path(path, n_hops):
            if path[-1] == end:
                yield from [path] * (n_hops == 0)
                return
            for successor in sorted(self.targets[path[-1]]):
                if (
                    successor not in path
                    and distances_to_end.get(successor, n_hops) < n_hops
                ):
                    yield from extend_path((*path, successor), n_hops - 1)

        paths = []
        for n_hops in range(len(self.nodes)):
            paths += extend_path((start,), n_hops)
            if len(paths) >= k:
                break
        return paths[:k]

    def groups(self, find_component):
        visited, components = set(), []
        for page in self.nodes:
            if page not in visited:
                components.append(set(find_component(page)))
                visited |= components[-1]
        return components

    @cached_property
    def weak_components(self):
        return self.groups(lambda page: search(self.neighbours, page))

    @cached_property
    def strong_components(self):
        return self.groups(
            lambda page: search(self.targets, page).keys()
            & search(self.sources, page).keys()
        )

    @cached_property
    def core(self):
        return max(self.strong_components, key=len, default=set())

    def zones(self):
        upstream = search(self.sources, *self.core).keys() - self.core
        downstream = search(self.targets, *self.core).keys() - self.core
        zones = {
            "core": self.core,
            "in": upstream,
            "out": downstream,
            "tube": search(self.targets, *upstream).keys()
            & search(self.sources, *downstream).keys(),
            "tendril": search(self.neighbours, *self.core),
            "disconnected": self.titles,
        }
        return {
            page: next(zone for zone, members in zones.items() if page in members)
            for page in self.nodes
        }

    @cached_property
    def distance_counts(self):
        """A histogram of shortest-path distances from each node."""
        return {
            page: Counter(search(self.targets, page).values()) for page in self.nodes
        }

    def core_numbers(self):
        coreness, remaining, k = {}, set(self.nodes), 0
        while remaining:
            low_degree_nodes = {
                page
                for page in remaining
                if len(self.neighbours[page] & remaining) <= k
            }
            coreness.update(dict.fromkeys(low_degree_nodes, k))
            remaining -= low_degree_nodes
            k += not low_degree_nodes
        return coreness

    def betweenness(self):
        totals = Counter()
        for start in self.nodes:
            distances, n_paths = count_shortest_paths(self.targets, start)
            dependency = Counter()
            for page in reversed(list(distances)[1:]):
                successors = [
                    target
                    for target in self.targets[page]
                    if distances[target] == distances[page] + 1
                ]
                dependency[page] = sum(
                    n_paths[page] / n_paths[target] * (1 + dependency[target])
                    for target in successors
                )
            totals.update(dependency)
        n_pairs = max(len(self.nodes) * (len(self.nodes) - 1), 1)
        return {page: totals[page] / n_pairs for page in self.nodes}

    def modularity(self, community_by_page):
        symmetric_edges = [
            (page, neighbour)
            for page in self.nodes
            for neighbour in self.neighbours[page]
        ]
        n_internal = sum(
            community_by_page[page] == community_by_page[neighbour]
            for page, neighbour in symmetric_edges
        )
        volumes = Counter(community_by_page[page] for page, _ in symmetric_edges)
        return n_internal / len(symmetric_edges) - sum(
            (volume / len(symmetric_edges)) ** 2 for volume in volumes.values()
        )

    @cached_property
    def arc_places(self):
        node_index = {page: i for i, page in enumerate(self.nodes)}
        return (
            np.array(
                [
                    (node_index[source], node_index[target])
                    for source, target in self.arcs
                ],
                int,
            )
            .reshape(-1, 2)
            .T
        )

    def reading_shares(self, restart_pages):
        sources, targets = self.arc_places
        out_degrees = np.bincount(sources, minlength=len(self.nodes))
        ranks = restart_probs = np.isin(self.nodes, restart_pages) / len(restart_pages)
        for _ in range(300):
            contributions = 0.85 * np.bincount(
                targets, ranks[sources] / out_degrees[sources], len(self.nodes)
            )
            ranks = contributions + (1 - contributions.sum()) * restart_probs
        return dict(zip(self.nodes, ranks, strict=True))

    def hubs_and_authorities(self, n_iterations):
        sources, targets = self.arc_places
        hubs = np.ones(len(self.nodes))
        for _ in range(n_iterations):
            authorities = np.bincount(targets, hubs[sources], len(self.nodes))
            authorities = authorities / (authorities.sum() or 1)
            hubs = np.bincount(sources, authorities[targets], len(self.nodes))
            hubs = hubs / (hubs.sum() or 1)
        return dict(zip(self.nodes, hubs, strict=True)), dict(
            zip(self.nodes, authorities, strict=True)
        )
