"""Multi-source breadth-first search (BFS), with each search tracked as one bit of a bitmask."""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from linkloom.graph.bands import Bands
from linkloom.graph.parcels import (
    Band,
    Mail,
    Packed,
    Parcel,
    receive_values,
    send_values,
)


class _Frontier(NamedTuple):
    """A band's BFS state for one direction.

    Attributes:
        reached: For each page, the bitmask of searches that have visited it.
        places: Indices of the pages that a search first reached in the latest hop.
        searches: For each of those pages, the bitmask of searches that just reached it.
        earlier: For each previous hop, the delta-encoded page indices and their bitmasks.
    """

    reached: np.ndarray
    places: np.ndarray
    searches: np.ndarray
    earlier: list[Packed]

    def arrivals(self) -> list[Packed]:
        """Return the packed frontiers of all hops, including the latest."""
        return [
            *self.earlier,
            Packed.of(np.stack([np.diff(self.places, prepend=0), self.searches])),
        ]


def run_multi_source_bfs(
    bands: Bands,
    start_ids: Sequence[int],
    end_ids: Sequence[int],
    last_only: bool = False,
) -> DataFrame:
    """Run up to 64 forward searches from ``start_ids`` and 64 backward from ``end_ids`` in a single traversal.

    The result has ``forward``, ``page_id``, ``hops`` and ``searches``, the bitmask of searches that first reach the
    page at that hop count. With ``last_only``, only the row with the most hops is kept per page and direction.
    """
    fronts = bands.derive(
        lambda band: [_init_frontier(band, start_ids), _init_frontier(band, end_ids)]
    )
    while any(
        bands.measure(
            lambda frontiers: sum(len(frontier.places) for frontier in frontiers),
            fronts,
        )
    ):
        fronts = bands.exchange(_send_frontiers, _advance_frontiers, fronts)
    schema = "forward BOOLEAN, page_id BIGINT, hops BIGINT, searches BIGINT"
    return bands.store(partial(_iter_arrival_rows, last_only), fronts, schema)


def _init_frontier(band: Band, source_ids: Sequence[int]) -> _Frontier:
    reached = np.zeros(len(band.ids), np.int64)
    for search_index, page_id in enumerate(source_ids):
        reached[band.ids == page_id] |= np.int64(1) << search_index
    return _Frontier(reached, np.flatnonzero(reached), reached[reached != 0], [])


def _send_frontiers(
    band: Band, fronts: list[_Frontier]
) -> dict[int, list[Parcel | None]]:
    forward, backward = (
        send_values(directed_band, frontier.places, [frontier.searches], np.bitwise_or)
        for directed_band, frontier in zip((band, band.reversed()), fronts, strict=True)
    )
    return {
        receiver: [forward.get(receiver), backward.get(receiver)]
        for receiver in forward | backward
    }


def _advance_frontiers(
    band: Band, fronts: list[_Frontier], mail: dict[int, list[Parcel | None]]
) -> list[_Frontier]:
    return [
        _advance_frontier(
            directed_band,
            fronts[i],
            {sender: messages[i] for sender, messages in mail.items() if messages[i]},
        )
        for i, directed_band in enumerate((band, band.reversed()))
    ]


def _advance_frontier(band: Band, frontier: _Frontier, mail: Mail) -> _Frontier:
    indices, [received] = receive_values(band, mail, np.bitwise_or)
    new_masks = received & ~frontier.reached[indices]
    reached = frontier.reached.copy()
    reached[indices] |= new_masks
    return _Frontier(
        reached, indices[new_masks != 0], new_masks[new_masks != 0], frontier.arrivals()
    )


def _iter_arrival_rows(
    last_only: bool, band: Band, fronts: list[_Frontier]
) -> Iterator[list[np.ndarray]]:
    for forward, frontier in zip((True, False), fronts, strict=True):
        is_done = np.zeros(len(band.ids), bool)
        for hops, packed_frontier in reversed(list(enumerate(frontier.arrivals()))):
            deltas, search_masks = packed_frontier.unpack()
            indices = deltas.cumsum()
            should_emit = ~is_done[indices]
            is_done[indices] = last_only
            ids = band.ids[indices[should_emit]]
            yield [
                np.full(len(ids), forward),
                ids,
                np.full(len(ids), hops),
                search_masks[should_emit],
            ]
