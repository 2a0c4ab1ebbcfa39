"""Count the terms that meet a minimum document frequency per language, using iceberg prefix refinement.

A term's document frequency never exceeds that of its prefix. Distinct documents are therefore counted per prefix of
6 bytes, then 9, 13 and so on, and any prefix below the threshold is pruned along with all its terms. A prefix that
meets the threshold and is shorter than the current width is a complete, frequent term.

The texts are scanned once into cells, each holding a term's count in a source and one document id (the ``witness``).
Witnesses per term are capped at the threshold, which is enough to decide whether any union of terms reaches it. Spark
shuffles the cells in serialized blocks, bucketed by prefix hash. Each bucket thus has all data for its prefixes, and
one task can fully refine it. An oversized bucket is pre-aggregated in slices and repartitioned at the next width.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema

from linkloom.llm.batches import (
    configure_text_processing,
    find_run_starts,
    sorted_unique,
)
from linkloom.llm.text import Pieces
from linkloom.operators.joins import lookup_join
from linkloom.operators.sizing import shuffle_partitions, repartition_for_parallelism
from linkloom.workspace import materialize, materialize_with_metrics, drop_materialized

INITIAL_WIDTH = 6
TEXT_BYTES_AT_ONCE = 16 * 2**20
CELLS_PER_TASK = 2**20
MAX_BUCKETS_PER_PASS = 512

# A block with a null bucket is final: it holds all cells of its ``n_terms`` frequent terms, and their totals by source.
_BLOCK_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "bucket": pa.list_(pa.int32()),
        "cells": pa.binary(),
        "n_cells": pa.int64(),
        "n_terms": pa.int64(),
        "totals": pa.map_(pa.string(), pa.int64()),
    }
)


@dataclass(frozen=True)
class Cells:
    """Dictionary-encoded term counts by source.

    Cell ``n`` records ``count[n]`` occurrences of ``terms[term[n]]`` in ``sources[source[n]]``. ``witness[n]`` is
    the id of a document that contains the term.
    """

    terms: pa.Array
    sources: pa.Array
    term: np.ndarray
    source: np.ndarray
    witness: np.ndarray
    count: np.ndarray

    @classmethod
    def of_texts(cls, docs: pa.RecordBatch) -> "Cells":
        """Build one cell per term and document from ``(source, text, row_no)`` rows."""
        terms, (sources, source) = Pieces.terms(docs["text"]), _encode(docs["source"])
        occurrences = np.sort(terms.codes.astype(np.int64) << 32 | terms.owners)
        starts = find_run_starts(occurrences)
        term = occurrences[starts] >> 32
        doc = occurrences[starts] & 2**32 - 1
        witness = docs["row_no"].to_numpy()[doc]
        count = np.diff(starts, append=len(occurrences))
        return cls(
            terms.vocabulary.cast(pa.binary()),
            sources,
            term,
            source[doc],
            witness,
            count,
        )

    @classmethod
    def unpack(cls, blocks: Iterable[pa.BinaryScalar]) -> "Cells":
        """Deserialize the blocks and concatenate their cells."""
        table = pa.concat_tables(
            pa.ipc.open_stream(block.as_buffer()).read_all() for block in blocks
        )
        (terms, term), (sources, source) = (
            _encode(table[name].combine_chunks()) for name in ("term", "source")
        )
        return cls(
            terms,
            sources,
            term,
            source,
            table["witness"].to_numpy(),
            table["count"].to_numpy(),
        )

    def pack(self) -> bytes:
        """Serialize the cells as a compressed Arrow stream."""
        decoded = {
            "term": self.terms.take(self.term),
            "source": self.sources.take(self.source),
        }
        table = pa.table(decoded | {"witness": self.witness, "count": self.count})
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, table.schema, options=options) as stream:
            stream.write(table)
        return sink.getvalue().to_pybytes()

    def take(self, rows: np.ndarray) -> "Cells":
        """Select cells by index or boolean mask."""
        return replace(
            self,
            **{
                name: getattr(self, name)[rows]
                for name in ("term", "source", "witness", "count")
            }
        )

    def condensed(self, min_docs: int) -> "Cells":
        """Aggregate to at most ``min_docs`` witnesses per term, reassigning the other counts to the last one kept."""
        witnesses, witness = _encode(pa.array(self.witness))
        term_doc_keys = self.term << 32 | witness
        distinct = sorted_unique(term_doc_keys)
        term_starts = find_run_starts(distinct >> 32)
        last_keys = distinct[
            np.minimum(
                term_starts + min_docs, np.append(term_starts[1:], len(distinct))
            )
            - 1
        ]
        max_key_by_term = np.zeros(len(self.terms), np.int64)
        max_key_by_term[last_keys >> 32] = last_keys
        witness = np.minimum(term_doc_keys, max_key_by_term[self.term]) & 2**32 - 1
        keys = (self.term * len(self.sources) + self.source) * len(witnesses) + witness
        order = np.argsort(keys, kind="stable")
        starts = find_run_starts(keys[order])
        merged = replace(self, witness=witnesses.to_numpy()[witness]).take(
            order[starts]
        )
        return replace(merged, count=np.add.reduceat(self.count[order], starts))

    def refined(self, width: int, min_docs: int) -> "Cells":
        """Return the cells of frequent terms. Requires all cells for each ``width``-byte prefix present."""
        lengths = pc.binary_length(self.terms).to_numpy()
        is_frequent = np.zeros(len(self.terms), bool)
        active = np.arange(len(self.terms))
        term = self.term
        witness = _encode(pa.array(self.witness))[1]
        while len(active):
            prefix = np.zeros(len(self.terms), np.int64)
            prefix[active] = _encode(
                pc.binary_slice(self.terms.take(active), 0, width)
            )[1]
            meets_threshold = (
                np.bincount(sorted_unique(prefix[term] << 32 | witness) >> 32)[prefix]
                >= min_docs
            )
            is_frequent[active] = (meets_threshold & (lengths < width))[active]
            is_pending = meets_threshold & (lengths >= width)
            active, term, witness = (
                active[is_pending[active]],
                term[is_pending[term]],
                witness[is_pending[term]],
            )
            width = _next_width(width)
        return self.take(is_frequent[self.term])

    def dealt(self, width: int, n_buckets: int) -> Iterator[tuple[int, "Cells"]]:
        """Hash-partition the cells by their ``width``-byte prefix, yielding ``(bucket, cells)`` pairs."""
        prefixes, prefix = _encode(pc.binary_slice(self.terms, 0, width))
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, prefixes.to_numpy(zero_copy_only=False)),
            np.uint64,
        )
        # Salt the hash with the width, or terms too short for their prefix to change would collide at every level.
        salted = hashes * np.uint64(
            xxhash.xxh3_64_intdigest(b"", width) | 1
        ) >> np.uint64(32)
        buckets = (salted % n_buckets).astype(np.uint16)[prefix[self.term]]
        order = np.argsort(buckets, kind="stable")
        for start, end in pairwise([*find_run_starts(buckets[order]), len(order)]):
            yield int(buckets[order[start]]), self.take(order[start:end])


def count_frequent_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """Count the terms that appear in at least ``min_docs`` documents of a language.

    ``docs`` must have one row per document with non-null ``(lang, source, text)``. Returns materialized blocks
    ``(lang, cells, n_terms, totals)`` with one cell per source and frequent term. A term never spans blocks.
    """
    configure_text_processing(docs.sparkSession)
    n_partitions = shuffle_partitions(docs.sparkSession)
    schema = from_arrow_schema(_BLOCK_SCHEMA)
    level = _Level(INITIAL_WIDTH, min_docs)
    partition_texts = partial(
        level.deal_texts, n_bytes=TEXT_BYTES_AT_ONCE, n_buckets=n_partitions
    )
    docs_with_ids = repartition_for_parallelism(docs).withColumn(
        "row_no", monotonically_increasing_id()
    )
    blocks = materialize(docs_with_ids.mapInArrow(partition_texts, schema))
    finished = []
    while True:
        # Raise the task size limit at each level so the loop terminates even if one term has very many sources.
        sliced = _assign_slices(
            blocks, CELLS_PER_TASK + CELLS_PER_TASK * len(finished) // 4
        )
        grouped = sliced.repartition(n_partitions, "lang", "bucket", "slice").groupBy(
            "lang", "bucket", "slice"
        )
        processed, n_pending = materialize_with_metrics(
            grouped.applyInArrow(level.settler(), schema), "count(bucket)"
        )
        drop_materialized(blocks)
        finished.append(
            processed.where("bucket IS NULL").select(
                "lang", "cells", "n_terms", "totals"
            )
        )
        if not n_pending:
            return reduce(DataFrame.union, finished)
        blocks = processed.where("bucket IS NOT NULL")
        level = level.next()


def _assign_slices(blocks: DataFrame, cells_per_task: int) -> DataFrame:
    """Assign each block to a ``slice`` of its bucket, or null if the bucket fits in one task."""
    sizes = blocks.groupBy("lang", "bucket").agg(
        ceil(F.sum("n_cells") / cells_per_task).alias("n_slices")
    )
    with_sizes = lookup_join(
        blocks, materialize(sizes.where("n_slices > 1")), ["lang", "bucket"], "left"
    )
    return with_sizes.selectExpr(
        "lang",
        "bucket",
        "cells",
        "n_slices",
        "pmod(xxhash64(cells), n_slices) AS slice",
    )


@dataclass(frozen=True)
class _Level:
    """Executor-side operations for one refinement level, where cells are shuffled by ``width``-byte prefix."""

    width: int
    min_docs: int

    def next(self) -> "_Level":
        return replace(self, width=_next_width(self.width))

    def deal_texts(
        self, batches: Iterator[pa.RecordBatch], n_bytes: int, n_buckets: int
    ) -> Iterator[pa.RecordBatch]:
        for docs in _coalesce_batches(batches, n_bytes):
            langs, lang = _encode(docs["lang"])
            order = np.argsort(lang, kind="stable")
            for name, rows in zip(
                langs.to_pylist(),
                np.split(order, find_run_starts(lang[order])[1:]),
                strict=True,
            ):
                yield self._deal(Cells.of_texts(docs.take(rows)), name, [], n_buckets)
        pa.default_memory_pool().release_unused()

    def settler(self) -> Callable[[pa.Table], pa.Table]:
        def process_bucket(blocks: pa.Table) -> pa.Table:
            lang, bucket, n_slices = (
                blocks[name][0].as_py() for name in ("lang", "bucket", "n_slices")
            )
            cells = Cells.unpack(blocks["cells"])
            if n_slices:
                return pa.table(self.next()._deal(cells, lang, bucket, 2 * n_slices))
            return pa.table(self._finish(cells, lang))

        return process_bucket

    def _deal(
        self, cells: Cells, lang: str, bucket: list[int], n_buckets: int
    ) -> pa.RecordBatch:
        blocks = [
            {
                "lang": lang,
                "bucket": [*bucket, index],
                "cells": subset.pack(),
                "n_cells": len(subset.count),
            }
            for index, subset in cells.condensed(self.min_docs).dealt(
                self.width, min(n_buckets, MAX_BUCKETS_PER_PASS)
            )
        ]
        return pa.RecordBatch.from_pylist(blocks, _BLOCK_SCHEMA)

    def _finish(self, cells: Cells, lang: str) -> pa.RecordBatch:
        frequent = cells.refined(self.width, self.min_docs).condensed(min_docs=1)
        totals = np.zeros(len(frequent.sources), np.int64)
        np.add.at(totals, frequent.source, frequent.count)
        by_source = list(
            zip(frequent.sources.to_pylist(), totals.tolist(), strict=True)
        )
        block = {
            "lang": lang,
            "cells": frequent.pack(),
            "n_terms": len(find_run_starts(frequent.term)),
            "totals": by_source,
        }
        return pa.RecordBatch.from_pylist(
            [block] if len(frequent.count) else [], _BLOCK_SCHEMA
        )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], n_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= n_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _next_width(width: int) -> int:
    return width + max(1, width // 2)


def _encode(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode the values and return ``(dictionary, indices)``."""
    encoded = pc.dictionary_encode(values)
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)
