"""A blocked Bloom filter of titles, stored as a table so that it can scale beyond a single machine.

Each title sets two bits in each of the four words of one block. A probe therefore needs a single
row, found by an equi-join. At 14 titles per 40-byte row the filter takes under 3 bytes per title and
has a false positive rate of about 0.1%.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from linkloom.sources.stages import Stage, publish
from linkloom.workspace import checkpoint_with_metrics

TITLES_PER_BLOCK = 14
BLOCKS_PER_FILE = 10_000

_WORD_COLUMNS = [f"word_{n}" for n in range(4)]
_SCHEMA = ", ".join(
    f"{name} BIGINT" for name in ["block_no", *_WORD_COLUMNS, "n_blocks"]
)


@dataclass(frozen=True)
class TitleFilter:
    """A Bloom filter stored as one row per block. Empty blocks are omitted."""

    blocks: DataFrame
    n_blocks: int

    @staticmethod
    def write(titles: DataFrame, path: str) -> None:
        """Build a Bloom filter from the distinct values of the ``title`` column and write it to ``path``."""
        hashes, n_titles = checkpoint_with_metrics(
            titles.selectExpr("xxhash64(title) AS hash").distinct(), "count(*)"
        )
        n_blocks = n_titles // TITLES_PER_BLOCK + 1
        blocks = hashes.groupBy(expr(f"pmod(hash, {n_blocks}) AS block_no")).agg(
            *(
                expr(f"bit_or({_bit_mask_sql(word_index)}) AS {word_col}")
                for word_index, word_col in enumerate(_WORD_COLUMNS)
            )
        )
        n_files = n_blocks // BLOCKS_PER_FILE + 1
        publish(
            blocks.withColumn("n_blocks", lit(n_blocks).cast("long")).coalesce(n_files),
            path,
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "TitleFilter":
        """Load a Bloom filter from ``path``."""
        blocks = Stage(spark, path, _SCHEMA).read()
        first_block = blocks.first()
        return cls(blocks.drop("n_blocks"), first_block.n_blocks if first_block else 1)

    def probe(self, titles: DataFrame) -> DataFrame:
        """Return ``maybe_known`` for each distinct ``title``, with rare false positives and no false negatives."""
        probes = (
            titles.select("title")
            .filter("title IS NOT NULL")
            .distinct()
            .selectExpr(
                "title",
                "xxhash64(title) AS hash",
                f"pmod(hash, {self.n_blocks}) AS block_no",
            )
        )
        all_bits_set = " AND ".join(
            f"({_bit_mask_sql(word_index)} & ~{word_col}) = 0"
            for word_index, word_col in enumerate(_WORD_COLUMNS)
        )
        return probes.join(self.blocks, "block_no", "left").selectExpr(
            "title", f"coalesce({all_bits_set}, false) AS maybe_known"
        )


def _bit_mask_sql(word_index: int) -> str:
    """Return SQL for the two bits that a title's ``hash`` sets in a word, each chosen by six bits of a second hash."""
    first_bit, second_bit = (
        f"shiftleft(1L, CAST(shiftright(xxhash64(hash), {12 * word_index + offset}) & 63 AS INT))"
        for offset in (0, 6)
    )
    return f"({first_bit} | {second_bit})"
