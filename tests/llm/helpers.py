"""Test helpers for synthetic text and small corpus tables."""

from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkloom.llm.tables import CORPUS_SCHEMAS
from linkloom.workspace import create_small_df


def words(seed, n_words):
    """Generate random words that are very unlikely to collide with those from other seeds."""
    rng = Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9)))
        for _ in range(n_words)
    ]


def generate_text(seed, n_words):
    return " ".join(words(seed, n_words))


def replace_words(original_words, positions, seed):
    """Replace the words at the given positions with random ones and return the joined text."""
    replacements = dict(
        zip(positions, words(f"edit {seed}", len(positions)), strict=True)
    )
    return " ".join(
        replacements.get(position, word) for position, word in enumerate(original_words)
    )


def create_documents_df(spark, texts):
    return create_small_df(spark, list(enumerate(texts)), "doc_id BIGINT, text STRING")


def evaluate_column(spark, texts, column):
    """Evaluate a column expression on each text and return the values in input order."""
    table = (
        create_documents_df(spark, texts)
        .select("doc_id", column.alias("value"))
        .toArrow()
    )
    return table.sort_by("doc_id")["value"].to_pylist()


def index_by_key(result, key="doc_id"):
    rows = (result if isinstance(result, pa.Table) else result.toArrow()).to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def read_table_by_key(corpus_dir, table, key="doc_id"):
    return index_by_key(pq.read_table(f"{corpus_dir}/{table}.parquet"), key)


def write_corpus(corpus_dir, **tables):
    """Write the given rows as Parquet corpus tables. Omitted tables are written empty."""
    for name, ddl in CORPUS_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


def assert_matches_sql(df, corpus_dir, query):
    with duckdb.connect() as conn:
        for table in CORPUS_SCHEMAS:
            conn.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(query).to_arrow_table()
    actual = df.toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    sort_keys = [(name, "ascending") for name in actual.schema.names]
    assert (
        actual.sort_by(sort_keys).to_pylist() == expected.sort_by(sort_keys).to_pylist()
    )
