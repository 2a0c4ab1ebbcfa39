"""Input tables and their schemas."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from linkloom.sources import filesystem
from linkloom.sources.stages import Stage

# Schemas of the three dump tables, with columns in tuple order. Fields marked False are non-nullable.
DUMP_SCHEMAS = {
    "page": StructType(
        [
            StructField("page_id", LongType(), False),
            StructField("page_namespace", IntegerType(), False),
            StructField("page_title", StringType(), False),
            StructField("page_restrictions", StringType()),
            StructField("page_is_redirect", IntegerType()),
            StructField("page_is_new", StringType()),
            StructField("page_random", StringType()),
            StructField("page_touched", StringType()),
            StructField("page_links_updated", StringType()),
            StructField("page_latest", StringType()),
            StructField("page_len", StringType()),
            StructField("page_content_model", StringType()),
            StructField("page_lang", StringType()),
        ]
    ),
    "redirect": StructType(
        [
            StructField("rd_from", LongType(), False),
            StructField("rd_namespace", IntegerType(), False),
            StructField("rd_title", StringType(), False),
            StructField("rd_interwiki", StringType()),
            StructField("rd_fragment", StringType()),
        ]
    ),
    "pagelinks": StructType(
        [
            StructField("pl_from", LongType(), False),
            StructField("pl_namespace", IntegerType(), False),
            StructField("pl_title", StringType(), False),
            StructField("pl_from_namespace", IntegerType(), False),
        ]
    ),
}

_CHANGE_SCHEMA = (
    "change_id BIGINT, changed_at TIMESTAMP, received_at TIMESTAMP, op STRING"
)

TABLE_SCHEMAS: dict[str, StructType | str] = {
    "wiki_page": DUMP_SCHEMAS["page"],
    "wiki_redirect": DUMP_SCHEMAS["redirect"],
    "wiki_pagelinks": DUMP_SCHEMAS["pagelinks"],
    "dump_lines": "line_id BIGINT, dump_date STRING, dump_table STRING, line_text STRING",
    "page_changes": f"{_CHANGE_SCHEMA}, page_id BIGINT, page_namespace INT, page_title STRING, "
    "page_is_redirect INT, rd_namespace INT, rd_title STRING",
    "link_changes": f"{_CHANGE_SCHEMA}, pl_from BIGINT, pl_namespace INT, pl_title STRING, pl_from_namespace INT",
    "csv_lines": "line_id BIGINT, line_text STRING",
    "run_lines": "line_id BIGINT, run_id BIGINT, line_text STRING",
    "title_lookups": "lookup_id BIGINT, batch_id BIGINT, title STRING, "
    "low_position BIGINT, high_position BIGINT",
    "path_requests": "request_id BIGINT, start_title STRING, end_title STRING, max_hops INT",
}


def dump_schema(table: str, column_names: Sequence[str] | None = None) -> StructType:
    """Return a dump table's schema, optionally for a custom column layout. Unknown columns default to strings."""
    default_schema = DUMP_SCHEMAS[table]
    if column_names is None:
        return default_schema
    fields_by_name = {field.name: field for field in default_schema}
    return StructType(
        [
            fields_by_name.get(name, StructField(name, StringType()))
            for name in column_names
        ]
    )


@dataclass(frozen=True)
class Tables:
    """A directory of input tables, each stored as either ``<name>.parquet`` or a published stage ``<name>``."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        schema = TABLE_SCHEMAS[name]
        parquet_path = f"{self.folder}/{name}.parquet"
        if filesystem.exists(self.spark, parquet_path):
            return self.spark.read.schema(schema).parquet(parquet_path)
        stage = Stage(self.spark, f"{self.folder}/{name}", schema)
        if not stage.is_finished():
            raise FileNotFoundError(
                f"{self.folder} holds neither {name}.parquet nor a finished stage {name}"
            )
        return stage.read()
