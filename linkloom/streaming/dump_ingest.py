"""Incrementally ingest dump parts from a landing directory into typed tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from linkloom.operators import statements
from linkloom.sources.tables import DUMP_SCHEMAS
from linkloom.streaming.runs import read_landing_stream

REJECTED_TABLE = "rejected_statements"


def ingest_dump_lines(spark: SparkSession, landing_dir: str, out_dir: str) -> DataFrame:
    """Append each incoming statement exactly once to its typed table or the quarantine, partitioned by dump date.

    Returns a cumulative summary per date and table. Spark's file sink logs the files of each committed
    batch and readers see only those files, so a restart neither loses nor duplicates rows.
    """
    lines_df = read_landing_stream(spark, landing_dir, "dump_lines")
    output_dfs = {
        REJECTED_TABLE: statements.find_rejected_statements(lines_df, DUMP_SCHEMAS)
    }
    for table, schema in DUMP_SCHEMAS.items():
        table_lines_df = lines_df.filter(col("dump_table") == table).select(
            "dump_date", "line_text"
        )
        output_dfs[table] = statements.parse_rows(table_lines_df, schema).drop(
            "tuple_no"
        )

    queries = [
        df.writeStream.trigger(availableNow=True).start(
            f"{out_dir}/{name}",
            "parquet",
            partitionBy="dump_date",
            checkpointLocation=f"{out_dir}/_stream/{name}",
        )
        for name, df in output_dfs.items()
    ]
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
    stored_dfs = {
        name: spark.read.schema(df.schema).parquet(f"{out_dir}/{name}")
        for name, df in output_dfs.items()
    }
    return _summarise(stored_dfs)


def _summarise(stored_dfs: dict[str, DataFrame]) -> DataFrame:
    projected_dfs = [
        stored_dfs[table].selectExpr(
            "dump_date",
            f"'{table}' AS dump_table",
            f"{schema[0].name} AS id",
            f"{schema[1].name} AS namespace",
        )
        for table, schema in DUMP_SCHEMAS.items()
    ]
    projected_dfs.append(
        stored_dfs[REJECTED_TABLE].selectExpr("dump_date", "dump_table", "NULL", "NULL")
    )
    return (
        reduce(DataFrame.union, projected_dfs)
        .groupBy("dump_date", "dump_table")
        .agg(
            expr("count(id) AS n_rows"),
            expr("count_if(namespace = 0) AS n_content"),
            expr("count_if(id IS NULL) AS n_rejected"),
            expr("max(id) AS max_id"),
        )
    )
