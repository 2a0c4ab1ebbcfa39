"""Helpers to compare results as multisets of Python rows and to inspect executed query plans."""

from collections import Counter

import duckdb
import pyarrow as pa

from linkloom.sources.tables import TABLE_SCHEMAS


def _normalize_value(value):
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return round(value, 10) if isinstance(value, float) else value


def _arrow_to_multiset(table):
    return Counter(
        tuple(map(_normalize_value, row.values())) for row in table.to_pylist()
    )


def collect_multiset(df):
    """Collect a DataFrame into a Counter of row tuples."""
    return _arrow_to_multiset(df.toArrow())


def run_sql(tables_dir, query):
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            conn.read_parquet(f"{tables_dir}/{table}.parquet").create_view(table)
        return conn.sql(query).to_arrow_table()


def assert_matches_sql(df, tables_dir, query):
    expected = run_sql(tables_dir, query)
    actual = df.toArrow()
    assert _get_column_types(actual) == _get_column_types(expected)
    assert _arrow_to_multiset(actual) == _arrow_to_multiset(expected)


def _get_column_types(table):
    return [(field.name, _normalize_type(field.type)) for field in table.schema]


def _normalize_type(arrow_type):
    if pa.types.is_list(arrow_type):
        return [_normalize_type(arrow_type.value_type)]
    return "timestamp" if pa.types.is_timestamp(arrow_type) else str(arrow_type)


def iter_executed_plan_nodes(df):
    """Execute a DataFrame and yield each node of its final physical plan with the names of its ancestors."""

    def walk(node, ancestors):
        yield node, ancestors
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            children = [node.executedPlan()]
        elif name.endswith("QueryStage"):
            children = [node.plan()]
        else:
            children = [node.children().apply(i) for i in range(node.children().size())]
        for child in children:
            yield from walk(child, [*ancestors, name])

    df.collect()
    return walk(df._jdf.queryExecution().executedPlan(), [])


def count_scanned_rows(df):
    """Execute a DataFrame and return the total number of rows read by its Parquet scans."""
    scans = [
        node
        for node, _ in iter_executed_plan_nodes(df)
        if node.nodeName().startswith("Scan parquet")
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def count_join_output_rows(df):
    """Execute a DataFrame and return the total number of rows output by its joins."""
    joins = [
        node for node, _ in iter_executed_plan_nodes(df) if "Join" in node.nodeName()
    ]
    return sum(join.metrics().apply("numOutputRows").value() for join in joins)


def get_max_shuffle_partitions(df, key):
    """Execute a DataFrame and return the largest partition count among its shuffles on ``key``."""
    partitionings = [
        node.outputPartitioning()
        for node, _ in iter_executed_plan_nodes(df)
        if node.nodeName() == "Exchange"
    ]
    return max(
        partitioning.numPartitions()
        for partitioning in partitionings
        if key in partitioning.toString()
    )
