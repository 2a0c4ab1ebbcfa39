"""Tests for truncated downloads and dump schema evolution. The corrupt files are synthetic."""

import gzip
import os
from collections import Counter
from pathlib import Path
from random import Random

import pytest

from linkloom.plans import dumps, snapshot
from linkloom.plans.snapshot import SnapshotConfig
from linkloom.sources import dumps as dump_files
from linkloom.sources.dumps import TruncatedDumpError
from linkloom.sources.stages import Stage
from linkloom.sources.tables import DUMP_SCHEMAS
from tests.compare import collect_multiset
from tests.conftest import settings
from tests.made_up import DATE, build_insert_statement, write_dump, write_tables
from tests.test_snapshot_job import TRUNCATED_STATEMENT, ROWS

WIKI = "testwiki"
TRAILER = "-- Dump completed"
LATER_DATE = "20190401"
TRUNCATION_POINTS = {
    "nothing": lambda _: 0,
    "header": lambda _: 5,
    "middle": lambda n: n // 2,
    "checksum": lambda n: n - 4,
}


def write_download(root, table, date=DATE, lines=None, cut=None):
    write_dump(
        root,
        table,
        lines or [build_insert_statement(table, ROWS[table]), TRAILER, ""],
        date,
    )
    path = Path(root, table, f"{WIKI}-{date}-{table}.sql.gz")
    if cut:
        os.truncate(path, TRUNCATION_POINTS[cut](path.stat().st_size))
    return path


@pytest.fixture
def files_read(monkeypatch):
    """Record the names of the dumps that jobs open, with one entry per read."""
    names, read_lines = [], dump_files.read_lines

    def read_lines_spy(spark, paths, *args, **kwargs):
        names.extend(
            Path(path).name.removeprefix(f"{WIKI}-").removesuffix(".sql.gz")
            for path in paths
        )
        return read_lines(spark, paths, *args, **kwargs)

    monkeypatch.setattr(dump_files, "read_lines", read_lines_spy)
    return names


def test_scan_handles_all_truncation_points_and_caches_results(
    spark, tmp_path, files_read
):
    rows = [(n, 0, str(Random(n).random()), 0) for n in range(3000)]
    lines = [
        line
        for row in rows
        for line in (build_insert_statement("pagelinks", [row]), TRAILER)
    ]
    for cut in TRUNCATION_POINTS:
        write_download(tmp_path, "pagelinks", cut, [*lines, ""], cut)
    write_download(tmp_path, "pagelinks", "members").write_bytes(
        gzip.compress(b"\n") + gzip.compress(TRAILER.encode())
    )

    def scan():
        with settings(spark, {"spark.sql.files.ignoreCorruptFiles": "true"}):
            scan_df = dumps.scan_dumps(
                spark, str(tmp_path), WIKI, out_dir=str(tmp_path / "out")
            )
        return {row.dump_date: (row.n_lines, row.complete) for row in scan_df.collect()}

    results = scan()
    files_read.clear()
    assert scan() == results and not files_read
    n_lines, is_complete = results.pop("middle")
    assert 2500 < n_lines < 3500 and not is_complete
    assert results == {
        "nothing": (0, False),
        "header": (0, False),
        "checksum": (6000, False),
        "members": (2, True),
    }


def test_incremental_load_reads_only_changed_files(spark, tmp_path, files_read):
    root = str(tmp_path / "dumps")
    out_dir = str(tmp_path / "out")
    link_lines = [
        build_insert_statement("pagelinks", ROWS["pagelinks"]),
        TRUNCATED_STATEMENT,
        TRAILER,
    ]

    def load():
        files_read.clear()
        return {
            tuple(row[:2]): tuple(row[2:])
            for row in dumps.load_downloads(spark, root, WIKI, out_dir).collect()
        }

    def read_stored_rows(table):
        return collect_multiset(dumps.read_downloaded_rows(spark, out_dir, table))

    assert load() == {}
    write_download(root, "page")
    write_download(root, "redirect", cut="checksum")
    write_download(root, "pagelinks", lines=link_lines, cut="middle")
    write_download(
        root,
        "page",
        LATER_DATE,
        [TRAILER, build_insert_statement("page", ROWS["page"])],
    )
    write_download(root, "redirect", LATER_DATE, [""])
    unfinished = {
        (LATER_DATE, "page"): ("unfinished", 0, 0, True),
        (LATER_DATE, "redirect"): ("unfinished", 0, 0, True),
    }
    assert load() == {
        (DATE, "page"): ("loaded", 16, 0, False),
        (DATE, "redirect"): ("broken", 0, 0, False),
        (DATE, "pagelinks"): ("broken", 0, 0, False),
        **dict.fromkeys(unfinished, ("unfinished", 0, 0, False)),
    }
    assert not read_stored_rows("redirect") and not read_stored_rows("pagelinks")

    write_download(root, "redirect")
    write_download(root, "pagelinks", lines=link_lines)
    assert load() == {
        (DATE, "page"): ("loaded", 16, 0, True),
        (DATE, "redirect"): ("loaded", 8, 0, False),
        (DATE, "pagelinks"): ("loaded", 17, 1, False),
        **unfinished,
    }
    assert sorted(files_read) == [f"{DATE}-pagelinks", f"{DATE}-redirect"]
    for table, rows in ROWS.items():
        assert read_stored_rows(table) == Counter((DATE, *row) for row in rows)

    write_download(root, "page", cut="header")
    assert load()[DATE, "page"] == ("broken", 0, 0, False) and not read_stored_rows(
        "page"
    )


def test_errors_other_than_truncation_propagate(spark, tmp_path):
    write_dump(tmp_path, "pagelinks", b"-- Caf\xe9\n" + TRAILER.encode())
    with pytest.raises(Exception, match="INVALID_UTF8_STRING"):
        dumps.load_downloads(spark, str(tmp_path), WIKI, str(tmp_path / "out"))
    write_download(tmp_path, "pagelinks").write_bytes(b"<html>No such file</html>")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        dumps.scan_dumps(spark, str(tmp_path), WIKI)


def test_single_date_job_rejects_truncated_dump(spark, tmp_path):
    write_download(tmp_path, "page", cut="checksum")
    with pytest.raises(TruncatedDumpError, match=f"{DATE}-page.sql.gz ends early"):
        snapshot.load_table(
            spark,
            SnapshotConfig(str(tmp_path), WIKI, DATE, str(tmp_path / "out")),
            "page",
        )


def test_path_job_skips_truncated_snapshot_and_decompresses_each_dump_once(
    spark, tmp_path, files_read
):
    def find_path():
        files_read.clear()
        row = snapshot.newest_snapshot_paths(
            spark, str(tmp_path), WIKI, requests_dir, str(tmp_path / "out")
        ).first()
        return row.dump_date, row.page_ids

    requests_dir = write_tables(
        tmp_path / "requests", {"path_requests": [(1, "Alpha", "B", None)]}
    )
    for table in ROWS:
        write_download(tmp_path, table)
        write_download(
            tmp_path, table, LATER_DATE, cut="middle" if table == "pagelinks" else None
        )
    assert (
        find_path() == (DATE, [1, 2]) and len(files_read) == len(set(files_read)) == 6
    )
    assert find_path() == (DATE, [1, 2]) and not files_read
    write_download(tmp_path, "pagelinks", LATER_DATE)
    assert find_path() == (LATER_DATE, [1, 2]) and files_read == [
        f"{LATER_DATE}-pagelinks"
    ]


def build_create_table(columns):
    return [
        "CREATE TABLE `t` (",
        *(f"  `{name}` varbinary(255)," for name in columns),
        "  KEY `k` (`rd_from`)",
        ");",
    ]


def build_insert_with_columns(columns, rows):
    return build_insert_statement("t", rows).replace(
        " VALUES ", f" (`{'`, `'.join(columns)}`) VALUES ", 1
    )


def test_columns_are_resolved_per_dump_and_statement(spark, tmp_path):
    evolved_columns = ["rd_title", "rd_new", "rd_namespace", "rd_from"]
    malformed = {
        build_insert_statement("t", [("Short", 0, 5)]): "field_count",
        build_insert_statement(
            "t", [("Fine", 1, 0, 5), ("Word", 1, "zero", 5)]
        ): "bad_value",
        build_insert_statement("t", [(None, 1, 0, 5)]): "bad_value",
        build_insert_statement("t", [("Fine", 1, 0, 5), ("Cut", 1, 0, 5)])[
            :-4
        ]: "syntax",
        build_insert_with_columns(["rd_from", "rd_namespace"], [(6, 0)]): "columns",
        build_insert_with_columns(
            [*evolved_columns, "rd_new"], [("Twice", 1, 0, 6, 1)]
        ): "columns",
        build_insert_with_columns(
            ["rd_from", "rd_namespace", "RD_TITLE"], [(6, 0, "Case")]
        ): "columns",
    }
    insert_with_columns = build_insert_with_columns(
        ["rd_fragment", "rd_from", "rd_title", "rd_namespace"], [("a\tb", 4, "NULL", 1)]
    )
    insert_before_ddl = build_insert_statement(
        "t", [("A),('b VALUES ", None, 0, 2)] * 2
    )
    write_dump(
        tmp_path,
        "redirect",
        [build_insert_statement("t", [(1, 0, "Plain", "", None)])],
        DATE,
    )
    write_dump(
        tmp_path,
        "redirect",
        [
            insert_before_ddl,
            *build_create_table(evolved_columns),
            *malformed,
            insert_with_columns,
            *build_create_table(evolved_columns[::-1]),
        ],
        LATER_DATE,
    )

    loaded_df = dumps.load_by_column_names(
        spark, str(tmp_path), WIKI, "redirect", str(tmp_path / "out")
    )
    assert loaded_df.columns == ["dump_date", *DUMP_SCHEMAS["redirect"].names]
    assert collect_multiset(loaded_df) == {
        (DATE, 1, 0, "Plain", "", None): 1,
        (LATER_DATE, 2, 0, "A),('b VALUES ", None, None): 2,
        (LATER_DATE, 4, 1, "NULL", None, "a\tb"): 1,
    }

    def read_side_output(name, schema):
        return collect_multiset(
            Stage(spark, str(tmp_path / "out/redirect_evolved" / name), schema).read()
        )

    assert read_side_output("quarantine", "line_text STRING, reason STRING") == Counter(
        malformed.items()
    )
    assert read_side_output(
        "column_changes",
        "dump_date STRING, column_name STRING, change STRING, n_statements BIGINT",
    ) == {
        (LATER_DATE, "rd_interwiki", "filled", 2): 1,
        (LATER_DATE, "rd_fragment", "filled", 1): 1,
        (LATER_DATE, "rd_new", "dropped", 1): 1,
    }


def test_load_into_custom_schema_ignores_source_column_order(spark, tmp_path):
    def load():
        target_schema = "page_title STRING NOT NULL, page_id BIGINT, page_views INT"
        return collect_multiset(
            dumps.load_by_column_names(
                spark, str(tmp_path), WIKI, "page", str(tmp_path / "out"), target_schema
            )
        )

    assert not load()
    columns = DUMP_SCHEMAS["page"].names
    permutations = [Random(n).sample(range(13), 13) for n in range(40)]
    lines = [
        build_insert_with_columns(
            [columns[n] for n in order],
            [[row[n] for n in order] for row in ROWS["page"]],
        )
        for order in permutations
    ]
    write_dump(tmp_path, "page", lines)
    assert load() == {(DATE, row[2], row[0], None): 40 for row in ROWS["page"]}
