"""Test the jobs that read dump files, using a small synthetic dump with hand-computed expected results."""

import gzip
import json
from collections import Counter
from dataclasses import asdict, replace
from pathlib import Path

import pytest
from pyspark.sql.functions import udf

from linkloom import cli
from linkloom.operators.statements import MalformedDumpError
from linkloom.plans import dumps, links, paths, snapshot, titles
from linkloom.plans.snapshot import SnapshotConfig, SnapshotJob
from linkloom.sources import ingest
from linkloom.sources.dumps import MissingDumpError, read_dump
from linkloom.sources.stages import Stage, UnfinishedStageError
from linkloom.workspace import create_small_df
from tests.compare import collect_multiset, count_scanned_rows
from tests.made_up import (
    DATE,
    page_row,
    build_insert_statement,
    write_dump,
    write_tables,
)

ARTICLES = {
    1: "Alpha",
    2: "Beta",
    3: "Washington,_D.C.",
    4: "O'Brien",
    5: "Café",
    6: "F_(a),(b)",
}
REDIRECTS = {
    9: "B",
    10: "DC",
    11: "Bee",
    12: "Gone",
    13: "To_talk",
    14: "Orphan",
    15: "Loop",
    16: "Abroad",
}
ROWS = {
    "page": [
        *(page_row(page_id, title) for page_id, title in ARTICLES.items()),
        page_row(0, "NULL", flag=None),
        page_row(8, "Alpha", namespace=1),
        *(page_row(page_id, title, flag=1) for page_id, title in REDIRECTS.items()),
    ],
    "redirect": [
        (9, 0, "Beta", "", ""),
        (10, 0, "Washington,_D.C.", "", "His\ntory"),
        (11, 0, "B", "", ""),
        (12, 0, "Nowhere", None, None),
        (13, 1, "Alpha", "", ""),
        (15, 0, "Loop", "", ""),
        (16, 0, "Alpha", "fr", ""),
        (16, 0, "Beta", "", ""),
    ],
    "pagelinks": [
        *((1, 0, title, 0) for title in ("Beta", "B", "DC", "Bee", "alpha")),
        *[
            (2, 0, "B", 0),
            (2, 0, "O'Brien", 0),
            (3, 0, "O'Brien", 0),
            (4, 0, "Café", 0),
            (5, 0, "F_(a),(b)", 0),
        ],
        *[
            (5, 0, "Alpha", 0),
            (6, 0, "NULL", 0),
            (9, 0, "Beta", 0),
            (99, 0, "Alpha", 0),
        ],
        *[(1, 1, "Alpha", 0), (8, 0, "Beta", 1), (8, 1, "Alpha", 1)],
    ],
}
TRUNCATED_STATEMENT = "INSERT INTO `pagelinks` VALUES (7,0,'Alpha',0),(7,0,'Be"
EXPECTED_EDGES = Counter(
    [
        (0, 6),
        (1, 5),
        (1, 99),
        (2, 1),
        (2, 1),
        (2, 2),
        (2, 9),
        (3, 1),
        (4, 2),
        (4, 3),
        (5, 4),
        (6, 5),
    ]
)


def write_snapshot(base_dir):
    for table, rows in ROWS.items():
        lines = [
            "-- a comment (1,2),(3,4)",
            build_insert_statement(table, rows[:3]),
            build_insert_statement(table, rows[3:]),
        ]
        trailing_lines = (
            [TRUNCATED_STATEMENT]
            if table == "pagelinks"
            else ["-- Dump completed on a day", "", ""]
        )
        write_dump(
            base_dir / "dumps",
            table,
            lines + trailing_lines,
            zipped=table != "redirect",
        )
    return SnapshotConfig(
        str(base_dir / "dumps"), "testwiki", DATE, str(base_dir / "out")
    )


@pytest.fixture
def config(tmp_path):
    return write_snapshot(tmp_path)


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    csv_config = replace(
        write_snapshot(tmp_path_factory.mktemp("snapshot")), stage_format="csv"
    )
    snapshot.link_graph(spark, csv_config)
    return csv_config


def test_edges(spark, built):
    assert collect_multiset(snapshot.link_graph(spark, built)) == EXPECTED_EDGES


def test_edge_files_are_headerless_with_target_column_first(built):
    lines = [
        line
        for path in Path(built.snapshot_dir).glob("edges/*/*.csv")
        for line in path.read_text().splitlines()
    ]
    assert Counter(tuple(map(int, line.split(","))) for line in lines) == EXPECTED_EDGES


def test_redirects_resolve_one_hop_only(spark, built):
    assert collect_multiset(snapshot.resolve_redirects(spark, built)) == Counter(
        [("B", 2), ("DC", 3), ("Abroad", 1)]
    )
    assert collect_multiset(
        SnapshotJob(spark, built).stage("resolution_rate").read()
    ) == Counter([(8, 3, 0.375)])


def test_dictionary_is_stored_in_byte_order(spark, built):
    sorted_titles = (
        "Abroad Alpha B Beta Café DC F_(a),(b) NULL O'Brien Washington,_D.C.".split()
    )
    assert collect_multiset(
        snapshot.title_dictionary(spark, built).drop("page_id")
    ) == Counter(enumerate(sorted_titles))


def test_split_pages_separates_direct_pages_and_redirects(spark, built):
    pages_by_stage = {"direct": {**ARTICLES, 0: "NULL"}, "redirect": REDIRECTS}
    assert collect_multiset(snapshot.split_pages(spark, built)) == Counter(
        (stage, position, pages[page_id], page_id)
        for stage, pages in pages_by_stage.items()
        for position, page_id in enumerate(sorted(pages, key=pages.get))
    )


@pytest.mark.parametrize(
    ("start", "end", "max_hops", "page_ids"),
    [
        ("Alpha", "F_(a),(b)", 4, [1, 2, 4, 5, 6]),
        ("Alpha", "F_(a),(b)", 3, []),
        ("DC", "B", None, [3, 4, 5, 1, 2]),
        ("B", "Beta", None, [2]),
        ("NULL", "Alpha", None, []),
        ("Alpha", "Bee", None, []),
    ],
)
def test_find_path_in_stored_graph(spark, built, start, end, max_hops, page_ids):
    path_df = paths.find_path(spark, built.snapshot_dir, start, end, max_hops)
    assert collect_multiset(path_df) == Counter(
        (step, page_id, ARTICLES[page_id]) for step, page_id in enumerate(page_ids)
    )


def test_paths_use_latest_complete_snapshot(spark, config, tmp_path):
    def write_dumps(date, **overrides):
        for table, rows in (ROWS | overrides).items():
            if rows:
                write_dump(
                    config.data_root,
                    table,
                    [build_insert_statement(table, rows), "-- Dump completed"],
                    date,
                )

    def collect_paths():
        return collect_multiset(
            snapshot.newest_snapshot_paths(
                spark, config.data_root, "testwiki", requests_dir, config.out_dir
            )
        )

    request_rows = [
        (1, "Alpha", "B", None),
        (2, "Alpha", "Café", 2),
        (3, "Bee", None, None),
    ]
    requests_dir = write_tables(tmp_path / "requests", {"path_requests": request_rows})
    assert not collect_paths()

    write_dumps("20190101", page=[*ROWS["page"], page_row(2, "Aleph")])
    write_dumps("20190401", redirect=None)
    path_rows = collect_paths()
    assert path_rows == Counter(
        [
            (1, "20190101", "found", 1, (1, 2), ("Alpha", "Aleph")),
            (2, "20190101", "no_path", None, None, None),
            (3, "20190101", "unknown_title", None, None, None),
        ]
    )
    assert collect_paths() == path_rows
    assert len(list(Path(config.out_dir).glob("*/edges/v*"))) == 1

    write_dumps("20190201", pagelinks=[(1, 0, "Café", 0)])
    assert (2, "20190201", "found", 1, (1, 5), ("Alpha", "Café")) in collect_paths()


def test_malformed_statements_are_quarantined(spark, built):
    job = SnapshotJob(spark, built)
    assert collect_multiset(job.quarantine("content_links").read()) == Counter(
        [(TRUNCATED_STATEMENT, "syntax")]
    )
    assert job.quarantine("content_pages").read().count() == 0


def test_strict_mode_fails_without_publishing(spark, config):
    job = SnapshotJob(spark, replace(config, strict=True))
    with pytest.raises(MalformedDumpError, match="1 malformed"):
        job.build("content_links")
    with pytest.raises(UnfinishedStageError):
        job.stage("content_links").read()


def test_strict_mode_does_not_reuse_stages_built_from_malformed_dumps(spark, built):
    strict_config = replace(built, strict=True)
    with pytest.raises(MalformedDumpError, match="1 malformed"):
        snapshot.link_graph(spark, strict_config)
    assert snapshot.resume(spark, strict_config, ["title_dictionary"]).first().reused


def test_malformed_dump_is_read_once(spark, config, monkeypatch):
    n_lines_read = spark.sparkContext.accumulator(0)

    def read_dump_with_counter(*args):
        count_line_udf = udf(
            lambda _: n_lines_read.add(1) is None, "boolean"
        ).asNondeterministic()
        return read_dump(*args).filter(count_line_udf("line_text"))

    monkeypatch.setattr(ingest, "read_dump", read_dump_with_counter)
    job = SnapshotJob(spark, config)
    assert (
        job.build("content_links").count(),
        job.quarantine("content_links").read().count(),
    ) == (14, 1)
    assert n_lines_read.value == 4


def test_reextracting_links_invalidates_stale_edges(spark, config):
    snapshot.link_graph(spark, config)
    write_dump(
        config.data_root,
        "pagelinks",
        [build_insert_statement("pagelinks", [(5, 0, "DC", 0)])],
    )
    snapshot.extract_content_links(spark, config)
    report_df = snapshot.resume(spark, config, ["title_dictionary", "edges"])
    assert collect_multiset(report_df) == Counter(
        [("title_dictionary", 10, True), ("edges", 1, False)]
    )
    assert collect_multiset(snapshot.link_graph(spark, config)) == Counter([(3, 5)])


def test_resume_reuses_completed_stages_and_ignores_partial_writes(spark, config):
    def simulate_crash():
        raise InterruptedError

    job = SnapshotJob(spark, config)
    job.build_all(["content_links", "title_dictionary"])
    with pytest.raises(InterruptedError):
        job.stage("edges").write(
            spark.sql("SELECT 1L AS target_id, 5L AS source_id"),
            before_publishing=simulate_crash,
        )
    report_df = snapshot.resume(
        spark, config, ["content_links", "title_dictionary", "edges"]
    )
    assert collect_multiset(report_df) == Counter(
        [
            ("content_links", 14, True),
            ("title_dictionary", 10, True),
            ("edges", 12, False),
        ]
    )
    assert collect_multiset(job.stage("edges").read()) == EXPECTED_EDGES


def test_resume_reports_row_counts_without_scanning(spark, config):
    config = replace(config, stage_format="parquet")
    job = SnapshotJob(spark, config)
    stage_dfs = job.build_all(snapshot.LINK_GRAPH_STAGES)
    report_df = snapshot.resume(spark, config)
    expected_rows = [
        (name, df.count(), True)
        for name, df in zip(snapshot.LINK_GRAPH_STAGES, stage_dfs, strict=True)
    ]
    assert collect_multiset(report_df) == Counter(expected_rows)
    assert count_scanned_rows(report_df) == 0


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_resume_row_counts_handle_edge_cases_empty_stages_and_missing_counts(
    spark, config, file_format
):
    # Synthetic links with nulls, duplicates and an embedded newline.
    edge_case_rows = [
        (None, 1),
        ("", None),
        (None, None),
        ("two\nlines", 2),
        ("two\nlines", 2),
    ]
    stage_with_count = SnapshotJob(spark, config).stage("content_links")
    stage_without_count = Stage(spark, stage_with_count.path, stage_with_count.schema)
    for stage, rows in (
        (stage_with_count, edge_case_rows),
        (stage_with_count, []),
        (stage_without_count, edge_case_rows[1:]),
    ):
        stage.write(
            create_small_df(spark, rows, stage.schema), file_format, overwrite=True
        )
        assert collect_multiset(
            snapshot.resume(spark, config, ["content_links"])
        ) == Counter([("content_links", len(rows), True)])


def test_link_extraction_overwrites_previous_output(spark, config):
    snapshot.extract_content_links(spark, config)
    write_dump(
        config.data_root,
        "pagelinks",
        [build_insert_statement("pagelinks", [(1, 0, "New", 0)])],
    )
    assert collect_multiset(snapshot.extract_content_links(spark, config)) == Counter(
        [("New", 1)]
    )


def test_completed_stage_is_rebuilt_only_on_request(spark, config):
    snapshot.build_stage(spark, config, "redirect_targets")
    write_dump(
        config.data_root,
        "redirect",
        [build_insert_statement("redirect", [(1, 0, "New", "", "")])],
    )
    assert snapshot.build_stage(spark, config, "redirect_targets").count() == 7
    assert (
        snapshot.build_stage(spark, config, "redirect_targets", replace=True).count()
        == 1
    )
    with pytest.raises(ValueError, match="Unknown stage"):
        snapshot.build_stage(spark, config, "nonsense")


def test_namespace_columns_and_stage_paths_can_be_configured(spark, config, tmp_path):
    write_dump(
        config.data_root,
        "redirect",
        [
            build_insert_statement(
                "redirect", [("Talk", "x", 1, 7), ("Main", "x", 0, 8)]
            )
        ],
    )
    custom_config = replace(
        config,
        namespace=1,
        column_names={"redirect": ["rd_title", "rd_other", "rd_namespace", "rd_from"]},
        stage_paths={"redirect_targets": str(tmp_path / "elsewhere")},
    )
    assert collect_multiset(
        snapshot.extract_redirect_targets(spark, custom_config)
    ) == Counter([(7, "Talk")])
    assert (tmp_path / "elsewhere").exists()


def test_load_table_preserves_dump_rows(spark, config):
    for table in ("page", "redirect"):
        assert collect_multiset(snapshot.load_table(spark, config, table)) == Counter(
            ROWS[table]
        )


def test_load_wiki_deduplicates_rows_for_downstream_jobs(spark, config):
    write_dump(
        config.data_root, "page", [build_insert_statement("page", ROWS["page"])] * 2
    )
    row_counts = dict(
        snapshot.load_wiki(spark, config).select("stage", "n_rows").collect()
    )
    assert row_counts == {"wiki_page": 16, "wiki_redirect": 7, "wiki_pagelinks": 17}
    assert (
        titles.redirect_resolution_rate(spark, config.snapshot_dir).first().resolved
        == 3
    )
    assert collect_multiset(links.edges(spark, config.snapshot_dir)) == EXPECTED_EDGES


def test_tuples_are_stored_verbatim(spark, config):
    stored_rows = collect_multiset(snapshot.extract_tuples(spark, config, ["redirect"]))
    assert (
        "redirect",
        "10,0,'Washington,_D.C.','','His\\ntory'",
    ) in stored_rows and stored_rows.total() == 8


def test_dump_without_statements_produces_empty_stage(spark, config):
    write_dump(config.data_root, "pagelinks", [])
    assert snapshot.link_graph(spark, config).count() == 0


def test_missing_and_undecodable_dumps_fail(spark, config):
    with pytest.raises(MissingDumpError, match="testwiki-20200101-page"):
        snapshot.load_table(spark, replace(config, date="20200101"), "page")
    with pytest.raises(MissingDumpError):
        dumps.scan_dumps(
            spark, config.data_root, "testwiki", required_dates=[DATE, "20200101"]
        )
    write_dump(
        config.data_root,
        "pagelinks",
        b"INSERT INTO `pagelinks` VALUES (1,0,'Caf\xe9',0);",
    )
    with pytest.raises(Exception, match="INVALID_UTF8_STRING"):
        snapshot.extract_content_links(spark, config)


def test_scan_dumps_reports_download_completeness(spark, config):
    parts_dir = Path(config.data_root, "page", "testwiki-20190401-page.sql.gz")
    parts_dir.mkdir()
    for name, text in {
        "a.gz": "-- Dump completed\n",
        "b.gz": "é" * 20 + "\n\n",
    }.items():
        (parts_dir / name).write_bytes(gzip.compress(text.encode()))
    report = {
        (row[0], row[1]): row[2:]
        for row in dumps.scan_dumps(spark, config.data_root, "testwiki").collect()
    }
    assert report.pop(("20190401", "page")) == (3, 0, 57, 40, False)
    assert {table: (row[1], row[-1]) for (_, table), row in report.items()} == {
        "page": (2, True),
        "redirect": (2, True),
        "pagelinks": (3, False),
    }


def test_reload_overwrites_only_requested_date(spark, config):
    def load_redirects(**options):
        return collect_multiset(
            dumps.load_snapshots(
                spark,
                config.data_root,
                "testwiki",
                "redirect",
                config.out_dir,
                **options
            )
        )

    march_rows = Counter((DATE, *row) for row in ROWS["redirect"])
    for title in ("First", "Second"):
        write_dump(
            config.data_root,
            "redirect",
            [build_insert_statement("redirect", [(1, 0, title, "", None)])],
            "20190401",
        )
        loaded_rows = (
            load_redirects() if title == "First" else load_redirects(date="20190401")
        )
        assert loaded_rows == march_rows + Counter(
            [("20190401", 1, 0, title, "", None)]
        )

    write_dump(config.data_root, "redirect", [TRUNCATED_STATEMENT], "20190401")
    with pytest.raises(MalformedDumpError):
        load_redirects(date="20190401", strict=True)
    assert load_redirects(date=DATE) == loaded_rows


def test_command_line(spark, built, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda: spark)
    config_file = tmp_path / "snapshot.json"
    config_file.write_text(json.dumps({**asdict(built), "date": int(DATE)}))
    report_dir = tmp_path / "report"
    cli.main(
        [
            "resume",
            "--config",
            str(config_file),
            "--stages",
            "edges",
            "direct_pages",
            "--save",
            str(report_dir),
        ]
    )
    assert "edges|12|true" in capsys.readouterr().out.replace(" ", "")
    assert list(report_dir.glob("v*/_COMPLETE"))
