"""Tests for ``Stage`` storage and the text file jobs. The malformed lines are synthetic."""

import random
from collections import Counter
from itertools import product
from string import ascii_lowercase

import pytest

from linkloom.plans import files
from linkloom.sources.stages import Stage, StageExistsError, UnfinishedStageError
from linkloom.workspace import create_small_df
from tests import made_up
from tests.compare import collect_multiset
from tests.conftest import settings


def write_lines(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_round_trip_preserves_values(spark, tmp_path, file_format):
    char_combinations = [
        "".join(chars) for chars in product('a ,"\\\n\r\t\0#\ufeff', repeat=3)
    ]
    values = [
        None,
        *made_up.EDGE_CASE_TEXTS,
        *made_up.CONTROL_TEXTS,
        *char_combinations,
        "long" * 50_000,
    ]
    rows = [
        row for value in values for row in [(value, value), (value, None), ("", value)]
    ]
    stage = Stage(spark, str(tmp_path / "stage"), "one STRING, other STRING")
    assert collect_multiset(
        stage.write(create_small_df(spark, rows, stage.schema), file_format)
    ) == Counter(rows)


@pytest.mark.parametrize("n_files", [1, 8])
@pytest.mark.parametrize("file_format", ["csv", "text"])
def test_round_trip_preserves_leading_bom_character(
    spark, tmp_path, file_format, n_files
):
    rows = [(f"\ufeff{text}",) for text in ["\ufeff", *made_up.EDGE_CASE_TEXTS]]
    stage = Stage(spark, str(tmp_path / "stage"), "line STRING")
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "3"}):
        stored_df = stage.write(
            create_small_df(spark, rows, stage.schema).repartition(n_files), file_format
        )
    assert collect_multiset(stored_df) == Counter(rows)


def test_numeric_csv_stage_is_splittable(spark, tmp_path):
    stage = Stage(spark, str(tmp_path / "stage"), "id BIGINT")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        stored_df = stage.write(spark.range(5000, numPartitions=1), "csv")
        assert stored_df.selectExpr("spark_partition_id()").distinct().count() > 1
        assert collect_multiset(stage.read_numbered()) == Counter(
            (n, n) for n in range(5000)
        )


def test_rejected_or_failed_write_preserves_existing_rows(spark, tmp_path):
    stage = Stage(spark, str(tmp_path / "stage"), "id BIGINT")
    with pytest.raises(UnfinishedStageError):
        stage.read()
    stage.write(spark.range(3))
    with pytest.raises(StageExistsError):
        stage.write(spark.range(4))
    with pytest.raises(Exception, match="half way"):
        stage.write(
            spark.range(9).selectExpr("if(id < 5, id, raise_error('half way')) AS id"),
            overwrite=True,
        )
    assert stage.read().count() == 3
    assert (
        stage.write(spark.range(5), "csv", overwrite=True).count()
        == stage.read().count()
        == 5
    )


def test_malformed_csv_lines_are_quarantined(spark, tmp_path):
    valid_lines = {
        "a,1": ("a", 1),
        '"a,""b""","+2"': ('a,"b"', 2),
        ' in"side\\,-3': (' in"side\\', -3),
        '"",': (None, None),
        '\\N,""': ("\\N", None),
        "NULL,007": ("NULL", 7),
    }
    malformed_lines = ['"open,1', "a", "a,1,2", "a, 1", "a,1.0", '"a"b,1', f"a,{2**63}"]
    path = write_lines(tmp_path / "links.csv", [*malformed_lines, "", *valid_lines])
    assert collect_multiset(files.scan_csv(spark, [path], str(tmp_path))) == Counter(
        valid_lines.values()
    )
    rejected_df = Stage(
        spark, str(tmp_path / "rejected_lines"), "line_text STRING"
    ).read()
    assert collect_multiset(rejected_df) == Counter((line,) for line in malformed_lines)


def test_keys_may_contain_commas(spark, tmp_path):
    write_lines(
        tmp_path / "run_id=1" / "lines.txt", ["Washington,_D.C.,3", ",", "", "no comma"]
    )
    write_lines(tmp_path / "run_id=2" / "lines.txt", ['"\U00020000", é '])
    expected = [(1, "Washington,_D.C.", "3"), (1, "", ""), (2, '"\U00020000"', " é ")]
    assert collect_multiset(files.scan_runs(spark, str(tmp_path))) == Counter(expected)


def test_sort_distributes_hot_key_across_ordered_files(spark, tmp_path, as_if_large):
    rng = random.Random(0)
    lines = (
        ["".join(rng.choices(ascii_lowercase, k=57)) for _ in range(1000)]
        + made_up.EDGE_CASE_TEXTS
        + ["hot"] * 2000
    )
    rng.shuffle(lines)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        numbered_df = files.sort_files(
            spark, [write_lines(tmp_path / "in.txt", lines)], str(tmp_path)
        )
    assert collect_multiset(numbered_df) == Counter(enumerate(sorted(lines)))
    parts = [
        path.read_bytes().decode().split("\n")[:-1]
        for path in sorted(tmp_path.glob("sorted_lines/*/part-*"))
    ]
    assert [line for part in parts for line in part] == sorted(lines)
    assert max(map(len, parts)) < len(lines) / 2


def test_merge_preserves_duplicates_and_accepts_empty_or_unsorted_runs(spark, tmp_path):
    run_paths = [
        write_lines(tmp_path / f"run{n}", lines)
        for n, lines in enumerate(["ab", "zy", "b", ""])
    ]
    assert collect_multiset(
        files.sort_files(spark, run_paths, str(tmp_path))
    ) == Counter(enumerate("abbyz"))
    assert files.sort_files(spark, [], str(tmp_path), overwrite=True).count() == 0
