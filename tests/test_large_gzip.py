"""Tests for reading a single gzip file in parallel tasks. The dumps, including the corrupt ones, are synthetic."""

import gzip
import zlib
from collections import Counter
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, crc32, spark_partition_id

from linkloom.plans import dumps
from linkloom.sources import gzip_lines
from linkloom.sources.dumps import Dump, read_dump
from linkloom.sources.gzip_ranges import Unzipping, guess_start
from linkloom.sources.lines import read_lines
from tests.compare import collect_multiset
from tests.made_up import DATE, build_insert_statement
from tests.test_downloads import TRUNCATION_POINTS, TRAILER, WIKI, write_download

ROWS = [(n, 0, f"Café_{Random(n % 5000).random()}", 0) for n in range(30_000)]
LINES = [
    build_insert_statement("pagelinks", ROWS[a:b])
    for a, b in pairwise([*range(0, 20_000, 20), len(ROWS)])
]
TEXT = "\n".join([*LINES, TRAILER, ""]).encode()


def in_short_blocks(text):
    compressor = zlib.compressobj(wbits=31, memLevel=2)
    return compressor.compress(text) + compressor.flush()


def in_members(text):
    offsets = range(0, len(text), 90_001)
    return b"".join(
        gzip.compress(text[n : n + offsets.step], n % 10) + gzip.compress(b"")
        for n in offsets
    )


def create_dump(root, content, date=DATE):
    path = write_download(root, "pagelinks", date)
    path.write_bytes(content)
    return Dump("pagelinks", date, f"file:{path}")


@pytest.fixture
def short_ranges(monkeypatch):
    monkeypatch.setattr(gzip_lines, "ZIPPED_BYTES_PER_TASK", 2**15)


def test_large_single_stream_is_split_across_tasks_without_shuffle(spark, tmp_path):
    text = Random(0).randbytes(32 * 2**20).hex("\n", 512).encode()
    lines_df = read_dump(spark, create_dump(tmp_path, gzip.compress(text, 1)))
    assert "Exchange" not in lines_df._jdf.queryExecution().executedPlan().toString()
    partition_stats = (
        lines_df.groupBy(spark_partition_id())
        .agg(count("*"), F.sum(crc32("line_text")))
        .collect()
    )
    _, counts, checksums = zip(*partition_stats, strict=True)
    assert 2 * max(counts) < sum(counts) == 2**16
    assert sum(checksums) == sum(map(zlib.crc32, text.split()))


@pytest.mark.parametrize(
    "compress",
    [gzip.compress, in_short_blocks, in_members, lambda text: gzip.compress(text, 0)],
)
def test_range_read_matches_whole_file_read(spark, tmp_path, short_ranges, compress):
    rng = Random(1)
    edge_case_text = "".join(
        rng.choices(["\n", "\r", "\r\n", "\ufeff", "é", "𝄞", "a"], k=100_000)
    )
    path = create_dump(
        tmp_path / "a b%",
        compress(f"\ufeff{edge_case_text}".encode() + TEXT + b"no line end"),
    ).path

    def collect_in_order(lines_df):
        return (
            lines_df.orderBy("place")
            .select("line_text")
            .toArrow()["line_text"]
            .to_pylist()
        )

    assert gzip_lines.should_read_in_ranges(spark, path)
    assert collect_in_order(
        gzip_lines.read_in_ranges(spark, path, True)
    ) == collect_in_order(read_lines(spark, [path], True))


def test_range_planning_ignores_false_positive_block_boundaries(
    spark, tmp_path, short_ranges
):
    inner_gzip = gzip.compress(TEXT[:400_000])
    stored_member = gzip.compress(inner_gzip, 0)
    path = create_dump(tmp_path, stored_member + in_short_blocks(TEXT)).path
    assert guess_start(path, 2**15, len(stored_member))
    gzip_lines.ship_library(spark)
    ranges = gzip_lines._plan_ranges(spark, path)
    assert len(ranges) > 5 and ranges[1][0] > 8 * len(stored_member)
    assert (
        b"".join(
            text
            for gzip_range in ranges
            for text in Unzipping(path, *gzip_range).texts()
        )
        == inner_gzip + TEXT
    )


def test_large_downloads_load_only_when_complete(spark, tmp_path, short_ranges):
    intact = gzip.compress(TEXT)
    root = str(tmp_path)
    out_dir = str(tmp_path / "out")
    truncated = {
        cut: intact[: TRUNCATION_POINTS[cut](len(intact))]
        for cut in ("middle", "checksum")
    } | {"member": intact + intact[:5]}
    for date, content in {
        DATE: intact,
        "early": gzip.compress(TEXT + b"-- More"),
        **truncated,
    }.items():
        create_dump(tmp_path, content, date)
    actual = {
        row.dump_date: row.status
        for row in dumps.load_downloads(spark, root, WIKI, out_dir).collect()
    }
    assert actual == {DATE: "loaded", "early": "unfinished"} | dict.fromkeys(
        truncated, "broken"
    )
    assert collect_multiset(
        dumps.read_downloaded_rows(spark, out_dir, "pagelinks")
    ) == Counter((DATE, *row) for row in ROWS)

    actual = {
        row.dump_date: (row.n_lines, row.complete)
        for row in dumps.scan_dumps(spark, root, WIKI).collect()
    }
    expected = {
        cut: (zlib.decompressobj(31).decompress(content).count(b"\n"), False)
        for cut, content in truncated.items()
    }
    assert actual == expected | {
        DATE: (len(LINES) + 1, True),
        "early": (len(LINES) + 2, False),
    }


def test_large_and_small_dumps_load_together(spark, tmp_path, short_ranges):
    create_dump(tmp_path, gzip.compress(TEXT))
    create_dump(tmp_path, gzip.compress(LINES[0].encode()), "small")
    loaded_df = dumps.load_by_column_names(
        spark, str(tmp_path), WIKI, "pagelinks", str(tmp_path / "out")
    )
    assert collect_multiset(loaded_df) == Counter(
        [*((DATE, *row) for row in ROWS), *(("small", *row) for row in ROWS[:20])]
    )


def test_corrupt_large_file_fails_the_job(spark, tmp_path, short_ranges):
    intact = gzip.compress(TEXT)
    for offset in (0, len(intact) // 2, -6, -2):
        corrupted = bytearray(intact)
        corrupted[offset] ^= 1
        with pytest.raises(gzip.BadGzipFile, match="is damaged"):
            read_dump(spark, create_dump(tmp_path, corrupted))
    with pytest.raises(Exception, match="INVALID_UTF8_STRING"):
        read_dump(
            spark, create_dump(tmp_path, gzip.compress(TEXT + b"Caf\xe9\n"))
        ).collect()


def test_falls_back_to_spark_when_arrow_cannot_open_filesystem(
    spark, tmp_path, short_ranges, monkeypatch
):
    open_file = gzip_lines.open_file
    monkeypatch.setattr(
        gzip_lines, "open_file", lambda path: open_file(f"unknown{path}")
    )
    assert collect_multiset(
        read_dump(spark, create_dump(tmp_path, gzip.compress(TEXT)))
    ) == Counter(zip([*LINES, TRAILER]))
