"""Brute-force DuckDB SQL reference implementations of the exact corpus jobs, used by tests to verify their output."""

from importlib.resources import files

EXACT_DUPLICATES, NEAR_DUPLICATES, BENCHMARK_OVERLAPS, SOURCE_DIVERGENCE = (
    (files(__package__) / f"{job}.sql").read_text(encoding="utf-8")
    for job in (
        "exact_duplicates",
        "near_duplicates",
        "benchmark_overlaps",
        "source_divergence",
    )
)
