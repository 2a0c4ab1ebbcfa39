"""Reference implementations of the jobs in plain DuckDB SQL over the input tables.

Each file is named after its job. The queries favour clarity and correctness over performance, and the
tests compare job output against their results.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).parent
_SHARED_TERMS_PATH = _SQL_DIR / "shared_terms.sql"


def load_sql_definitions(sql_dir: Path = _SQL_DIR) -> dict[str, str]:
    """Load the ``.sql`` queries in a directory, keyed by file stem, with the shared definitions prepended."""
    shared_sql = _SHARED_TERMS_PATH.read_text(encoding="utf-8")
    query_paths = sorted(
        path for path in sql_dir.glob("*.sql") if path != _SHARED_TERMS_PATH
    )
    return {
        path.stem: f"{shared_sql}SELECT * FROM (\n{path.read_text(encoding='utf-8')})"
        for path in query_paths
    }
