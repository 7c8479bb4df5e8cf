"""Independent DuckDB SQL reference queries for validating the Spark reports.

Each query is stored next to its report as ``<report>.sql``. It reads snapshot tables by name and may use the CTEs
defined in ``common_relations.sql``.
"""

from functools import cache
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(_PACKAGE_DIR.glob("*/**/*.sql"))}


def list_expected_reports() -> list[str]:
    """Return the names of the reports that have a reference query."""
    return list(_find_sql_files())


def with_common_ctes(query: str) -> str:
    """Prepend the common CTEs to ``query`` to make it self-contained."""
    common_ctes = (_PACKAGE_DIR / "common_relations.sql").read_text(encoding="utf-8")
    return f"{common_ctes}SELECT * FROM (\n{query})"


def expected_sql(name: str) -> str:
    """Return the self-contained reference query for the report ``name``."""
    return with_common_ctes(_find_sql_files()[name].read_text(encoding="utf-8"))
