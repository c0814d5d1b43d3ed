"""SQL statements of expected results, kept beside the code they check.

Some jobs have a ``<job name>.sql`` file next to their module: a plain SQL
SELECT over views named like the stored tables (``raw_routes``, ``raw_stops``,
``raw_trips``, ``raw_stop_times``) that states the job's result in the
simplest direct form. The tests run them on DuckDB and compare the job's rows
with them. Jobs whose result SQL cannot state (archive decoding, estimates,
orders with open ties) have none.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE = Path(__file__).parent


OPENING = "-- after "


def _statement(path: Path) -> str:
    """The text of a file, after that of the ``.part.sql`` file which its first line names, if any."""
    text = path.read_text()
    if not text.startswith(OPENING):
        return text
    part = text.splitlines()[0].removeprefix(OPENING)
    return (path.parent / part).read_text() + text


def sql_statements() -> dict[str, str]:
    """Job name -> SQL text, for every job with a ``.sql`` file in the package."""
    return {p.stem: _statement(p) for p in sorted(PACKAGE.rglob("*.sql")) if not p.name.endswith(".part.sql")}
