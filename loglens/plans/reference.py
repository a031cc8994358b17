"""Reference SQL (DuckDB) for the jobs, used by the tests as an independent check.

``classified_lines.sql`` states the parse and classification of ``log_lines``
as plain SQL; each job's reference query is a SELECT over its CTEs, kept as a
constant beside the job. :func:`over_classified_lines` joins the two.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def classified_lines_sql() -> str:
    return (_HERE / "classified_lines.sql").read_text()


def over_classified_lines(select: str, recursive: bool = False) -> str:
    """A full query: the classified-lines CTEs followed by ``select``.

    ``recursive`` opens the CTE list with ``WITH RECURSIVE``, for selects that
    add a recursive CTE.
    """
    base = classified_lines_sql().rstrip()
    if recursive:
        base = base.replace("\nWITH src AS", "\nWITH RECURSIVE src AS", 1)
    return base + "\n" + select.strip() + "\n"
