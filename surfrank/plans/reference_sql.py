"""DuckDB statements that state exactly what some jobs return, used to test them.

Each ``<job>.sql`` file beside the job modules reads the source tables registered as views
under their own names (``accounts``, ``follows``, ``lineitem``, ...). Iterative jobs are
unrolled into one materialised CTE per step.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """``{job name: DuckDB SQL}`` for every job that has a reference statement."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
