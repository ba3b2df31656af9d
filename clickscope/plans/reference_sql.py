"""Reference SQL for the jobs, written independently of their DataFrame code.

Each ``<query>.sql`` file beside a job module states in plain SQL (DuckDB
dialect, raw tables as views named like the tables) what the job with its
default parameters returns.  Tests run both and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

_FOLDERS = [Path(__file__).parent, Path(__file__).parent.parent / "streaming"]


def reference_sql() -> dict[str, str]:
    """Query name to SQL text, for every job that has a reference statement."""
    out = {}
    for folder in _FOLDERS:
        for f in sorted(folder.glob("*.sql")):
            out[f.stem] = f.read_text()
    return out
