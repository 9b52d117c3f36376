"""Reference SQL for DuckDB that states independently what a job returns.

Each ``sql/<job>.sql`` file computes the same result as the dataset job of that name, over
the dataset's tables registered as views under their own names. The tests run both and
compare them; only jobs whose result is fully determined by their input have one.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Map of job name to its reference SQL text."""
    folder = resources.files("impressionist.plans").joinpath("sql")
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
