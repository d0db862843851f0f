"""DuckDB reference SQL for the named jobs, used to test them.

Each ``sql/<job>.sql`` file states in plain SQL what one job returns, over the
tables registered as views under their own names (``sighting_reports``,
``label_orders``, ``state_cohorts``).  The files may use the stage relations
``typed``, ``clean``, ``dated`` and ``raw_repaired`` defined in
``sql/_stages.sql``; ``reference_sql`` prepends those definitions.
"""

from __future__ import annotations

from importlib import resources

_SQL_PACKAGE = "reportlens.plans"


def _read(name: str) -> str:
    return resources.files(_SQL_PACKAGE).joinpath("sql", name).read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    folder = resources.files(_SQL_PACKAGE).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and not p.name.startswith("_"))


def reference_sql(name: str) -> str:
    """Complete DuckDB statement for job ``name``."""
    stages = _read("_stages.sql")
    body = _read(f"{name}.sql").strip().rstrip(";")
    return f"WITH {_strip_comments(stages)}\nSELECT * FROM (\n{body}\n) AS result"


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
