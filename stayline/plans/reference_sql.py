"""Reference SQL for the deterministic jobs, as an independent statement of their results.

Each ``sql/<job>.sql`` file is written for DuckDB over views named after the
raw tables.  A first line ``-- with: a, b`` names shared CTE files to put in
front; a body starting with a comma continues that CTE list.  ``lifecycle`` in
that line stands for tables that the caller provides: ``scoped`` members,
``contracts``, ``spells``, ``outcomes``, ``visits``, ``recent_visits`` and
``kpis``.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")
SHARED = {"sample_base", "feature_base", "score_base",
          "scoring_spine_base", "drift_base"}


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def _bases(text: str) -> list[str]:
    first = text.partition("\n")[0]
    return [b.strip() for b in first.removeprefix("-- with:").split(",")] if first.startswith("-- with:") else []


def reads_lifecycle(job: str) -> bool:
    """Whether a job's SQL needs the lifecycle tables beside the raw ones."""
    return "lifecycle" in _bases(_read(job))


def reference_sql(job: str) -> str:
    text = _read(job)
    body = _strip_comments(text).strip()
    ctes = [_strip_comments(_read(b)).strip() for b in _bases(text) if b != "lifecycle"]
    if body.startswith(","):
        ctes.append(body.removeprefix(",").lstrip())
        return "WITH " + ",\n".join(ctes)
    return f"WITH {',\n'.join(ctes)}\n{body}" if ctes else body


def available_jobs() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR)
                  if f.endswith(".sql") and f[:-4] not in SHARED)
