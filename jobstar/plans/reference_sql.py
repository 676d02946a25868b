"""Reference SQL (DuckDB dialect) stating what many jobs return.

Each ``sql/<job>.sql`` file computes one job's result directly from the
staged tables (``job_postings``, ``posting_revisions``), registered under
their names. Statements may read the shared definitions: ``facts`` (fact
rows without dimension keys, ``sql/_facts.sql``), ``events`` (staged rows
and revisions in one table, ``sql/_events.sql``) and the ranked dimensions
and keyed ``fact`` of ``sql/_warehouse.sql``. Tests run these on DuckDB and
compare with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files("jobstar.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8").strip().rstrip(";")


def available() -> list[str]:
    folder = resources.files("jobstar.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and not p.name.startswith("_"))


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def statement(name: str) -> str:
    """The complete statement for job ``name``, with the shared definitions it may use placed in front."""
    body = _read(name)
    shared = (
        f"facts AS ({_strip_comments(_read('_facts'))}), events AS ({_strip_comments(_read('_events'))}), "
        f"{_strip_comments(_read('_warehouse'))}"
    )
    if body.upper().startswith("WITH "):
        return f"WITH {shared}, {body[5:]}"
    return f"WITH {shared} {body}"
