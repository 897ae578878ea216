"""Reference SQL (DuckDB dialect) stating what each job returns.

Each ``<name>.sql`` file beside the jobs is a direct statement of one job's
result over views named after the log tables (txn_log, flag_log,
store_changelog, buffer_log, commit_log). The tests run it in DuckDB and
compare it with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def load_all() -> dict[str, str]:
    """All reference SQL, keyed by job name."""
    return {p.name[:-4]: p.read_text()
            for p in sorted(resources.files(__package__).iterdir(), key=lambda p: p.name)
            if p.name.endswith(".sql")}
