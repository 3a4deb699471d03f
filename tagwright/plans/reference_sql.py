"""Reference SQL stating what several jobs return, for DuckDB.

Each ``sql/<job>.sql`` file is one query over the source tables registered as
views under their names (question_posts, tag_requests, ...).  Tests run them in
DuckDB and compare the results with the Spark jobs of the same name.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def load(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


ORACLES: dict[str, str] = {n: load(n) for n in names()}
