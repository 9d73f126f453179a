"""DuckDB statements that state what some queries return, used to test them.

Each ``<query>.sql`` file holds one SELECT over the stored tables, registered
as views under their names. ``{WS}`` stands for a string literal of every
Unicode white-space character the jobs strip.
"""

from __future__ import annotations

from importlib import resources

from gagetrail.functions.readings import PLAIN_DECIMAL
from gagetrail.functions.text import WHITESPACE


def _literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL, for every statement shipped with the package."""
    out = {}
    for entry in sorted(resources.files(__name__).iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql") and not entry.name.startswith("_"):
            out[entry.name[:-4]] = render(entry.read_text(encoding="utf-8"))
    return out


def render(sql: str) -> str:
    """Fill in the shared fragments of a statement.

    A leading line ``-- use NAME=OTHER`` makes ``{NAME}`` stand for the
    fragment ``OTHER`` in this statement, so one chain of fragments can read
    another source.
    """
    overrides = {}
    for line in sql.splitlines():
        if line.startswith("-- use ") and "=" in line:
            name, other = line[len("-- use "):].split("=", 1)
            overrides[name.strip()] = "{" + other.strip() + "}"
    fragments = {
        "WS": _literal(WHITESPACE),
        "NUM": PLAIN_DECIMAL.strip("^$"),
    }
    for entry in resources.files(__name__).iterdir():
        if entry.name.startswith("_") and entry.name.endswith(".sql"):
            fragments[entry.name[1:-4].upper()] = entry.read_text(encoding="utf-8")
    for _ in range(4):
        for k, v in overrides.items():
            sql = sql.replace("{" + k + "}", v)
        for k, v in fragments.items():
            sql = sql.replace("{" + k + "}", v)
    return sql
