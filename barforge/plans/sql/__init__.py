"""Reference SQL (DuckDB dialect) that states what several jobs return.

Each ``<job>.sql`` file is a complete statement over the landed tables,
registered as views under their table names.  Shared steps live in
``_<step>.sql`` files holding one common table expression each and are
pulled in with an ``@step@`` marker.  Tests compare the Spark jobs with
these statements.
"""

from __future__ import annotations

import os
import re

_HERE = os.path.dirname(os.path.abspath(__file__))
_MARKER = re.compile(r"@([a-z_]+)@")
_JOB_MARKER = re.compile(r"@job:([a-z_]+)@")


def _read(name: str) -> str:
    with open(os.path.join(_HERE, name), encoding="utf-8") as fh:
        return fh.read().strip()


def statement(job: str) -> str:
    """The reference statement of a job, with shared steps expanded.

    ``@job:<name>@`` embeds another job's whole statement (for use inside
    parentheses); ``@<step>@`` inserts a shared common table expression.
    """
    text = _read(f"{job}.sql")
    while True:
        found = _JOB_MARKER.search(text)
        if not found:
            break
        text = text.replace(found.group(0), statement(found.group(1)))
    while True:
        found = _MARKER.search(text)
        if not found:
            return text
        part = found.group(1)
        text = text.replace(f"@{part}@", _read(f"_{part}.sql"))


def jobs() -> list[str]:
    """Names of the jobs that have a reference statement."""
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql") and not f.startswith("_"))
