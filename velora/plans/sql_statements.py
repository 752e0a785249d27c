"""DuckDB statements that state what some jobs return, used to test them.

Each ``NAME.sql`` beside this module computes the result of job ``NAME``
over the raw tables (``payments``, ``payments_csv``, ``model_scores``),
registered as views. A first line ``-- uses: a, b`` makes the results of
statements ``a`` and ``b`` available as named subqueries.
"""

from __future__ import annotations

import os
import re

_HERE = os.path.dirname(__file__)
_USES = re.compile(r"^--\s*uses:\s*(.+)$", re.MULTILINE)


def available() -> list[str]:
    """Names of the jobs that have a statement."""
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))


def _raw(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def _deps(name: str, seen: list[str]) -> list[str]:
    for match in _USES.finditer(_raw(name)):
        for dep in (d.strip() for d in match.group(1).split(",")):
            if dep and dep not in seen:
                _deps(dep, seen)
                seen.append(dep)
    return seen


def _body(name: str) -> str:
    lines = [ln for ln in _raw(name).splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def statement(name: str) -> str:
    """The full DuckDB statement for job ``name``, dependencies inlined."""
    deps = _deps(name, [])
    body = _body(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_body(d)}\n)" for d in deps)
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"
