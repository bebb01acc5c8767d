"""DuckDB statements that state what some jobs return, used to test them.

Each ``<job>.sql`` file reads the input tables as views named after them and
returns the job's rows at the default clock (2025-05-01 00:00 UTC).
"""

from __future__ import annotations

from importlib import resources


def _files() -> dict[str, str]:
    return {f.name[:-4]: f.read_text() for f in resources.files(__name__).iterdir()
            if f.name.endswith(".sql")}


def _needs(text: str) -> list[str]:
    first = text.splitlines()[0] if text else ""
    if first.startswith("-- needs:"):
        return [n.strip() for n in first[len("-- needs:"):].split(",") if n.strip()]
    return []


def _body(text: str) -> str:
    lines = [ln for ln in text.splitlines() if not ln.startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def compose(name: str, files: dict[str, str] | None = None) -> str:
    """The statement for ``name`` with the statements it builds on inlined as CTEs."""
    files = files or _files()
    order: list[str] = []

    def visit(n):
        for d in _needs(files[n]):
            visit(d)
        if n not in order:
            order.append(n)

    visit(name)
    deps = order[:-1]
    body = _body(files[name])
    if not deps:
        return body
    # Dependencies come in build order, each as a CTE holding its own statement.
    ctes = ",\n".join(f"{d} AS (\n{_body(files[d])}\n)" for d in deps)
    if body.upper().startswith("WITH "):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def duckdb_statements() -> dict[str, str]:
    files = _files()
    return {name: compose(name, files) for name in files}
