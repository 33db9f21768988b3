"""Reference implementations of the jobs, in DuckDB SQL over views named after the input tables.

The statements apply the rules step by step, without the optimizations that make the jobs scale,
so the tests use them as an independent check. In a statement, `${name}` references the statement
of that name, and `${name with a=b}` does the same with `b` substituted for every `${a}`.
"""

import re
from collections.abc import Mapping
from pathlib import Path

STATEMENT_FILES = {
    path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")
}
_PLACEHOLDER_PATTERN = re.compile(r"\$\{(\w+)(?: with (\w+)=([^}]+))?\}")


def render_statement(name: str, **overrides: str) -> str:
    """Render the statement `name`. Each override is either SQL or the name of another statement."""
    return expand_ctes(STATEMENT_FILES[name].read_text(), overrides)


def expand_ctes(sql: str, overrides: Mapping[str, str] | None = None) -> str:
    """Return `sql` with the statements it references prepended as common table expressions."""
    overrides = overrides or {}
    ctes: dict[str, str] = {}

    def resolve_placeholder(placeholder: re.Match) -> str:
        name, override_name, override_value = placeholder.groups()
        if override_name:
            return f"({render_statement(name, **{**overrides, override_name: override_value})})"
        if name not in ctes:
            text = overrides.get(name, name)
            text = STATEMENT_FILES[text].read_text() if text.isidentifier() else text
            ctes[name] = _PLACEHOLDER_PATTERN.sub(resolve_placeholder, text)
        return name

    body = _PLACEHOLDER_PATTERN.sub(resolve_placeholder, sql)
    if not ctes:
        return body
    cte_definitions = ",\n".join(
        f"{name} AS (\n{text}\n)" for name, text in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{body}\n)"
