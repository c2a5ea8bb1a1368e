"""What the queries return, stated a second time in plain DuckDB SQL. The tests compare the two.

Each file holds one SELECT over the input tables and over other files, which it names on a line `-- uses: a, b`.
A name in braces stands for that whole statement, so that it can be run over other input.
"""

import re
from functools import cache
from importlib.resources import files


@cache
def _read_sql_scripts() -> dict[str, str]:
    scripts = (path for path in files(__name__).iterdir() if path.name.endswith(".sql"))
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for path in scripts
    }


def names() -> list[str]:
    """The names of all statements."""
    return sorted(_read_sql_scripts())


def _resolve_dependencies(name: str) -> list[str]:
    """A statement and all that it builds on, each after those it uses."""
    used = [
        other
        for line in re.findall(r"-- uses: (.+)", _read_sql_scripts()[name])
        for other in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [*(step for other in used for step in _resolve_dependencies(other)), name]
        )
    )


def build_statement(name: str) -> str:
    """A statement that needs only the input tables, as views under their own names."""
    steps = ",\n".join(
        f"{step} AS (\n{_read_sql_scripts()[step]})"
        for step in _resolve_dependencies(name)
    )
    return re.sub(
        r"\{([a-z_]+)\}",
        lambda nested: build_statement(nested[1]),
        f"WITH {steps}\nSELECT * FROM {name}",
    )
