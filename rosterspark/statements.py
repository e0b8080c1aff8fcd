"""Reference SQL in DuckDB's dialect, used to verify the results of the Spark queries.

Each statement is in the ``sql`` folder next to its query and is written for clarity, not scale.
A ``-- uses: a, b`` line declares dependencies on statements ``a`` and ``b``, included as CTEs.
"""

import re
from functools import cache
from importlib.resources import files

_PACKAGES = ("plans", "jobs", "streaming")
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _texts() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _PACKAGES
        for file in files(__package__).joinpath(package, "sql").iterdir()
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order, followed by ``name``."""
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_texts()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    resolved
                    for dep in direct_deps
                    for resolved in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )


def has_statement(name: str) -> bool:
    return name in _texts()


def build_statement(name: str) -> str:
    """Build a self-contained ``SELECT`` over views named after the input tables."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_texts()[dep]})" for dep in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
