"""Reference SQL definitions of job outputs, stored in ``sql`` folders next to the job code.

The queries target DuckDB and favour clarity over scalability. Tests compare each job's output with its reference
query. A query reads input tables by name and can reference another query's result as ``{name}``.
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

_PACKAGES = ("lanecast.plans", "lanecast.streaming")
_QUERY_REFERENCE_PATTERN = re.compile(r"\{([a-z_]+)\}")


def _find_sql_file(name: str) -> Traversable | None:
    candidates = (files(package) / "sql" / f"{name}.sql" for package in _PACKAGES)
    return next((candidate for candidate in candidates if candidate.is_file()), None)


def has_sql_definition(name: str) -> bool:
    """Return whether the result has a SQL definition. Trained models and estimates cannot be expressed in SQL."""
    return _find_sql_file(name) is not None


def load_sql_definition(name: str) -> str:
    """Return a self-contained query for the named result, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> str:
        if cte_name not in ctes:
            ctes[cte_name] = _QUERY_REFERENCE_PATTERN.sub(
                lambda match: add_cte(match[1]),
                _find_sql_file(cte_name).read_text(encoding="utf-8"),
            )
        return cte_name

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
