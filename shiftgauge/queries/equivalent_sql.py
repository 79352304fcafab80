"""Independent DuckDB SQL implementations of the queries, used as references in tests.

`sql/<query>.sql` reads the warehouse tables by name. It may also reference the common table
expressions (CTEs) in `sql/shared/`, each named after its file. A `-- with <name>: <sql>` line
overrides a shared CTE, for example to run the same rollup over different facts.

Where SQL cannot express a full result, such as model output, `sql/partial/` covers what it can.
"""

import re
from collections.abc import Mapping
from importlib.resources import files
from importlib.resources.abc import Traversable

_SQL_DIR = files(__package__) / "sql"
_CTE_OVERRIDE_PATTERN = re.compile(r"^-- with (\w+): (.+\n)", re.MULTILINE)


def list_queries_with_sql() -> list[str]:
    return sorted(_read_statements(_SQL_DIR))


def get_equivalent_sql(query_name: str) -> str:
    """Return the query's reference SQL, including the shared CTEs it requires."""
    return prepend_shared_ctes((_SQL_DIR / f"{query_name}.sql").read_text())


def get_partial_sql(name: str) -> str:
    """Return runnable SQL for the exact part of a result, or for an estimate's ground truth."""
    return prepend_shared_ctes((_SQL_DIR / "partial" / f"{name}.sql").read_text())


def prepend_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs that the statement depends on."""
    body = _CTE_OVERRIDE_PATTERN.sub("", statement)
    required_ctes = _resolve_cte_dependencies(
        body,
        _read_statements(_SQL_DIR / "shared")
        | dict(_CTE_OVERRIDE_PATTERN.findall(statement)),
    )
    prefix = ",\n".join(f"{name} AS (\n{sql})" for name, sql in required_ctes.items())
    return f"WITH {prefix}\nSELECT * FROM (\n{body})" if required_ctes else body


def _read_statements(directory: Traversable) -> dict[str, str]:
    sql_files = (file for file in directory.iterdir() if file.name.endswith(".sql"))
    return {file.name.removesuffix(".sql"): file.read_text() for file in sql_files}


def _resolve_cte_dependencies(
    sql: str, shared_ctes: Mapping[str, str]
) -> dict[str, str]:
    """Return the shared CTEs that `sql` references, directly or transitively, dependencies first."""
    required_ctes = {}
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
        if name in shared_ctes:
            required_ctes |= _resolve_cte_dependencies(
                shared_ctes[name], shared_ctes
            ) | {name: shared_ctes[name]}
    return required_ctes
