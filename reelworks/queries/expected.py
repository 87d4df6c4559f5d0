"""Reference DuckDB SQL used to independently verify the results of the named queries.

Each ``sql/<query>.sql`` file holds one query. It can read the tables in the data directory and the
CTEs in ``sql/shared/``, which define steps common to many queries.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def load_expected_sql() -> dict[str, str]:
    """Return the available reference queries as self-contained SQL statements, keyed by query name."""
    return {
        name: prepend_shared_ctes(statement)
        for name, statement in _read_sql_files(_SQL_DIR).items()
    }


def prepend_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs that ``statement`` depends on, in dependency order."""
    shared_sql = _read_sql_files(_SQL_DIR / "shared")
    required_ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            if name in shared_sql and name not in required_ctes:
                collect_dependencies(shared_sql[name])
                required_ctes[name] = f"{name} AS (\n{shared_sql[name]})"

    collect_dependencies(statement)
    return (
        f"WITH {', '.join(required_ctes.values())}\nSELECT * FROM (\n{statement})"
        if required_ctes
        else statement
    )


def _read_sql_files(directory) -> dict[str, str]:
    sql_files = sorted(
        (file for file in directory.iterdir() if file.name.endswith(".sql")),
        key=lambda file: file.name,
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }
