"""Reference implementations of the queries in plain DuckDB SQL over the feeds.

The statements in `sql/` favour readability over performance, and the tests compare the Spark
jobs against them. A statement declares its dependencies on its first line as `-- uses: a, b`.
"""

from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"
_DEPENDENCY_PREFIX = "-- uses:"


def exists(name: str) -> bool:
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement with all its dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_FOLDER / f"{cte_name}.sql").read_text(encoding="utf-8")
        if sql.startswith(_DEPENDENCY_PREFIX):
            header, sql = sql.split("\n", 1)
            for dependency in header.removeprefix(_DEPENDENCY_PREFIX).split(","):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, f"{cte_name} AS MATERIALIZED (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
