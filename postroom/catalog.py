"""Registry of named queries, with reference SQL for those that have exact results.

A named query is a public function `(spark, folder) -> DataFrame` in a package's `queries` module.
If it can be expressed in SQL, its reference definition is the DuckDB SQL file of the same name in
that package's `sql` directory. In those files, `$name` expands to the named file as a subquery.
"""

import inspect
from collections.abc import Callable
from functools import cache
from importlib import import_module, resources
from string import Template

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

PACKAGES = (
    "sources",
    "functions",
    "operators",
    "reports",
    "graph",
    "models",
    "plans",
    "streaming",
)


def get_named_queries() -> dict[str, Query]:
    """Return all named queries, keyed by name."""
    modules = (import_module(f"postroom.{package}.queries") for package in PACKAGES)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


@cache
def _load_sql_templates() -> dict[str, Template]:
    sql_dirs = (resources.files(f"postroom.{package}") / "sql" for package in PACKAGES)
    return {
        file.name.removesuffix(".sql"): Template(file.read_text(encoding="utf-8"))
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
    }


def render_sql(name: str) -> str:
    """Render the named SQL template as a self-contained statement with its subqueries inlined."""
    template = _load_sql_templates()[name]
    subqueries = {ref: f"(\n{render_sql(ref)})" for ref in template.get_identifiers()}
    return template.safe_substitute(subqueries)


def get_sql_definitions() -> dict[str, str]:
    """Return the rendered SQL for each named query that has a definition, keyed by name."""
    return {
        name: render_sql(name)
        for name in get_named_queries()
        if name in _load_sql_templates()
    }
