"""Independent reference implementations of the queries in DuckDB SQL over the landing tables.

Each `<name>.sql` holds one SELECT and may reference other files as tables. A file that reads from
`input` takes a table argument, as in `FROM parsed_figures(income_rows)`. The `{space}` placeholder
expands to the whitespace characters.
"""

import re
from importlib import resources

from comarca.functions.text import WHITESPACE_CHARS

_SQL_FILES = resources.files(__name__)
_TABLE_REF_PATTERN = re.compile(r"\b(FROM|JOIN|UNPIVOT) ((?:\w+\()+\w+\)+|\w+)")
_WHITESPACE_SQL = " || ".join(f"chr({ord(char)})" for char in WHITESPACE_CHARS)


def has_statement(name: str) -> bool:
    """Return whether a SQL file exists for `name`."""
    return _SQL_FILES.joinpath(f"{name}.sql").is_file()


def build_statement(name: str) -> str:
    """Build the SQL for `name`, including its dependencies as common table expressions (CTEs)."""
    ctes: dict[str, str] = {}
    _add_cte(name, ctes)
    definitions = ",\n".join(f'"{table}" AS (\n{sql})' for table, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM {name}".replace(
        "{space}", f"({_WHITESPACE_SQL})"
    )


def _add_cte(table: str, ctes: dict[str, str]) -> None:
    """Add `table` to `ctes` after recursively adding its dependencies."""
    name, _, argument = table.removesuffix(")").partition("(")
    if table in ctes or not has_statement(name):
        return

    def resolve_table_ref(match: re.Match[str]) -> str:
        keyword, table_ref = match.groups()
        extra_parens = ")" * (table_ref.count(")") - table_ref.count("("))
        table_ref = table_ref.removesuffix(extra_parens)
        _add_cte(table_ref, ctes)
        return f'{keyword} "{table_ref}"{extra_parens}'

    sql = _SQL_FILES.joinpath(f"{name}.sql").read_text(encoding="utf-8")
    ctes[table] = _TABLE_REF_PATTERN.sub(
        resolve_table_ref, re.sub(r"\binput\b", argument, sql)
    )
