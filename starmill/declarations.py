"""Load seed and column test declarations from TOML or YAML, so adding one needs no code change.

    [[seeds]]
    name = "product"
    config = { schema = "production", column_types = { productid = "integer", name = "varchar" } }
    columns = [{ name = "productid", tests = ["unique", "not_null"] }]

`models` use the same format, without column types. Other keys, such as descriptions, are ignored.
"""

from __future__ import annotations

import re
import tomllib
from collections.abc import Mapping
from pathlib import Path
from typing import NamedTuple

from starmill.functions.names import quoted
from starmill.quality.checks import NOT_NULL, UNIQUE, ColumnTests
from starmill.sources.seeds import Seed

try:
    import yaml
except ImportError:
    yaml = None

_DEFAULT_SCHEMAS = {"seeds": "seeds", "models": "marts"}
# SQL type names that Spark lacks or treats as a narrower type. Other names are passed through to Spark.
_TYPES = {
    "varchar": "string",
    "text": "string",
    "numeric": "decimal(19,4)",
    "float": "double",
    "serial": "bigint",
    "timestamp": "timestamp_ntz",
    "timestamptz": "timestamp_ltz",
}


class Declarations(NamedTuple):
    """Seeds keyed by name and column tests keyed by (schema, table)."""

    seeds: dict[str, Seed]
    tests: dict[tuple[str, str], ColumnTests]


def read_config(path: Path | str) -> Mapping:
    """Parse a TOML or YAML config file. YAML requires PyYAML."""
    text = Path(path).read_text(encoding="utf-8")
    if Path(path).suffix == ".toml":
        return tomllib.loads(text)
    if yaml is None:
        raise ImportError(f"reading {path} needs PyYAML; install it or use TOML")
    return yaml.safe_load(text) or {}


def load_declarations(path: Path | str) -> Declarations:
    """Load declarations from a file, or recursively from all `.toml`, `.yml` and `.yaml` files in a folder."""
    path = Path(path)
    files = [
        file
        for file in sorted(path.rglob("*"))
        if file.suffix in (".toml", ".yml", ".yaml")
    ]
    declarations = Declarations({}, {})
    for config in map(read_config, files if path.is_dir() else [path]):
        for section, default_schema in _DEFAULT_SCHEMAS.items():
            for entry in config.get(section) or []:
                settings = entry.get("config") or {}
                schema = settings.get("schema", default_schema).strip()
                if section == "seeds":
                    declarations.seeds[entry["name"]] = _parse_seed(
                        entry["name"], schema, settings
                    )
                if (tests := _parse_column_tests(entry)).listed():
                    declarations.tests[schema, entry["name"]] = tests
    return declarations


def _parse_seed(name: str, schema: str, settings: Mapping) -> Seed:
    if not (declared_types := settings.get("column_types")):
        raise ValueError(f"the seed {name} declares no column_types")
    types = {
        column: re.sub(r"(?<=varchar)\(\d+\)", "", dtype.lower())
        for column, dtype in declared_types.items()
    }
    columns_ddl = ", ".join(
        f"{quoted(column)} {_TYPES.get(dtype, dtype)}"
        for column, dtype in types.items()
    )
    return Seed(schema, columns_ddl, settings.get("regular", False))


def _parse_column_tests(entry: Mapping) -> ColumnTests:
    tests = [
        (column["name"], test)
        for column in entry.get("columns") or []
        for test in column.get("tests") or []
    ]
    if unknown := [test for _, test in tests if test not in (NOT_NULL, UNIQUE)]:
        raise ValueError(f"{entry['name']} declares unknown tests {unknown}")
    return ColumnTests(
        **{
            kind: [name for name, test in tests if test == kind]
            for kind in (NOT_NULL, UNIQUE)
        }
    )
