"""Table specs defining each feed's file location, CSV format and merge strategy."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

from starmill.declarations import read_config
from starmill.landing.lake import table_folder
from starmill.sources.csv_blocks import CsvFormat

DEFAULT_CONFIG = Path(__file__).with_name("tables.toml")


@dataclass(frozen=True)
class TableSpec:
    """Ingestion configuration for one feed.

    With `load_mode` "upsert", the last record per `primary_key` is kept. With "replace", a load overwrites all
    existing rows that match its `replace_keys`. `partition` is an integer SQL expression over those keys,
    such as `pmod(xxhash64(userId), 1024)`; when set, a merge rewrites only the affected partitions.
    A feed marked `regular`, as defined in `sources.csv_regular`, is read with Spark's native CSV reader.
    """

    name: str
    folder: str
    primary_key: Sequence[str] = ()
    filename_glob: str = "*.csv"
    encoding: str = "utf-8"
    delimiter: str = ","
    skiprows: int = 0
    target_table: str | None = None
    load_mode: str = "upsert"
    replace_keys: Sequence[str] = ()
    partition: str | None = None
    regular: bool = False
    max_record_bytes: int = CsvFormat.max_record_bytes
    max_headings: int = CsvFormat.max_headings

    def __post_init__(self):
        if self.load_mode not in ("upsert", "replace"):
            raise ValueError(
                f"{self.name}: load_mode is 'upsert' or 'replace', not {self.load_mode!r}"
            )
        if not self.keys or isinstance(self.keys, str):
            raise ValueError(
                f"{self.name}: {self.load_mode} needs a list of key columns"
            )

    @property
    def keys(self) -> Sequence[str]:
        return self.replace_keys if self.load_mode == "replace" else self.primary_key

    @property
    def target(self) -> str:
        return self.target_table or self.name

    @property
    def format(self) -> CsvFormat:
        limits = {
            "max_record_bytes": self.max_record_bytes,
            "max_headings": self.max_headings,
        }
        return CsvFormat(
            self.encoding, self.delimiter, skip_lines=self.skiprows, **limits
        )


class Specs(dict[str, TableSpec]):
    """Table specs keyed by feed name."""

    def __missing__(self, name: str) -> TableSpec:
        raise KeyError(
            f"unknown table {name!r}; the configured ones are {sorted(self)}"
        )

    def chosen(self, names: Sequence[str] | None) -> list[TableSpec]:
        """Return the named specs, or all specs if no names are given."""
        return [self[name] for name in names or self]

    def find(self, namespace: str, table: str) -> TableSpec | None:
        """Return the spec that reads this table's folder, if any."""
        return next(
            (
                spec
                for spec in self.values()
                if spec.folder == table_folder(namespace, table)
            ),
            None,
        )


def parse_specs(config: Mapping) -> Specs:
    """Parse specs from a mapping with `tables` and optional `defaults`.

    `rowskip` is an alias for `skiprows`. `chunksize` is accepted but ignored, since Spark handles partitioning.
    """
    if "tables" not in config:
        raise ValueError("the configuration has no 'tables'")

    def normalize_options(options: Mapping) -> dict:
        return {
            "skiprows" if key == "rowskip" else key: value
            for key, value in options.items()
            if key != "chunksize"
        }

    defaults = normalize_options(config.get("defaults") or {})
    return Specs(
        {
            name: TableSpec(name, **(defaults | normalize_options(overrides)))
            for name, overrides in config["tables"].items()
        }
    )


def load_specs(path: Path | str = DEFAULT_CONFIG) -> Specs:
    """Load specs from a TOML file, or from a YAML file if PyYAML is installed."""
    return parse_specs(read_config(path))
