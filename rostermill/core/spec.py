"""Table schema and constraint definitions."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and the constraints enforced at load time, since Parquet enforces none.

    Attributes:
        columns: mapping of column name to Spark SQL type, in storage order.
        key: the primary key.
        unique: the natural key that identifies a row in source systems. If set, the primary key
            is a single surrogate id generated at load time.
        required: non-nullable columns, in addition to the primary and natural key columns.
        foreign_keys: mapping of column to parent table; the parent's key has the same name.
        defaults: default values for columns missing from older versions of the table.
        loosely_typed: integer columns that sources may also send as strings or fractional numbers.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    foreign_keys: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, object] = field(default_factory=dict)
    loosely_typed: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def sent_columns(self) -> list[str]:
        """The columns an input batch must provide: all except a generated surrogate key."""
        generated_columns = self.key if self.unique else ()
        return [name for name in self.columns if name not in generated_columns]

    def is_required(self, column: str) -> bool:
        """Return whether the column is non-nullable."""
        return column in (*self.key, *self.unique, *self.required)

    def with_columns(self, **columns: str) -> "TableSpec":
        """Return a copy of the spec with additional columns that default to null when missing."""
        defaults = {**self.defaults, **dict.fromkeys(columns)}
        return replace(self, columns={**self.columns, **columns}, defaults=defaults)
