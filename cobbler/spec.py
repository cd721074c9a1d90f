"""Frozen descriptions of tables, keys and rules.

A model is data: every operator in the package reads these specs instead of
hard-coding a table, so one implementation of "find duplicate keys" or
"label a row" serves all thirteen tables.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Col:
    """One model column.

    ``type`` is a Spark SQL type string. ``width`` is the byte limit of a text
    column. ``reads`` names the raw type the column is fed from when it differs
    from ``type`` (for example ``"bigint"`` for ids stored as 32-bit ints, or
    ``"string"`` for money typed as text); such columns can carry type
    violations.
    """

    name: str
    type: str
    nullable: bool = False
    width: int | None = None
    reads: str | None = None

    @property
    def is_text(self) -> bool:
        return self.type == "string"


@dataclass(frozen=True)
class Check:
    """A CHECK rule: ``test(as_of)`` is the predicate that must not be FALSE.

    ``sql`` is the predicate as text, for checks that are stored with their table.
    """

    name: str
    table: str
    column: str
    test: Callable[[Column], Column]
    text: str
    sql: str | None = None


def sql_check(name: str, table: str, predicate: str) -> Check:
    """A check given as a SQL predicate over the columns of ``table``, such as ``quantity > 0``."""
    return Check(name, table, "", lambda as_of: F.expr(predicate), predicate, predicate)


@dataclass(frozen=True)
class ForeignKey:
    """Child columns that must name an existing parent key (NULL parts pass)."""

    name: str
    child: str
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]


@dataclass(frozen=True)
class Table:
    """A model table: columns in final order, primary key and load level.

    ``source`` is the raw feed the table is conformed from and ``lookup`` the
    list name when several small tables share one raw feed.
    """

    name: str
    columns: tuple[Col, ...]
    key: tuple[str, ...]
    pk: str
    level: int
    source: str
    lookup: str | None = None
    source_columns: dict[str, str] = field(default_factory=dict)
    checks: tuple[Check, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()

    def col(self, name: str) -> Col:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def required(self) -> list[Col]:
        return [c for c in self.columns if not c.nullable]

    @property
    def text(self) -> list[Col]:
        return [c for c in self.columns if c.is_text]

    @property
    def parsed(self) -> list[Col]:
        return [c for c in self.columns if c.reads is not None]

    def with_constraint(self, rule: Check | ForeignKey) -> "Table":
        """A copy of the spec that also carries ``rule``."""
        if isinstance(rule, Check):
            if any(c.name == rule.name for c in self.checks):
                raise ValueError(f"{self.name} already has {rule.name}")
            return replace(self, checks=self.checks + (rule,))
        if any(f.name == rule.name for f in self.foreign_keys):
            raise ValueError(f"{self.name} already has {rule.name}")
        return replace(self, foreign_keys=self.foreign_keys + (rule,))

    def without_columns(self, names: tuple[str, ...]) -> "Table":
        return replace(self, columns=tuple(c for c in self.columns if c.name not in names))

    def with_column(self, col: Col) -> "Table":
        if col.name in self.names:
            raise ValueError(f"{self.name} already has column {col.name}")
        return replace(self, columns=self.columns + (col,))
