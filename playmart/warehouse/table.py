"""Table definitions: schema, constraints and physical layout."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


@dataclass(frozen=True, eq=False)
class Table:
    """The definition of a warehouse table.

    Attributes:
        name: The table name used in SQL queries.
        columns: Column names and SQL types, in order.
        required: Non-nullable columns. A null in any of them fails the whole load.
        key: The primary key column. It is declared and audited, not enforced.
        generated_key: Whether the warehouse generates a surrogate key when the input has no key.
        distributed_by: The bucketing column. Rows with equal values share a bucket, so that two
            tables bucketed the same way join without a shuffle.
        sorted_by: Files are sorted by this column, so that range filters skip most of them.
        partitioned_by: Date or integer partition columns, with one folder per value. Partitions
            can be read and overwritten independently.
        replicated: Whether joins should broadcast the table while it is small.
        keeps_arrival_order: Whether rows are written in input order, without a shuffle.
    """

    name: str
    columns: Mapping[str, str]
    required: tuple[str, ...] = ()
    key: str | None = None
    generated_key: bool = False
    distributed_by: str | None = None
    sorted_by: str | None = None
    partitioned_by: tuple[str, ...] = ()
    replicated: bool = False
    keeps_arrival_order: bool = False

    def __post_init__(self):
        referenced_columns = {
            self.key,
            self.distributed_by,
            self.sorted_by,
            *self.required,
        } - {None}
        if unknown_columns := referenced_columns - set(self.columns):
            raise ValueError(
                f"{self.name} has no column {', '.join(sorted(unknown_columns))}"
            )
        if any(
            self.columns.get(name) not in ("date", "int")
            for name in self.partitioned_by
        ):
            raise ValueError(
                f"{self.name} may only be partitioned by its date and int columns"
            )

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def supplied(self) -> list[str]:
        """The columns that an insert supplies: all except a generated key."""
        return [
            name
            for name in self.columns
            if not (self.generated_key and name == self.key)
        ]

    @property
    def required_supplied(self) -> list[str]:
        """The non-nullable columns that an insert supplies."""
        return [name for name in self.supplied if name in self.required]

    @property
    def properties(self) -> dict[str, str]:
        """The constraints and layout as table properties, for users browsing the catalog."""
        properties = {
            "key": self.key,
            "required": ",".join(self.required),
            "distributed_by": self.distributed_by,
            "sorted_by": self.sorted_by,
            "replicated": "true" if self.replicated else None,
        }
        return {
            f"playmart.{name}": value for name, value in properties.items() if value
        }

    def arrange(self, df: DataFrame, num_buckets: int) -> DataFrame:
        """Repartition ``df`` so that the write produces few, evenly sized files.

        Rebalancing sends each bucket or table partition to one task, but splits skewed ones.
        """
        if self.keeps_arrival_order:
            return df
        if self.distributed_by:
            return df.hint("rebalance", num_buckets, self.distributed_by)
        if self.sorted_by:
            # The hash breaks ties, so that a skewed value is spread across several files.
            return df.orderBy(
                *self.partitioned_by, self.sorted_by, xxhash64(*df.columns)
            )
        return df.hint("rebalance", *self.partitioned_by)
