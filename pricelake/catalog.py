"""The nine-table catalogue as one immutable value.

History is append-only and the largest table, so a catalogue remembers which
stored history parts it already holds (``history_parts``) and which history
rows are new (``history_appended``). Writing such a catalogue stores only the
new rows and lists the earlier parts beside them, instead of copying all of
history into every version.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

TABLES = (
    "supermarkets",
    "categories",
    "products",
    "quantity_types",
    "units",
    "availability_statuses",
    "currencies",
    "store_products",
    "product_availability_history",
)


@dataclass(frozen=True)
class Catalog:
    """Dimensions, current offers and change history, each a DataFrame."""

    supermarkets: DataFrame
    categories: DataFrame
    products: DataFrame
    quantity_types: DataFrame
    units: DataFrame
    availability_statuses: DataFrame
    currencies: DataFrame
    store_products: DataFrame
    product_availability_history: DataFrame
    history_parts: tuple[str, ...] = ()
    history_appended: DataFrame | None = None

    def table(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise KeyError(f"unknown catalogue table {name!r}")
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLES}

    def with_tables(self, **changed: DataFrame) -> "Catalog":
        """A copy with some tables replaced; a replaced history is no longer an append."""
        if "product_availability_history" in changed:
            changed = {**changed, "history_parts": (), "history_appended": None}
        return replace(self, **changed)

    def append_history(self, rows: DataFrame) -> "Catalog":
        """A copy whose history has ``rows`` added after the rows it already holds."""
        appended = rows if self.history_appended is None else self.history_appended.unionByName(rows)
        return replace(
            self,
            product_availability_history=self.product_availability_history.unionByName(rows),
            history_appended=appended,
        )

    def register_views(self) -> None:
        """Expose the tables to SQL under their own names."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)

    @property
    def history(self) -> DataFrame:
        return self.product_availability_history
