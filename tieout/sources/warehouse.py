"""Warehouse sources backed by a SQL database or by files."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import timedelta
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tieout.functions.dates import DateRange
from tieout.sources.settings import require_non_blank
from tieout.sources.tables import SCHEMAS

_FACT_GRAIN = (
    "fact_date, hotel_key, enterprise_channel_id, enterprise_sub_channel_id,"
    " site_company_group_id, funding_source"
)
_FACT_AMOUNTS = ("transactions", "room_nights", "revenue", "consumed_revenue")


class Warehouse(Protocol):
    """Interface for reading fact and dimension tables by name, implemented by e.g. ``Tables``."""

    def read(self, table: str) -> DataFrame: ...

    def daily_totals(
        self, dates: DateRange, as_of: DataFrame | None = None
    ) -> Warehouse:
        """Return a view of the warehouse for callers that only sum facts within ``dates``.

        Facts with the same date and IDs may be pre-aggregated. ``as_of`` has a single column of
        cutoff timestamps; facts loaded on opposite sides of a cutoff are never aggregated together.
        """


@dataclass(frozen=True)
class DatabaseSettings:
    """JDBC credentials. ``repr`` omits all fields, since the URL can also contain a password."""

    url: str = field(repr=False)
    user: str = field(repr=False)
    password: str = field(repr=False)

    def __post_init__(self) -> None:
        require_non_blank(
            "database", url=self.url, user=self.user, password=self.password
        )


@dataclass(frozen=True)
class DatabaseWarehouse:
    """A JDBC-backed warehouse. Spark pushes filters and projections down to the database.

    Attributes:
        dates: The date range expected to be queried. Only sets the JDBC partition bounds for the
            fact table; it does not filter rows.
        max_connections: The maximum number of fact table partitions read in parallel.
        relations: Maps logical table names to database table or view names, for tables whose
            names differ.
    """

    spark: SparkSession
    settings: DatabaseSettings
    dates: DateRange | None = None
    max_connections: int = 30
    relations: Mapping[str, str] = field(default_factory=dict)

    def read(self, table: str) -> DataFrame:
        df = self.spark.read.format("jdbc").options(**self._options(table)).load()
        schema = StructType.fromDDL(SCHEMAS[table])
        return df.select(
            [F.col(column.name).cast(column.dataType) for column in schema]
        )

    def daily_totals(
        self, dates: DateRange, as_of: DataFrame | None = None
    ) -> Warehouse:
        """Push fact aggregation down to the database and read only the referenced hotels."""
        facts, hotels = (
            self.relations.get(name, name) for name in ("property_facts", "hotels")
        )
        from_clause = (
            f"FROM {facts} WHERE fact_date BETWEEN '{dates.start}' AND '{dates.end}'"
        )
        group_by = _FACT_GRAIN
        if as_of is not None and (cutoffs := sorted(as_of.distinct().collect())):
            cases = (
                f"WHEN loaded_at <= '{cutoff}' THEN {i}"
                for i, (cutoff,) in enumerate(cutoffs)
            )
            group_by += f", CASE {' '.join(cases)} END"
        sum_exprs = ", ".join(f"SUM({name}) AS {name}" for name in _FACT_AMOUNTS)
        columns = f"{_FACT_GRAIN}, {sum_exprs}, MAX(loaded_at) AS loaded_at"
        hotel_filter = f"hotel_key IN (SELECT hotel_key {from_clause})"
        subqueries = {
            "property_facts": f"(SELECT {columns} {from_clause} GROUP BY {group_by}) daily_totals",
            "hotels": f"(SELECT * FROM {hotels} WHERE {hotel_filter}) used_hotels",
        }
        return replace(self, dates=dates, relations={**self.relations, **subqueries})

    def _options(self, table: str) -> dict[str, str]:
        options = {
            "url": self.settings.url,
            "user": self.settings.user,
            "password": self.settings.password,
            "dbtable": self.relations.get(table, table),
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
        }
        if table == "property_facts" and self.dates:
            options.update(
                partitionColumn="fact_date",
                lowerBound=self.dates.start.isoformat(),
                upperBound=(self.dates.end + timedelta(1)).isoformat(),
                numPartitions=str(self.max_connections),
            )
        return options
