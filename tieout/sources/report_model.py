"""The reporting API's request model: fields, dimensions, filters and date ranges."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tieout.functions.dates import DateRange

ADDITIVE_FIELDS = ("transactions", "custom_integer_3", "profit", "custom_decimal_4")
AVERAGED_FIELDS = ("rank_avg",)
FIELDS = (*ADDITIVE_FIELDS, *AVERAGED_FIELDS)
DIMENSIONS = (
    "report_date",
    "hotel_id",
    "hotel_chain",
    "hotel_country",
    "channel",
    "placement",
    "sub_placement",
)
OPERATIONS = ("in", "=", "!=")
CONJUNCTION = "AND"

# Publisher-specific field names: (publisher, caller's name, publisher's name).
FIELD_ALIASES = (
    ("hpa", "placement", "search_type"),
    ("hpa", "rank_avg", "true_rank_avg"),
    ("trivago", "rank_avg", "pos_avg"),
)
TO_PUBLISHER = {
    (publisher, caller_name): alias for publisher, caller_name, alias in FIELD_ALIASES
}
TO_CALLER = {
    (publisher, alias): caller_name for publisher, caller_name, alias in FIELD_ALIASES
}


@dataclass(frozen=True)
class Filter:
    """An exact-match filter on a dimension. ``in`` takes a comma-separated list."""

    field: str
    operation: str
    value: str

    def __post_init__(self) -> None:
        if (
            self.field not in DIMENSIONS
            or self.operation not in OPERATIONS
            or self.value is None
        ):
            raise ValueError(f"unsupported filter: {self}")

    def holds(self, column: Column) -> Column:
        """Build the filter predicate for ``column``. Nulls never match, even with ``!=``."""
        if self.operation == "in":
            return column.isin(self.value.split(","))
        return column == self.value if self.operation == "=" else column != self.value


@dataclass(frozen=True)
class Report:
    """A report definition using the caller's field names.

    Leave ``site_id``, ``publisher`` or ``dates`` as None to include all values.
    """

    fields: tuple[str, ...]
    dimensions: tuple[str, ...] = ()
    filters: tuple[Filter, ...] = ()
    site_id: int | None = None
    publisher: str | None = None
    dates: DateRange | None = None

    def __post_init__(self) -> None:
        if not self.fields or not set(self.fields) <= set(FIELDS):
            raise ValueError(f"fields must be among {FIELDS}, got {self.fields}")
        if not set(self.dimensions) <= set(DIMENSIONS):
            raise ValueError(
                f"dimensions must be among {DIMENSIONS}, got {self.dimensions}"
            )
        if len(set(self.columns)) < len(self.columns):
            raise ValueError(f"a column is named twice among {self.columns}")

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.dimensions, *self.fields)

    def publisher_name(self, name: str) -> str:
        """Return the name that this report's publisher uses for a field or dimension."""
        return TO_PUBLISHER.get((self.publisher, name), name)


def translate(
    name: Column, publisher: Column, aliases: dict[tuple[str, str], str]
) -> Column:
    """Map field names using ``TO_PUBLISHER`` or ``TO_CALLER``; unmapped names pass through."""
    cases = [
        F.when((publisher == alias_publisher) & (name == old), new)
        for (alias_publisher, old), new in aliases.items()
    ]
    return F.coalesce(*cases, name)


def feed_cell(name: str) -> Column:
    """Resolve the caller's field ``name`` to the feed column used by each row's publisher."""
    column = F.col(name)
    for (publisher, caller_name), alias in TO_PUBLISHER.items():
        if caller_name == name:
            column = F.when(F.col("publisher") == publisher, F.col(alias)).otherwise(
                column
            )
    return column
