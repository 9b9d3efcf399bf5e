"""Mappings from accounting tags to standard statement lines."""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from pathlib import Path

import yaml
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default unit priority for mappings that do not specify one.
FALLBACK_UNITS = ("USD",)


@dataclass(frozen=True)
class LineMapping:
    """Statement lines in display order, with their (taxonomy, tag) pairs and the units in priority order."""

    tags_by_line: dict[str, tuple[tuple[str, str], ...]]
    unit_priority: tuple[str, ...] = FALLBACK_UNITS

    @property
    def line_names(self) -> list[str]:
        return list(self.tags_by_line)

    def only(self, line_names: Iterable[str]) -> "LineMapping":
        """Return a mapping restricted to the given lines, so scans can skip the other lines' tags."""
        selected_lines = set(line_names)
        filtered_tags = {
            line: tags
            for line, tags in self.tags_by_line.items()
            if line in selected_lines
        }
        return replace(self, tags_by_line=filtered_tags)

    @classmethod
    def from_file(cls, path: str | Path) -> "LineMapping":
        """Load a mapping from a YAML or JSON file with `lines` and an optional `unit_priority`."""
        with open(path, encoding="utf-8") as file:
            config = yaml.safe_load(file)
        try:
            tags_by_line = {
                str(line): tuple(
                    (str(ref["taxonomy"]), str(ref["tag"])) for ref in refs or ()
                )
                for line, refs in config["lines"].items()
            }
        except (AttributeError, KeyError, TypeError) as error:
            raise ValueError(
                f"{path}: `lines` must give each line a list of taxonomy and tag"
            ) from error
        units = config.get("unit_priority")
        if units is not None and not isinstance(units, list):
            raise ValueError(f"{path}: `unit_priority` must be a list")
        return cls(
            tags_by_line, FALLBACK_UNITS if units is None else tuple(map(str, units))
        )


# Standard lines with their us-gaap tags, and the standard units. Tags and units are in priority order.
_STANDARD_TAGS = {
    "revenue": ("Revenues", "SalesRevenueNet"),
    "cogs": ("CostOfRevenue", "CostOfGoodsAndServicesSold"),
    "sga": ("SellingGeneralAndAdministrativeExpense",),
    "da": ("DepreciationDepletionAndAmortization", "DepreciationAndAmortization"),
    "operating_income": ("OperatingIncomeLoss",),
    "net_income": ("NetIncomeLoss",),
    "interest_expense": ("InterestExpense",),
    "income_tax": ("IncomeTaxExpenseBenefit",),
    "capex": (
        "PaymentsToAcquirePropertyPlantAndEquipment",
        "PaymentsToAcquireProductiveAssets",
    ),
    "cash": ("CashAndCashEquivalentsAtCarryingValue",),
    "total_debt": ("DebtCurrent", "LongTermDebtCurrent", "LongTermDebtNoncurrent"),
}
STANDARD_UNITS = ("USD", "USD/shares", "shares")

DEFAULT_MAPPING = LineMapping(
    {
        line: tuple(("us-gaap", tag) for tag in tags)
        for line, tags in _STANDARD_TAGS.items()
    },
    STANDARD_UNITS,
)


def explode_mapping_rules(mapping_files: DataFrame) -> DataFrame:
    """Explode a table of mappings into one row per tag, with zero-based `line_order` and `tag_rank`.

    Incomplete entries are dropped without shifting the positions of the remaining ones.
    """
    return (
        mapping_files.select(
            "mapping_name",
            F.coalesce("unit_priority", F.lit(list(FALLBACK_UNITS))).alias(
                "unit_priority"
            ),
            F.posexplode("line_defs").alias("line_order", "line"),
        )
        .select("*", F.posexplode("line.refs").alias("tag_rank", "ref"))
        .select(
            "mapping_name",
            "line_order",
            "tag_rank",
            "line.line_name",
            "ref.*",
            "unit_priority",
        )
        .dropna(subset=["line_name", "taxonomy", "tag"])
    )
