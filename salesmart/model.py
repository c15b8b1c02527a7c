"""Data model of the sales warehouse: column lists, schemas and dimension specs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The eleven columns of the landing table, in landing order.
LANDING_COLUMNS = [
    "branch_id",
    "dealer_id",
    "model_id",
    "revenue",
    "units_sold",
    "date_id",
    "day",
    "month",
    "year",
    "branch_name",
    "dealer_name",
]

# Business keys and names are text; these are trimmed before validation.
TEXT_COLUMNS = ["branch_id", "dealer_id", "model_id", "date_id", "branch_name", "dealer_name"]

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("branch_id", T.StringType()),
        T.StructField("dealer_id", T.StringType()),
        T.StructField("model_id", T.StringType()),
        T.StructField("revenue", T.LongType()),
        T.StructField("units_sold", T.IntegerType()),
        T.StructField("date_id", T.StringType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("branch_name", T.StringType()),
        T.StructField("dealer_name", T.StringType()),
    ]
)

# Header of the sales CSV files as senders write it, in file order.
CSV_HEADER = [
    "Branch_ID",
    "Dealer_ID",
    "Model_ID",
    "Revenue",
    "Units_Sold",
    "Date_ID",
    "Day",
    "Month",
    "Year",
    "BranchName",
    "DealerName",
    "Product_Name",
]

# CSV header name -> landing column name.
CSV_TO_LANDING = dict(zip(CSV_HEADER, LANDING_COLUMNS + ["product_name"]))

SILVER_COLUMNS = LANDING_COLUMNS + ["model_category", "rev_per_unit"]

FACT_COLUMNS = [
    "revenue",
    "units_sold",
    "rev_per_unit",
    "dim_branch_key",
    "dim_model_key",
    "dim_dealer_key",
    "dim_date_key",
]

# Seed of the load mark: sorts below every real period id, so a first run loads everything.
SEED_MARK = "DT00000"


@dataclass(frozen=True)
class DimensionSpec:
    """One Type 1 dimension of the star schema.

    ``attribute`` is the single descriptive column (None for the period
    dimension).  When ``derived`` is true the attribute is a function of the
    business key and is recomputed rather than taken from the latest row.
    """

    name: str
    business_key: str
    surrogate_key: str
    attribute: str | None = None
    derived: bool = False

    @property
    def columns(self) -> list[str]:
        attrs = [self.attribute] if self.attribute else []
        return [self.business_key, *attrs, self.surrogate_key]


BRANCH = DimensionSpec("dim_branch", "branch_id", "dim_branch_key", "branch_name")
DEALER = DimensionSpec("dim_dealer", "dealer_id", "dim_dealer_key", "dealer_name")
MODEL = DimensionSpec("dim_model", "model_id", "dim_model_key", "model_category", derived=True)
DATE = DimensionSpec("dim_date", "date_id", "dim_date_key")

# In the order in which the fact lists their keys: branch, model, dealer, date.
DIMENSIONS = {"branch": BRANCH, "model": MODEL, "dealer": DEALER, "date": DATE}
