"""Constants and column expressions that define the study's filters, groupings and model inputs.

Predicates treat NaN as missing, so they can also be applied to raw stored columns at scan time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from residuum.functions.binning import Bands
from residuum.functions.columns import all_of, has_number, map_codes

# The valuation error: the log of the estimate minus the log of the sale price.
ERROR_COLUMN = "logerror"
AREA_COLUMN = "calculatedfinishedsquarefeet"

STUDY_YEAR = ("2017-01-01", "2017-12-31")
PEAK_SEASON = ("2017-05-01", "2017-08-31")

# Land-use codes of single-unit homes: single family, rural residence, mobile home, townhouse,
# cluster home, condominium and inferred single family.
SINGLE_UNIT_LAND_USES = (261, 262, 263, 264, 265, 266, 279)
MIN_AREA = 350

# County names by FIPS code. Any other code, including a missing one, maps to OTHER_COUNTY.
COUNTIES = {6037: "Los Angeles", 6059: "Orange"}
OTHER_COUNTY = "Ventura"

# Minimum non-null fraction per column, and per row across the retained columns.
MIN_COLUMN_SHARE = 0.5
MIN_ROW_SHARE = 0.7

# Columns dropped from the study: identifiers, near-duplicates of other columns and free text.
REDUNDANT_COLUMNS = (
    "parcelid",
    "calculatedbathnbr",
    "finishedsquarefeet12",
    "fullbathcnt",
    "heatingorsystemtypeid",
    "propertycountylandusecode",
    "propertyzoningdesc",
    "censustractandblock",
)

# Defaults for missing values: one unit, no heating, and the typical lot size and grade.
FILL_DEFAULTS = {
    "unitcnt": 1.0,
    "heatingorsystemdesc": "None",
    "lotsizesquarefeet": 7313.0,
    "buildingqualitytypeid": 6.0,
}

# Maps column names in the properties table to their names in the prepared table.
COLUMN_RENAMES = {
    "bedroomcnt": "bedrooms",
    "bathroomcnt": "bathrooms",
    "calculatedfinishedsquarefeet": "sq_footage",
    "taxvaluedollarcnt": "tax_value",
    "yearbuilt": "yr_built",
}

# Outliers are removed from these columns in order, using OUTLIER_FACTOR as the IQR multiplier.
OUTLIER_COLUMNS = (AREA_COLUMN, "taxvaluedollarcnt", "bedroomcnt", "bathroomcnt")
OUTLIER_FACTOR = 2.99
ROOM_COUNT_COLUMNS = ("bedroomcnt", "bathroomcnt")

# Bin edges for living area (square feet) and month of sale.
AREA_BANDS = Bands((0, 1000, 2000, 3000, 4000, 10000))
MONTH_BANDS = Bands((0, 3, 6, 9, 12))
AREA_THRESHOLDS = AREA_BANDS.edges[1:-1]

LOCATION = ("latitude", "longitude")
MODEL_FEATURES = ("sq_footage", "bedrooms", "bathrooms", *LOCATION)

SPLIT_SEED = 123
CLUSTER_SEED = 321
SIGNIFICANCE_LEVEL = 0.05


def has_coordinates() -> Column:
    """Check whether a property has both latitude and longitude."""
    return all_of(map(has_number, LOCATION))


def has_single_unit_use() -> Column:
    """Check whether a property has a single-unit land-use code."""
    return F.col("propertylandusetypeid").isin(*SINGLE_UNIT_LAND_USES)


def is_single_dwelling() -> Column:
    """Check whether a property exceeds the room and area thresholds and is not known to be multi-unit."""
    lower_bounds = {"bedroomcnt": 0, "bathroomcnt": 0, AREA_COLUMN: MIN_AREA}
    is_habitable = all_of(
        has_number(name) & (F.col(name) > bound) for name, bound in lower_bounds.items()
    )
    return is_habitable & ~(has_number("unitcnt") & (F.col("unitcnt") > 1))


def is_single_unit_home() -> Column:
    """Check whether a property is a habitable single-unit home, and so in scope for the study."""
    return has_single_unit_use() & is_single_dwelling()


def sold_within(date_range: tuple[str, str]) -> Column:
    """Check whether a sale has a parcel id and falls within the inclusive date range."""
    return F.col("parcelid").isNotNull() & F.col("transactiondate").between(*date_range)


def county() -> Column:
    """Map a property's FIPS code to its county name."""
    return map_codes(F.col("fips"), COUNTIES, OTHER_COUNTY)


def month_number() -> Column:
    """Return the month of a sale (1 to 12), regardless of year."""
    return F.month("transactiondate")


def month_start() -> Column:
    """Truncate the sale date to the first day of its month."""
    return F.trunc("transactiondate", "month")


def month_name(date_column: Column) -> Column:
    """Format a date as year and month, e.g. ``2017-05``."""
    return F.substring_index(date_column.cast("string"), "-", 2)
