"""Static material features that do not depend on an anchor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from supplycast.functions.columns import to_aliased_columns
from supplycast.functions.hashing import hash_code
from supplycast.operators.encoding import most_frequent, with_appearance_codes
from supplycast.operators.receipts import TOTAL_WEIGHT
from supplycast.sources.storage import materialize

UNKNOWN = "unknown"

MODE_COLUMNS = (
    "raw_material_alloy_mode",
    "raw_material_format_mode",
    "stock_location_mode",
)
METADATA_NUMBERS = (
    "raw_material_alloy_nunique",
    "raw_material_format_nunique",
    "supplier_unique_count",
    "supplier_delivery_count",
    "delivery_total_weight",
    "delivery_avg_weight",
    "transporter_unique_count",
    "transporter_vehicle_unique",
    *(f"{column}_code" for column in MODE_COLUMNS),
)

# Maps each feature name prefix to its source column in the materials table.
_ATTRIBUTES = {
    "raw_material_alloy": "raw_material_alloy",
    "raw_material_format": "raw_material_format_type",
    "stock_location": "stock_location",
}


def compute_attribute_modes(materials: DataFrame) -> DataFrame:
    """Compute each attribute's most frequent value (``_mode``) and distinct count (``_nunique``) per material."""
    attributes = materials.filter("rm_id IS NOT NULL").select(
        "rm_id", *to_aliased_columns(_ATTRIBUTES)
    )
    unpivoted = attributes.unpivot("rm_id", list(_ATTRIBUTES), "attribute", "text")
    counts = unpivoted.groupBy(unpivoted.columns).count()
    aggregates = {}
    for attribute in _ATTRIBUTES:
        value_expr = f"if(attribute = '{attribute}', text, NULL)"
        aggregates |= {
            f"{attribute}_mode": most_frequent(value_expr),
            f"{attribute}_nunique": f"count({value_expr})",
        }
    return counts.groupBy("rm_id").agg(*to_aliased_columns(aggregates))


def hash_encode_attributes(materials: DataFrame) -> DataFrame:
    """Return each material's most frequent alloy and format, with hash encodings that need no lookup table."""
    return compute_attribute_modes(materials).select(
        "rm_id",
        *to_aliased_columns(
            alloy="raw_material_alloy_mode",
            format_type="raw_material_format_mode",
            material_type_code=hash_code("alloy"),
            material_category_code=hash_code("format_type"),
        ),
    )


def build_static_metadata(
    materials: DataFrame, receipts: DataFrame, transportation: DataFrame
) -> DataFrame:
    """Build one row per material found in any source. Columns from a source without that material are null."""
    attributes = compute_attribute_modes(materials).fillna(UNKNOWN, list(MODE_COLUMNS))
    supplier_stats = receipts.groupBy("rm_id").agg(
        *to_aliased_columns(
            supplier_unique_count="count(DISTINCT supplier_id)",
            supplier_delivery_count="count(supplier_id)",
            delivery_total_weight=TOTAL_WEIGHT,
            delivery_avg_weight=f"{TOTAL_WEIGHT} / count(*)",
        )
    )
    transport_aggregates = to_aliased_columns(
        transporter_unique_count="count(DISTINCT transporter_name)",
        transporter_vehicle_unique="count(DISTINCT vehicle_no)",
    )
    transport_stats = (
        transportation.filter("rm_id IS NOT NULL")
        .groupBy("rm_id")
        .agg(*transport_aggregates)
    )
    joined = materialize(
        attributes.join(supplier_stats, "rm_id", "full").join(
            transport_stats, "rm_id", "full"
        )
    )
    encoded = with_appearance_codes(
        joined, MODE_COLUMNS, order="rm_id", missing=UNKNOWN
    )
    return encoded.select("rm_id", *MODE_COLUMNS, *METADATA_NUMBERS)
