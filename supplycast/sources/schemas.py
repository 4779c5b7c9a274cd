"""Schema definitions for all input tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

ID = "bigint"
NUMBER = "double"
TEXT = "string"
DATE = "date"
TIME = "timestamp_ntz"


@dataclass(frozen=True)
class TableSchema:
    """A table's name, columns and data types after loading."""

    name: str
    columns: Mapping[str, str]
    optional: bool = False
    optional_columns: tuple[str, ...] = ()

    @property
    def exported_columns(self) -> dict[str, str]:
        """Column types in a Parquet export, where timestamps are stored as strings."""
        return {
            name: TEXT if data_type == TIME else data_type
            for name, data_type in self.columns.items()
        }


_RECEIPT_IDS = {
    "rm_id": ID,
    "product_id": ID,
    "purchase_order_id": ID,
    "purchase_order_item_no": ID,
    "receival_item_no": ID,
    "batch_id": ID,
}
_DATE_RANGE = {"forecast_start_date": DATE, "forecast_end_date": DATE}

# Weighbridge readings and deductions from the gross weight.
_READINGS = (
    "vehicle_start_weight",
    "vehicle_end_weight",
    "gross_weight",
    "tare_weight",
    "net_weight",
)
_DEDUCTIONS = (
    "wood",
    "ironbands",
    "plastic",
    "water",
    "ice",
    "other",
    "chips",
    "packaging",
    "cardboard",
)

RECEIVALS = TableSchema(
    "receivals",
    {
        **_RECEIPT_IDS,
        "date_arrival": TIME,
        "receival_status": TEXT,
        "net_weight": NUMBER,
        "supplier_id": ID,
    },
)
RECEIVAL_FEED = TableSchema("receival_feed", RECEIVALS.columns)
PURCHASE_ORDERS = TableSchema(
    "purchase_orders",
    {
        "purchase_order_id": ID,
        "purchase_order_item_no": ID,
        "quantity": NUMBER,
        "delivery_date": TIME,
        "product_id": ID,
        "product_version": ID,
        "created_date_time": TIME,
        "modified_date_time": TIME,
        "unit_id": ID,
        "unit": TEXT,
        "status_id": ID,
        "status": TEXT,
    },
)
MATERIALS = TableSchema(
    "materials",
    {
        "rm_id": ID,
        "product_id": ID,
        "product_version": ID,
        "raw_material_alloy": TEXT,
        "raw_material_format_type": TEXT,
        "stock_location": TEXT,
    },
    optional=True,
)
TRANSPORTATION = TableSchema(
    "transportation",
    {
        **_RECEIPT_IDS,
        "transporter_name": TEXT,
        "vehicle_no": TEXT,
        "unit_status": TEXT,
        **dict.fromkeys(_READINGS + _DEDUCTIONS, NUMBER),
        "shipped_date": TIME,
        "arrival_date": TIME,
    },
    optional=True,
    optional_columns=("shipped_date", "arrival_date"),
)
PREDICTION_MAPPING = TableSchema(
    "prediction_mapping", {"id": ID, "rm_id": ID, **_DATE_RANGE}
)
TRAINING_WINDOWS = TableSchema(
    "training_windows",
    {
        "sample_id": ID,
        "rm_id": ID,
        "anchor_date": DATE,
        **_DATE_RANGE,
        "horizon_days": ID,
    },
)
HOLDOUT_FORECASTS = TableSchema(
    "holdout_forecasts",
    {"holdout_id": ID, "rm_id": ID, **_DATE_RANGE, "pred_a": NUMBER, "pred_b": NUMBER},
)
FORECAST_FILE = TableSchema("forecast", {"id": ID, "predicted_weight": NUMBER})
SUBMISSIONS = TableSchema("submissions", {"submission": TEXT, **FORECAST_FILE.columns})

# Tables exported by the plant's source systems.
EXPORTS = (RECEIVALS, PURCHASE_ORDERS, MATERIALS, TRANSPORTATION, PREDICTION_MAPPING)
