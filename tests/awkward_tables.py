"""Generate input tables with many edge cases. All data, including the corrupted text, is synthetic.

Timestamps cluster around midnight and on the same few days to exercise ties and window boundaries.
The data is skewed: one material accounts for a third of the receipts.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

from tests.tables import receipt, write_tables

NAN, INFINITY = float("nan"), float("inf")

INVALID_TIMESTAMPS = [
    None,
    "",
    "N/A",
    "2024-02-30 10:00:00 +00:00",
    "2024-03-01 24:00:00 +00:00",
    "2024-03-01T10:00:00 +00:00",
    "2024-03-01 10:00:00",
    "2024-03-01 10:00:00+01:00",
    "2024-3-01 010:00:00 +01:00",
    " 2024-03-01 10:00:00 +01:00",
    "2024-03-01 10:00:00 +01:00\n",
]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "unknown",
    "NULL",
    "Alloy",
    "alloy",
    "Alloy ",
    "Ünï 合金",
    "\U0001f600",
    "～",
]
EDGE_CASE_STRINGS += [
    'a,"b"\\',
    '"',
    '""',
    "#1",
    "two\r\nlines\n",
    "\rreturn\r",
    "\ttab",
]

_ACTIVE_MATERIALS = [1] * 5 + [2, 2, 3, 3, 10, 10, 20, -4, 2**40]
(
    _CONSTANT,
    _HEAVY,
    _SINGLE,
    _WEIGHTLESS,
    _ONLY_LATER,
    _ONLY_UNREADABLE,
    _NEVER_RECEIVED,
) = range(101, 108)
_MATERIALS = sorted({*_ACTIVE_MATERIALS, *range(_CONSTANT, _NEVER_RECEIVED + 1)})
_CUTOFF = date(2024, 12, 31)


class _RandomDataGenerator(random.Random):
    def rarely(self, edge_cases: list, default, probability: float = 0.1):
        return self.choice(edge_cases) if self.random() < probability else default

    def key(self, options):
        return self.rarely([None], self.choice(options))

    def day(self, first: int = -420, last: int = 3) -> date:
        return _CUTOFF + timedelta(self.randint(first, last))

    def time(self, first: int = -420, last: int = 3) -> str | None:
        seconds = self.choice([0, 0, 1, 43_200, 86_399])
        timestamp = datetime.combine(
            self.day(first, last), datetime.min.time(), timezone.utc
        ) + timedelta(seconds=seconds)
        text = timestamp.astimezone(
            timezone(timedelta(minutes=self.choice([0, 60, 330, -30, -300])))
        ).isoformat(" ")
        return self.rarely(INVALID_TIMESTAMPS, f"{text[:19]} {text[19:]}", 0.05)

    def amount(self) -> float | None:
        return self.rarely(
            [None, NAN, 0.0, -120.5], self.randrange(1, 40_000) / 8, 0.12
        )

    def repeated(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows

    def item(self) -> dict:
        return {
            "product_id": self.key(range(1, 13)),
            "purchase_order_id": self.key(range(1, 25)),
            "purchase_order_item_no": self.key([10, 20]),
        }

    def receipt(self, rm_id: int | None, first: int = -420, last: int = 3) -> dict:
        row = receipt(rm_id, None, self.amount(), **self.item())
        if rm_id is not None and self.random() < 0.8:
            row["product_id"] = rm_id % 11
        ids = {
            "receival_item_no": self.key([1, 2]),
            "batch_id": self.key(range(30)),
            "supplier_id": self.key(range(6)),
        }
        return (
            row
            | ids
            | {
                "date_arrival": self.time(first, last),
                "receival_status": self.choice(EDGE_CASE_STRINGS),
            }
        )

    def date_range(self, start: date) -> dict:
        horizon_days = self.choice([1, 2, 7, 30, 31, 90, 91, 150, 400])
        return {
            "rm_id": self.choice(_MATERIALS),
            "forecast_start_date": start,
            "forecast_end_date": start + timedelta(horizon_days - 1),
        }

    def window(self, sample_id: int) -> dict:
        anchor = self.rarely([date(2012, 1, 1), date(2025, 2, 1)], self.day(), 0.05)
        row = self.date_range(anchor + timedelta(1))
        return row | {
            "sample_id": sample_id,
            "anchor_date": anchor,
            "horizon_days": (row["forecast_end_date"] - anchor).days,
        }


def _generate_receivals(rng: _RandomDataGenerator) -> list[dict]:
    rows = [rng.receipt(rng.key(_ACTIVE_MATERIALS)) for _ in range(900)]
    rows += [
        rng.receipt(rng.choice(_ACTIVE_MATERIALS), -4020, -3860) for _ in range(40)
    ]
    rows += [rng.receipt(_CONSTANT) | {"net_weight": 0.1} for _ in range(60)]
    rows += [
        rng.receipt(_HEAVY, -420, -100) | {"net_weight": 90_000 + rng.random() * 9_000}
        for _ in range(60)
    ]
    rows += [rng.receipt(_WEIGHTLESS) | {"net_weight": None} for _ in range(15)]
    rows += [
        receipt(_ONLY_LATER, "2025-01-05", 5.0),
        receipt(_ONLY_UNREADABLE, "N/A", 5.0),
    ]
    return rng.repeated(rows) + [receipt(_SINGLE, "2024-10-02", 7.0)]


def _generate_submissions(rng: _RandomDataGenerator, task_ids: list[int]) -> list[dict]:
    def make_submission(name: str, predictions: list[tuple]) -> list[dict]:
        return [
            {"submission": name, "id": task_id, "predicted_weight": weight}
            for task_id, weight in predictions
        ]

    def make_dirty_predictions() -> list[tuple]:
        edge_cases = [None, NAN, INFINITY, -INFINITY, 0.0, -50.0]
        return [
            (
                rng.key([*task_ids, -1]),
                rng.rarely(edge_cases, rng.random() * 9_000, 0.2),
            )
            for _ in range(2 * len(task_ids))
        ]

    valid_predictions = [(task_id, rng.random() * 9_000) for task_id in task_ids]
    return [
        *make_submission("model_a", make_dirty_predictions()),
        *make_submission("model_b", make_dirty_predictions()),
        *make_submission("Model_A ", [(task_ids[1], 3.0)]),
        *make_submission(
            "complete", [*valid_predictions, (None, 1.0), (-1, -5.0), (-1, -5.0)]
        ),
        *make_submission("last two missing", valid_predictions[:-2]),
        *make_submission("negative", [*valid_predictions[1:], (task_ids[0], -1.0)]),
        *make_submission("infinite", [*valid_predictions[1:], (task_ids[0], INFINITY)]),
        *make_submission("", [(None, NAN)]),
    ]


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    """Write all nine input tables and return the directory path."""
    rng = _RandomDataGenerator(seed)
    task_ids = sorted(rng.sample(range(1_000), 150))

    def make_order_row() -> dict:
        timestamps = {
            "delivery_date": rng.time(-420, 400),
            "created_date_time": rng.time(-500, 0),
            "modified_date_time": rng.time(-3, 0),
        }
        return (
            rng.item()
            | timestamps
            | {
                "quantity": rng.amount(),
                "product_version": rng.key([1, 2]),
                "unit": rng.choice(EDGE_CASE_STRINGS),
            }
        )

    def make_material_row() -> dict:
        text_fields = {
            name: rng.choice(EDGE_CASE_STRINGS)
            for name in (
                "raw_material_alloy",
                "raw_material_format_type",
                "stock_location",
            )
        }
        rm_id = rng.key([*_MATERIALS[2:], 999])
        return text_fields | {
            "rm_id": rm_id,
            "product_id": rng.key(range(1, 13)),
            "product_version": rng.key([1, 2]),
        }

    def make_transportation_row() -> dict:
        timestamps = {
            "shipped_date": rng.time(-12, -3),
            "arrival_date": rng.time(-4, 0),
        }
        text_fields = {
            "transporter_name": rng.choice(EDGE_CASE_STRINGS),
            "vehicle_no": rng.choice(EDGE_CASE_STRINGS),
        }
        return (
            timestamps
            | text_fields
            | {
                "rm_id": rng.key([*_ACTIVE_MATERIALS, 998]),
                "batch_id": rng.key(range(30)),
                "ice": rng.amount(),
            }
        )

    def make_holdout_row(holdout_id: int) -> dict:
        forecasts = {
            name: rng.rarely([0.0], rng.uniform(-2_000, 90_000), 0.3)
            for name in ("pred_a", "pred_b")
        }
        return rng.date_range(rng.day()) | forecasts | {"holdout_id": holdout_id}

    windows = [rng.window(sample_id) for sample_id in rng.sample(range(-500, 500), 200)]
    return write_tables(
        output_dir,
        receivals=_generate_receivals(rng),
        receival_feed=rng.repeated(
            [
                rng.receipt(rng.key([*_ACTIVE_MATERIALS, 997]), -20, 160)
                for _ in range(300)
            ]
        ),
        purchase_orders=rng.repeated([make_order_row() for _ in range(500)]),
        materials=rng.repeated([make_material_row() for _ in range(60)]),
        transportation=rng.repeated([make_transportation_row() for _ in range(300)]),
        prediction_mapping=[
            rng.date_range(rng.rarely([rng.day()], date(2025, 1, 1), 0.3))
            | {"id": task_id}
            for task_id in task_ids
        ],
        training_windows=windows
        + [
            window | {"sample_id": window["sample_id"] + 5_000}
            for window in windows[:23]
        ],
        holdout_forecasts=[make_holdout_row(holdout_id) for holdout_id in range(80)],
        submissions=_generate_submissions(rng, task_ids),
    )
