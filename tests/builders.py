"""Builders for test input rows. All values are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DAY = date(2024, 1, 15)
TEN_AM = datetime(2024, 1, 15, 10)
ABSENT = object()

_INT = pa.int32()
_LONG = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_ORDER_FIELDS = {
    "reference": _LONG,
    "status": _INT,
    "business_date": _TEXT,
    "subtotal_price": pa.float64(),
    "branch_key": _LONG,
    "meta": pa.struct(
        {"pos": pa.struct({"kitchen_received_at": _TEXT, "kitchen_done_at": _TEXT})}
    ),
}
TABLE_SCHEMAS = {
    "pos_orders": {
        **_ORDER_FIELDS,
        "account_id": _LONG,
        "order_type": _INT,
        "created_at": _TEXT,
        "branch": pa.struct({"reference": _TEXT, "name_localized": _TEXT}),
        "kitchen_notes": _TEXT,
        "loaded_at": _TIME,
    },
    "order_changes": {
        **_ORDER_FIELDS,
        "change_id": _LONG,
        "change_type": _TEXT,
        "changed_at": _TIME,
        "sent_at": _TIME,
    },
    "fetch_runs": {
        "run_id": _LONG,
        "account_id": _LONG,
        "business_date": pa.date32(),
        "started_at": _TIME,
    },
    "api_responses": {
        "response_id": _LONG,
        "run_id": _LONG,
        "page": _INT,
        "attempt": _INT,
        "answered_at": _TIME,
        "status_code": _INT,
        "body": _TEXT,
    },
    "order_json_lines": {"line_id": _LONG, "file_name": _TEXT, "line_text": _TEXT},
    "branches": {
        "branch_key": _LONG,
        "account_id": _LONG,
        "reference": _TEXT,
        "name_localized": _TEXT,
        "city": _TEXT,
        "time_zone": _TEXT,
    },
}


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to every table in ``folder`` to simulate an incremental load."""
    for name, columns in TABLE_SCHEMAS.items():
        table_dir = Path(folder) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(tables.get(name, []), pa.schema(columns))
        pq.write_table(
            table, table_dir / f"load-{len(list(table_dir.iterdir()))}.parquet"
        )
    return str(folder)


def make_kitchen_meta(received_at, done_at) -> dict:
    """Build a ``meta`` value, converting datetimes to strings and passing other values through."""
    timestamps = {"kitchen_received_at": received_at, "kitchen_done_at": done_at}
    return {
        "pos": _drop_absent_fields(
            {
                key: str(value) if isinstance(value, datetime) else value
                for key, value in timestamps.items()
            }
        )
    }


def make_json_order(
    reference=1, code="B01", seconds: int | None = 600, at: datetime = TEN_AM, **fields
) -> dict:
    """Build a closed order with kitchen receipt time ``at`` (UTC) and duration ``seconds`` (None if never completed)."""
    defaults = {
        "reference": reference,
        "status": 4,
        "order_type": 1,
        "business_date": at.date().isoformat(),
        "created_at": str(at - timedelta(seconds=30)),
        "subtotal_price": 25.5,
        "branch": {"reference": code, "name_localized": f"فرع {code}"},
        "meta": make_kitchen_meta(
            at, None if seconds is None else at + timedelta(seconds=seconds)
        ),
    }
    return _drop_absent_fields(defaults | fields)


def order(
    reference=1, code="B01", seconds: int | None = 600, at: datetime = TEN_AM, **fields
) -> dict:
    """Build an export row with ``make_json_order``, loaded one hour after ``at``."""
    export_fields = {
        "account_id": 1,
        "branch_key": 1,
        "loaded_at": at + timedelta(hours=1),
    }
    return make_json_order(reference, code, seconds, at, **(export_fields | fields))


def make_change(
    change_id: int, reference: int, minute: int, change_type: str = "updated", **fields
) -> dict:
    """Build a change event that occurs ``minute`` minutes after 10:00 and is sent immediately."""
    changed_at = TEN_AM + timedelta(minutes=minute)
    cdc_fields = {
        "change_id": change_id,
        "change_type": change_type,
        "changed_at": changed_at,
        "sent_at": changed_at,
    }
    if change_type == "deleted":
        return {"reference": reference} | cdc_fields | fields
    return order(reference, **(cdc_fields | fields))


def make_run(
    run_id: int = 1, account_id: int = 1, day: date = DAY, hour: int = 3
) -> dict:
    started_at = datetime(day.year, day.month, day.day, hour) + timedelta(days=1)
    return {
        "run_id": run_id,
        "account_id": account_id,
        "business_date": day,
        "started_at": started_at,
    }


def make_page_body(orders: list, current_page=1, last_page=1) -> str:
    return json.dumps(
        {"data": orders, "meta": {"current_page": current_page, "last_page": last_page}}
    )


def make_response(
    run_id: int,
    page: int,
    body: str | None = None,
    status: int | None = 200,
    attempt: int = 1,
) -> dict:
    return {
        "response_id": (run_id * 10_000 + page) * 10 + attempt,
        "run_id": run_id,
        "page": page,
        "attempt": attempt,
        "answered_at": TEN_AM + timedelta(seconds=page * 10 + attempt),
        "status_code": status,
        "body": body,
    }


def make_page_responses(run_id: int, *pages: list) -> list[dict]:
    """Build the responses for a run in which every page succeeds on the first attempt."""
    return [
        make_response(run_id, page, make_page_body(orders, page, len(pages)))
        for page, orders in enumerate(pages, 1)
    ]


def _drop_absent_fields(fields: dict) -> dict:
    return {key: value for key, value in fields.items() if value is not ABSENT}
