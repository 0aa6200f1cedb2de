"""A small, seeded dataset with a high share of ties, boundary values and malformed records.

All data is synthetic, and the invalid text and JSON are intentional.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from random import Random

from tests.builders import (
    ABSENT,
    make_json_order,
    make_kitchen_meta,
    order,
    make_page_body,
    make_response,
    make_run,
)

START = datetime(2024, 3, 8)
DAYS = 31
BRANCH_CODES = ["B01"] * 8 + ["B02"] * 4 + ["B03", "b01", "B01 ", "", None]
BRANCH_NAMES = ["Café", "Cafe\N{COMBINING ACUTE ACCENT}", "café ", " فرع ", "", None]
BRANCH_NAMES += ['a, "b"\nc\\', "x\r\ny", "#1", "null", '""']
DURATION_SECONDS = [
    -300,
    0,
    1,
    300,
    600,
    899,
    900,
    901,
    1200,
    1800,
    3600,
    3601,
    9000,
    86_400,
    86_401,
    400_000,
    None,
]
PRICES = [0.0, -4.5, 0.1, 19.99, 1e9, float("nan"), float("inf"), None]
DATE_TEXT = [
    "2024-02-30",
    "2024-3-9",
    "09/03/2024",
    " 2024-03-09",
    "2024-03-09\n",
    "2024-01-01",
    "",
    None,
]
TIME_TEXT = [
    *(
        None,
        "",
        " ",
        "soon",
        "2024-03-10",
        "2024-02-30 10:00:00",
        "0000-01-01 00:00:00",
    ),
    *(
        "2024-03-10 24:00:00",
        "2024-03-10 10:00:60",
        "2024-03-10T10:00:00Z",
        "2024-03-10 10:00:00.5",
    ),
    *(
        "2024-03-10 10:00:00\n",
        "٢٠٢٤-03-10 10:00:00",
        "2024-3-10 2:30:0",
        "2024-03-10 \t 02:45:00",
    ),
]
INVALID_JSON_VALUES = [
    ABSENT,
    None,
    0,
    7,
    1.5,
    False,
    True,
    "",
    "12",
    "null",
    [],
    [1],
    {},
    {"a": {"b": None}},
]
MALFORMED_BODIES = [
    *(
        None,
        "",
        "<html>busy</html>",
        "[]",
        '{"data": [{"reference": 1',
        '{"data": {}, "meta": {}}',
    ),
    *(
        make_page_body([]) + " trailing",
        make_page_body([make_json_order()], "1", 2),
        json.dumps({"data": [make_json_order()]}),
    ),
]
ZONES = [
    "Asia/Riyadh",
    "Europe/London",
    "America/New_York",
    "asia/riyadh",
    "Mars/Olympus",
    "+03:00",
    None,
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    export_rows = _with_duplicates(rng, [_random_export_row(rng) for _ in range(2500)])
    export_rows += [
        order(day, "B09", None, START + timedelta(days=day))
        for day in (1, 2, 2, 3, 5, 7, 8)
    ]
    export_rows += [order(9, "B09", 600, START + timedelta(days=8))]
    runs = [
        make_run(
            run_id,
            rng.randint(1, 6),
            date(2024, 3, rng.randint(8, 14)),
            rng.randint(3, 4),
        )
        for run_id in range(1, 61)
    ]
    return {
        "pos_orders": export_rows,
        "order_changes": _with_duplicates(
            rng,
            [_random_change(rng, change_id, export_rows) for change_id in range(1200)],
        ),
        "fetch_runs": runs,
        "api_responses": [
            response
            for run_id in range(3, 64)
            for response in _random_responses(rng, run_id)
        ],
        "order_json_lines": [
            {
                "line_id": line_id,
                "file_name": f"day {line_id % 3}.jsonl",
                "line_text": _random_json_line(rng),
            }
            for line_id in range(400)
        ],
        "branches": [
            {
                "branch_key": key,
                "reference": rng.choice(BRANCH_CODES),
                "name_localized": rng.choice(["فرع B01", None]),
                "city": rng.choice(["Dale", "dale", "unknown", None]),
                "time_zone": zone,
            }
            for key, zone in enumerate(ZONES)
        ],
    }


def _random_timestamp(rng: Random) -> datetime:
    """Return a timestamp near local or UTC midnight, usually on a coarse grid, to produce ties and date rollovers."""
    base_time = START + timedelta(
        days=rng.randrange(DAYS), hours=rng.choice([20, 20, 21, 23, 23, 24])
    )
    return base_time + timedelta(
        minutes=5 * rng.randrange(12), seconds=rng.choice([0, 0, 0, 1, 37])
    )


def _random_export_row(rng: Random) -> dict:
    received_at = _random_timestamp(rng)
    seconds = (
        rng.choice(DURATION_SECONDS) if rng.random() < 0.4 else rng.randint(200, 1000)
    )
    row = order(
        rng.randint(-3, 1800),
        rng.choice(BRANCH_CODES),
        1000 if received_at.day == 28 else seconds,
        received_at,
    )
    row["account_id"], row["branch_key"] = rng.randint(1, 3), rng.choice(
        [*range(9), None]
    )
    row["loaded_at"] = received_at.replace(minute=0, second=0) + timedelta(
        hours=rng.choice([1, 1, 4, 7, 30, 200])
    )
    edge_cases = {
        "reference": [None, 70_000, 2**40],
        "status": [None, 2, 7],
        "order_type": [None, 2, 3, 4, 9],
        "business_date": DATE_TEXT,
        "created_at": TIME_TEXT,
        "subtotal_price": PRICES,
        "branch": [
            None,
            *(
                {"reference": rng.choice(BRANCH_CODES), "name_localized": name}
                for name in BRANCH_NAMES
            ),
        ],
        "meta": [
            None,
            {"pos": None},
            make_kitchen_meta(received_at, rng.choice(TIME_TEXT)),
            make_kitchen_meta(*rng.choices(TIME_TEXT, k=2)),
        ],
    }
    return row | {
        name: rng.choice(values)
        for name, values in edge_cases.items()
        if rng.random() < 0.1
    }


def _random_change(rng: Random, change_id: int, export_rows: list[dict]) -> dict:
    base_row = rng.choice(
        [row for row in export_rows[:300] if row["reference"] is not None]
    )
    changed_at = base_row["loaded_at"] - timedelta(
        seconds=rng.choice([-90_000, -1, 0, 0.5, 70, 3600, 3601])
    )
    change_type = rng.choice(["created", "updated", "updated", "deleted", "Deleted"])
    values = (
        {}
        if change_type == "deleted"
        else rng.choice([base_row, base_row, _random_export_row(rng)])
    )
    return values | {
        "change_id": change_id,
        "reference": base_row["reference"] + rng.choice([0, 0, 0, 5000]),
        "change_type": change_type,
        "changed_at": changed_at,
        "sent_at": changed_at + timedelta(days=rng.choice([0, 0, 9, 20])),
    }


def _random_json_order(rng: Random):
    if rng.random() < 0.04:
        return rng.choice(INVALID_JSON_VALUES[1:])
    branch_fields = {
        "reference": rng.choice(INVALID_JSON_VALUES),
        "name_localized": rng.choice(BRANCH_NAMES + INVALID_JSON_VALUES),
    }
    meta_values = [
        make_kitchen_meta(
            rng.choice(TIME_TEXT + INVALID_JSON_VALUES),
            rng.choice([START, *INVALID_JSON_VALUES]),
        )
        for _ in range(14)
    ]
    edge_cases = {
        **dict.fromkeys(
            ["reference", "status", "subtotal_price", "extra", "Meta"],
            INVALID_JSON_VALUES,
        ),
        "business_date": INVALID_JSON_VALUES + DATE_TEXT,
        "branch": INVALID_JSON_VALUES
        + [{key: value for key, value in branch_fields.items() if value is not ABSENT}]
        * 14,
        "meta": INVALID_JSON_VALUES
        + [{"pos": value} for value in INVALID_JSON_VALUES[1:]]
        + meta_values * 3,
    }
    base_fields = {
        "reference": rng.randint(1, 150),
        "code": rng.choice(BRANCH_CODES),
        "seconds": rng.choice(DURATION_SECONDS),
    }
    overrides = {
        name: rng.choice(values)
        for name, values in edge_cases.items()
        if rng.random() < 0.2
    }
    return make_json_order(at=_random_timestamp(rng), **(base_fields | overrides))


def _random_responses(rng: Random, run_id: int) -> list[dict]:
    responses, last_page = [], rng.randint(0, 5)
    for page in range(7):
        for attempt in rng.choice(
            [[1]] * 6 + [[1, 2]] * 3 + [[1, 2, 3], [2, 3], [4], []]
        ):
            status = rng.choice([200] * 20 + [429] * 6 + [500, 504, None])
            body = make_page_body(
                [_random_json_order(rng) for _ in range(rng.randint(0, 9))],
                page,
                last_page,
            )
            response = make_response(
                run_id,
                page,
                rng.choice(MALFORMED_BODIES + [body] * 120),
                status,
                attempt,
            )
            responses.append(
                response
                | {"answered_at": START + timedelta(seconds=20 * rng.randint(-9, 9))}
            )
        last_page += rng.random() < 0.1
    return responses


def _random_json_line(rng: Random) -> str | None:
    text = json.dumps(_random_json_order(rng), ensure_ascii=rng.random() < 0.5)
    return rng.choice(
        [
            None,
            "",
            "  ",
            f"  {text} ",
            text[:-5],
            text + text,
            f"[{text}]",
            "end",
            *[text] * 20,
        ]
    )


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    all_rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * 40
    return rng.sample(all_rows, len(all_rows))
