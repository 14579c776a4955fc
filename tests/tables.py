"""Raw table test data and builders. All people, addresses and messages are synthetic."""

import json
import os
import random
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from martworks.functions.times import to_epoch_ms
from martworks.models.quality import FINAL_STATUSES
from martworks.sources import SCHEMAS

Tables = dict[str, list[tuple]]

# A small tea shop dataset that passes all data quality checks.
CLEAN_TABLES: Tables = {
    "raw_customers": [
        (1, "Ada", "ADA@Example.com", "US", "2026-01-05T08:00:00"),
        (2, "Bo", "bo@example.com", "DE", "2026-02-01T09:30:00.250000"),
        (3, "Cy", "cy@example.com", None, "2026-03-08T02:30:00"),
    ],
    "raw_orders": [
        (10, 1, "2026-07-31T23:59:59.999999", "completed", 19.20),
        (11, 1, "2026-08-01T00:00:00", "returned", 86.50),
        (12, 2, "2026-08-01T12:00:00", "completed", 39.00),
        (13, 2, "2026-08-03T10:00:00", "cancelled", 17.50),
    ],
    "raw_order_items": [
        (1, 10, 7, "Sencha", "Tea", 6.40, 3, 19.20),
        (2, 11, 21, "Teapot", "Pottery", 31.00, 1, 31.00),
        (3, 11, 22, "Mug", "Pottery", 11.75, 4, 47.00),
        (4, 11, 8, "Rooibos", "Tea", 4.25, 2, 8.50),
        (5, 12, 22, "Mug", "Pottery", 11.75, 2, 23.50),
        (6, 12, 40, "Shortbread", "Bakery", 3.10, 5, 15.50),
        (7, 13, 41, "Scone", "Bakery", 1.85, 6, 11.10),
        (8, 13, 7, "Sencha", "Tea", 6.40, 1, 6.40),
    ],
}


def get_sample_sources_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor, such as `sf0.01`."""
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(data_dir, scale_factor))


def _to_arrow_table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def land_file(sources_dir: Path, source_name: str, rows: list[tuple]) -> None:
    """Write the rows as a new Parquet file in the source table's directory."""
    table_dir = sources_dir / f"{source_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = _to_arrow_table(rows, to_arrow_schema(SCHEMAS[source_name]))
    pq.write_table(table, table_dir / f"{len(list(table_dir.iterdir())):03d}.parquet")


def write_sources(sources_dir: Path, tables: Tables) -> str:
    """Write all source tables to a directory. Sources missing from `tables` are written empty."""
    for source_name in SCHEMAS:
        land_file(sources_dir, source_name, tables.get(source_name, []))
    return str(sources_dir)


def make_event(
    event_id: str, op: str, order_id: int, ts_ms: int, status=None, amount=None
) -> tuple:
    """Build a CDC event row."""
    timestamp = (datetime(1970, 1, 1) + timedelta(milliseconds=ts_ms)).isoformat()
    return (
        event_id,
        "orders",
        op,
        str(order_id),
        order_id,
        1,
        status,
        amount,
        timestamp,
        ts_ms,
    )


def make_delivery(
    batch_number: int,
    order_id: int,
    order_ts: str | None,
    status="completed",
    customer_id=1,
) -> tuple:
    """Build an order feed row for the given delivery batch."""
    return (
        order_id,
        customer_id,
        order_ts,
        status,
        10.0,
        "web",
        datetime(2026, 10, batch_number),
    )


def list_data_files(directory: Path) -> set[Path]:
    """Return the Parquet part files under a directory. Rewritten files always get new names."""
    return set(directory.rglob("part-*.parquet"))


# Timestamp edge cases: month ends, a DST gap, run timestamp boundaries and invalid strings.
_VALID_TIMESTAMPS = [
    "1969-12-31T23:59:59",
    "1970-01-01T00:00:00",
    "2025-12-19T10:00:00",
    "2025-12-31 23:59:59.999999",
    "2026-01-01T00:00:00",
    "2026-03-08T02:30:00.5",
    "2026-05-01T00:00:00",
    "2026-09-30T23:59:59.999999",
    "2026-10-01 00:00:00",
    "2026-10-07T12:00:00.120",
    "2026-11-01T01:00:00",
    "2026-11-01T01:00:00.000001",
    "2027-01-01T00:00:00",
]
_INVALID_TIMESTAMPS = [None, "", "unknown", "2026", "2026-1-1T1:2:3"]
_INVALID_TIMESTAMPS += ["2026-02-30T00:00:00", "2026-01-01T24:00:00"]
_AMOUNTS = [10.0, 10.0, 19.99, 1.005, 2.675, 0.1 + 0.2, 250.5, 1234.56, 99_999_999.99]
_EDGE_CASE_AMOUNTS = [
    None,
    None,
    0.0,
    0.003,
    -3.0,
    -1.005,
    99_999_999.995,
    5e9,
    nan,
    inf,
]
_EDGE_CASE_STATUSES = [None, "", "pending", "Completed", "completed ", "deleted"]
_CATEGORIES = ["Toys", "Garden", "Café & Tea"]
_EDGE_CASE_CATEGORIES = [None, "", " ", "Toys ", "toys", "😀", "ｚ"]
_NAMES = [None, "", " Ada ", "Bo", 'O\'Neil "Cy"\nJr', "李雷", "x" * 40_000]
_COUNTRIES = [None, "", "US", "us", "DE"]
_MAX_BIGINT_ID = 2**63 - 1


def generate_edge_case_tables(seed: int) -> Tables:
    """Generate small, low-cardinality tables with frequent ties, duplicates and nulls."""
    rng = random.Random(seed)

    def weighted_choice(common_values: list, rare_values: list):
        return rng.choice(common_values if rng.random() < 0.75 else rare_values)

    def add_duplicates_and_shuffle(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 5)
        return rng.sample(rows, len(rows))

    customer_ids = [*range(-1, 40), _MAX_BIGINT_ID]
    order_ids = [*range(-1, 150), _MAX_BIGINT_ID]

    def generate_customer() -> tuple:
        base_email = f"{rng.choice(['é', 'É', ' é'])}{rng.randrange(150)}@example.com"
        email = weighted_choice([base_email], [None, "", "  ", base_email + " "])
        return (
            rng.choice(_NAMES),
            email,
            rng.choice(_COUNTRIES),
            weighted_choice(_VALID_TIMESTAMPS, _INVALID_TIMESTAMPS),
        )

    def generate_order(timestamps: list[str] = _VALID_TIMESTAMPS) -> tuple:
        return (
            weighted_choice(customer_ids[:30], [None, 0, 0, 999, _MAX_BIGINT_ID]),
            weighted_choice(timestamps, _INVALID_TIMESTAMPS),
            weighted_choice(FINAL_STATUSES, _EDGE_CASE_STATUSES),
            weighted_choice(_AMOUNTS, _EDGE_CASE_AMOUNTS),
        )

    def generate_order_item(item_id: int) -> tuple:
        return (
            item_id,
            weighted_choice(order_ids[:120], [None, 7, 7, 8, 9, 999, _MAX_BIGINT_ID]),
            weighted_choice([2, 3, 9, 10, 11, 100], [None, -1, 12, 13, _MAX_BIGINT_ID]),
            rng.choice(_NAMES[:-1]),
            weighted_choice(_CATEGORIES, _EDGE_CASE_CATEGORIES),
            weighted_choice(_AMOUNTS, _EDGE_CASE_AMOUNTS),
            weighted_choice([1, 2, 3], [None, 0, -2, 1000]),
            weighted_choice(_AMOUNTS, _EDGE_CASE_AMOUNTS),
        )

    extracts = []
    customers_by_id = {customer_id: generate_customer() for customer_id in customer_ids}
    for extracted_at in [
        datetime(2026, 3, 8, 2, 30),
        *(datetime(2026, month, 1) for month in (5, 8, 10)),
    ]:
        for customer_id in rng.sample(customer_ids, 32):
            value_pairs = zip(
                customers_by_id[customer_id], generate_customer(), strict=True
            )
            customers_by_id[customer_id] = tuple(
                weighted_choice([old], [old, new]) for old, new in value_pairs
            )
            extracts.append((customer_id, *customers_by_id[customer_id], extracted_at))

    deliveries, latest_orders = [], {}
    delivery_times = [
        datetime(2026, 1, 1),
        datetime(2026, 3, 8, 2, 30, 0, 1500),
        datetime(2026, 10, 1),
    ]
    for delivered_at, timestamp_count in zip(delivery_times, (5, 8, 13), strict=True):
        for order_id in rng.sample(order_ids[:80], 45):
            updated_order = generate_order(_VALID_TIMESTAMPS[:timestamp_count])
            latest_orders[order_id] = weighted_choice(
                [updated_order], [latest_orders.get(order_id, updated_order)]
            )
            channel = rng.choice(["web", None])
            deliveries.append(
                (order_id, *latest_orders[order_id], channel, delivered_at)
            )

    events, payloads = [], []
    offsets_ms = [
        -40 * 86_400_000,
        -3_600_001,
        -3_600_000,
        -1,
        0,
        1,
        59_999,
        3_600_000,
        3_600_001,
    ]
    for event_index in range(300):
        order_id = weighted_choice([*order_ids[:70], 998, _MAX_BIGINT_ID], [7])
        customer_id, timestamp, status, amount = generate_order()
        ts_ms = to_epoch_ms(datetime(2026, 10, 15)) + rng.choice(offsets_ms)
        event_metadata = (
            f"{rng.choice('aZé😀ｚ')}{event_index}",
            "orders",
            rng.choice("cccuuuddDr"),
            str(order_id),
        )
        status = rng.choice([status, "pending"])
        events.append(
            (*event_metadata, order_id, customer_id, status, amount, timestamp, ts_ms)
        )
    for event in rng.choices(events, k=300):
        fields = dict(zip(SCHEMAS["raw_cdc_events"].names, event, strict=True))
        fields["total_amount"] = rng.choice([*_AMOUNTS, 7, None])
        payloads.append(_generate_fuzzed_payload(rng, fields))
    message_ids = rng.sample(range(-100, 1000), len(payloads))

    return {
        "raw_customers": add_duplicates_and_shuffle(
            [(i, *generate_customer()) for i in customer_ids + customer_ids[:4]]
        ),
        "raw_orders": add_duplicates_and_shuffle(
            [(i, *generate_order()) for i in order_ids + order_ids[:9] + [7] * 30]
        ),
        "raw_order_items": add_duplicates_and_shuffle(
            [generate_order_item(i) for i in [*range(500), *range(10)]]
        ),
        "raw_order_deliveries": add_duplicates_and_shuffle(deliveries),
        "raw_customer_extracts": add_duplicates_and_shuffle(extracts),
        "raw_cdc_events": add_duplicates_and_shuffle(events),
        "raw_cdc_messages": [
            (message_id, None, payload, datetime(2026, 11, 5))
            for message_id, payload in zip(message_ids, payloads, strict=True)
        ],
    }


def _generate_fuzzed_payload(rng: random.Random, fields: dict) -> str | None:
    """Serialize the fields as JSON, deliberately corrupting the payload half of the time."""
    payload = json.dumps(fields)
    valid_payloads = [
        payload,
        json.dumps(dict(reversed(fields.items())), indent=1),
        json.dumps({"origin": {"op": "x", "order_id": 0}, "OP": "x", **fields}),
        json.dumps({name: value for name, value in fields.items() if name != "status"}),
        json.dumps(fields | {"ts_ms": fields["ts_ms"] - 5 * 86_400_000}),
    ]
    corrupt_payloads = [
        None,
        "",
        "null",
        "heartbeat",
        payload[:-1],
        payload + " x",
        payload + payload,
        payload + "]",
    ]
    corrupt_payloads += [
        f"[{payload}]",
        f"{payload},{payload}",
        payload.replace('"', "'"),
    ]
    for name, value in [
        ("event_id", 5),
        ("order_id", "7"),
        ("order_id", 7.5),
        ("ts_ms", 2**63),
    ]:
        corrupt_payloads += [
            json.dumps(fields | {name: value}),
            json.dumps(fields | {name: None}),
        ]
    return rng.choice(rng.choice([valid_payloads, corrupt_payloads]))
