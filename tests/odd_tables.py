"""Generate a small synthetic test dataset consisting mostly of edge cases."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import TICK, create_arrow_table, iso
from tillroll.schema import DIMENSIONS, DOCUMENT_KEYS, FACETS
from tillroll.sources.tables import TABLES

OUTLETS = ["hot", "hot", "hot", "a", "A", " a", "", "ｚ", "😀", None]
DIMENSION_VALUES = {
    "cha": ["ECOM", "POS", "", None],
    "cur": ["EUR", "EUR", "EUR,sloc:DE", "iso:GBP", None],
    "sloc": ["DE", "DE", "UK", "Île", "I\u0302le", 'a"\\\t', None, None],
    "sty": ["NEW", "RETURNING", "null", None],
    "cic": ["DE", "GB", "ｚ", "😀", "", None, None],
}

CHECKPOINT = datetime(2024, 4, 3, 23, 10, 0, 250_000, tzinfo=UTC)

# Window boundaries, cutoffs, DST transitions and extreme dates. Generated timestamps fall on or near these.
BOUNDARY_TIMESTAMPS = [
    datetime.fromisoformat(text)
    for text in (
        "1969-12-31T23:30:00Z",
        "2024-03-01T00:00:00Z",
        "2024-03-04T00:00:00Z",
        "2024-03-10T05:30:00Z",
        "2024-03-12T11:40:00.250Z",
        "2024-03-12T12:00:00Z",
        "2024-03-15T00:00:00Z",
        "2024-03-29T00:05:00Z",
        "2024-04-03T23:10:00.250Z",
        "2024-04-04T23:40:00.250Z",
        "2024-04-11T11:30:00Z",
        "2024-04-11T12:10:00.250Z",
        "2024-04-11T12:40:00.250Z",
        "2262-06-01T00:00:00Z",
    )
]
TIMESTAMP_OFFSETS = [
    timedelta(0),
    timedelta(0),
    TICK,
    -TICK,
    timedelta(minutes=7),
    timedelta(minutes=-30),
    timedelta(hours=6),
]
ARRIVAL_DELAYS = [
    timedelta(0),
    -TICK,
    timedelta(minutes=5),
    timedelta(hours=1) - TICK,
    timedelta(hours=1),
    timedelta(days=2),
]


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    return write_tables(
        data_dir,
        transactions=[_generate_order(rng, f"t{i}") for i in range(900)],
        order_events=_generate_events(rng),
        transaction_docs=[
            (900 - i, rng.choice(["b", "a/=%", ""]), _generate_document_body(rng))
            for i in range(300)
        ],
        summary_archive=[_generate_summary(rng, i) for i in range(300)],
        summary_requests=[_generate_request(rng, i) for i in range(150)],
        job_details=[
            ("b", CHECKPOINT),
            ("a", CHECKPOINT),
            ("none", None),
            ("save-3", BOUNDARY_TIMESTAMPS[1]),
        ],
        job_saves=[
            (
                i,
                rng.choice(["a", "new", "save-5", "", None, None]),
                rng.choice([None, *BOUNDARY_TIMESTAMPS[:3]]),
            )
            for i in range(30)
        ],
        dimension_codes=[
            ("cha", "POS"),
            ("cur", "EUR"),
            ("sloc", "DE"),
            ("sloc", "Île"),
            ("other", "NEW"),
        ],
    )


def write_tables(data_dir: Path, **rows_by_table: list) -> str:
    """Write every table to `data_dir` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            create_arrow_table(schema, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def _time(
    rng: random.Random, boundaries: list[datetime] = BOUNDARY_TIMESTAMPS
) -> datetime:
    return rng.choice(boundaries) + rng.choice(TIMESTAMP_OFFSETS)


def _generate_order(rng: random.Random, order_id: str | None) -> dict:
    ts = _time(rng) if rng.random() > 0.05 else None
    dimensions = {name: rng.choice(codes) for name, codes in DIMENSION_VALUES.items()}
    return {
        "order_id": order_id,
        "ts": ts,
        "outlet_id": rng.choice(OUTLETS),
    } | dimensions


def _generate_events(rng: random.Random) -> list[dict]:
    events = []
    for event_id in rng.sample(range(1000), 400):
        order = _generate_order(
            rng,
            rng.choice(
                [None, "retried", f"t{event_id % 50}", f"e{event_id}", f"e{event_id}"]
            ),
        )
        sent_at = (
            order["ts"]
            if order["ts"] and order["ts"].year == 2024
            else _time(rng, BOUNDARY_TIMESTAMPS[1:-1])
        )
        events += [
            {"event_id": event_id, "arrived_at": sent_at + rng.choice(ARRIVAL_DELAYS)}
            | order
        ] * rng.choice([1, 1, 3])
    return events


def _generate_document_body(rng: random.Random) -> str | None:
    order = _generate_order(rng, f"d{rng.randrange(150)}")
    order["ts"] = order["ts"] and iso(order["ts"])
    document = {
        key: order[name] for name, key in DOCUMENT_KEYS.items() if rng.random() > 0.1
    }
    if rng.random() < 0.3:
        document[rng.choice(["_id", "_ts", "cur", "CUR", "", "a.b"])] = rng.choice(
            [1, 2.5, True, [], {}, "x"]
        )
    text = json.dumps(document, ensure_ascii=rng.random() < 0.5)
    return (
        text
        if rng.random() > 0.15
        else rng.choice([None, "", text[:-1], f"[{text}]", text + text])
    )


def _generate_summary(rng: random.Random, summary_id: int) -> dict:
    def generate_counts(names: list[str]) -> list[dict]:
        return [
            {"name": rng.choice(names), "count": rng.randint(1, 3)}
            for _ in range(rng.randint(1, 3))
        ]

    def generate_label() -> str:
        order = _generate_order(rng, None)
        parts = (
            f"{name}:{order[name]}" for name in DIMENSIONS if order[name] is not None
        )
        return rng.choice(["", "", ","]) + ",".join(parts)

    def generate_entry(currency: str | None) -> dict:
        codes_by_facet = {
            facet: [code for code in DIMENSION_VALUES[facet] if code is not None]
            for facet in FACETS
        }
        facet_counts = {
            field: rng.choice([None, generate_counts(codes_by_facet[facet])])
            for facet, field in FACETS.items()
        }
        return {
            "currency": currency,
            "channel": rng.choice(DIMENSION_VALUES["cha"]),
        } | facet_counts

    start = rng.choice(BOUNDARY_TIMESTAMPS[:3]) - rng.choice(
        [0, 1, 2, 0.5001]
    ) * timedelta(minutes=30)
    currency = rng.choice(DIMENSION_VALUES["cur"])
    payload = rng.choice(
        [
            {
                "payment_transactions": [
                    generate_entry(currency),
                    generate_entry(currency),
                ]
            },
            {"filters": generate_counts([generate_label(), generate_label(), ""])},
        ]
        * 5
        + [{}]
    )
    bounds = {"start_time": iso(start), "end_time": iso(start + timedelta(minutes=30))}
    return (
        {"summary_id": summary_id, "outlet_id": rng.choice(OUTLETS)} | bounds | payload
    )


def _generate_request(rng: random.Random, request_id: int) -> dict:
    bounds = {
        name: rng.choice([None, _time(rng), _time(rng)])
        for name in ("from_time", "to_time")
    }
    dimension_filters = {
        name: rng.choice(codes)
        for name, codes in DIMENSION_VALUES.items()
        if rng.random() < 0.2
    }
    return (
        {"request_id": request_id, "outlet_id": rng.choice([*OUTLETS, "unknown"])}
        | bounds
        | dimension_filters
    )
