"""Tests for decoding and loading JSON exports. The malformed lines are synthetic test data."""

import json
import random
import re
from datetime import UTC, datetime

import pytest

from tests.support import (
    assert_rows,
    at,
    iso,
    payment,
    to_records,
    rows,
    create_df,
    transactions,
)
from tillroll.operators.documents import decode, profile_schema
from tillroll.operators.quality import split_valid_invalid
from tillroll.operators.shapes import COMBINATION
from tillroll.plans.ingest import (
    INVALID_TRANSACTION_SCHEMA,
    REJECTED_LINE_SCHEMA,
    DocumentTables,
    split_by_validity,
    summarise_exports,
)
from tillroll.plans.stores import summary_store, transaction_store
from tillroll.schema import DIMENSION_CODE, DOCUMENT_KEYS, EXPORT_LINE, TRANSACTION
from tillroll.sources.exports import ExportFolder, write_exports
from tillroll.sources.store import DayStore


def dated(ts):
    return json.dumps({"_id": "x", "_ts": ts})


BODIES_BY_STATUS = {
    "bad_json": [
        *(
            None,
            "",
            "plain text",
            "null",
            "7",
            '"{}"',
            '[{"_id":"x"}]',
            '{"_id":"x"',
            '{"_id":"x",}',
        ),
        *(
            '{"_id":"x"} more',
            '{"_id":"x"}{"_id":"y"}',
            '{"_id":"x"},{}',
            '{"_id":"x"},1]',
            '{"_id":"x"}]',
        ),
        *(
            "{'_id':'x'}",
            '{_id:"x"}',
            '{"_id":"x","n":NaN}',
            '{"_id":"x","n":01}',
            '{"_id":"a\tb"}',
        ),
    ],
    "bad_id": [
        "{}",
        '{"_id":null}',
        '{"_id":7,"_ts":"never"}',
        '{"_ID":"x"}',
        '{"inner":{"_id":"x"}}',
    ],
    "bad_ts": [
        *map(
            dated,
            [
                1709251200,
                "",
                "2024-03-01T10:00:00",
                "2024-03-01 10:00:00Z",
                "2024-03-01T10:00Z",
            ],
        ),
        *map(
            dated,
            [
                "2023-02-29T10:00:00Z",
                "2024-03-01T24:00:00Z",
                "2024-03-01T10:00:00Z\n",
                ["x"],
            ],
        ),
        *map(
            dated,
            [
                "2024-03-01T10:00:00+0530",
                "2024-03-01T10:00:00+05:61",
                "2024-03-01T10:00:00.Z",
            ],
        ),
        '{"_id":"x","_ts":"never","cur":978}',
    ],
    "bad_field": [
        '{"_id":"x","cur":978}',
        '{"_id":"x","or":{}}',
        '{"_id":"x","sty":true}',
        '{"_id":"x","cic":["DE"]}',
    ],
    "ok": [
        *(
            '{"_id":""}',
            ' \t{ "_ts" : null, "_id" : "x" } ',
            '{"_id":"x","CUR":1,"big":1e400}',
        ),
        dated("2024-02-29T00:00:00Z"),
    ],
}


def lines(spark, bodies, export="export"):
    return create_df(
        spark,
        EXPORT_LINE,
        [(line_id, export, body) for line_id, body in enumerate(bodies)],
    )


def test_decode_status_reports_first_validation_error(spark):
    expected = {
        body: status for status, bodies in BODIES_BY_STATUS.items() for body in bodies
    }
    bodies = list(expected)
    assert {
        bodies[row["line_id"]]: row["status"]
        for row in to_records(decode(lines(spark, bodies)))
    } == expected


def test_values_are_unescaped_but_otherwise_unchanged(spark):
    fields = '"\\u005fid":" A\\"\\u00e9 ","_ts":"2024-03-01T05:30:00.1234569+05:30","or":"null","cur":"978"'
    body = f'{{"note":"{"x" * 200_000}",{fields}}}'
    ts = datetime(2024, 3, 1, 0, 0, 0, 123_456, tzinfo=UTC)
    decoded_df = decode(lines(spark, [body, '{"_id":"x","or":"shop","cur":1}'])).select(
        *TRANSACTION.names
    )
    assert_rows(
        decoded_df, [(' A"é ', ts, "null", "978", None, None, None, None), (None,) * 8]
    )


def reference_decode(body):
    try:
        document = json.loads(body)
    except ValueError:
        document = None
    if not isinstance(document, dict):
        return ("bad_json",)
    order_id, ts, *fields = map(document.get, DOCUMENT_KEYS.values())
    if not isinstance(order_id, str):
        return ("bad_id",)
    if ts is not None:
        match = re.fullmatch(
            r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-](0\d|1[0-7]):[0-5]\d)",
            str(ts),
            re.ASCII,
        )
        try:
            ts = datetime.fromisoformat(ts if match else "")
        except ValueError:
            return ("bad_ts",)
    return (
        ("ok", order_id, ts, *fields)
        if all(isinstance(value, str | None) for value in fields)
        else ("bad_field",)
    )


def test_decode_matches_python_reference_on_fuzzed_lines(spark):
    rng = random.Random(1)
    valid_body = '{"_id":"a\\n1","_ts":"2024-02-29T19:30:07.25+05:30","or":"é","cur":null,"n":[-1.5e3,{"cha":true}]}'

    def fuzz_body():
        body = valid_body
        for _ in range(rng.randint(1, 3)):
            position = rng.randint(0, len(body))
            noise = rng.choice(["", *'{}[]",:.+-eEZT0139 \t\\/٣😀'])
            body = body[:position] + noise + body[position + rng.choice([0, 1, 1, 4]) :]
        return body

    bodies = [fuzz_body() for _ in range(20_000)]
    expected = [
        (line_id, *reference_decode(body), *[None] * 8)[:10]
        for line_id, body in enumerate(bodies)
    ]
    assert_rows(
        decode(lines(spark, bodies)).select("line_id", "status", *TRANSACTION.names),
        expected,
    )


def test_schema_profile_counts_top_level_object_keys(spark):
    first_df = lines(
        spark, ['{"a":1,"b":null}', '{"a":2.5,"B":{"c":1}}', "{}", "[1]", None], "first"
    )
    profile_df = profile_schema(
        first_df.union(lines(spark, ['{"a":"1","b":[]}'], "second"))
    )
    expected = [
        ("first", "a", "number", 2, 3, True),
        ("first", "b", "null", 1, 3, False),
    ]
    expected += [
        ("first", "B", "object", 1, 3, False),
        ("second", "a", "string", 1, 1, True),
    ]
    assert_rows(profile_df, [*expected, ("second", "b", "array", 1, 1, False)])


def test_load_is_idempotent(spark, tmp_path):
    tables = DocumentTables.at(spark, str(tmp_path))
    for _ in range(2):
        tables.load(lines(spark, [dated(iso(at())), dated(None), None, '{"_id":7} ']))
    assert_rows(
        tables.transactions.read().select("line_id", "ts"), [(0, at()), (1, None)]
    )
    assert_rows(
        tables.quarantine.read(),
        [(2, "export", None, "bad_json"), (3, "export", '{"_id":7} ', "bad_id")],
    )
    assert_rows(tables.account(), [("export", 4, 2, 2, at(), at())])


def test_numbered_exports_round_trip(spark, tmp_path):
    records = [
        (1, "", None),
        (2, "a/b=%", ""),
        (3, "_" + "x" * 400, '{"cut off'),
        (4, "é", "\ufeff{}"),
    ]
    assert_rows(
        write_exports(
            create_df(spark, EXPORT_LINE, records), str(tmp_path / "out")
        ).read(),
        records,
    )


def test_plain_file_line_numbers_are_sequential_across_splits(
    spark, tmp_path, session_settings
):
    bodies = [f"line {line_id}" if line_id % 7 else "" for line_id in range(1, 201)]
    (tmp_path / "monday.jsonl").write_text("\n".join(bodies) + "\n")
    (tmp_path / "tuesday.jsonl").write_text("only")
    session_settings(
        {
            "spark.sql.files.maxPartitionBytes": "256",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    expected = [
        (line_id, f"file:{tmp_path}/monday.jsonl", body)
        for line_id, body in enumerate(bodies, 1)
    ]
    assert_rows(
        ExportFolder(spark, str(tmp_path)).read(),
        [*expected, (1, f"file:{tmp_path}/tuesday.jsonl", "only")],
    )


def test_summarise_exports_keeps_first_valid_line_per_order_and_is_idempotent(
    spark, tmp_path
):
    def make_line(order_id, ts, **fields):
        return json.dumps({"_id": order_id, "_ts": ts and iso(ts)} | fields)

    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    first_file_lines = [
        make_line("a", at(), cur=1),
        make_line("undated", None),
        make_line("a", at(), cur="EUR"),
    ]
    (export_dir / "1.jsonl").write_text("\n".join(first_file_lines))
    (export_dir / "2.jsonl").write_text(
        "\n".join([make_line("a", at(), cur="USD"), make_line("undated", at())])
    )
    target = summary_store(spark, str(tmp_path / "target"), COMBINATION, "json")
    quarantine = DayStore(spark, str(tmp_path / "quarantine"), REJECTED_LINE_SCHEMA)
    for _ in range(2):
        summarise_exports(
            COMBINATION, ExportFolder(spark, str(export_dir)), target, quarantine
        )
    assert_rows(target.read(), [(None, iso(at()), iso(at(30)), [("cur:EUR", 1)])])
    assert_rows(
        quarantine.read(),
        [(1, f"file:{export_dir}/1.jsonl", first_file_lines[0], "bad_field")],
    )


DIMENSION_VALUES = [
    ("cha", "ECOM"),
    ("cur", "INR"),
    ("sloc", "IN"),
    ("cic", "IN"),
    ("cic", "UK"),
    ("sty", "RETURNING"),
]
VALID_PAYMENTS = [payment(at()), payment(at(-1), cur=None, sty=None)]
INVALID_PAYMENTS = [payment(None, outlet_id=None), payment(at(1), cur="inr", sloc="UK")]


@pytest.mark.parametrize(
    "max_inline_codes", [100, 2], ids=["short code list", "long code list"]
)
def test_validation_lists_all_errors_per_transaction(spark, max_inline_codes):
    codes_df = create_df(spark, DIMENSION_CODE, DIMENSION_VALUES)
    valid_df, invalid_df = split_valid_invalid(
        transactions(spark, VALID_PAYMENTS + INVALID_PAYMENTS),
        codes_df,
        at(),
        max_inline_codes,
    )
    assert_rows(valid_df, VALID_PAYMENTS)
    expected_problems = [
        [("ts", "missing", None), ("outlet_id", "missing", None)],
        [
            ("ts", "future", None),
            ("cur", "unknown_code", "inr"),
            ("sloc", "unknown_code", "UK"),
        ],
    ]
    assert_rows(
        invalid_df,
        [
            row | {"problems": problems}
            for row, problems in zip(INVALID_PAYMENTS, expected_problems, strict=True)
        ],
    )


def test_union_of_valid_and_quarantined_rows_equals_input(spark, tmp_path):
    source_df = transactions(spark, VALID_PAYMENTS + INVALID_PAYMENTS)
    valid_store = transaction_store(spark, str(tmp_path / "clean"))
    quarantine = DayStore(
        spark, str(tmp_path / "quarantine"), INVALID_TRANSACTION_SCHEMA
    )
    for _ in range(2):
        split_by_validity(
            source_df,
            create_df(spark, DIMENSION_CODE, DIMENSION_VALUES),
            at(),
            valid_store,
            quarantine,
        )
    assert_rows(
        valid_store.read().union(quarantine.read().drop("problems")), rows(source_df)
    )
