"""Tests for the catch-up jobs on MongoDB collections.

No real database is used. A fake connector stores one file per document, so these tests cover how the
jobs call the connector and the client, but not the behaviour of the real connector or client.
"""

import pickle
import sys
from contextlib import nullcontext
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from tests.odd_tables import write_tables
from tests.support import assert_rows, at, iso, payment
from tillroll.cli import EXIT_INVALID_SETTINGS, main
from tillroll.queries.catchup import live_store_catchup_run
from tillroll.sources import mongodb


class FakeMongoCollection(DataSourceReader, DataSourceWriter):
    def __init__(self, folder, keys=()):
        self.folder, self.keys = Path(folder), keys
        self.folder.mkdir(parents=True, exist_ok=True)

    def documents(self):
        return [
            pickle.loads(file.read_bytes()) for file in sorted(self.folder.iterdir())
        ]

    def put(self, document):
        (self.folder / document["_id"]).write_bytes(pickle.dumps(document))

    def delete_many(self, query_filter):
        [(field, condition)] = query_filter.items()
        timestamped = [document for document in self.documents() if document.get(field)]
        expired = [
            document
            for document in timestamped
            if document[field].astimezone() <= condition["$lte"]
        ]
        for document in expired:
            (self.folder / document["_id"]).unlink()
        return SimpleNamespace(deleted_count=len(expired))

    def read(self, partition):
        yield from (
            tuple(map(document.get, self.keys)) for document in self.documents()
        )

    def write(self, iterator):
        for row in iterator:
            self.put(row.asDict(recursive=True))
        return WriterCommitMessage()


class FakeMongoConnector(DataSource):
    @classmethod
    def name(cls):
        return "mongodb"

    def reader(self, schema):
        folder = Path(
            *map(self.options.get, ("connection.uri", "database", "collection"))
        )
        return FakeMongoCollection(folder, schema.names)

    def writer(self, schema, overwrite):
        if overwrite or (
            self.options["operationType"],
            self.options["idFieldList"],
        ) != ("replace", "_id"):
            raise NotImplementedError("the stand-in only replaces documents by id")
        return self.reader(schema)


def stand_in_client(uri):
    def get_collections(db_dir):
        return {folder.name: FakeMongoCollection(folder) for folder in db_dir.iterdir()}

    return nullcontext(
        {db_dir.name: get_collections(db_dir) for db_dir in Path(uri).glob("*/")}
    )


@pytest.fixture
def database(spark, tmp_path, monkeypatch, session_settings):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(FakeMongoConnector)
    session_settings({mongodb.URI_SETTING: str(tmp_path)})
    monkeypatch.setitem(
        sys.modules, "pymongo", SimpleNamespace(MongoClient=stand_in_client)
    )
    collection_names = ("orders", "summaries", "jobs")
    return SimpleNamespace(
        **{
            name: FakeMongoCollection(tmp_path / "shop" / name)
            for name in collection_names
        }
    )


def test_run_summarises_checkpoints_and_purges_idempotently(spark, database):
    for order in (
        {"_id": "a", "_ts": at(1), "or": "shop", "cur": "EUR", "sloc": "DE"},
        {"_id": "b", "_ts": at(2), "or": "shop", "sty": "NEW"},
        {"_id": "expired", "_ts": at(days=-30)},
        {"_id": "undated"},
    ):
        database.orders.put(order)
    format_flags = " ".join(
        f"--{store}-format mongodb" for store in ("source", "target", "checkpoint")
    )
    command = f"run --source shop.orders --facet shop.summaries shop.jobs {format_flags} --now {iso(at(61))}"
    for _ in range(2):
        database.jobs.put({"_id": "facet", "endTime": at()})
        assert main(command.split(), spark) == 0

    summaries = {
        summary["paymentTransactions"][0]["currency"]: summary
        for summary in database.summaries.documents()
    }
    assert len(database.summaries.documents()) == 2
    assert summaries["EUR"]["paymentTransactions"][0]["shopperLocations"] == [
        {"name": "DE", "count": 1}
    ]
    assert (summaries[None]["outletId"], summaries[None]["startTime"]) == (
        "shop",
        iso(at()),
    )
    assert [job["endTime"].timestamp() for job in database.jobs.documents()] == [
        at(60).timestamp()
    ]
    assert [order["_id"] for order in database.orders.documents()] == [
        "a",
        "b",
        "undated",
    ]


def test_missing_pymongo_fails_before_any_write(spark, tmp_path, database, monkeypatch):
    monkeypatch.setitem(sys.modules, "pymongo", None)
    command = f"run --source shop.orders --source-format mongodb --facet {tmp_path}/facets {tmp_path}/saved"
    assert main(command.split(), spark) == EXIT_INVALID_SETTINGS
    assert not (tmp_path / "saved").exists()


def test_live_store_catchup_uses_uri_from_session_config(spark, tmp_path, database):
    sparse_row = {"order_id": "a", "ts": at(1), "outlet_id": "shop", "cha": "POS"}
    data_dir = write_tables(
        tmp_path,
        transactions=[sparse_row, payment(at(days=-30))],
        job_details=[("earlier", at())],
    )
    summaries_df = live_store_catchup_run(spark, data_dir, now=at(31))
    assert_rows(summaries_df, [("shop", iso(at()), iso(at(30)), [("cha:POS", 1)])])
    [source_dir] = (tmp_path / "tillroll").glob("*_transactions")
    assert [
        (order["_id"], order["or"])
        for order in FakeMongoCollection(source_dir).documents()
    ] == [("a", "shop")]
