"""Field names and schemas of the records that the jobs read and write."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()

# Channel, currency, shopper location, shopper type and card-issuing country, in label order.
DIMENSIONS = ("cha", "cur", "sloc", "sty", "cic")

# Maps each dimension counted in facet summaries to its histogram column.
FACETS = {
    "sloc": "shopperLocations",
    "cic": "cardIssuingCountries",
    "sty": "shopperTypes",
}

# Maps each transaction column to its JSON key in stored documents.
DOCUMENT_KEYS = {
    "order_id": "_id",
    "ts": "_ts",
    "outlet_id": "or",
    "cur": "cur",
    "cha": "cha",
    "sloc": "sloc",
    "cic": "cic",
    "sty": "sty",
}


def build_schema(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of `bases` followed by `fields`, all nullable."""
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


_DIMENSION_FIELDS = build_schema(
    cur=STRING, cha=STRING, sloc=STRING, cic=STRING, sty=STRING
)

TRANSACTION = build_schema(
    build_schema(order_id=STRING, ts=TIMESTAMP, outlet_id=STRING), _DIMENSION_FIELDS
)
ORDER_EVENT = build_schema(
    build_schema(event_id=LONG, arrived_at=TIMESTAMP), TRANSACTION
)
EXPORT_LINE = build_schema(line_id=LONG, export_name=STRING, body=STRING)

ITEMS = ArrayType(build_schema(name=STRING, count=LONG))
CHANNEL_ENTRIES = ArrayType(
    build_schema(
        currency=STRING, channel=STRING, **dict.fromkeys(FACETS.values(), ITEMS)
    )
)
_SUMMARY_HEADER = build_schema(outletId=STRING, startTime=STRING, endTime=STRING)
FACET_SUMMARY = build_schema(_SUMMARY_HEADER, paymentTransactions=CHANNEL_ENTRIES)
COMBINATION_SUMMARY = build_schema(_SUMMARY_HEADER, filters=ITEMS)

ARCHIVED_SUMMARY = build_schema(
    summary_id=LONG,
    outlet_id=STRING,
    start_time=STRING,
    end_time=STRING,
    payment_transactions=CHANNEL_ENTRIES,
    filters=ITEMS,
)
SUMMARY_REQUEST = build_schema(
    build_schema(
        request_id=LONG, outlet_id=STRING, from_time=TIMESTAMP, to_time=TIMESTAMP
    ),
    _DIMENSION_FIELDS,
)

JOB_RECORD = build_schema(job_id=STRING, end_time=TIMESTAMP)
# `purge_due` is the cutoff of a pending purge that the job is eligible to run.
CHECKPOINT = build_schema(JOB_RECORD, purge_due=TIMESTAMP)
JOB_SAVE = build_schema(build_schema(save_id=LONG), JOB_RECORD)
DIMENSION_CODE = build_schema(dim=STRING, code=STRING)
