"""Schemas of the feeds, lake layers, dimension and control tables."""

from pyspark.sql import types as T

S, D, TS, I, L, B = T.StringType(), T.DoubleType(), T.TimestampType(), T.IntegerType(), T.LongType(), T.BooleanType()


def _struct(*fields):
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


# Payload of one transaction message, as the producer sends it.
TRANSACTION_PAYLOAD = _struct(
    ("transaction_id", S), ("customer_id", S), ("account_id", S), ("transaction_type", S),
    ("merchant", S), ("amount", D), ("city", S), ("risk_rating", S), ("device_id", S),
    ("channel", S), ("event_timestamp", S),
)

# Payload of one customer profile update message.
PROFILE_PAYLOAD = _struct(
    ("customer_id", S), ("customer_name", S), ("email", S), ("phone", S), ("city", S),
    ("risk_rating", S), ("update_timestamp", S),
)

ARRIVAL_FIELDS = _struct(("ingestion_time", TS), ("year", I), ("month", I), ("day", I))
LINEAGE_FIELDS = _struct(("processed_timestamp", TS), ("source_layer", S))

DATE_PARTITIONS = ("year", "month", "day")

# Raw topic records, as a message source delivers them.
MESSAGE_RECORD = _struct(
    ("topic", S), ("partition", I), ("offset", L), ("timestamp", TS), ("timestampType", I),
    ("key", T.BinaryType()), ("value", T.BinaryType()),
)

# Raw records that silver rejects, with the fields at fault.
QUARANTINED = T.StructType([
    T.StructField("feed", S, True), *(f for f in MESSAGE_RECORD.fields if f.name not in ("timestampType", "key")),
    T.StructField("failed_fields", T.ArrayType(S), True),
])


def bronze(payload: T.StructType) -> T.StructType:
    return T.StructType(payload.fields + ARRIVAL_FIELDS.fields)


def silver(payload: T.StructType) -> T.StructType:
    return T.StructType(bronze(payload).fields + LINEAGE_FIELDS.fields)


TRANSACTION_BRONZE = bronze(TRANSACTION_PAYLOAD)
TRANSACTION_SILVER = silver(TRANSACTION_PAYLOAD)
PROFILE_BRONZE = bronze(PROFILE_PAYLOAD)
PROFILE_SILVER = silver(PROFILE_PAYLOAD)

# Latest update per customer, with the update time parsed.
STAGED_PROFILE = _struct(
    ("customer_id", S), ("customer_name", S), ("email", S), ("phone", S), ("city", S),
    ("risk_rating", S), ("update_timestamp", TS),
)

CUSTOMER_DIMENSION = _struct(
    ("customer_sk", L), ("customer_id", S), ("customer_name", S), ("email", S), ("phone", S),
    ("city", S), ("risk_rating", S), ("effective_from", TS), ("effective_to", TS),
    ("is_current", B), ("created_at", TS),
)

TRANSACTION_FACTS = T.StructType(TRANSACTION_BRONZE.fields + [T.StructField("customer_sk", L, True)])

JOB_MARKS = _struct(
    ("job_name", S), ("last_processed_timestamp", TS), ("last_run_status", S), ("updated_at", TS),
)

RUN_HISTORY = _struct(
    ("run_id", S), ("job_name", S), ("records_read", L), ("records_written", L),
    ("records_rejected", L), ("records_duplicates", L), ("start_time", TS), ("end_time", TS),
    ("status", S), ("error_message", S),
)

RUN_METRICS = _struct(
    ("records_read", L), ("records_rejected", L), ("records_duplicates", L),
    ("records_written", L), ("next_mark", TS),
)


def names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
