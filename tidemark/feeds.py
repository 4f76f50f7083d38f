"""The two feeds as configuration: schema, silver rules, dedup key and survivor order."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

from tidemark import schemas


@dataclass(frozen=True)
class Feed:
    name: str
    payload: T.StructType
    required: tuple[str, ...]        # must be non-null to enter silver
    positive: tuple[str, ...]        # must be > 0 to enter silver
    dedupe_keys: tuple[str, ...]     # one silver row per key within a run
    survivor_first: tuple[str, ...]  # ascending tie-breakers right after ingestion_time
    refine_job: str                  # job name of the bronze-to-silver run
    topic: str

    @property
    def bronze(self) -> T.StructType:
        return schemas.bronze(self.payload)

    @property
    def silver(self) -> T.StructType:
        return schemas.silver(self.payload)

    @property
    def payload_columns(self) -> list[str]:
        return schemas.names(self.payload)

    def survivor_order(self) -> list[str]:
        """Earliest arrival, then the listed tie-breakers, then the other columns in table order."""
        taken = set(self.dedupe_keys) | {"ingestion_time"} | set(self.survivor_first)
        rest = [c for c in schemas.names(self.bronze) if c not in taken]
        return ["ingestion_time", *self.survivor_first, *rest]


TRANSACTIONS = Feed(
    name="transactions",
    payload=schemas.TRANSACTION_PAYLOAD,
    required=("transaction_id", "customer_id", "account_id"),
    positive=("amount",),
    dedupe_keys=("transaction_id",),
    survivor_first=("amount",),
    refine_job="txn_bronze_to_silver",
    topic="bank.transactions.v1",
)

PROFILES = Feed(
    name="profiles",
    payload=schemas.PROFILE_PAYLOAD,
    required=("customer_id", "customer_name", "email"),
    positive=(),
    dedupe_keys=("customer_id", "update_timestamp"),
    survivor_first=(),
    refine_job="profile_bronze_to_silver",
    topic="bank.customer-updates.v1",
)

# Business key and the tracked (type-2) attributes of the customer dimension.
CUSTOMER_KEY = "customer_id"
TRACKED = ("customer_name", "email", "phone", "city", "risk_rating")

# Warehouse column limits in characters, as the staging table declares them.
STAGING_LIMITS = {
    "customer_id": 50, "customer_name": 255, "email": 255,
    "phone": 30, "city": 100, "risk_rating": 20,
}

DIMENSION_JOB = "profile_silver_to_dim"
BATCH_JOBS = ("txn_bronze_to_silver", "profile_bronze_to_silver", "profile_silver_to_dim")
