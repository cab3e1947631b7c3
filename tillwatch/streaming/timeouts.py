"""Streaming job that detects pending purchases that are not settled before their deadline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.clock import add_minutes
from tillwatch.functions.rules import has_purchase_key, is_settled, is_valid
from tillwatch.schema import PURCHASE_KEYS
from tillwatch.sources.versioned import SPARE_PIECES, FileChangeSet
from tillwatch.streaming.job import ROCKSDB_STATE_STORE_CONF, VersionedStream, cached

PURCHASE_KEYS_DDL = "user_id bigint, product_id bigint, transaction_datetime timestamp"
PENDING_STATE_DDL = f"{PURCHASE_KEYS_DDL}, pending_since timestamp, deadline timestamp"


class PendingTimeoutStream(VersionedStream):
    """Appends to ``timeouts`` each purchase that is not settled within ``minutes`` of first being pending.

    Micro-batches must arrive in ``received_at`` order; rows within a batch may be unordered. Event time
    advances with the maximum ``received_at`` across all messages, so a replay gives the same result as a
    live run. A settlement counts even if it arrived before the pending message, a duplicate pending
    message doesn't extend the deadline, and a settlement after the deadline doesn't retract the timeout.

    The ``open`` table holds pending purchases whose deadline has not passed. The state store retains
    every purchase key seen, because a pending message can be redelivered at any time.
    """

    schemas = {"open": PENDING_STATE_DDL, "timeouts": PENDING_STATE_DDL}
    output_mode = "update"
    default_options = ROCKSDB_STATE_STORE_CONF

    def __init__(self, spark: SparkSession, root: str, minutes: int = 60):
        super().__init__(spark, root)
        self._minutes = minutes

    def transform(self, df: DataFrame) -> DataFrame:
        """Aggregate the earliest pending and settled times per purchase, flagging keys new in this micro-batch."""
        is_valid_purchase = is_valid() & has_purchase_key()
        received_at = F.col("received_at")
        # Invalid or keyless messages are grouped under a null key so that they still advance event time.
        group_keys = (
            F.when(is_valid_purchase, F.col(name)).alias(name) for name in PURCHASE_KEYS
        )
        return (
            df.withColumn("batch_time", F.current_timestamp())
            .groupBy(*group_keys)
            .agg(
                F.min(F.when(is_valid_purchase & ~is_settled(), received_at)).alias(
                    "pending_since"
                ),
                F.min(F.when(is_valid_purchase & is_settled(), received_at)).alias(
                    "settled_at"
                ),
                F.max(received_at).alias("latest"),
                (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            )
        )

    def write_change(self, batch_df: DataFrame) -> FileChangeSet:
        (latest_micros,) = batch_df.agg(F.max(F.unix_micros("latest"))).first()
        is_overdue = F.coalesce(
            F.unix_micros("deadline") < F.lit(latest_micros), F.lit(False)
        )
        with cached(self._unsettled(batch_df)) as unsettled_df:
            timeouts_df, open_df = (
                unsettled_df.filter(cond).hint("rebalance")
                for cond in (is_overdue, ~is_overdue)
            )
            return FileChangeSet(
                self.tables.write(timeouts=timeouts_df, open=open_df),
                self.tables.files("open"),
            )

    def tidy(self) -> None:
        self.tables.compact("timeouts", SPARE_PIECES)

    def read(self) -> DataFrame:
        return self.tables.read("timeouts")

    def read_open(self) -> DataFrame:
        """Return the pending purchases that can still be settled in time."""
        return self.tables.read("open")

    def _unsettled(self, batch_df: DataFrame) -> DataFrame:
        """Return already open and newly pending purchases, excluding those that this batch settles in time."""
        # Only new keys are opened: any earlier message has already settled the purchase or set its deadline.
        new_pending_df = batch_df.filter(
            F.col("is_new") & F.col("pending_since").isNotNull()
        ).select(
            *PURCHASE_KEYS,
            "pending_since",
            add_minutes("pending_since", self._minutes).alias("deadline"),
        )
        return (
            new_pending_df.unionByName(self.read_open())
            .join(
                batch_df.select(*PURCHASE_KEYS, "settled_at"),
                list(PURCHASE_KEYS),
                "left",
            )
            .filter(
                F.col("settled_at").isNull() | (F.col("settled_at") > F.col("deadline"))
            )
            .drop("settled_at")
        )
