"""Upsert feed messages into the curated purchases table."""

import math
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.clock import purchase_date
from tillwatch.functions.rules import has_purchase_key, is_settled, is_valid
from tillwatch.operators.joins import lookup_join, salted_join, union_all
from tillwatch.plans.merge_job import MergeJob
from tillwatch.schema import FEED_SCHEMA, PURCHASE_KEYS, PURCHASE_COLUMNS, PURCHASE_DDL
from tillwatch.sources.readers import read_parquet
from tillwatch.sources.sinks import overwrite, store
from tillwatch.sources.tables import DAY, NO_DAY, by_day, day_name, rows_per_day
from tillwatch.sources.versioned import (
    SPARE_PIECES,
    FileChangeSet,
    DataFile,
    source_file_name,
    tombstone_table_name,
)
from tillwatch.workspace import max_broadcast_rows, fits_broadcast, scratch_folder

# Each row records its source message, so its precedence can be compared with messages from later loads.
ORIGIN = ("message_id", "received_at")
WITHDRAWN = tombstone_table_name("curated")

# Maximum size of a file to rewrite: a base size plus an allowance per replaced row (about one row in fifty).
REWRITE_BYTES = 2**16
REWRITE_BYTES_PER_ROW = 2**10

# Broadcasting this many keys takes a few megabytes.
FEW_KEYS = 2**16


def _precedence() -> Column:
    """Return the precedence key: settled over pending, then later arrival, then higher id (no message ranks last)."""
    return F.struct(is_settled().alias("settled"), "received_at", "message_id")


def _is_usable() -> Column:
    return F.coalesce(is_valid() & has_purchase_key(), F.lit(False))


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Return the highest-precedence valid message for each purchase key."""
    value_columns = [
        name for name in (*PURCHASE_COLUMNS, *ORIGIN) if name not in PURCHASE_KEYS
    ]
    return (
        messages.filter(_is_usable())
        .groupBy(*PURCHASE_KEYS)
        .agg(F.max_by(F.struct(*value_columns), _precedence()).alias("winner"))
        .select(*PURCHASE_KEYS, "winner.*", purchase_date())
    )


def _day_partition_filter(files: list[DataFile]) -> Column:
    return F.col(DAY).isin(
        [F.lit(day).cast("date") for day in sorted({file.day for file in files})]
    )


def _select_broadcast_days(
    counts: dict[str, int], max_keys: float = math.inf
) -> set[str]:
    """Select days in ascending order of message count while their keys and precedence fit in one broadcast."""
    days = sorted(counts, key=counts.get)
    limit = min(max_keys, max_broadcast_rows(len(PURCHASE_KEYS) + 1))
    return {
        day
        for day, total in zip(days, accumulate(map(counts.get, days)), strict=True)
        if total <= limit
    }


def _group_overlapping_days(late_keys: DataFrame) -> Iterator[set[str]]:
    """Yield broadcast-sized groups of the days that have ``late_keys`` from multiple loads.

    A group is limited to ``FEW_KEYS`` or the key count of the largest load, whichever is greater.
    A day that exceeds the limit by itself is skipped here and scanned by each load instead.
    """
    keys_per_load = Counter()
    keys_per_day = Counter()
    loads_per_day = Counter()
    for batch_no, day, key_count in (
        late_keys.groupBy("batch_no", day_name()).count().collect()
    ):
        keys_per_load[batch_no] += key_count
        keys_per_day[day] += key_count
        loads_per_day[day] += 1
    remaining = {
        day: key_count
        for day, key_count in keys_per_day.items()
        if loads_per_day[day] > 1
    }
    while group := _select_broadcast_days(
        remaining, max([FEW_KEYS, *keys_per_load.values()])
    ):
        yield group
        remaining = {
            day: key_count for day, key_count in remaining.items() if day not in group
        }


class MergeCandidates(NamedTuple):
    """Prefetched ``rows`` from curated ``files`` that match upcoming messages, each with its source ``file``."""

    files: set[DataFile]
    rows: DataFrame


class UpsertPlan(NamedTuple):
    """The rows that one load inserts and removes.

    The ``touched`` files are rewritten with only their ``kept`` rows. Rows removed from other files are
    recorded as tombstones in ``withdrawn``.
    """

    inserted: DataFrame
    removed: DataFrame
    kept: DataFrame
    touched: list[DataFile]
    withdrawn: DataFrame
    set_aside: DataFrame


class CuratedPurchases(MergeJob):
    """Valid purchases, partitioned by day and upserted with the highest-precedence message for each key.

    The purchase key is user, product and time, so a load scans only the partitions its messages fall in.
    A file is rewritten only if enough of its rows are replaced; sparse deletes are recorded as tombstones
    and filtered out on read. Precedence is a total order, so the result doesn't depend on how the feed is
    split into loads, on load order, or on duplicate delivery.

    Messages that are invalid or lack a complete purchase key are quarantined in ``set_aside``.
    """

    schemas = {
        "curated": f"{PURCHASE_DDL}, message_id bigint, received_at timestamp, {DAY} date",
        "set_aside": FEED_SCHEMA.simpleString(),
    }
    _shortlist: MergeCandidates | None = None

    def write_history(self, purchases: DataFrame) -> list[DataFile]:
        null_origin_columns = (
            F.lit(None).cast(FEED_SCHEMA[name].dataType).alias(name) for name in ORIGIN
        )
        history = purchases.filter(is_valid()).select(
            *PURCHASE_COLUMNS, *null_origin_columns, purchase_date()
        )
        return self.tables.write(curated=by_day(history))

    def _rows_with_file(self, files: list[DataFile]) -> DataFrame:
        return self.tables.read("curated", files).withColumn("file", source_file_name())

    def _draw_shortlist(
        self, messages: DataFrame, scratch_dir: str
    ) -> MergeCandidates | None:
        """Prefetch merge candidates, so partitions with late messages from multiple loads are scanned only once."""
        dated_files = [
            file for file in self.tables.files("curated") if file.day != NO_DAY
        ]
        if not dated_files:
            return None
        keys = messages.filter(_is_usable()).select(
            "batch_no", *PURCHASE_KEYS, purchase_date()
        )
        late_keys = store(
            keys.filter(_day_partition_filter(dated_files)).distinct(),
            f"{scratch_dir}/late",
        )
        scanned_files = set()
        for group_no, days in enumerate(_group_overlapping_days(late_keys)):
            files = [file for file in dated_files if file.day in days]
            group_keys = F.broadcast(late_keys.filter(_day_partition_filter(files)))
            matched = self._rows_with_file(files).join(
                group_keys, list(PURCHASE_KEYS), "left_semi"
            )
            overwrite(matched, f"{scratch_dir}/found/group={group_no}")
            scanned_files.update(files)
        if not scanned_files:
            return None
        return MergeCandidates(
            scanned_files,
            read_parquet(self.tables.spark, f"{scratch_dir}/found", matched.schema),
        )

    @contextmanager
    def _expecting(self, messages: DataFrame) -> Iterator[None]:
        with scratch_folder(self.tables.spark, "shortlist") as scratch_dir:
            self._shortlist = self._draw_shortlist(messages, scratch_dir)
            try:
                yield
            finally:
                self._shortlist = None

    def _candidates(self, files: list[DataFile]) -> list[DataFrame]:
        """Return the merge candidates in ``files``: prefetched rows where available, otherwise the whole file."""
        if self._shortlist is None:
            return [self._rows_with_file(files)]
        candidate_dfs = []
        if prefetched_names := [
            file.name for file in files if file in self._shortlist.files
        ]:
            candidate_dfs.append(
                self._shortlist.rows.filter(F.col("file").isin(prefetched_names))
            )
        if remaining_files := [
            file for file in files if file not in self._shortlist.files
        ]:
            candidate_dfs.append(self._rows_with_file(remaining_files))
        return candidate_dfs

    def _challenged(
        self, updates: DataFrame, target_files: list[DataFile], broadcast_days: set[str]
    ) -> DataFrame:
        """Return stored rows matching ``updates``, with their ``file`` and the update's precedence as ``challenge``.

        Most of a load's messages fall in one or two days with little stored data, while a few late ones span
        many full partitions. The late ones are broadcast, so only stored rows of the high-volume days are shuffled.
        """

        def get_join_inputs(files: list[DataFile]) -> tuple[list[DataFrame], DataFrame]:
            update_keys = updates.filter(_day_partition_filter(files)).select(
                *PURCHASE_KEYS, _precedence().alias("challenge")
            )
            return self._candidates(files), update_keys

        matched_dfs = []
        if files := [file for file in target_files if file.day in broadcast_days]:
            candidate_dfs, update_keys = get_join_inputs(files)
            # A union before the join would fully materialize every stored row, not just the matching ones.
            matched_dfs += [
                df.join(F.broadcast(update_keys), list(PURCHASE_KEYS))
                for df in candidate_dfs
            ]
        if files := [file for file in target_files if file.day not in broadcast_days]:
            candidate_dfs, update_keys = get_join_inputs(files)
            matched_dfs.append(
                salted_join(union_all(*candidate_dfs), update_keys, PURCHASE_KEYS)
            )
        return union_all(*matched_dfs)

    def _kept(
        self, files_to_rewrite: list[DataFile], removed: DataFrame, removed_count: int
    ) -> DataFrame:
        """Return the rows to retain in rewritten files, avoiding a shuffle if the removed keys can be broadcast."""
        existing = self.tables.read("curated", files_to_rewrite)
        removed_keys = removed.select(*PURCHASE_KEYS).distinct()
        if not files_to_rewrite:
            return existing
        # The row count is an upper bound on the key count. Rows may be duplicates, so measure the keys if it is too high.
        if removed_count <= max_broadcast_rows(len(PURCHASE_KEYS)) or fits_broadcast(
            removed_keys
        ):
            return existing.join(
                F.broadcast(removed_keys), list(PURCHASE_KEYS), "left_anti"
            )
        return by_day(salted_join(existing, removed_keys, PURCHASE_KEYS, "left_anti"))

    def _plan(self, messages: DataFrame, scratch_dir: str) -> UpsertPlan:
        """Plan an upsert: each update replaces all stored rows with its key, unless one has equal or higher precedence.

        Most messages are for new purchases, so an initial pass finds the few stored rows that match any update.
        A tombstoned match cannot affect the result, because the row that replaced it has higher precedence.
        """
        updates = store(deduplicate_messages(messages), f"{scratch_dir}/winners")
        quarantined = messages.filter(~_is_usable())
        day_counts = rows_per_day(updates)
        target_files = self.tables.files("curated", day_counts)
        empty_df = self.tables.read("curated", [])
        if not target_files:
            return UpsertPlan(updates, empty_df, empty_df, [], empty_df, quarantined)

        matched = store(
            self._challenged(updates, target_files, _select_broadcast_days(day_counts)),
            f"{scratch_dir}/challenged",
        )
        up_to_date = matched.filter(_precedence() >= F.col("challenge"))
        unchanged_keys = store(
            up_to_date.select(*PURCHASE_KEYS).distinct(), f"{scratch_dir}/upheld"
        )
        inserted, superseded = (
            lookup_join(df, unchanged_keys, PURCHASE_KEYS, "left_anti")
            for df in (updates, matched)
        )
        live_superseded = self.tables.without_withdrawn(
            "curated", superseded, self.tables.files(WITHDRAWN, day_counts)
        )
        removed = store(live_superseded.drop("challenge"), f"{scratch_dir}/removed")

        removed_counts = dict(removed.groupBy("file").count().collect())
        max_rewrite_bytes = {
            name: REWRITE_BYTES + REWRITE_BYTES_PER_ROW * count
            for name, count in removed_counts.items()
        }
        files_to_rewrite = [
            file
            for file in target_files
            if file.size <= max_rewrite_bytes.get(file.name, 0)
        ]
        is_rewritten = F.col("file").isin([file.name for file in files_to_rewrite])
        retained = self._kept(
            files_to_rewrite,
            removed.filter(is_rewritten),
            sum(removed_counts[file.name] for file in files_to_rewrite),
        )
        tombstones = removed.filter(~is_rewritten).drop("file")
        return UpsertPlan(
            inserted,
            removed.drop("file"),
            retained,
            files_to_rewrite,
            tombstones.distinct(),
            quarantined,
        )

    def write_upsert(self, plan: UpsertPlan) -> FileChangeSet:
        """Write the data files for an upsert plan and return the file changes."""
        outputs = {
            "curated": plan.kept.unionByName(by_day(plan.inserted)),
            WITHDRAWN: by_day(plan.withdrawn),
            "set_aside": plan.set_aside.hint("rebalance"),
        }
        return FileChangeSet(self.tables.write(**outputs), plan.touched)

    def write_load(self, messages: DataFrame) -> FileChangeSet:
        with scratch_folder(self.tables.spark, "upsert") as scratch_dir:
            return self.write_upsert(self._plan(messages, scratch_dir))

    def tidy(self) -> None:
        self.tables.purge("curated")
        for table in (*CuratedPurchases.schemas, WITHDRAWN):
            self.tables.compact(table, SPARE_PIECES)

    def read(self) -> DataFrame:
        """Return the curated purchases with their source ``message_id``, which is null for historical rows."""
        return self.tables.read("curated").select(*PURCHASE_COLUMNS, "message_id")

    def read_set_aside(self) -> DataFrame:
        """Return the quarantined messages from all loads."""
        return self.tables.read("set_aside")
