"""Builders for small test datasets. All purchases, names and malformed lines are synthetic."""

import random
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillwatch.schema import PURCHASE_COLUMNS, STATUSES

NAN = float("nan")
INF = float("inf")
BASE_TIMESTAMP = datetime(2024, 3, 9, tzinfo=timezone.utc)
CSV_HEADER = ",".join(PURCHASE_COLUMNS)

TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
PURCHASES_ARROW_SCHEMA = pa.schema(
    zip(
        PURCHASE_COLUMNS,
        [
            pa.int64(),
            pa.int64(),
            pa.string(),
            TIMESTAMP_TYPE,
            pa.float64(),
            *[pa.string()] * 3,
        ],
        strict=True,
    )
)
FEED_ARROW_SCHEMA = pa.schema(
    [
        ("message_id", pa.int64()),
        ("batch_no", pa.int32()),
        ("received_at", TIMESTAMP_TYPE),
        *PURCHASES_ARROW_SCHEMA,
    ]
)
CSV_LINES_ARROW_SCHEMA = pa.schema(
    [("file_name", pa.string()), ("line_no", pa.int64()), ("line_text", pa.string())]
)
LEGACY_TYPES = {
    "user_id": pa.string(),
    "transaction_datetime": pa.string(),
    "purchase_amount": pa.decimal128(14, 2),
}
ARROW_SCHEMAS = {
    "purchases": PURCHASES_ARROW_SCHEMA,
    "purchase_feed": FEED_ARROW_SCHEMA,
    "purchase_csv_lines": CSV_LINES_ARROW_SCHEMA,
    "purchases_reseller": pa.schema(
        [
            ("sales_channel", pa.string()),
            *(
                field
                for field in reversed(PURCHASES_ARROW_SCHEMA)
                if field.name != "city"
            ),
        ]
    ),
    "purchases_legacy": pa.schema(
        (field.name, LEGACY_TYPES.get(field.name, field.type))
        for field in PURCHASES_ARROW_SCHEMA
    ),
    "run_settings": pa.schema(
        [
            ("profile_name", pa.string()),
            ("spike_threshold", pa.float64()),
            ("std_multiplier", pa.float64()),
            ("spike_percentile", pa.int32()),
            ("interval_minutes", pa.int32()),
        ]
    ),
}


def timestamp_at(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from ``BASE_TIMESTAMP`` (midnight UTC)."""
    return BASE_TIMESTAMP + timedelta(minutes=minutes, **timedelta_kwargs)


def purchase(
    status="Success",
    amount=10.0,
    time=BASE_TIMESTAMP,
    user=1,
    product=1,
    category="Books",
    region="N",
    city="A",
):
    """Build a purchase record with valid defaults."""
    return dict(
        zip(
            PURCHASE_COLUMNS,
            (user, product, category, time, amount, region, city, status),
            strict=True,
        )
    )


def failed_purchase(time=BASE_TIMESTAMP, **overrides) -> dict:
    """Build a valid purchase record with status ``Failed``."""
    return purchase("Failed", time=time, **overrides)


def feed_message(
    message_id: int, received_at: datetime, row: dict, batch_no: int = 1
) -> dict:
    """Build a feed message from a purchase record."""
    return {
        "message_id": message_id,
        "batch_no": batch_no,
        "received_at": received_at,
        **row,
    }


def make_line_rows(files: dict[str, list[str]]) -> list[dict]:
    """Return one row per line, with its file name and 1-based line number."""
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def make_df(
    spark: SparkSession,
    rows: Iterable[dict],
    schema: pa.Schema = PURCHASES_ARROW_SCHEMA,
) -> DataFrame:
    """Create a DataFrame from rows and an Arrow schema."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), schema))


def write_parquet(
    path: Path,
    rows: Iterable[dict],
    schema: pa.Schema = PURCHASES_ARROW_SCHEMA,
    **options,
) -> str:
    """Write the rows as one Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path, **options)
    return str(path)


def write_files(output_dir: Path, files: dict[str, list[str]]) -> str:
    """Write text files and return the output directory."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (output_dir / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(output_dir)


def write_dataset(output_dir: Path, **tables: list[dict]) -> str:
    """Write one Parquet file per table and return the output directory. Omitted tables are written empty."""
    for name, schema in ARROW_SCHEMAS.items():
        write_parquet(output_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(output_dir)


def make_edge_case_purchases(n_rows: int, seed: int) -> list[dict]:
    """Generate purchases with many nulls, duplicates, ties, near-identical strings and interval-boundary timestamps."""
    rng = random.Random(seed)
    # Cover both sides of the Unix epoch, a Chicago DST transition, and ordinary hours around midnight.
    start_times = [
        datetime(1969, 12, 31, 22, tzinfo=timezone.utc),
        timestamp_at(hours=28),
        timestamp_at(hours=52),
        *[timestamp_at(hours=22)] * 3,
    ]

    def weighted_choice(weights: dict):
        return rng.choices(list(weights), list(weights.values()))[0]

    def generate_purchase() -> dict:
        region = weighted_choice(
            {
                "N": 10,
                "n": 1,
                "N ": 1,
                "": 1,
                None: 3,
                "\u00e9": 1,
                "e\u0301": 1,
                "Down": 4,
                "Odd": 1,
            }
        )
        status_weights = {
            "Success": 8,
            "Failed": 200 if region == "Down" else 6,
            "Pending": 4,
            None: 1,
        }
        status_weights |= dict.fromkeys(
            [" failed", "SUCCESS ", "", "Success\u00a0", "Fa\u0456led", "\u017fuccess"],
            0.3,
        )
        # Multiples of 0.25 sum exactly in floating point, so revenue ties do not depend on summation order.
        amount_weights = {
            1.0: 8,
            2.25: 8,
            40.5: 4,
            9000.75: 0.3,
            0.0: 0.5,
            -0.0: 0.2,
            -3.0: 0.5,
            None: 0.5,
        }
        event_time = rng.choice(start_times) + timedelta(
            minutes=5 * rng.randrange(48), microseconds=rng.choice([-1, 0, 0, 1])
        )
        return purchase(
            status=weighted_choice(status_weights),
            amount=weighted_choice(
                {NAN: 1, INF: 1, 2.0**55: 1, 0.125: 1}
                if region == "Odd"
                else amount_weights
            ),
            time=weighted_choice({event_time: 30, None: 1}),
            user=weighted_choice({7: 10, None: 1, -(2**63): 1, rng.randrange(60): 18}),
            product=weighted_choice(
                {7: 10, None: 1, 2**63 - 1: 1, rng.randrange(25): 18}
            ),
            category=weighted_choice(
                {
                    "Books": 12,
                    "books": 1,
                    "Home, Garden": 4,
                    "": 1,
                    None: 2,
                    "\U0001f4da": 1,
                    "\uff21": 1,
                }
            ),
            region=region,
            city=weighted_choice({"A": 4, "B, Old Town": 2, "": 1, None: 1}),
        )

    purchases = [
        row
        for _ in range(n_rows)
        for row in [generate_purchase()] * weighted_choice({1: 20, 2: 2, 3: 2, 12: 0.2})
    ]
    rng.shuffle(purchases)
    return purchases


def make_edge_case_feed(history: list[dict], seed: int) -> list[dict]:
    """Generate three batches of feed messages in arrival order.

    Includes duplicates and status updates, both for other messages and for rows in ``history``.
    """
    rng = random.Random(seed)
    deliveries = []
    for row in [
        *rng.sample(history, len(history) // 8),
        *make_edge_case_purchases(len(history) // 3, seed),
    ]:
        base_received_at = timestamp_at(22 * 60 + 30 * rng.randrange(12))
        for status in [
            row["transaction_status"],
            *rng.choices(["Success", "Failed", "Pending"], k=rng.randrange(3)),
        ]:
            delay = timedelta(
                minutes=rng.choice([0, 0, 30, 60, 150]),
                microseconds=rng.choice([0, 0, 0, 1]),
            )
            deliveries.append(
                (base_received_at + delay, row | {"transaction_status": status})
            )
    deliveries += [
        (
            timestamp_at(hours=24),
            failed_purchase(timestamp_at(hours=23), region="Dark", user=user),
        )
        for user in range(6)
    ]
    deliveries.sort(key=lambda delivery: delivery[0])
    message_ids = rng.sample(range(len(deliveries)), len(deliveries))
    return [
        feed_message(
            message_ids[index],
            received_at,
            row,
            batch_no=1 + 3 * index // len(deliveries),
        )
        for index, (received_at, row) in enumerate(deliveries)
    ]


# Synthetic CSV exports that are intentionally malformed.
MALFORMED_CSV_FILES = {
    "mixed.csv": [
        "",
        "  ",
        CSV_HEADER,
        "1,10,Books,2024-03-09 00:10:00,5.5,N,A,Success",
        "1,10,Books,2024-03-09 00:10:00,5.5,N,A,Success",
        '"+2","-010","Home, Garden","2024-03-08T19:20:00.25-05:00","1.5e1","N","B, Old Town","Failed"',
        "3,10,,2024-03-09T00:20:00.000001Z,NaN,S, ,Failed",
        '4,10,"",,7,,"",Pending',
        "7301.0,NULL,Books,28/03/2024 14:05,$18.40,N,A,Failed",
        '99999999999999999999,10,Books,2024-02-30 00:00:00,"18,40",N,A,Failed',
        "5,10,Books,7301,18f,N,A,Failed",
        "6,10,Home, Garden,2024-03-09 00:10:00,5.5,N,A,Success",
        "",
        "7,10,Books",
        "8,10,Books,2024-03-09 03:20:00,7.0,N,A,Failed,resent,2",
        "8,10,Books,2024-03-09 03:20:00,7.0,N,A,Failed,",
        "9,10,Books,2024-03-09 03:20:00,7.0,N,A,",
        "9,10,Books,2024-03-09 03:20:00,-1,Only rejected,A, Failed",
        ",,,,,,,",
        "# export resumed",
        CSV_HEADER,
    ],
    "swapped.csv": [
        CSV_HEADER.replace("region,city", "city,region"),
        "1,10,Books,2024-03-09 00:10:00,5.5,A,N,Success",
    ],
    "upper.csv": [
        ",".join(f'"{name.upper()}"' for name in PURCHASE_COLUMNS),
        "1,1,Books,2024-03-09 00:00:00,10,N,A,Success",
    ],
    "wide.csv": [
        f"{CSV_HEADER},note",
        "1,10,Books,2024-03-10 00:10:00,5.5,N,A,Success,hello",
    ],
    "headless.csv": [
        "1,10,Books,2024-03-09 00:10:00,1,N,A,Success",
        "2,10,Books,2024-03-09 00:10:00,2,N,A,Success",
    ],
    "header only.csv": [CSV_HEADER],
    "blank.csv": ["", " "],
}


def write_edge_case_dataset(output_dir: Path, seed: int = 1) -> str:
    """Write a small dataset covering the edge cases allowed by each table's schema."""
    purchases = make_edge_case_purchases(1200, seed)
    csv_overlap_rows = [
        purchase(),
        purchase(),
        purchase("Failed", NAN, timestamp_at(20, microseconds=1), 3, 10, "", "S", " "),
    ]
    # A region can only be 2.5 standard deviations from the mean if there are enough other regions.
    baseline_region_rows = [
        purchase(status, region=f"R{index}")
        for index in range(20)
        for status in STATUSES
    ]
    returning_user_rows = [
        purchase(time=timestamp_at(days=day), user=user)
        for day in (8, 9)
        for user in range(day, 60, 2)
    ]
    legacy_values = [
        ("0000000007", "2024-03-09 01:02:03.5", Decimal("999999999999.99")),
        ("-9223372036854775808", "2024-03-08T20:00:00-05:00", Decimal("0.10")),
        ("9223372036854775808", "2024-03-28 25:61:00", None),
        ("guest", "", Decimal("-1.00")),
        ("", "14:05", Decimal("0.00")),
        (None, None, Decimal("18.40")),
    ]
    profiles = [
        ("unset", None, None, None, None),
        ("loose", 0.0, -1.0, 0, 1),
        ("tight", 1.0, 6.0, 100, 2**31 - 1),
        ("uneven", 0.3, 0.5, 50, 7),
        ("no threshold", NAN, None, None, None),
        ("no multiplier", None, NAN, None, 7),
        ("below", None, None, -1, None),
        ("above", None, None, 101, 30),
        ("no width", None, None, None, 0),
    ]
    return write_dataset(
        output_dir,
        purchases=[
            *purchases,
            *csv_overlap_rows,
            *baseline_region_rows,
            *returning_user_rows,
        ],
        purchase_feed=make_edge_case_feed(purchases, seed + 1),
        purchase_csv_lines=make_line_rows(MALFORMED_CSV_FILES)[::-1],
        purchases_reseller=make_edge_case_purchases(100, seed + 2)
        + [purchase(region="Reseller only")],
        purchases_legacy=[
            purchase(user=user, time=time, amount=amount)
            for user, time, amount in legacy_values
        ],
        run_settings=[
            dict(zip(ARROW_SCHEMAS["run_settings"].names, profile, strict=True))
            for profile in profiles
        ],
    )
