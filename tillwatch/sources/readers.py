"""Batch and streaming readers that load purchases from Parquet or CSV with a fixed schema."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from tillwatch.functions.parsing import typed_purchase, with_cells
from tillwatch.schema import (
    FEED_SCHEMA,
    PURCHASE_COLUMNS,
    PURCHASE_SCHEMA,
    TypeCheck,
    check_types,
)
from tillwatch.sources.layouts import Layout, check_layouts, discover_layouts
from tillwatch.sources.storage import Location

SOURCE_FORMATS = ("parquet", "csv")

# Spark's CSV reader is only used to handle headers and blank lines. Each line is read as a single column named
# after the expected header, because Spark's tokeniser fails the job on a line with too many fields.
CSV_OPTIONS = {"header": "true", "sep": "\r", "quote": ""}
RAW_CSV_SCHEMA = StructType().add(",".join(PURCHASE_COLUMNS), "string")

# Stored types that Spark's Parquet reader widens losslessly to the expected type.
WIDENING_SOURCE_TYPES = {
    "bigint": ("tinyint", "smallint", "int"),
    "double": ("tinyint", "smallint", "int", "float"),
    "timestamp": ("timestamp_ntz",),
}

# By default, a file stream ignores files over a week older than the newest one, even if they have just arrived.
MAX_FILE_AGE = "36500d"


@contextmanager
def _translate_missing_input_errors(path: str | None) -> Iterator[None]:
    """Raise ``FileNotFoundError`` for an unset or missing input, regardless of file system or format."""
    if not path:
        raise FileNotFoundError("No input path is set")
    try:
        yield
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise FileNotFoundError(f"There is no input at {path}") from error
        raise


def read_parquet(
    spark: SparkSession, path: str | None, schema: StructType | str = PURCHASE_SCHEMA
) -> DataFrame:
    """Read Parquet files with an explicit schema.

    Columns are resolved by name: missing columns are null and extra columns are dropped. A column
    stored with an incompatible type fails the first job that reads it.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    with _translate_missing_input_errors(path):
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_layouts(spark: SparkSession, path: str | None) -> list[Layout]:
    """Return the layouts found in the footers of all Parquet files at ``path``."""
    with _translate_missing_input_errors(path):
        return discover_layouts(spark, path)


def read_text(spark: SparkSession, path: str | None) -> DataFrame:
    """Read the raw lines of text files into a ``value`` column."""
    with _translate_missing_input_errors(path):
        return spark.read.text(path)


def require_compatible_types(layout: Layout) -> None:
    """Raise ``ValueError`` if a purchase column in the Parquet layout cannot be read as its expected type."""
    lowercase_schema = StructType(
        [StructField(field.name.lower(), field.dataType) for field in layout.schema]
    )
    mismatches = [
        f"{name} is {actual}, not {expected}"
        for name, expected, actual in check_types(lowercase_schema)
        if actual not in (None, expected, *WIDENING_SOURCE_TYPES.get(expected, ()))
    ]
    if mismatches:
        raise ValueError(
            f"{layout.files[0]} has incompatible column types: {'; '.join(mismatches)}"
        )


def source_file() -> Column:
    """Return the full, URL-decoded path of each row's source file as ``file_name``."""
    file_uri = F.col("_metadata.file_path")
    decoded_path = F.url_decode(F.replace(file_uri, F.lit("+"), F.lit("%2B")))
    return (
        F.when(file_uri.contains("%"), decoded_path)
        .otherwise(file_uri)
        .alias("file_name")
    )


def _parse_csv_lines(lines_df: DataFrame) -> DataFrame:
    lines_with_source_df = lines_df.select(
        source_file(), lines_df[0].alias("line_text")
    )
    return with_cells(lines_with_source_df).select("file_name", *typed_purchase())


def read_csv(
    spark: SparkSession, path: str | None, *, enforce_header: bool = False
) -> DataFrame:
    """Parse CSV files permissively into ``file_name`` and the purchase columns.

    Blank lines and each file's first non-blank line are skipped. Fields are mapped by position and the
    header is ignored, unless ``enforce_header`` is set, which makes a header mismatch an error. Extra
    fields are dropped; missing, empty and unparseable fields are null.
    """
    with _translate_missing_input_errors(path):
        lines_df = spark.read.options(**CSV_OPTIONS).csv(
            path, RAW_CSV_SCHEMA, enforceSchema=not enforce_header
        )
    return _parse_csv_lines(lines_df)


class PurchaseInput(NamedTuple):
    """Purchases and the checks of their stored column types. CSV is untyped, so its checks use the parsed types."""

    purchases: DataFrame
    type_checks: list[TypeCheck]


def open_input(
    spark: SparkSession,
    path: str | None,
    source_format: str = "parquet",
    partitions: int | None = None,
) -> PurchaseInput:
    """Open a job's input, validating all files up front so that the job fails before it writes anything.

    ``partitions`` repartitions the rows evenly across that many tasks, at the cost of a full shuffle.
    """
    if source_format not in SOURCE_FORMATS:
        raise ValueError(
            f"Unknown source format {source_format!r}; choose from {', '.join(SOURCE_FORMATS)}"
        )
    if source_format == "csv":
        purchases_df = read_csv(spark, path).drop("file_name")
        type_checks = check_types(purchases_df.schema)
    else:
        layouts = read_layouts(spark, path)
        for layout in layouts:
            require_compatible_types(layout)
        purchases_df = read_parquet(spark, path)
        type_checks = check_layouts(layouts)
    return PurchaseInput(
        purchases_df if partitions is None else purchases_df.repartition(partitions),
        type_checks,
    )


def read_purchases(
    spark: SparkSession,
    path: str | None,
    source_format: str = "parquet",
    partitions: int | None = None,
) -> DataFrame:
    """Return only the purchases DataFrame from :func:`open_input`."""
    return open_input(spark, path, source_format, partitions).purchases


def _load_file_stream(
    reader: DataStreamReader,
    spark: SparkSession,
    path: str | None,
    max_files: int | None,
) -> DataFrame:
    with _translate_missing_input_errors(path):
        if Location(spark, path).is_file():
            # A file stream requires a directory or a glob, so pass a single file as a glob that matches only itself.
            parent_dir, _, file_name = str(Location(spark, path)).rpartition("/")
            path = f"{parent_dir}/{{{file_name}}}"
        rate_limit_options = (
            {} if max_files is None else {"maxFilesPerTrigger": max_files}
        )
        return reader.load(path, maxFileAge=MAX_FILE_AGE, **rate_limit_options)


def stream_feed(
    spark: SparkSession, path: str | None, max_files: int | None = None
) -> DataFrame:
    """Stream feed messages from Parquet files at ``path``, oldest first, at most ``max_files`` per micro-batch."""
    reader = spark.readStream.format("parquet").schema(FEED_SCHEMA)
    return _load_file_stream(reader, spark, path, max_files).select(
        *FEED_SCHEMA.fieldNames()
    )


def stream_csv(
    spark: SparkSession, path: str | None, max_files: int | None = None
) -> DataFrame:
    """Stream complete CSV files as they arrive at ``path``, parsed as in :func:`read_csv`."""
    reader = (
        spark.readStream.format("csv").options(**CSV_OPTIONS).schema(RAW_CSV_SCHEMA)
    )
    return _parse_csv_lines(_load_file_stream(reader, spark, path, max_files))
