"""Read CSV files as numbered raw lines for :mod:`tillwatch.operators.csv_audit`."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.sources.readers import read_text, source_file
from tillwatch.sources.sinks import store
from tillwatch.workspace import broadcast_if_small, new_run_folder


def read_csv_lines(
    spark: SparkSession, path: str | None, scratch: str | None = None
) -> DataFrame:
    """Return one row per line, with ``file_name``, a 1-based ``line_no`` and ``line_text``.

    Large files are split into blocks and read in parallel. Each block's line number offset comes from
    cumulative line counts, so no file has to be sorted or shuffled into one partition. The lines are
    materialized first, in ``scratch`` if given, because a second read could split the files differently
    if executors have been added or removed.
    """
    raw_df = read_text(spark, path).select(
        source_file(),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line_text"),
    )
    lines_df = store(raw_df, scratch or new_run_folder(spark, "csv-lines"))
    cumulative_window = Window.partitionBy("file_name").orderBy("block")
    block_offsets_df = (
        lines_df.groupBy("file_name", "block")
        .agg(F.count("*").alias("lines"), F.max("position").alias("last_position"))
        .select(
            "file_name",
            "block",
            (F.sum("lines").over(cumulative_window) - F.col("last_position")).alias(
                "shift"
            ),
        )
    )
    return lines_df.join(
        broadcast_if_small(block_offsets_df), ["file_name", "block"]
    ).select(
        "file_name", (F.col("position") + F.col("shift")).alias("line_no"), "line_text"
    )
