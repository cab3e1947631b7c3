"""Run the batch job, a merge, a stream, an audit, a model or a ready-made query on purchase records."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from tillwatch.models.risk import RiskModel
from tillwatch.operators.csv_audit import audit_headers, malformed_lines
from tillwatch.operators.quality import conform_layouts
from tillwatch.plans.batch import run_batch
from tillwatch.plans.consolidation import ConsolidatedHistory
from tillwatch.plans.curated_log import CuratedLog
from tillwatch.plans.daily_close import DailyClose
from tillwatch.plans.hourly_failures import HourlyFailures
from tillwatch.plans.product_totals import ProductTotals
from tillwatch.plans.status_upsert import CuratedPurchases
from tillwatch.queries.catalog import CATALOG
from tillwatch.schema import FEED_SCHEMA
from tillwatch.settings import Settings
from tillwatch.sources.csv_lines import read_csv_lines
from tillwatch.sources.readers import (
    SOURCE_FORMATS,
    read_layouts,
    read_parquet,
    read_purchases,
    stream_csv,
    stream_feed,
)
from tillwatch.sources.sinks import overwrite, require_safe_outputs
from tillwatch.sources.versioned import VersionedTables
from tillwatch.streaming.ingest import CsvIngestStream, DistinctStream, SplitStream
from tillwatch.streaming.metrics import (
    HourlyFailuresStream,
    RegionMetricsStream,
    SpikeAlertStream,
    TopProductsStream,
)
from tillwatch.streaming.timeouts import PendingTimeoutStream
from tillwatch.workspace import scratch_folder

# Default Spark config for sessions created by the CLI. The settings file and --conf take precedence.
SESSION_DEFAULTS = {
    "spark.app.name": "tillwatch",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike Spark's default INT96, this type has min/max statistics, enabling data skipping on time ranges.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Prevent long-running streams from accumulating checkpoint files from every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

MERGES = {
    "product-totals": ProductTotals,
    "hourly-failures": HourlyFailures,
    "statuses": CuratedPurchases,
    "daily-close": DailyClose,
    "append": CuratedLog,
}

STREAMS = {
    "split": (SplitStream, stream_feed),
    "csv-ingest": (CsvIngestStream, stream_csv),
    "distinct": (DistinctStream, stream_feed),
    "region-metrics": (RegionMetricsStream, stream_feed),
    "top-products": (TopProductsStream, stream_feed),
    "hourly-failures": (HourlyFailuresStream, stream_feed),
    "spike-alerts": (SpikeAlertStream, stream_feed),
    "pending-timeouts": (PendingTimeoutStream, stream_feed),
}

# Job-specific streaming options: name -> (type, help text).
STREAM_SETTINGS = {
    "threshold": (float, "failure ratio that counts as a spike"),
    "limit": (int, "products in each day's ranking"),
    "grace_minutes": (int, "how long after its end an hour closes"),
    "minutes": (int, "how long a purchase may stay pending"),
}


def _get_or_create_session(
    args: argparse.Namespace, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session or create one from the ``spark-submit`` config, applying the given overrides."""
    defaults = {} if SparkSession.getActiveSession() else SESSION_DEFAULTS
    return SparkSession.builder.config(
        map={**defaults, **(options or {}), **dict(args.conf)}
    ).getOrCreate()


def _parse_option(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _get_export_paths(args: argparse.Namespace) -> dict[str, str]:
    return {"--export": args.export} if args.export else {}


def _run_batch(args: argparse.Namespace) -> None:
    settings = Settings.from_file(args.config)
    report = run_batch(
        _get_or_create_session(args, settings.spark_options), settings, args.format
    )
    if args.rows:
        for name, df in report.tables.items():
            print(name)
            df.show(args.rows, truncate=40)


def _run_merge(args: argparse.Namespace) -> None:
    spark = _get_or_create_session(args)
    require_safe_outputs(
        spark,
        {"--table": args.table} | _get_export_paths(args),
        filter(None, [args.feed, args.history]),
    )
    feed_df = read_parquet(spark, args.feed, FEED_SCHEMA)
    table = MERGES[args.job](spark, args.table)
    if args.history:
        table.start_from(read_purchases(spark, args.history))
    print(f"merged loads: {table.catch_up(feed_df)}")
    if args.export:
        overwrite(
            table.read_analytics() if isinstance(table, DailyClose) else table.read(),
            args.export,
        )


def _run_compact(args: argparse.Namespace) -> None:
    tables = VersionedTables.open(_get_or_create_session(args), args.table)
    for name in tables.schemas:
        tables.compact(name)


def _list_obsolete_files(args: argparse.Namespace) -> None:
    for path in VersionedTables.open(
        _get_or_create_session(args), args.table
    ).obsolete_files():
        print(path)


def _run_consolidate(args: argparse.Namespace) -> None:
    ConsolidatedHistory(_get_or_create_session(args), args.table).build(
        dict(args.source)
    )


def _run_stream(args: argparse.Namespace) -> None:
    job_cls, read_stream = STREAMS[args.job]
    settings = {
        name: getattr(args, name)
        for name in STREAM_SETTINGS
        if getattr(args, name) is not None
    }
    unsupported = sorted(settings.keys() - inspect.signature(job_cls).parameters.keys())
    if unsupported:
        raise ValueError(f"{args.job} has no setting {', '.join(unsupported)}")
    spark = _get_or_create_session(args)
    require_safe_outputs(
        spark, {"--output": args.output} | _get_export_paths(args), [args.input]
    )
    stream = job_cls(spark, args.output, **settings)
    stream.start(
        read_stream(spark, args.input, args.max_files), args.every
    ).awaitTermination()
    if args.export:
        overwrite(stream.read(), args.export)


def _audit_csv(args: argparse.Namespace) -> None:
    spark = _get_or_create_session(args)
    require_safe_outputs(spark, {"--output": args.output}, [args.input])
    with scratch_folder(spark, "csv-lines") as scratch_dir:
        lines = read_csv_lines(spark, args.input, scratch_dir)
        overwrite(audit_headers(lines), f"{args.output}/headers")
        overwrite(malformed_lines(lines), f"{args.output}/malformed_lines")


def _run_conform(args: argparse.Namespace) -> None:
    spark = _get_or_create_session(args)
    require_safe_outputs(spark, {"--output": args.output}, [args.input])
    overwrite(conform_layouts(spark, read_layouts(spark, args.input)), args.output)


def _train_risk(args: argparse.Namespace) -> None:
    spark = _get_or_create_session(args)
    require_safe_outputs(spark, {"--model": args.model}, [args.input])
    RiskModel.train(read_purchases(spark, args.input), args.model)


def _score_risk(args: argparse.Namespace) -> None:
    spark = _get_or_create_session(args)
    require_safe_outputs(spark, {"--output": args.output}, [args.feed, args.model])
    overwrite(
        RiskModel.load(spark, args.model).score(
            read_parquet(spark, args.feed, FEED_SCHEMA)
        ),
        args.output,
    )


def _run_query(args: argparse.Namespace) -> None:
    spark = _get_or_create_session(args)
    if args.output:
        require_safe_outputs(spark, {"--output": args.output}, [args.data_dir])
        overwrite(CATALOG[args.name].run(spark, args.data_dir), args.output)
    else:
        CATALOG[args.name].run(spark, args.data_dir).show(args.rows, truncate=40)


def _list_queries(args: argparse.Namespace) -> None:
    width = max(map(len, CATALOG))
    for name, query in CATALOG.items():
        print(f"{name:{width}}  {query.summary}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillwatch", description=__doc__)
    parser.add_argument(
        "--conf",
        type=_parse_option,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark option",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    batch = commands.add_parser(
        "batch", help="check, split and analyse one input, overwriting the outputs"
    )
    batch.add_argument("--config", required=True, help="settings file, YAML or JSON")
    batch.add_argument(
        "--format",
        default="parquet",
        choices=SOURCE_FORMATS,
        help="which configured input to read",
    )
    batch.add_argument(
        "--rows",
        type=int,
        default=20,
        help="how many rows of each analytics table to show",
    )
    batch.set_defaults(run=_run_batch)

    merge = commands.add_parser(
        "merge", help="merge the feed's new daily loads into a stored table"
    )
    merge.add_argument("job", choices=MERGES)
    merge.add_argument("--table", required=True, help="folder of the stored table")
    merge.add_argument(
        "--feed", required=True, help="Parquet messages of complete daily loads"
    )
    merge.add_argument(
        "--history", help="Parquet purchases to start the table from; loaded only once"
    )
    merge.add_argument(
        "--export", help="also write the result here as a plain Parquet folder"
    )
    merge.set_defaults(run=_run_merge)

    consolidate = commands.add_parser(
        "consolidate",
        help="build one history from Parquet sources of differing layouts",
    )
    consolidate.add_argument(
        "--source",
        type=_parse_option,
        action="append",
        required=True,
        metavar="NAME=PATH",
    )
    consolidate.add_argument(
        "--table", required=True, help="folder of the stored history"
    )
    consolidate.set_defaults(run=_run_consolidate)

    compact = commands.add_parser(
        "compact", help="merge the small files of stored tables"
    )
    compact.add_argument("--table", required=True, help="folder of the stored tables")
    compact.set_defaults(run=_run_compact)

    obsolete = commands.add_parser(
        "obsolete-files", help="list the files that stored tables no longer need"
    )
    obsolete.add_argument("--table", required=True, help="folder of the stored tables")
    obsolete.set_defaults(run=_list_obsolete_files)

    stream = commands.add_parser("stream", help="keep outputs current as files arrive")
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("--input", required=True, help="folder to watch")
    stream.add_argument(
        "--output",
        required=True,
        help="folder for outputs and checkpoint; reuse it to resume",
    )
    stream.add_argument(
        "--every", help="keep running and look for files this often, e.g. '1 minute'"
    )
    stream.add_argument("--max-files", type=int, help="most files per micro-batch")
    stream.add_argument(
        "--export",
        help="once caught up, also write the result here as a plain Parquet folder",
    )
    for name, (arg_type, help_text) in STREAM_SETTINGS.items():
        stream.add_argument(
            f"--{name.replace('_', '-')}", type=arg_type, help=help_text
        )
    stream.set_defaults(run=_run_stream)

    audit = commands.add_parser(
        "audit-csv",
        help="list bad headers and malformed lines before loading CSV files",
    )
    audit.add_argument("--input", required=True, help="CSV file, folder or pattern")
    audit.add_argument(
        "--output", required=True, help="folder for the two result tables"
    )
    audit.set_defaults(run=_audit_csv)

    conform = commands.add_parser(
        "conform",
        help="convert Parquet of other column types into input for the batch job",
    )
    conform.add_argument("--input", required=True, help="Parquet file or folder")
    conform.add_argument(
        "--output", required=True, help="folder for the converted rows"
    )
    conform.set_defaults(run=_run_conform)

    train = commands.add_parser(
        "train-risk", help="learn how likely a purchase is to fail, and store the model"
    )
    train.add_argument("--input", required=True, help="Parquet purchases to learn from")
    train.add_argument("--model", required=True, help="folder for the model")
    train.set_defaults(run=_train_risk)

    score = commands.add_parser(
        "score-risk", help="give feed messages their probability of failing"
    )
    score.add_argument("--model", required=True, help="folder of a stored model")
    score.add_argument("--feed", required=True, help="Parquet messages to score")
    score.add_argument("--output", required=True, help="folder for the scored messages")
    score.set_defaults(run=_score_risk)

    query = commands.add_parser("query", help="run a ready-made query on a data folder")
    query.add_argument(
        "name", choices=CATALOG, metavar="name", help="see the list command"
    )
    query.add_argument(
        "--data-dir",
        required=True,
        help="folder with purchases.parquet and the other tables",
    )
    query.add_argument(
        "--output", help="write the result here as Parquet instead of showing it"
    )
    query.add_argument("--rows", type=int, default=20, help="how many rows to show")
    query.set_defaults(run=_run_query)

    commands.add_parser("list", help="list the ready-made queries").set_defaults(
        run=_list_queries
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. On invalid settings or paths, print an error and exit with code 2."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)
    try:
        args.run(args)
    except (ValueError, FileNotFoundError) as exc:
        parser.exit(2, f"{parser.prog}: {exc}\n")
