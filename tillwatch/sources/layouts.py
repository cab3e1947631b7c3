"""Per-file schema discovery for Parquet inputs. Spark itself infers the schema from only one file."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.schema import TypeCheck, check_types
from tillwatch.sources.storage import Location

FOOTERS_PER_TASK = 256


@dataclass(frozen=True)
class Layout:
    """The ``files`` of the input at ``path`` that share one stored ``schema``."""

    path: str
    schema: StructType
    files: Sequence[str]

    def read(self, spark: SparkSession) -> DataFrame:
        """Read these files with their stored schema."""
        reader = spark.read.schema(self.schema)
        if Location(spark, self.path).is_folder():
            reader = reader.option("basePath", self.path)
        return reader.parquet(*map(_to_escaped_path, self.files))


def _to_escaped_path(address: str) -> str:
    """Decode a file URI and escape glob characters so that Spark treats it as a literal path."""
    return "".join(
        f"\\{char}" if char in "\\*?[]{}" else char for char in unquote(address)
    )


def _group_files_by_schema(
    spark: SparkSession, files: Sequence[str]
) -> list[list[str]]:
    """Group files by the schema in their Parquet footers. The footers are read on the executors."""

    @F.udf("string", useArrow=False)
    def read_footer_schema(address: str) -> str:
        try:
            filesystem, path = FileSystem.from_uri(address)
            footer = pq.read_metadata(path, filesystem=filesystem)
        except (pa.ArrowException, OSError):
            # Put the file in its own group and let Spark's reader decide whether it is readable.
            return address
        return f"{[*footer.schema]} {(footer.metadata or {}).get(b'org.apache.spark.sql.parquet.row.metadata')}"

    files_df = spark.createDataFrame(pa.table({"address": files})).repartition(
        len(files) // FOOTERS_PER_TASK + 1
    )
    groups = defaultdict(list)
    for address, schema_hash in sorted(
        files_df.select("address", F.xxhash64(read_footer_schema("address"))).collect()
    ):
        groups[schema_hash].append(address)
    return list(groups.values())


def discover_layouts(spark: SparkSession, path: str) -> list[Layout]:
    """Return the distinct layouts of the files at ``path``, including partition columns in each schema."""
    listing_df = spark.read.schema("_placeholder int").parquet(path)
    files = listing_df.inputFiles()
    partition_fields = listing_df.schema.fields[1:]
    if not files:
        raise FileNotFoundError(f"There is no input at {path}")
    layouts = []
    for group in _group_files_by_schema(spark, files) if len(files) > 1 else [files]:
        file_schema = spark.read.parquet(_to_escaped_path(group[0])).schema
        partition_only_fields = [
            field for field in partition_fields if field.name not in file_schema.names
        ]
        layouts.append(
            Layout(path, StructType([*file_schema, *partition_only_fields]), group)
        )
    return layouts


def check_layouts(layouts: Sequence[Layout]) -> list[TypeCheck]:
    """Return one type check per purchase column, reporting the first failure across layouts if there is one."""
    checks_by_column = zip(
        *(check_types(layout.schema) for layout in layouts), strict=True
    )
    return [min(checks, key=lambda check: check.matches) for checks in checks_by_column]
