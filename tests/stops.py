"""Stopping a job dead at each of the points at which it changes a file."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from pyspark.sql import DataFrameWriter

from tillwatch.sources.storage import Location


class Stopped(Exception):
    """Stands for the process being killed."""


@contextmanager
def stop_after_write(number: int) -> Iterator[list[str]]:
    """Abort the block right after its ``number``-th Parquet write or version file; yield the writes made."""
    writes, numbers = [], count(1)

    def counted(write):
        def write_then_stop(*args, **kwargs):
            write(*args, **kwargs)
            writes.append(write.__name__)
            if next(numbers) == number:
                raise Stopped

        return write_then_stop

    with (
        patch.object(DataFrameWriter, "parquet", counted(DataFrameWriter.parquet)),
        patch.object(
            DataFrameWriter, "insertInto", counted(DataFrameWriter.insertInto)
        ),
        patch.object(Location, "write_text", counted(Location.write_text)),
    ):
        try:
            yield writes
        except Exception as error:
            # A stream reports the failure of a micro-batch wrapped in an exception of its own.
            if not isinstance(error, Stopped) and Stopped.__name__ not in str(error):
                raise
