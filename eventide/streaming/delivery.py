"""Handing the rows of a stream to an action that the caller supplies, each row once.

An action works in two steps, as a sink with a commit does.  Tasks prepare: they take the
rows and get everything ready, but nothing shows yet.  Once all tasks are through, the
batch is committed in one step.  A task that is lost or a batch that fails leaves no effect.
"""

from __future__ import annotations

import posixpath
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from eventide.session import ship_package
from eventide.sources.records import add_records, read_records
from eventide.streaming.runner import AVAILABLE_NOW, finish


class Action(ABC):
    """What is done with the rows of a stream.  Copies of it run in tasks and on the driver."""

    @abstractmethod
    def prepare(self, rows: Iterator[pa.RecordBatch], batch: int) -> Any:
        """Take a task's rows; return a small receipt.  A task may run more than once."""

    @abstractmethod
    def commit(self, receipts: list[Any], batch: int) -> None:
        """Make what was prepared take effect, for the receipts of each task that counts.

        After a crash a batch may be committed again under its number, with the same rows.
        An action that finds the number done must change nothing.
        """

    def abort(self, receipts: list[Any], batch: int) -> None:
        """Give up what was prepared.  An action that leaves nothing behind needs no such step."""


def deliver(records: DataFrame, base: str, action: Action, trigger: dict | None = None) -> None:
    """Run a stream of records with ``partition`` and ``seq`` through ``action``.

    A record that comes again, in a later batch or after a restart, isn't delivered again:
    batches are kept in a table below ``base``, each record once, and delivered from there.  An
    error in the action stops the stream; the next run starts with the batch that failed.
    """
    store, schema = posixpath.join(base, "records"), records.schema
    ship_package(type(action))

    def hand_over(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        add_records(batch, number, store)
        spark.dataSource.register(_source(action, number))
        read_records(spark, store, schema, after=number - 1).write.format("delivery") \
            .mode("append").save()

    finish(records.writeStream.foreachBatch(hand_over)
           .option("checkpointLocation", posixpath.join(base, "_checkpoint"))
           .trigger(**(trigger or AVAILABLE_NOW)).start())


@dataclass
class _Receipt(WriterCommitMessage):
    value: Any


def _source(action: Action, number: int) -> type[DataSource]:
    """A sink that hands its rows to ``action`` as batch ``number``."""

    class Writer(DataSourceArrowWriter):
        def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
            return _Receipt(action.prepare(iterator, number))

        def commit(self, messages: list[WriterCommitMessage | None]) -> None:
            action.commit([m.value for m in messages if m is not None], number)

        def abort(self, messages: list[WriterCommitMessage | None]) -> None:
            action.abort([m.value for m in messages if m is not None], number)

    class Delivery(DataSource):
        @classmethod
        def name(cls) -> str:
            return "delivery"

        def writer(self, schema: T.StructType, overwrite: bool) -> DataSourceArrowWriter:
            return Writer()

    return Delivery


@dataclass(frozen=True)
class Recorder(Action):
    """An action that writes down what it receives, below a folder that all tasks share.

    Tasks write files; a batch's commit is one small file that lists them, moved into place
    whole.  Files that no list names belong to tasks that were lost, and are never read.
    """

    folder: str

    def prepare(self, rows: Iterator[pa.RecordBatch], batch: int) -> str | None:
        files, root = _files(self.folder)
        name, writer = f"rows-{batch:010d}-{uuid.uuid4().hex}.parquet", None
        try:
            for part in rows:
                if part.num_rows:
                    if writer is None:
                        files.create_dir(root, recursive=True)
                        writer = pq.ParquetWriter(f"{root}/{name}", part.schema, filesystem=files)
                    writer.write_batch(part)
        finally:
            if writer is not None:
                writer.close()
        return name if writer is not None else None

    def commit(self, receipts: list[str | None], batch: int) -> None:
        files, root = _files(self.folder)
        done = f"{root}/batch-{batch:010d}"
        if files.get_file_info(done).type != fs.FileType.NotFound:
            return
        files.create_dir(root, recursive=True)
        staged = f"{root}/staged-{uuid.uuid4().hex}"
        with files.open_output_stream(staged) as out:
            out.write("\n".join(name for name in receipts if name).encode())
        files.move(staged, done)

    def delivered(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """The rows of all committed batches."""
        files, root = _files(self.folder)
        names = []
        for info in files.get_file_info(fs.FileSelector(root, allow_not_found=True)):
            if info.base_name.startswith("batch-"):
                with files.open_input_stream(info.path) as listed:
                    names += listed.read().decode().split()
        if not names:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*[posixpath.join(self.folder, name) for name in names])


def _files(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address, and the path in it."""
    if folder.startswith("file:/"):
        return fs.LocalFileSystem(), "/" + folder[5:].lstrip("/")
    return fs.FileSystem.from_uri(folder)
