"""A log of topics on a shared folder, as a Spark data source for batches and streams.

Every topic partition numbers its own records from 0 (``partition_offset``), and
the log numbers all records in arrival order (``offset_id``), which jobs use as
key: partitions may share offsets, but no two records share an ``offset_id``.

    topiclog.register(spark)
    topiclog.keyed(records).write.format("topiclog").mode("append").save("/shared/bus")
    spark.readStream.format("topiclog").option("pattern", "^sensor_train_").load("/shared/bus")

Tasks write their records to new Parquet files.  Offsets are given when the write
commits: one small JSON file names the files, their first offsets and the ends of
all partitions.  Two writers can't claim the same commit; the later one takes the
next.  Files of failed or repeated tasks are in no commit, so they are never read.
A stream names itself by the option ``writer``, and a batch that it repeats after
a restart adds nothing.  A name belongs to one stream checkpoint.

The folder must be mounted under the same path on all machines.  Keys and values may be
null; a record without topic or partition stops the write.  An empty or missing log has no records.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    DataSourceStreamArrowWriter,
    DataSourceStreamReader,
    InputPartition,
    WriterCommitMessage,
)

SCHEMA = ("offset_id bigint, topic string, partition_no int, partition_offset bigint, msg_key string, msg_value string, "
          "event_time timestamp")
GIVEN = pa.schema([("msg_key", pa.string()), ("msg_value", pa.string()), ("event_time", pa.timestamp("us", "UTC"))])
ROWS_PER_TASK = 500_000
START = {"commit": 0, "records": 0, "ends": {}, "writers": {}, "segments": []}


def register(spark: SparkSession) -> None:
    """Make the format "topiclog" known to a session."""
    spark.dataSource.register(TopicLog)


def keyed(records: DataFrame, partitions: int = 3) -> DataFrame:
    """Records as the log takes them, dealt over a topic's partitions by key; those without a key by value."""
    place = F.pmod(F.xxhash64(F.coalesce("msg_key", "msg_value")), F.lit(partitions)).cast("int")
    return records.select("topic", place.alias("partition_no"), "msg_key", "msg_value", "event_time")


@dataclass
class Segment(InputPartition):
    """Records of one topic partition in one file, and the numbers of the first."""

    file: str
    topic: str
    partition: int
    rows: int
    offset: int = 0
    position: int = 0


@dataclass
class Segments(InputPartition):
    """What one task reads."""

    segments: list[Segment]


@dataclass
class Written(WriterCommitMessage):
    """What one task has written, and its place among the tasks."""

    task: int
    segments: list[Segment]


class Commits:
    """The commits of a log, numbered from 1."""

    def __init__(self, folder: str):
        self.folder = os.path.join(folder, "commits")

    def _path(self, number: int) -> str:
        return os.path.join(self.folder, f"{number:012d}.json")

    def read(self, number: int) -> dict:
        if number == 0:
            return START
        with open(self._path(number), encoding="utf-8") as file:
            return json.load(file)

    def last(self) -> dict:
        names = os.listdir(self.folder) if os.path.isdir(self.folder) else []
        return self.read(max((int(name[:-5]) for name in names if name.endswith(".json")), default=0))

    def add(self, make: Callable[[dict], dict | None]) -> None:
        """Append what ``make`` builds from the last commit, again from the newer one where another writer was first."""
        os.makedirs(self.folder, exist_ok=True)
        while (entry := make(self.last())) is not None:
            draft = os.path.join(self.folder, f"{uuid.uuid4().hex}.draft")
            with open(draft, "x", encoding="utf-8") as file:
                json.dump(entry, file)
            try:
                os.link(draft, self._path(entry["commit"]))  # whole or not at all, and never over another's
                return
            except FileExistsError:
                continue
            finally:
                os.remove(draft)


def _entry(last: dict, written: list[Written], writer: str | None, batch: int | None) -> dict | None:
    """The commit after ``last``; none for a batch that its writer has committed already."""
    if writer is not None and batch is not None and last["writers"].get(writer, -1) >= batch:
        return None
    ends = {topic: dict(partitions) for topic, partitions in last["ends"].items()}
    records, segments = last["records"], []
    for part in sorted(written, key=lambda part: part.task):
        for segment in part.segments:
            partitions = ends.setdefault(segment.topic, {})
            first = partitions.get(str(segment.partition), 0)
            segments.append([segment.file, segment.topic, segment.partition, segment.rows, first, records])
            partitions[str(segment.partition)] = first + segment.rows
            records += segment.rows
    writers = last["writers"] | ({writer: batch} if writer is not None and batch is not None else {})
    return {"commit": last["commit"] + 1, "records": records, "ends": ends, "writers": writers, "segments": segments}


class TopicLog(DataSource):
    @classmethod
    def name(cls) -> str:
        return "topiclog"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return LogReader(self.options)

    def streamReader(self, schema) -> DataSourceStreamReader:
        return LogStreamReader(self.options)

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("A topic log only grows: write with mode append")
        return LogWriter(self.options)

    def streamWriter(self, schema, overwrite: bool) -> DataSourceStreamArrowWriter:
        if not self.options.get("writer"):
            raise ValueError("A stream into a topic log needs a name of its own: set the option writer")
        return LogStreamWriter(self.options)


class _Reading:
    def __init__(self, options: dict):
        self.folder = options["path"]
        self.pattern = options.get("pattern", "")

    def between(self, start: int, end: int) -> list[Segments]:
        """Matching segments of the commits after ``start`` up to ``end``, small ones together in a task."""
        tasks, rows = [], ROWS_PER_TASK
        for number in range(start + 1, end + 1):
            for segment in (Segment(*fields) for fields in Commits(self.folder).read(number)["segments"]):
                if re.search(self.pattern, segment.topic):
                    if rows + segment.rows > ROWS_PER_TASK:
                        tasks.append(Segments([]))
                        rows = 0
                    tasks[-1].segments.append(segment)
                    rows += segment.rows
        return tasks

    def read(self, partition: Segments) -> Iterator[pa.RecordBatch]:
        for segment in partition.segments:
            done = 0
            with pq.ParquetFile(os.path.join(self.folder, "records", segment.file)) as file:
                for batch in file.iter_batches(10_000):
                    n = len(batch)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(range(segment.position + done, segment.position + done + n), pa.int64()),
                        pa.repeat(pa.scalar(segment.topic), n), pa.repeat(pa.scalar(segment.partition, pa.int32()), n),
                        pa.array(range(segment.offset + done, segment.offset + done + n), pa.int64()), *batch.columns,
                    ], ["offset_id", "topic", "partition_no", "partition_offset", *GIVEN.names])
                    done += n


class LogReader(_Reading, DataSourceReader):
    def partitions(self) -> list[Segments]:
        # A source without partitions is read once with none, so an empty log gives one empty task.
        return self.between(0, Commits(self.folder).last()["commit"]) or [Segments([])]


class LogStreamReader(_Reading, DataSourceStreamReader):
    """A stream's offsets are the last commit read and, to be seen in its progress, the ends of all partitions."""

    def initialOffset(self) -> dict:
        return {"commit": 0, "ends": {}}

    def latestOffset(self) -> dict:
        last = Commits(self.folder).last()
        return {"commit": last["commit"], "ends": last["ends"]}

    def partitions(self, start: dict, end: dict) -> list[Segments]:
        return self.between(start["commit"], end["commit"]) or [Segments([])]


class _Writing:
    def __init__(self, options: dict):
        self.folder = options["path"]
        self.name = options.get("writer")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        """Write a task's records to one file per topic partition, in their order."""
        folder = os.path.join(self.folder, "records")
        os.makedirs(folder, exist_ok=True)
        files: dict[tuple[str, int], tuple[pq.ParquetWriter, Segment]] = {}
        try:
            for batch in iterator:
                table = pa.Table.from_batches([batch])
                if table["topic"].null_count or table["partition_no"].null_count:
                    raise ValueError("A record of a topic log needs a topic and a partition")
                for key in table.group_by(["topic", "partition_no"]).aggregate([]).to_pylist():
                    topic, partition = key["topic"], key["partition_no"]
                    own = table.filter(pc.and_(pc.equal(table["topic"], topic), pc.equal(table["partition_no"], partition)))
                    if (topic, partition) not in files:
                        segment = Segment(f"{uuid.uuid4().hex}.parquet", topic, partition, 0)
                        files[topic, partition] = pq.ParquetWriter(os.path.join(folder, segment.file), GIVEN), segment
                    file, segment = files[topic, partition]
                    file.write_table(own.select(GIVEN.names).cast(GIVEN))
                    segment.rows += len(own)
        finally:
            for file, _ in files.values():
                file.close()
        return Written(TaskContext.get().partitionId(), [segment for _, segment in files.values()])

    def _commit(self, messages: list[Written | None], batch: int | None) -> None:
        written = [message for message in messages if message is not None]
        Commits(self.folder).add(lambda last: _entry(last, written, self.name, batch))


class LogWriter(_Writing, DataSourceArrowWriter):
    def commit(self, messages: list[Written | None]) -> None:
        self._commit(messages, None)


class LogStreamWriter(_Writing, DataSourceStreamArrowWriter):
    def commit(self, messages: list[Written | None], batchId: int) -> None:
        self._commit(messages, batchId)
