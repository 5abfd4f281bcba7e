"""Merging the small segments of many loads into few, while readers carry on.

Every load adds segments (folders) to a table, so after years of small loads a query
opens thousands of small files.  Compaction writes the rows of small segments into one
new segment and publishes it with a single commit.  Until then readers see the old
segments, from then on the new one, and a stop in between changes nothing.

Readers that started earlier still need the replaced segments.  A reader leaves a note
in the table's folder before it looks up the newest commit, and takes it away when it is
done.  So if there are no notes after the commit, nobody uses the replaced segments.

One writer at a time may load into or compact the tables below a folder.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmart.sources import commits
from starmart.sources.commits import Segment
from starmart.sources.workspace import new_run_id, remove_folder

ROWS_PER_FILE = 5_000_000


@dataclass(frozen=True)
class Storage:
    """How the segments of a table are read and written."""
    read: Callable[[list[str]], DataFrame]
    write: Callable[[DataFrame, str], None]


def parquet_storage(spark: SparkSession, schema: StructType) -> Storage:
    """Segments of Parquet files with a declared schema."""
    return Storage(lambda paths: spark.read.schema(schema).parquet(*paths),
                   lambda df, path: df.write.mode("errorifexists").parquet(path))


def _small_segments(storage: Storage, segments: list[Segment], rows_per_file: int) -> list[Segment]:
    """Segments whose rows would fit into fewer files, alone or together, with their row counts."""
    small, scattered = [], False
    for segment in segments:
        rows = storage.read([segment.path])
        count = rows.count() if segment.row_count is None else segment.row_count
        too_many = len(rows.inputFiles()) > max(1, math.ceil(count / rows_per_file))
        if too_many or count < rows_per_file:
            small.append(Segment(segment.table_name, segment.path, count))
            scattered = scattered or too_many
    return small if scattered or len(small) > 1 else []


def compact(spark: SparkSession, base: str, tables: dict[str, Storage],
            rows_per_file: int = ROWS_PER_FILE) -> list[Segment]:
    """Merge the small segments of ``tables`` in the newest commit under ``base``, and
    return the segments that this replaced; none if there was nothing to merge.

    Afterwards the number of files depends on the rows and no longer on the loads.
    Tables that are not named keep their segments.
    """
    _, segments = commits.latest_segments(spark, base)
    run_id, replaced, merged = new_run_id(), [], []
    for name, storage in tables.items():
        small = _small_segments(storage, [s for s in segments if s.table_name == name], rows_per_file)
        if small:
            rows, path = sum(s.row_count for s in small), f"{base}/runs/{run_id}/{name}"
            files = max(1, math.ceil(rows / rows_per_file))
            storage.write(storage.read([s.path for s in small]).coalesce(files), path)
            merged.append(Segment(name, path, rows))
            replaced += small
    if replaced:
        gone = {s.path for s in replaced}
        commits.commit(spark, base, run_id, [s for s in segments if s.path not in gone] + merged)
    return replaced


class StoredTable:
    """One table that is loaded in instalments, compacted and read at the same time."""

    def __init__(self, spark: SparkSession, base: str, name: str, schema: StructType,
                 rows_per_file: int = ROWS_PER_FILE):
        self.spark, self.base, self.name, self.rows_per_file = spark, base, name, rows_per_file
        self.schema, self.storage = schema, parquet_storage(spark, schema)
        # Segments written by this object: the only ones that it ever removes.
        self.written: set[str] = set()
        self.replaced: list[str] = []

    def segments(self) -> list[Segment]:
        """The segments of the newest commit; none before the first load."""
        try:
            return commits.latest_segments(self.spark, self.base)[1]
        except FileNotFoundError:
            return []

    def append(self, rows: DataFrame) -> None:
        """Add ``rows`` in one commit."""
        run_id = new_run_id()
        path = f"{self.base}/runs/{run_id}/{self.name}"
        self.storage.write(rows, path)
        self.written.add(path)
        added = Segment(self.name, path, self.storage.read([path]).count())
        commits.commit(self.spark, self.base, run_id, [*self.segments(), added])

    def compact(self) -> bool:
        """Merge small segments; returns False, and writes nothing, if there are none."""
        before = {s.path for s in self.segments()}
        replaced = compact(self.spark, self.base, {self.name: self.storage}, self.rows_per_file)
        self.replaced += [s.path for s in replaced]
        if replaced:
            self.written |= {s.path for s in self.segments()} - before
        return bool(replaced)

    def read(self) -> DataFrame:
        """The rows of the newest commit.  Use ``reading`` where the table may be compacted meanwhile."""
        paths = [s.path for s in self.segments()]
        return self.storage.read(paths) if paths else self.spark.createDataFrame([], self.schema)

    @contextmanager
    def reading(self) -> Iterator[DataFrame]:
        """The rows of the newest commit, whose files stay until the block is left."""
        note = f"{self.base}/_readers/{new_run_id()}"
        self.spark.range(1).coalesce(1).write.parquet(note)
        try:
            yield self.read()
        finally:
            remove_folder(self.spark, note)

    def is_read(self) -> bool:
        """Whether any reader has left a note."""
        try:
            return not self.spark.read.parquet(f"{self.base}/_readers/*").isEmpty()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return False

    def remove_replaced(self) -> int:
        """Remove segments that compaction replaced, unless somebody reads the table;
        returns how many.  Segments of other runs stay: ``replaced`` names them."""
        if not self.replaced or self.is_read():
            return 0
        own = [path for path in self.replaced if path in self.written]
        for path in own:
            remove_folder(self.spark, path)
        self.replaced = [path for path in self.replaced if path not in self.written]
        return len(own)
