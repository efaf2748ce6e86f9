"""Tables that are updated part by part and change at once.

Each table is divided into parts by a column ``part``.  An update writes the parts
it changes to a new folder; then one small commit file, which lists the folder of
every part of every table, makes all of them visible together.  An update that
stops before its commit changes nothing, and readers of an older state keep their
files: nothing is replaced or deleted.

There is one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: Folder of each part, by table and part.
State = dict[str, dict[str, str]]


class VersionedTables:
    """The tables under ``root``, in any storage that Spark writes to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _names(self, folder: str) -> list[str]:
        path = self._path(folder)
        return [x.getPath().getName() for x in self._files.listStatus(path)] if self._files.exists(path) else []

    def state(self) -> tuple[int, State]:
        """Number and content of the last commit; 0 and nothing before the first."""
        numbers = [int(x.removesuffix(".json")) for x in self._names(f"{self.root}/commits") if x.endswith(".json")]
        if not numbers:
            return 0, {}
        source = self._files.open(self._path(f"{self.root}/commits/{max(numbers):012d}.json"))
        text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
        source.close()
        return max(numbers), json.loads(text)

    def read(self, table: str, schema: StructType, parts: Iterable[str] | None = None) -> DataFrame:
        """The rows of ``table``, or of some of its parts, as of the last commit."""
        held = self.state()[1].get(table, {})
        paths = [held[p] for p in (sorted(held) if parts is None else parts) if p in held]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def write(self, table: str, rows: DataFrame) -> dict[str, str]:
        """Store ``rows`` by their column ``part`` (letters and digits), not yet
        visible; returns the folder of each part."""
        folder = f"{self.root}/data/{table}-{uuid.uuid4().hex}"
        rows.write.partitionBy("part").parquet(folder)
        return {x.removeprefix("part="): f"{folder}/{x}" for x in self._names(folder) if x.startswith("part=")}

    def commit(self, changes: dict[str, tuple[Iterable[str], dict[str, str]]]) -> int:
        """Make new parts visible: for each table the parts that were replaced and the
        folders of those that have rows now.  Returns the number of the commit."""
        number, state = self.state()
        for table, (replaced, folders) in changes.items():
            kept = {p: f for p, f in state.get(table, {}).items() if p not in set(replaced)}
            state[table] = kept | folders
        # A finished file gets its name in one step, so no reader sees half of it.
        draft = self._path(f"{self.root}/commits/_{uuid.uuid4().hex}")
        out = self._files.create(draft, False)
        out.write(bytearray(json.dumps(state).encode()))
        out.close()
        if not self._files.rename(draft, self._path(f"{self.root}/commits/{number + 1:012d}.json")):
            raise OSError(f"commit {number + 1} of {self.root} was not written")
        return number + 1
