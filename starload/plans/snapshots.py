"""Which folders make up the tables of a warehouse, as numbered snapshots.

Data files are never changed or removed: every write goes to a folder of its
own, and a snapshot (a small JSON file) names the folders that count. Saving
the next snapshot switches any number of tables at once. A write that stops
before that leaves all tables as they were, and what it wrote is not part of
any of them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

# Table -> {batch date, or "" for a table without batches: folder}.
Folders = dict[str, dict[str, str]]


class Snapshots:
    """The snapshots of one warehouse under ``root``, a folder on any file system Spark reads. One writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path, self._text = jvm.org.apache.hadoop.fs.Path, jvm.org.apache.commons.io.IOUtils
        self._files = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._seen: int | None = None

    def names(self, folder: str) -> list[str]:
        """What a folder holds; nothing if it does not exist."""
        path = self._path(folder)
        return sorted(f.getPath().getName() for f in self._files.listStatus(path)) if self._files.exists(path) else []

    def _file(self, number: int):
        return self._path(f"{self.root}/_snapshots/{number:012}.json")

    def _latest(self) -> int:
        """The number of the current snapshot, 0 if there is none. Only the first call lists the folder."""
        if self._seen is None:
            self._seen = max((int(n[:-5]) for n in self.names(f"{self.root}/_snapshots") if n.endswith(".json")), default=0)
        while self._files.exists(self._file(self._seen + 1)):
            self._seen += 1
        return self._seen

    def read(self) -> Folders:
        number = self._latest()
        if not number:
            return {}
        stream = self._files.open(self._file(number))
        try:
            return json.loads(self._text.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def save(self, folders: Folders) -> None:
        """Make ``folders`` the current snapshot. It appears under its name whole or not at all."""
        draft = self._path(f"{self.root}/_snapshots/draft-{uuid.uuid4().hex}")
        stream = self._files.create(draft, False)
        try:
            stream.write(bytearray(json.dumps(folders).encode()))
        finally:
            stream.close()
        target = self._file(self._latest() + 1)
        if self._files.exists(target) or not self._files.rename(draft, target):
            raise RuntimeError(f"another writer saved {target.getName()}")
