"""File utilities that use the Hadoop FileSystem API to work on any storage Spark can read."""

import json
import uuid
from contextlib import suppress

from pyspark.sql import SparkSession


class Location:
    """A file or a folder on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> set[str]:
        """Return the names of the folder's entries, or an empty set if it does not exist."""
        entries = self._system.listStatus(self._path) if self.exists() else ()
        return {entry.getPath().getName() for entry in entries}

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._system.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class TemporaryFolder(Location):
    """A new folder under ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/tillbook-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)


class StateFile:
    """JSON state in ``folder``. Writes alternate between two files to survive a failed write."""

    def __init__(self, spark: SparkSession, folder: str):
        self._copies = [Location(spark, f"{folder}/{slot}.json") for slot in (0, 1)]

    def read(self) -> dict:
        states = [{}]
        for location in filter(Location.exists, self._copies):
            with suppress(json.JSONDecodeError):
                states.append(json.loads(location.read_text()))
        return max(states, key=lambda state: state.get("serial", 0))

    def update(self, **values: object) -> None:
        state = self.read()
        version = state.get("serial", 0) + 1
        self._copies[version % 2].write_text(
            json.dumps({**state, **values, "serial": version})
        )
