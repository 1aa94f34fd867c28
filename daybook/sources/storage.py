"""Access to small metadata files through Spark's Hadoop file system."""

from __future__ import annotations

import json
from typing import Any

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Exceptions raised when reading a file left incomplete by an interrupted write.
_PARTIAL_WRITE_EXCEPTIONS = (
    "org.apache.hadoop.fs.ChecksumException",
    "java.io.EOFException",
)


def get_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


class ProgressCheckpoint:
    """Persists a job's progress, at a cost independent of the number of past updates.

    Writes alternate between two files, so an interrupted write leaves the previous version intact.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._files = [
            get_fs_and_path(spark, f"{base_dir}/{name}.json")
            for name in ("even", "odd")
        ]

    def read(self) -> dict[str, Any]:
        """Return the latest state, or an empty dict if none has been written."""
        states = [self._version_in(*file) for file in self._files]
        return max(states, key=lambda state: state.get("version", 0))

    def update(self, changes: dict[str, Any]) -> None:
        """Atomically merge ``changes`` into the stored state."""
        state = self.read() | changes
        state["version"] = state.get("version", 0) + 1
        fs, path = self._files[state["version"] % 2]
        stream = fs.create(path, True)
        try:
            stream.write(json.dumps(state).encode())
        finally:
            stream.close()

    @staticmethod
    def _version_in(fs: JavaObject, path: JavaObject) -> dict[str, Any]:
        if not fs.exists(path):
            return {}
        stream = fs.open(path)
        try:
            return json.loads(stream.readAllBytes())
        except json.JSONDecodeError:
            return {}
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getName()
                not in _PARTIAL_WRITE_EXCEPTIONS
            ):
                raise
            return {}
        finally:
            stream.close()
