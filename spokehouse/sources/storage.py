"""Helpers for any file system configured in Spark, and for the cluster's shared work directory."""

import json
import tempfile
import uuid
from contextlib import closing
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join(root: str, *names: str) -> str:
    """Join ``names`` onto ``root``, which may be a plain path or a URI."""
    return "/".join([str(root).rstrip("/"), *names])


def unique_name(label: str) -> str:
    """Generate a file or directory name that is unique across runs."""
    return f"{label}-{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted base names of the files and directories matching a glob pattern."""
    file_system, hadoop_path = _resolve_path(spark, pattern)
    return sorted(
        status.getPath().getName()
        for status in file_system.globStatus(hadoop_path) or []
    )


def glob_relative_paths(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern such as ``*/part-*``, relative to ``root``."""
    file_system, hadoop_path = _resolve_path(spark, join(root, pattern))
    paths = (
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )
    return sorted(
        "/".join(path.split("/")[-1 - pattern.count("/") :]) for path in paths
    )


def write_json_atomic(spark: SparkSession, path: str, content: object) -> None:
    """Atomically write a small JSON file. The path must not already exist."""
    temp_path = join(path.rpartition("/")[0], unique_name("_unfinished"))
    file_system, hadoop_path = _resolve_path(spark, temp_path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(json.dumps(content).encode())
    move(spark, temp_path, path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON file written by ``write_json_atomic``."""
    file_system, hadoop_path = _resolve_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def parquet_row_count(spark: SparkSession, file_uri: str) -> int:
    """Return the row count of a Parquet file, reading only its footer."""
    jvm = spark._jvm
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    hadoop_path = getattr(jvm, "org.apache.hadoop.fs.Path")(
        getattr(jvm, "java.net.URI")(file_uri)
    )
    input_file_cls = getattr(jvm, "org.apache.parquet.hadoop.util.HadoopInputFile")
    reader_cls = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    with closing(
        reader_cls.open(input_file_cls.fromPath(hadoop_path, hadoop_conf))
    ) as reader:
        return reader.getRecordCount()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its scheme, so it resolves the same in any session."""
    return _resolve_path(spark, path)[1].toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the absolute path as a percent-encoded URI."""
    return _resolve_path(spark, path)[1].toUri().toASCIIString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    file_system, source_path = _resolve_path(spark, source)
    target_path = _resolve_path(spark, target)[1]
    if file_system.exists(target_path):
        raise FileExistsError(target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def new_work_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared work directory, for jobs with no output root."""
    return join(_get_shared_root(spark), unique_name(label))


class ScratchFolder:
    """A temporary directory in the shared work directory, deleted when the application exits."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self.path = new_work_path(spark, label)
        self._file_system, self._location = _resolve_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._file_system.cancelDeleteOnExit(self._location)
        self._file_system.delete(self._location, True)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a ``ScratchFolder`` and return its path."""
    return ScratchFolder(spark, label).path


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spokehouse-"))
    return sc.getCheckpointDir()


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    file_system = hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    return file_system, file_system.makeQualified(hadoop_path)
