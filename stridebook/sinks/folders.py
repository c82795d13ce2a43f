"""Manage directories and small metadata files on storage shared by all executors."""

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import SparkSession

_scoped_scratch_folders: ContextVar[list["ScratchFolder"]] = ContextVar(
    "scratch folders"
)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="stridebook-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def job_folder(spark: SparkSession, job_name: str, output: str | None = None) -> str:
    """Return a job's output path: ``output`` if given, else a unique path on shared storage."""
    if output:
        return str(output).rstrip("/")
    return f"{shared_folder(spark)}/stridebook/{job_name}-{uuid.uuid4().hex}"


class ScratchFolder:
    """A temporary directory on shared storage, deleted on release or application exit."""

    def __init__(self, spark: SparkSession):
        self.location = job_folder(spark, "scratch")
        self._files, self._path = _resolve_hadoop_path(spark, self.location)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)
        _scoped_scratch_folders.get([]).append(self)

    def release(self) -> None:
        """Delete the directory recursively."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track the scratch folders created in this context and release them on exit."""
    folders: list[ScratchFolder] = []
    token = _scoped_scratch_folders.set(folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in folders:
            folder.release()


def qualify_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI, including scheme and host, as Spark resolves it."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def folder_size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files in a directory."""
    fs, path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(path).getLength()


def write_note(spark: SparkSession, location: str, content: Any) -> None:
    """Atomically write a small JSON metadata file. Metadata files are write-once."""
    fs, path = _resolve_hadoop_path(spark, location)
    temp_path = path.suffix(".draft")
    stream = fs.create(temp_path, True)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, path):
        raise OSError(f"could not save {location}")


def read_metadata(spark: SparkSession, location: str) -> Any:
    """Read a JSON file written by ``write_note``, or return None if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, location)
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(path))


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
