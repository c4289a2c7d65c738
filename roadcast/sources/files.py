"""I/O for small files, such as model weights and manifests, on any file system Spark supports."""

import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class CorruptFileError(OSError):
    """Raised when a file is truncated or fails checksum verification."""


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a file rather than a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder has the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries; empty if the folder is missing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of the files in a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file fully into memory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() in (
            "ChecksumException",
            "EOFException",
        ):
            raise CorruptFileError(path) from error
        raise
    finally:
        stream.close()


def write_bytes(
    spark: SparkSession, path: str, content: bytes, overwrite: bool = True
) -> None:
    """Write a small file atomically by writing a hidden temporary file and renaming it."""
    fs, target_path = _get_filesystem_and_path(spark, path)
    hadoop = spark._jvm.org.apache.hadoop.fs
    temp_path = hadoop.Path(target_path.getParent(), f"_draft-{uuid.uuid4().hex}")
    stream = fs.create(temp_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = (
        hadoop.Options.Rename.OVERWRITE if overwrite else hadoop.Options.Rename.NONE
    )
    hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
        temp_path, target_path, options
    )


def write_small_parquet(spark: SparkSession, path: str, table: pa.Table) -> None:
    """Write a small table as a single Parquet file, without the overhead of a Spark job."""
    buffer = pa.BufferOutputStream()
    pq.write_table(table, buffer)
    write_bytes(spark, path, buffer.getvalue().to_pybytes())


def publish_bytes(spark: SparkSession, folder: str, name: str, content: bytes) -> None:
    """Write a new small file, failing if another job has already created it."""
    if exists(spark, f"{folder}/{name}"):
        raise FileExistsError(f"{folder}/{name} was written by another job")
    write_bytes(spark, f"{folder}/{name}", content, overwrite=False)


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    path = f"{parent}/roadcast-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def remove_scratch_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder that this application created in its own temporary folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.delete(hadoop_path, True)
