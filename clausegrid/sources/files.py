"""Read raw files from a folder and write them from executors."""

import hashlib
import posixpath
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clausegrid.operators.common.keyed import union_all
from clausegrid.operators.common.parallelism import get_task_count
from clausegrid.sources.scratch import materialize_and_count

MAX_SEGMENT_CHARS = 200


def read_files(spark: SparkSession, folder: str, max_bytes: int) -> DataFrame:
    """Recursively read a folder's files as (path, filename, modified_at, size_bytes, content).

    Files larger than `max_bytes` are returned with null content and are never opened. Spark skips empty
    files and files whose names start with "." or "_".
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    is_oversized = F.col("length") > max_bytes
    all_files = files.filter(~is_oversized).unionByName(
        files.filter(is_oversized).drop("content"), allowMissingColumns=True
    )
    return all_files.select(
        "path",
        F.substring_index("path", "/", -1).alias("filename"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("size_bytes"),
        "content",
    )


def list_files(spark: SparkSession, uri: str) -> DataFrame:
    """Recursively list the relative `path` and `size_bytes` of a folder's files, including empty and hidden ones.

    Executors traverse the tree breadth-first, so no paths are collected to the driver and no single task has to list
    an entire subtree.
    """

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = open_folder(uri)
        for batch in batches:
            selectors = (
                FileSelector(f"{root}/{path}", allow_not_found=True)
                for path in batch["path"].to_pylist()
            )
            if entries := [
                entry
                for selector in selectors
                for entry in filesystem.get_file_info(selector)
            ]:
                paths = [posixpath.relpath(entry.path, root) for entry in entries]
                sizes = [
                    None if entry.type == FileType.Directory else entry.size or 0
                    for entry in entries
                ]
                yield pa.record_batch(
                    {"path": paths, "size_bytes": pa.array(sizes, pa.int64())}
                )

    is_folder = F.isnull("size_bytes")
    folders = spark.sql("SELECT '' AS path")
    folder_count = 1
    files_by_level = []
    while folder_count:
        listing = folders.repartition(
            min(folder_count, get_task_count(spark))
        ).mapInArrow(list_children, "path string, size_bytes long")
        entries, folder_count = materialize_and_count(listing, is_folder)
        folders = entries.filter(is_folder)
        files_by_level.append(entries.filter(~is_folder))
    return union_all(files_by_level)


def open_folder(uri: str) -> tuple[FileSystem, str]:
    """Resolve a folder URI to a PyArrow file system and path, for use inside a task."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def safe_path(key: str) -> str:
    """Convert a storage key to a relative path. Keys come from data, so they are escaped to prevent path traversal."""
    segments = []
    for segment in key.split("/"):
        escaped = quote(segment, safe="")
        if escaped in ("", ".", "..") or len(escaped) > MAX_SEGMENT_CHARS:
            escaped = f"%{hashlib.sha256(segment.encode()).hexdigest()}"
        segments.append(escaped)
    return "/".join(segments)


def write_files(files: DataFrame, uri: str) -> None:
    """Write each row's non-null `content` to its `storage_path` under `uri`.

    Writes are idempotent: a retried task writes the same bytes to the same paths.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = open_folder(uri)
        for batch in batches:
            for key, content in zip(
                batch["storage_path"].to_pylist(), batch["content"]
            ):
                path = f"{root}/{safe_path(key)}"
                filesystem.create_dir(posixpath.dirname(path))
                with filesystem.open_output_stream(path, compression=None) as stream:
                    stream.write(content.as_buffer())
            yield batch.select(["storage_path"])

    files_to_write = files.select("storage_path", "content").filter(
        F.isnotnull("content")
    )
    files_to_write.mapInArrow(write_partition, "storage_path string").write.format(
        "noop"
    ).mode("append").save()
