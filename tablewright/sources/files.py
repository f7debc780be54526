"""File system utilities that behave the same on the driver and on executors.

Paths are literal strings, with or without a URI scheme. Glob patterns and escape sequences are not interpreted.
"""

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with Spark's default file system and working directory, so executors resolve it the same way."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toString()
    )


def output_root(spark: SparkSession, path: str) -> str:
    """Qualify an output path for executors. On a cluster, reject relative paths on the driver's local file system."""
    root = qualify_path(spark, path)
    is_relative = not path.startswith(("/", "file:"))
    if (
        is_relative
        and root.startswith("file:")
        and not spark.sparkContext.master.startswith("local")
    ):
        raise ValueError(
            f"Executors cannot reach {root}; give the full path of a shared folder"
        )
    return root


def without_wildcards(path: str) -> str:
    """Escape glob characters, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system for a path, and the path within that file system."""
    remote_match = re.fullmatch(r"(?!file:)(\w+)://([^/]*)(.*)", path, re.DOTALL)
    if not remote_match:
        return fs.LocalFileSystem(), os.path.abspath(re.sub(r"^file:(//)?", "", path))
    scheme, authority, uri_path = remote_match.groups()
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return filesystem, root.rstrip("/") + uri_path


def info(path: str) -> fs.FileInfo:
    filesystem, fs_path = resolve_filesystem(path)
    return filesystem.get_file_info(fs_path)


def exists(path: str) -> bool:
    return info(path).type != fs.FileType.NotFound


def list_folder(path: str, recursive: bool = False) -> dict[str, fs.FileInfo]:
    """Return a directory's entries, keyed and sorted by relative path. A missing directory is treated as empty."""
    filesystem, fs_path = resolve_filesystem(path)
    entries = filesystem.get_file_info(
        fs.FileSelector(fs_path, allow_not_found=True, recursive=recursive)
    )
    return {
        entry.path[len(fs_path) :].lstrip("/"): entry
        for entry in sorted(entries, key=lambda entry: entry.path)
    }


def list_data_files(path: str) -> dict[str, int]:
    """Map a dataset's data file paths to their sizes, in part order. Marker and checksum files are excluded."""
    path_info = info(path)
    if path_info.is_file:
        return {path: path_info.size}
    sizes = {
        name: entry.size
        for name, entry in list_folder(path).items()
        if entry.is_file and name[0] not in "_."
    }
    # Longer names sort last: part numbers can exceed their zero padding, and appended batches have a prefix.
    return {f"{path}/{name}": sizes[name] for name in sorted(sizes, key=len)}


def open_file(path: str) -> pa.NativeFile:
    filesystem, fs_path = resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def create_file(path: str) -> pa.NativeFile:
    filesystem, fs_path = resolve_filesystem(path)
    filesystem.create_dir(fs_path.rpartition("/")[0])
    return filesystem.open_output_stream(fs_path, compression=None)


def touch(path: str) -> None:
    create_file(path).close()


def read_text(path: str) -> str:
    with open_file(path) as source:
        return source.read().decode()


def write_text(path: str, text: str) -> None:
    with create_file(path) as sink:
        sink.write(text.encode())


def move(source: str, target: str) -> None:
    """Rename a file or directory. Directories are supported only if `renames_folders` is true."""
    filesystem, source_path = resolve_filesystem(source)
    target_path = resolve_filesystem(target)[1]
    filesystem.create_dir(target_path.rpartition("/")[0])
    filesystem.move(source_path, target_path)


def renames_folders(filesystem: fs.FileSystem) -> bool:
    return filesystem.type_name in ("local", "hdfs")


def supports_concurrent_writes(filesystem: fs.FileSystem) -> bool:
    return filesystem.type_name == "local"


@contextmanager
def staging_folder(parent: str) -> Iterator[str]:
    """Create a hidden staging directory for in-progress output, and delete it on exit."""
    staging_dir = f"{parent}/_staging-{uuid.uuid4().hex}"
    filesystem, fs_path = resolve_filesystem(staging_dir)
    filesystem.create_dir(fs_path)
    try:
        yield staging_dir
    finally:
        try:
            filesystem.delete_dir(fs_path)
        except OSError:
            # Tasks of a failed job may still be writing here. Readers ignore a leftover hidden directory.
            pass


@contextmanager
def note_until_done(path: str, text: str) -> Iterator[None]:
    """Write a marker file and delete it on success. On failure, it remains as a record of the pending operation."""
    write_text(path, text)
    yield
    filesystem, fs_path = resolve_filesystem(path)
    with suppress(OSError):
        filesystem.delete_file(fs_path)
