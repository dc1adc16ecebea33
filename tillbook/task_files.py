"""File I/O inside Spark tasks, using PyArrow file systems for mounted directories, HDFS and object stores."""

import hashlib
import io
import os
import sys
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# File extensions that PyArrow detects as compressed.
PACKED = (".bz2", ".gz", ".lz4", ".zst")

_BATCH_BYTES = 4 << 20


class _SourceReadError(Exception):
    """Distinguishes a failure to read a source file from a failure to write its copy."""


def open_store(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path, such as `file:/a b` or `hdfs://host/a`, to a file system and a path within it."""
    return FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe=":/@")
    )


def iter_record_batches(
    rows: Iterable[dict], schema: pa.Schema, most_rows: int
) -> Iterator[pa.RecordBatch]:
    """Group rows into record batches, flushing at `most_rows` rows or once binary values reach `_BATCH_BYTES`."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += sum(
            len(value) for value in row.values() if isinstance(value, bytes)
        )
        if len(buffer) == most_rows or buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def list_folder_entries(root: str, prefix: str) -> Iterator[dict]:
    """Yield each entry in the directory `prefix`, with its `path` relative to `root`.

    Yields nothing if the directory no longer exists. Mounted directories are scanned entry by entry, without
    metadata. Other file systems list the whole directory at once, with metadata.
    Symlinks are followed unless they lead back to a directory already on the path.
    """
    fs, folder = open_store(f"{root}/{prefix}".rstrip("/"))
    if not isinstance(fs, LocalFileSystem):
        for file_info in fs.get_file_info(FileSelector(folder, allow_not_found=True)):
            if file_info.type in (FileType.File, FileType.Directory):
                yield {
                    **_build_file_metadata(prefix + file_info.base_name, file_info),
                    "is_folder": not file_info.is_file,
                }
    elif os.path.isdir(folder) and not any(
        map(Path(folder).samefile, Path(folder).parents[: prefix.count("/")])
    ):
        for name, path, is_folder in _scan_mounted_folder(folder):
            if name == os.path.basename(path):
                yield {"path": prefix + name, "is_folder": is_folder}
            else:
                yield from _list_escaped_files(prefix + name, path, is_folder)


def _scan_mounted_folder(folder: str) -> Iterator[tuple[str, str, bool]]:
    """Yield `(name, full path, is directory)` for each entry, escaping any non-UTF-8 bytes in the name."""
    with os.scandir(folder) as entries:
        for entry in entries:
            # Unlike DirEntry, Path does not raise on a symlink loop.
            target = Path(entry) if entry.is_symlink() else entry
            if target.is_dir() or target.is_file():
                yield os.fsencode(entry.name).decode(
                    errors="backslashreplace"
                ), entry.path, target.is_dir()


def _list_escaped_files(
    escaped_path: str, path: str, is_folder: bool
) -> Iterator[dict]:
    """Recursively yield metadata for the files at or under an escaped path, which later tasks could not resolve.

    Symlinked directories are skipped.
    """
    if not is_folder:
        file_stat = os.stat(path)
        metadata = {
            "size_bytes": file_stat.st_size,
            "modified_at": file_stat.st_mtime_ns // 1000,
        }
        yield {"path": escaped_path, "is_folder": False, **metadata}
    elif not os.path.islink(path):
        for name, *child_entry in _scan_mounted_folder(path):
            yield from _list_escaped_files(f"{escaped_path}/{name}", *child_entry)


def describe_file(root: str, path: str) -> Iterator[dict]:
    """Yield the size and modification time of a file under `root`, or nothing if it no longer exists."""
    fs, fs_path = open_store(f"{root}/{path}")
    if (file_info := fs.get_file_info(fs_path)).is_file:
        yield _build_file_metadata(path, file_info)


def _build_file_metadata(path: str, found: FileInfo) -> dict:
    return {
        "path": path,
        "size_bytes": found.size,
        "modified_at": found.mtime_ns and found.mtime_ns // 1000,
    }


def read_file(
    path: str, must_exist: bool = True, max_bytes: int | None = None
) -> bytes | None:
    """Read a file, up to `max_bytes` if given. Return None if it cannot be opened and `must_exist` is false."""
    fs, fs_path = open_store(path)
    try:
        file = fs.open_input_file(fs_path)
    except OSError:
        if must_exist:
            raise
        return None
    with file:
        return file.read(max_bytes)


def read_or_locate(path: str, max_inline_bytes: int, scratch_dir: str) -> dict:
    """Return a file's `content` if it fits in `max_inline_bytes`, otherwise its `location` and `size_bytes`.

    Compressed files are measured by their decompressed size. They do not support range reads, so large ones are
    decompressed into `scratch_dir`, which must have been created by this run. Returns an empty dict if the file
    cannot be opened or fully decompressed.
    """
    try:
        if (
            not path.endswith(PACKED)
            and (size := _get_file_size(path)) > max_inline_bytes
        ):
            return {"location": path, "size_bytes": size}
        buffer, blocks = bytearray(), _read_decompressed_blocks(path)
        for block in blocks:
            buffer += block
            if len(buffer) > max_inline_bytes:
                spill_path = (
                    f"{scratch_dir}/{hashlib.sha256(path.encode()).hexdigest()}"
                )
                write_file_atomically(spill_path, chain([buffer], blocks))
                return {
                    "location": spill_path,
                    "size_bytes": _get_file_size(spill_path),
                }
        return {"content": bytes(buffer)}
    except _SourceReadError:
        return {}


def _get_file_size(path: str) -> int:
    fs, fs_path = open_store(path)
    try:
        with fs.open_input_file(fs_path) as file:
            return file.size()
    except OSError as exc:
        raise _SourceReadError(path) from exc


def _read_decompressed_blocks(path: str) -> Iterator[bytes]:
    fs, fs_path = open_store(path)
    try:
        with fs.open_input_stream(fs_path, compression="detect") as stream:
            while block := stream.read(1 << 20):
                yield block
    except OSError as exc:
        raise _SourceReadError(path) from exc


def read_line_blocks(path: str) -> Iterator[bytes]:
    """Read a file in blocks of complete lines, stripping each block's trailing newline."""
    fs, fs_path = open_store(path)
    with io.BufferedReader(fs.open_input_stream(fs_path, compression=None)) as stream:
        while block := stream.read(1 << 20):
            yield (block + stream.readline()).removesuffix(b"\n")


def write_file_atomically(
    path: str, chunks: Iterable[bytes], backup_path: str | None = None
) -> int:
    """Write to a hidden temporary file unique to this attempt, rename it to `path` and return the number of chunks.

    Readers never see a partial file, even if a task is lost or runs twice. An existing file at `path` is first
    moved to `backup_path`; without a backup path, `path` must be in a directory created by this run.
    """
    fs, target_path = open_store(path)
    folder = target_path.rpartition("/")[0]
    fs.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    num_chunks = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for chunk in chunks:
            stream.write(chunk)
            num_chunks += 1
    if backup_path and fs.get_file_info(target_path).type != FileType.NotFound:
        _, backup_fs_path = open_store(backup_path)
        # On a task retry the original is already backed up, and the target holds the previous attempt's output.
        if fs.get_file_info(backup_fs_path).type == FileType.NotFound:
            fs.create_dir(backup_fs_path.rpartition("/")[0])
            fs.move(target_path, backup_fs_path)
    fs.move(temp_path, target_path)
    return num_chunks
