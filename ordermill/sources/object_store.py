"""Executor-side file operations on a landing folder. All are idempotent, so task retries are safe.

The module is pickled by value, so executors need only PyArrow.
"""

import codecs
import hashlib
import os
import posixpath
import re
import shutil
import uuid
from collections.abc import Iterable, Iterator
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow import compute, fs

LISTING_SCHEMA = (
    "stored_name string, is_folder boolean, size_bytes bigint, modified_micros bigint"
)
DIGESTS_SCHEMA = (
    "object_name string, size_bytes bigint, stored_name string, content_sha256 string"
)
LINES_SCHEMA = "file string, lines array<binary>"
ENTRIES_PER_BATCH = 10_000
BYTES_PER_BATCH = 4 << 20
PARTIAL_COPY_PATTERN = r"(\A|/)\.[0-9a-f]{32}\z"

# Spark skips names that start with a dot or an underscore or end in ._COPYING_, and Hadoop rejects colons and empty
# path segments.
ESCAPE_CODES = "2E|5F|2F|3A|25"
_NEEDS_ESCAPE_PATTERN = re.compile(
    rf"(?<![^/])[._/]|(?<=\._COPYING)_|/\Z|:|%(?={ESCAPE_CODES})"
)


def stored_name(object_name: str) -> str:
    """Return the escaped relative path for an object. The path cannot point outside the landing folder."""
    return _NEEDS_ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", object_name)


def _open(root: str) -> fs.FileSystem:
    if root.startswith("file:"):
        return fs.SubTreeFileSystem(root.removeprefix("file:"), fs.LocalFileSystem())
    file_system, path = fs.FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", root), safe=":/@")
    )
    return fs.SubTreeFileSystem(path, file_system)


def _make_parent(folder: fs.FileSystem, name: str, created_dirs: set[str]) -> None:
    if (parent := posixpath.dirname(name)) and parent not in created_dirs:
        folder.create_dir(parent)
        created_dirs.add(parent)


def expand_folders(
    root: str, recursive: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each folder in a listing with its entries; files pass through."""
    folder = _open(root)
    for batch in batches:
        yield batch.filter(compute.invert(batch["is_folder"]))
        for name in batch.filter(batch["is_folder"])["stored_name"].to_pylist():
            listing = folder.get_file_info(
                fs.FileSelector(name, allow_not_found=True, recursive=recursive)
            )
            for entries in batched(listing, ENTRIES_PER_BATCH):
                rows = (
                    (
                        entry.path,
                        not entry.is_file,
                        entry.size,
                        (entry.mtime_ns or 0) // 1000,
                    )
                    for entry in entries
                )
                yield pa.record_batch(list(zip(*rows)), schema=batch.schema)


def add_digests(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add each listed file's SHA-256 digest. Files are streamed, so memory use does not depend on file size."""
    folder = _open(root)

    def compute_digest(name: str) -> str:
        with folder.open_input_stream(name, compression=None) as stream:
            return hashlib.file_digest(stream, "sha256").hexdigest()

    for batch in batches:
        digests = [compute_digest(name) for name in batch["stored_name"].to_pylist()]
        yield batch.append_column("content_sha256", pa.array(digests, pa.string()))


def read_lines(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read the ``lines`` of each small ``file``, given its ``stored_name`` and ``size_bytes``.

    ``lines`` is null when a file must fall back to Spark's reader: it cannot be read here, has grown since it was
    listed, or has a checksum file for Hadoop to verify.
    """
    folder = _open(root)

    def read_file_lines(name: str, size: int) -> list[bytes] | None:
        crc_path = posixpath.join(
            posixpath.dirname(name), f".{posixpath.basename(name)}.crc"
        )
        try:
            if root.startswith("file:") and folder.get_file_info(crc_path).is_file:
                return None
            with folder.open_input_stream(name, compression=None) as stream:
                content = stream.read(size + 1)
        except OSError:
            return None
        return (
            content.removeprefix(codecs.BOM_UTF8).removesuffix(b"\n").split(b"\n")
            if len(content) <= size
            else None
        )

    def read_batch(files: list[dict]) -> pa.RecordBatch:
        contents = pa.array(
            [
                read_file_lines(file["stored_name"], file["size_bytes"])
                for file in files
            ],
            pa.list_(pa.binary()),
        )
        return pa.record_batch(
            {"file": [file["file"] for file in files], "lines": contents}
        )

    pending_files, pending_bytes = [], 0
    for batch in batches:
        for file in batch.to_pylist():
            pending_files.append(file)
            pending_bytes += file["size_bytes"]
            if (
                pending_bytes >= BYTES_PER_BATCH
                or len(pending_files) >= ENTRIES_PER_BATCH
            ):
                yield read_batch(pending_files)
                pending_files, pending_bytes = [], 0
    if pending_files:
        yield read_batch(pending_files)


def put(root: str, objects: Iterable[tuple[str, bytes]]) -> None:
    """Write ``(object name, content)`` pairs."""
    folder, created_dirs = _open(root), set()
    for object_name, content in objects:
        name = stored_name(object_name)
        _make_parent(folder, name, created_dirs)
        with folder.open_output_stream(name, compression=None) as stream:
            stream.write(content)


def copy(root: str, pairs: Iterable[tuple[str, str]]) -> None:
    """Copy ``(stored name, new object name)`` pairs. Each copy is atomic."""
    folder, created_dirs = _open(root), set()
    for source, object_name in pairs:
        target = stored_name(object_name)
        _make_parent(folder, target, created_dirs)
        temp_path = posixpath.join(posixpath.dirname(target), f".{uuid.uuid4().hex}")
        folder.copy_file(source, temp_path)
        folder.move(temp_path, target)


def link(root: str, pairs: Iterable[tuple[str, str]]) -> None:
    """Hard-link files in a locally mounted folder, falling back to :func:`copy`. Files already moved are skipped."""
    folder, created_dirs = _open(root), set()
    for source, object_name in pairs:
        target = stored_name(object_name)
        _make_parent(folder, target, created_dirs)
        try:
            os.link(folder.base_path + source, folder.base_path + target)
        except OSError:
            if (
                folder.get_file_info(source).is_file
                or not folder.get_file_info(target).is_file
            ):
                copy(root, [(source, object_name)])


def copy_out(root: str, target_root: str, pairs: Iterable[tuple[str, str]]) -> None:
    """Copy ``(stored name, name in the target folder)`` pairs, skipping files that cannot be opened."""
    folder = _open(root)
    target_folder = _open(target_root)
    for source, name in pairs:
        try:
            input_stream = folder.open_input_stream(source, compression=None)
        except (FileNotFoundError, PermissionError):
            continue
        with input_stream, target_folder.open_output_stream(
            name, compression=None
        ) as output_stream:
            shutil.copyfileobj(input_stream, output_stream)


def remove(root: str, stored_names: Iterable[tuple[str]]) -> None:
    """Delete the given files if they still exist."""
    folder = _open(root)
    for (name,) in stored_names:
        if folder.get_file_info(name).is_file:
            folder.delete_file(name)
