"""Lines of a log file, read by byte range.

A range gives the lines whose first byte lies in it, read to their end even where that is in the next range.
So each line belongs to exactly one range, wherever a file is cut. Lines end at LF, CR or CRLF. Files are opened
through Arrow, which reads local folders and the common object stores, and split without a loop over lines.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs

LOG_SUFFIXES = (".log", ".json")
READ_BYTES = 4 << 20
_LF, _CR = 10, 13
_BREAK = re.compile(rb"[\r\n]")


def opened_folder(root: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a folder's URI, and the folder's path in it."""
    uri = re.sub("^s3[an]:", "s3:", re.sub("^file:/+", "file:///", root))
    store, path = pafs.FileSystem.from_uri(quote(uri, safe="/:@"))
    return store, path.rstrip("/")


def list_folder(store: pafs.FileSystem, root: str, folder: str, suffixes: tuple[str, ...] = LOG_SUFFIXES) -> tuple:
    """The log files right in ``folder`` as ``(path, size, modified)``, and its sub-folders.

    Paths are relative to ``root``. Names that start with '.' don't count.
    """
    files, folders = [], []
    for entry in store.get_file_info(pafs.FileSelector(f"{root}/{folder}".rstrip("/") or "/")):
        name = entry.base_name
        path = f"{folder}/{name}" if folder else name
        if name.startswith("."):
            continue
        if entry.type == pafs.FileType.Directory:
            folders.append(path)
        elif entry.type == pafs.FileType.File and name.endswith(suffixes):
            files.append((path, entry.size, entry.mtime or datetime.now(timezone.utc)))
    return files, folders


def _chunks(file: pa.NativeFile, n: int) -> Iterator[bytes]:
    while n > 0 and (chunk := file.read(min(n, READ_BYTES))):
        n -= len(chunk)
        yield chunk


def _byte_before(file: pa.NativeFile, start: int) -> int:
    """The byte before ``start``, from where reading goes on; a line end at the start of the file."""
    file.seek(max(start - 1, 0))
    return file.read(1)[0] if start else _LF


def count_lines(file: pa.NativeFile, start: int, end: int, size: int) -> tuple[int, int]:
    """How many non-empty lines begin in a range, and how many lines of any kind end in it."""
    last, begun, ended = _byte_before(file, start), 0, 0
    for chunk in _chunks(file, end - start):
        text = np.frombuffer(bytes([last]) + chunk, np.uint8)
        breaks = (text == _LF) | (text == _CR)
        begun += np.count_nonzero(breaks[:-1] & ~breaks[1:])
        ended += np.count_nonzero(breaks[1:] & ~((text[1:] == _LF) & (text[:-1] == _CR)))
        last = text[-1]
    return int(begun), int(ended) + (end == size and last not in (_LF, _CR))


def split_lines(data: bytes) -> pa.StringArray:
    """The non-empty lines of ``data``, bytes kept as they are."""
    text = np.frombuffer(data, np.uint8)
    kept = (text != _LF) & (text != _CR)
    ends = np.flatnonzero(kept & ~np.append(kept[1:], False))
    offsets = np.append(0, np.cumsum(kept, dtype=np.int32)[ends]).astype(np.int32)
    return pa.StringArray.from_buffers(len(ends), pa.py_buffer(offsets), pa.py_buffer(text[kept]))


def read_lines(file: pa.NativeFile, start: int, end: int, size: int) -> Iterator[pa.StringArray]:
    """The non-empty lines that begin in a range of a file of ``size`` bytes, piece by piece."""
    inside = _byte_before(file, start) not in (_LF, _CR)  # in a line of the range before
    open_line = bytearray()
    for chunk in _chunks(file, end - start):
        if inside:
            found = _BREAK.search(chunk)
            if not found:
                continue
            chunk, inside = chunk[found.start():], False
        cut = max(chunk.rfind(b"\n"), chunk.rfind(b"\r")) + 1
        if cut:
            yield split_lines(bytes(open_line) + chunk[:cut])
            open_line.clear()
        open_line += chunk[cut:]
    if open_line:
        for chunk in _chunks(file, size - end):
            found = _BREAK.search(chunk)
            open_line += chunk[:found.start()] if found else chunk
            if found:
                break
        yield split_lines(bytes(open_line))
