"""Files of a shared folder as tasks open them, wherever Spark names that folder."""

from __future__ import annotations

import pyarrow as pa
from pyarrow import fs


def _located(location: str) -> tuple[fs.FileSystem, str]:
    scheme, colon, rest = location.partition(":")
    if not colon or "/" in scheme:
        return fs.LocalFileSystem(), location
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"{scheme.replace('s3a', 's3')}:{rest}")


def create(location: str) -> pa.NativeFile:
    """A new file to write to; its folder is made if it is missing."""
    system, path = _located(location)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return system.open_output_stream(path)


def opened(location: str) -> pa.NativeFile:
    """An existing file, to be read from any place."""
    system, path = _located(location)
    return system.open_input_file(path)
