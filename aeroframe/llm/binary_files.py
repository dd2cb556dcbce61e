"""Flat binary number files in a shared folder, local or remote."""

from __future__ import annotations

import numpy as np
from pyarrow import fs


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system behind a path or URI, and the path within it; Spark's name for S3, s3a, is understood."""
    if path.startswith("s3a://"):
        path = "s3" + path[3:]
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


def write_numbers(path: str, values: np.ndarray) -> None:
    """Writes an array to a new file, with its folder if that is missing."""
    store, name = open_store(path)
    store.create_dir(name.rpartition("/")[0], recursive=True)
    with store.open_output_stream(name) as file:
        file.write(values.tobytes())


def open_numbers(path: str, kind: str) -> np.ndarray:
    """A file as an array: mapped into memory where the folder is mounted, read whole from a remote store."""
    store, name = open_store(path)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(name, dtype=kind, mode="r") if store.get_file_info(name).size else np.zeros(0, kind)
    with store.open_input_file(name) as file:
        return np.frombuffer(file.read(), dtype=kind)
