"""Sorted hash arrays in files that tasks write once and other tasks memory-map."""

from __future__ import annotations

import os
import tempfile
import uuid

import numpy as np
from pyarrow import fs


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or URI."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


def write_array(folder: str, name: str, values: np.ndarray) -> None:
    """Write an array under a name; a repeated task replaces the file by an equal one as a whole."""
    store, path = _store(folder)
    store.create_dir(path, recursive=True)
    part = f"{path}/.{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(part) as out:
        out.write(np.ascontiguousarray(values).data.cast("B") if len(values) else b"")
    store.move(part, f"{path}/{name}")


def read_array(folder: str, name: str, kind: str) -> np.ndarray:
    """A small array as a whole; an empty one if there is none of this name."""
    store, path = _store(folder)
    if store.get_file_info(f"{path}/{name}").size in (0, None):
        return np.zeros(0, kind)
    with store.open_input_stream(f"{path}/{name}") as source:
        return np.frombuffer(source.read(), kind)


class ArrayFolder:
    """Memory-mapped arrays of a folder; those in a remote store are fetched once per worker."""

    def __init__(self, folder: str):
        self.folder, self.open_arrays = folder, {}

    def get(self, name: str, kind: str) -> np.ndarray:
        if name not in self.open_arrays:
            store, path = _store(self.folder)
            if store.get_file_info(f"{path}/{name}").size in (0, None):
                self.open_arrays[name] = np.zeros(0, kind)
            elif isinstance(store, fs.LocalFileSystem):
                self.open_arrays[name] = np.memmap(f"{path}/{name}", kind, "r")
            else:
                # The unnamed file goes when the worker ends.
                local = tempfile.TemporaryFile()
                with store.open_input_stream(f"{path}/{name}") as source:
                    while block := source.read(1 << 24):
                        local.write(block)
                local.flush()
                os.fsync(local.fileno())
                self.open_arrays[name] = np.memmap(local, kind, "r")
        return self.open_arrays[name]
