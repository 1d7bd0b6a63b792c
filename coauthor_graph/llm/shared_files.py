"""Arrays in the cluster's shared folder, memory-mapped by the workers."""

from __future__ import annotations

import io
import os
import tempfile
import uuid
from functools import cached_property, lru_cache

import numpy as np
import pyarrow.fs


class ArrayFolder:
    """NumPy arrays by name in a folder that all executors reach (a path or URL)."""

    def __init__(self, url: str):
        self.url = url

    def __getstate__(self) -> dict:
        return {"url": self.url}

    @cached_property
    def place(self) -> tuple[pyarrow.fs.FileSystem, str]:
        if self.url.startswith("file:") or "://" not in self.url:
            return pyarrow.fs.LocalFileSystem(), "/" + self.url.removeprefix("file:").lstrip("/")
        return pyarrow.fs.FileSystem.from_uri(self.url)

    def save(self, name: str, array: np.ndarray) -> None:
        """Write an array in one piece, so that readers and repeated tasks never see half of it."""
        array = np.ascontiguousarray(array)
        fs, folder = self.place
        fs.create_dir(folder, recursive=True)
        part = f"{folder}/.{name}-{uuid.uuid4().hex}"
        with fs.open_output_stream(part) as out:
            np.lib.format.write_array_header_1_0(out, np.lib.format.header_data_from_array_1_0(array))
            out.write(array.data.cast("B") if array.size else b"")
        fs.move(part, f"{folder}/{name}.npy")

    def read(self, name: str) -> np.ndarray:
        """Read an array into memory, for one use."""
        fs, folder = self.place
        with fs.open_input_stream(f"{folder}/{name}.npy") as source:
            return np.load(io.BytesIO(source.read()))

    @lru_cache(None)
    def load(self, name: str) -> np.ndarray:
        """Map an array. From a store that isn't mounted, it is first copied to an unnamed local file."""
        fs, folder = self.place
        path = f"{folder}/{name}.npy"
        if isinstance(fs, pyarrow.fs.LocalFileSystem):
            return np.load(path, mmap_mode="r")
        own = tempfile.NamedTemporaryFile(delete=False)
        with own, fs.open_input_stream(path) as source:
            while piece := source.read(1 << 24):
                own.write(piece)
        try:
            return np.load(own.name, mmap_mode="r")
        finally:
            os.unlink(own.name)
