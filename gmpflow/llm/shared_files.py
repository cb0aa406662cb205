"""Files that tasks write to and read from a shared folder, on any store that Arrow opens."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyarrow import NativeFile, fs


def make_folder(folder: str) -> None:
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)


@contextmanager
def new_file(folder: str, name: str) -> Iterator[NativeFile]:
    """A file that appears under its name only when it is complete.

    A task that is run again, or twice at once, puts the same content in the same place.
    """
    store, path = fs.FileSystem.from_uri(folder)
    unfinished = f"{path}/.{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(unfinished) as file:
        yield file
    store.move(unfinished, f"{path}/{name}")


def list_files(folder: str, suffix: str) -> list[tuple[str, int]]:
    """Names and sizes of the complete files with this ending, by name."""
    store, path = fs.FileSystem.from_uri(folder)
    found = store.get_file_info(fs.FileSelector(path))
    return sorted((f.base_name, f.size) for f in found if f.base_name.endswith(suffix) and not f.base_name.startswith("."))


def open_file(folder: str, name: str) -> NativeFile:
    store, path = fs.FileSystem.from_uri(folder)
    return store.open_input_file(f"{path}/{name}")


def mapped_array(folder: str, name: str, dtype: np.dtype | str) -> np.ndarray:
    """The file as an array: memory-mapped on a mounted folder, read from any other store."""
    store, path = fs.FileSystem.from_uri(folder)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(f"{path}/{name}", dtype=dtype, mode="r")
    with store.open_input_file(f"{path}/{name}") as file:
        return np.frombuffer(file.read(), dtype=dtype)
