"""Plain files in the shared work folder, opened by executors through Arrow's file systems."""

from __future__ import annotations

import json
import tempfile

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem


def open_file(path: str, mode: str = "r") -> pa.NativeFile:
    """Open a local path or a URI (file, hdfs, s3, gs) to read at any place ("r") or to write a new file ("w")."""
    system, inner = FileSystem.from_uri(path)
    if mode == "r":
        return system.open_input_file(inner)
    system.create_dir(inner.rpartition("/")[0], recursive=True)
    return system.open_output_stream(inner, compression=None)


def write_arrays(path: str, arrays: dict[str, np.ndarray]) -> None:
    """One file with several numpy arrays, each at a multiple of eight bytes; names and places stand at the end."""
    places, at = {}, 0
    with open_file(path, "w") as file:
        for name, values in arrays.items():
            data = values.tobytes()
            places[name] = (values.dtype.str, at, len(values))
            at += file.write(data + bytes(-len(data) % 8))
        names = json.dumps(places).encode()
        file.write(names + len(names).to_bytes(8, "little"))


def map_arrays(path: str) -> dict[str, np.ndarray]:
    """The arrays of a file, mapped into memory: pages are read when touched and given back when memory is short.

    A file in a store that cannot be mapped is first copied to an unnamed temporary file, which goes with its last use.
    """
    system, inner = FileSystem.from_uri(path)
    if isinstance(system, LocalFileSystem):
        data = np.memmap(inner, np.uint8, "r")
    else:
        with tempfile.TemporaryFile() as copy, system.open_input_stream(inner) as file:
            while part := file.read(1 << 24):
                copy.write(part)
            copy.flush()
            data = np.memmap(copy, np.uint8, "r")
    size = int.from_bytes(data[-8:].tobytes(), "little")
    places = json.loads(data[-8 - size : -8].tobytes())
    return {name: np.frombuffer(data, kind, count, at) for name, (kind, at, count) in places.items()}
