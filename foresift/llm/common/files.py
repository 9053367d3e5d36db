"""Binary file I/O on shared storage for Spark tasks.

An array file is an 8-byte signature, the length of a JSON header as a little-endian 64-bit integer, the header (a
list of ``[name, NumPy dtype, count]``), and then the arrays. Every section is padded to a multiple of 8 bytes.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem, SubTreeFileSystem

from foresift.sources.storage import arrow_path


def write_arrays(
    folder: str, name: str, signature: bytes, arrays: Mapping[str, np.ndarray]
) -> str:
    """Write an array file and return its filename: ``name`` with a random suffix before the extension.

    The suffix prevents collisions between task attempts. Readers get filenames from a table committed by Spark, so
    they never see files orphaned by failed attempts.
    """
    stem, _, extension = name.rpartition(".")
    name = f"{stem}-{uuid.uuid4().hex[:12]}.{extension}"
    header = json.dumps(
        [[key, array.dtype.str, array.size] for key, array in arrays.items()]
    ).encode()
    fs, path = arrow_path(folder)
    fs.create_dir(path)
    with fs.open_output_stream(f"{path}/{name}", compression=None) as sink:
        for section in (
            signature,
            len(header).to_bytes(8, "little"),
            header,
            *arrays.values(),
        ):
            bytes_written = sink.write(
                section if isinstance(section, bytes) else section.tobytes()
            )
            sink.write(bytes(-bytes_written % 8))
    return name


def map_arrays(folder: str, name: str, signature: bytes) -> dict[str, np.ndarray]:
    """Return read-only views of a file's arrays. Local files are memory-mapped; others are read into one buffer."""
    fs, path = arrow_path(f"{folder}/{name}")
    with (
        pa.memory_map(path)
        if isinstance(fs, LocalFileSystem)
        else fs.open_input_file(path)
    ) as source:
        content = np.frombuffer(source.read_buffer(), np.uint8)
    if content[:8].tobytes() != signature:
        raise ValueError(f"{path} does not start with {signature!r}")
    offset = 16 + int.from_bytes(content[8:16].tobytes(), "little")
    arrays = {}
    for key, dtype, count in json.loads(content[16:offset].tobytes()):
        offset += -offset % 8
        arrays[key] = np.frombuffer(content, dtype, count, offset)
        offset += arrays[key].nbytes
    return arrays


@contextmanager
def scratch_folder(parent: str) -> Iterator[FileSystem]:
    """Create a temporary directory under ``parent`` for one task attempt and delete it on exit."""
    fs, path = arrow_path(f"{parent}/task-{uuid.uuid4().hex}")
    fs.create_dir(path)
    try:
        yield SubTreeFileSystem(path, fs)
    finally:
        fs.delete_dir(path)
