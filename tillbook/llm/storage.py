"""Direct file I/O from Spark tasks, for token shards, model shards and web archives.

Each task attempt writes to a unique file name, and a file is valid only once Spark commits its name
to a manifest table. Executor loss or speculative execution can therefore leave an orphan file, but
never a corrupt committed one.
"""

import json
import struct
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyarrow import fs

from tillbook.sources.files import resolve_arrow_path

_ALIGNMENT = 8
_TRAILER = struct.Struct("<Q8s")
_MAGIC = b"TILLARR1"


def create_file(uri: str) -> pa.NativeFile:
    file_system, path = resolve_arrow_path(uri)
    file_system.create_dir(path.rpartition("/")[0])
    return file_system.open_output_stream(path, compression=None, buffer_size=2**20)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random access, memory-mapping it if it is on a local or mounted path."""
    file_system, path = resolve_arrow_path(uri)
    if isinstance(file_system, fs.LocalFileSystem):
        return pa.memory_map(path)
    return file_system.open_input_file(path)


def append_arrays(file: pa.NativeFile, arrays: Mapping[str, np.ndarray]) -> None:
    """Append aligned arrays, then a footer with their JSON index, its length and magic bytes."""
    index = {}
    for name, array in arrays.items():
        file.write(bytes(-file.tell() % _ALIGNMENT))
        index[name] = [file.tell(), array.nbytes, array.dtype.str, array.shape]
        file.write(array.tobytes())
    index_json = json.dumps(index).encode()
    file.write(index_json + _TRAILER.pack(len(index_json), _MAGIC))


def read_arrays(file: pa.NativeFile) -> dict[str, np.ndarray]:
    """Read the arrays at the end of a file, as zero-copy views if it is memory-mapped."""
    index_end = file.size() - _TRAILER.size
    index_size, magic = _TRAILER.unpack(file.read_at(_TRAILER.size, index_end))
    if magic != _MAGIC:
        raise ValueError("the file is cut off or of another format")
    arrays = {}
    for name, (offset, size, dtype, shape) in json.loads(
        file.read_at(index_size, index_end - index_size)
    ).items():
        file.seek(offset)
        arrays[name] = np.frombuffer(file.read_buffer(size), dtype).reshape(shape)
    return arrays
