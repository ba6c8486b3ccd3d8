"""Read multi-member gzip files, resuming at the next member after a corrupt one."""

import io
import zlib
from collections.abc import Iterator
from typing import BinaryIO

# The gzip magic number followed by the only defined compression method (deflate).
GZIP_MAGIC = b"\x1f\x8b\x08"

# A chunk decompresses to at most about 1000 times its size.
_CHUNK_BYTES = 2**14


class GzipSegment(io.RawIOBase):
    """A stream of decompressed members from the current position to EOF or the next corruption.

    A member's final chunk is emitted only after its checksum is verified, so a corrupt member is
    never returned in full. ``member_start`` is the offset of the most recently started member.
    """

    def __init__(self, file: BinaryIO):
        self.is_damaged = False
        self.member_start = file.tell()
        self._pieces = filter(None, self._inflate(file))
        self._piece = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if bytes_read := self._piece.readinto(buffer):
            return bytes_read
        self._piece = io.BytesIO(next(self._pieces, b""))
        return self._piece.readinto(buffer)

    def _inflate(self, file: BinaryIO) -> Iterator[bytes]:
        decompressor, compressed, pending = None, b"", b""
        while compressed := compressed or file.read(_CHUNK_BYTES):
            if decompressor is None:
                if not (compressed := compressed.lstrip(b"\0")):
                    continue
                decompressor = zlib.decompressobj(zlib.MAX_WBITS + 16)
                self.member_start = file.tell() - len(compressed)
            try:
                pending += decompressor.decompress(compressed)
            except zlib.error:
                break
            compressed = decompressor.unused_data
            flush_size = (
                len(pending)
                if decompressor.eof
                else max(len(pending) - _CHUNK_BYTES, 0)
            )
            yield pending[:flush_size]
            decompressor = None if decompressor.eof else decompressor
            pending = pending[flush_size:]
        self.is_damaged = decompressor is not None


def iter_intact_segments(file: BinaryIO) -> Iterator[GzipSegment]:
    """Yield the readable segments of a seekable file. Consume each one fully before advancing."""
    while True:
        yield (segment := GzipSegment(file))
        if not segment.is_damaged or not _seek_member(file, segment.member_start + 1):
            return


def _seek_member(file: BinaryIO, offset: int) -> bool:
    """Seek to the first member at or after ``offset`` and return whether one was found."""
    while True:
        file.seek(offset)
        chunk = file.read(_CHUNK_BYTES + len(GZIP_MAGIC) - 1)
        if GZIP_MAGIC in chunk:
            file.seek(offset + chunk.index(GZIP_MAGIC))
            return True
        if len(chunk) <= _CHUNK_BYTES:
            return False
        offset += _CHUNK_BYTES
