"""Seekable, bounded-memory reader for gzip members that may be truncated or corrupt."""

import io
import zlib
from dataclasses import dataclass
from typing import BinaryIO

from starsift.session import register_pickle_by_value

register_pickle_by_value(__name__)

CHUNK_BYTES = 1 << 14
# Members larger than this are decompressed again on read instead of being cached in memory.
HELD_BYTES = 16 << 20

_BOOKMARK_BYTES = 4 << 20
_BOOKMARKS = 256


@dataclass(frozen=True)
class Member:
    """A gzip member that spans bytes `start` to `end` of a file and decompresses to `size` bytes.

    `damage` is the error message for a truncated or corrupt member, and None otherwise.
    """

    file: BinaryIO
    start: int
    end: int
    size: int
    damage: str | None
    held: bytes | None = None

    @classmethod
    def at(cls, file: BinaryIO, start: int) -> "Member":
        """Decompress from `start` to the end of the member or the first invalid byte."""
        member = cls._inflate(file, start, bytewise_from=None)
        # Recovering the valid prefix of a failed chunk requires feeding it one byte at a time.
        return (
            cls._inflate(file, start, bytewise_from=member.end)
            if member.damage
            else member
        )

    def content(self) -> BinaryIO:
        """Return the decompressed bytes as a seekable file object."""
        if self.held is not None:
            return io.BytesIO(self.held)
        return io.BufferedReader(self._stream(), 4 * CHUNK_BYTES)

    def place_of(self, position: int) -> int:
        """Return the file offset reached by decompressing the content up to `position`."""
        stream = self._stream()
        stream.seek(position)
        return self.start + stream.consumed

    def _stream(self) -> "_Inflating":
        return _Inflating(FileSlice(self.file, self.start, self.end), self.size)

    @classmethod
    def _inflate(
        cls, file: BinaryIO, start: int, bytewise_from: int | None
    ) -> "Member":
        file.seek(start)
        inflater = zlib.decompressobj(wbits=31)
        cached_chunks = []
        size = 0
        end = start
        error = None
        while not (inflater.eof or error):
            chunk = file.read(
                CHUNK_BYTES if bytewise_from is None or end < bytewise_from else 1
            )
            try:
                inflated = inflater.decompress(chunk)
            except zlib.error:
                error = "corrupt gzip member"
            else:
                error = None if chunk else "gzip member cut off"
                size, end = size + len(inflated), end + len(chunk) - len(
                    inflater.unused_data
                )
                cached_chunks += [inflated] * (size <= HELD_BYTES)
        return cls(
            file,
            start,
            end,
            size,
            error,
            b"".join(cached_chunks) if size <= HELD_BYTES else None,
        )


class _SeekableInput(io.RawIOBase):
    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True


class FileSlice(_SeekableInput):
    """A file-like view of a byte range in a seekable file."""

    def __init__(self, file: BinaryIO, start: int, end: int):
        self._file = file
        self._start = start
        self._size = end - start
        self._position = 0

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = offset + (0, self._position, self._size)[whence]
        return self._position

    def readinto(self, buffer) -> int:
        self._file.seek(self._start + self._position)
        data = self._file.read(min(len(buffer), self._size - self._position))
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)


class _Inflating(_SeekableInput):
    """A seekable decompression stream.

    Backward seeks resume from a checkpoint, so corrupt records don't each cost a full pass.
    """

    def __init__(self, compressed: BinaryIO, size: int):
        self._compressed, self._size = compressed, size
        self._position = 0
        self.consumed = 0
        self._inflater = zlib.decompressobj(wbits=31)
        self._bookmarks = [(0, 0, self._inflater.copy())]

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        target = offset + (0, self._position, self._size)[whence]
        if target < self._position:
            checkpoint = next(
                entry for entry in reversed(self._bookmarks) if entry[0] <= target
            )
            self._position, self.consumed, self._inflater = (
                *checkpoint[:2],
                checkpoint[2].copy(),
            )
        while self._position < min(target, self._size):
            self._next(min(target - self._position, _BOOKMARK_BYTES))
        return self._position

    def readinto(self, buffer) -> int:
        data = self._next(len(buffer))
        buffer[: len(data)] = data
        return len(data)

    def _next(self, most: int) -> bytes:
        data = b""
        while not data and self._position < self._size:
            self._compressed.seek(self.consumed)
            chunk = self._compressed.read(CHUNK_BYTES)
            data = self._inflater.decompress(chunk, most)
            if not (chunk or data):
                raise EOFError("a file changed while it was being read")
            self.consumed += len(chunk) - len(self._inflater.unconsumed_tail)
        self._position += len(data)
        if self._position >= self._bookmarks[-1][0] + _BOOKMARK_BYTES:
            self._bookmarks.append(
                (self._position, self.consumed, self._inflater.copy())
            )
        if len(self._bookmarks) > _BOOKMARKS:
            del self._bookmarks[1 : _BOOKMARKS // 2 : 2]
        return data
