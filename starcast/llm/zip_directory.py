"""Read a ZIP archive's central directory from the end of the file without scanning its members.

Record layouts follow the ZIP APPNOTE, with the ZIP64 extension for large files and entry counts.
"""

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

# Signature and struct layout for each record type; "x" skips an unused byte.
_END = b"PK\x05\x06", struct.Struct("<4s6xHIIH")
_ZIP64_LOCATOR = b"PK\x06\x07", struct.Struct("<4s4xQ4x")
_ZIP64_END = b"PK\x06\x06", struct.Struct("<4s28xQQQ")
_ENTRY = b"PK\x01\x02", struct.Struct("<4s4xHH8xIIHHH8xI")
_LOCAL_HEADER = b"PK\x03\x04", struct.Struct("<4s22xHH")
_ZIP64_EXTRA = 0x0001
_ZIP64_SENTINEL = 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 0x0001, 0x0800
_MAX_COMMENT_BYTES = 0xFFFF

_READ_BYTES = 1 << 20


class Member(NamedTuple):
    """A file in the archive. ``size`` is its compressed size in bytes."""

    name: str
    method: int
    size: int
    header_offset: int


def members(file: pa.NativeFile) -> list[Member]:
    """List the central directory entries. Corrupt or encrypted archives raise ``ValueError``."""
    count, size, offset = _directory_extent(file)
    directory = file.read_at(size, offset)
    entries, pos = [], 0
    for _ in range(count):
        fields = _unpack(_ENTRY, directory, pos)
        (
            flags,
            method,
            compress_size,
            file_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = fields
        name_pos = pos + _ENTRY[1].size
        extra_pos = name_pos + name_size
        name = directory[name_pos:extra_pos].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"member {name} is encrypted")
        extra = directory[extra_pos : extra_pos + extra_size]
        _, compress_size, header_offset = _apply_zip64_extra(
            [file_size, compress_size, header_offset], extra
        )
        entries.append(Member(name, method, compress_size, header_offset))
        pos = extra_pos + extra_size + comment_size
    return entries


def data_offset(file: pa.NativeFile, member: Member) -> int:
    """Return the offset of a member's data.

    Reads the local header, since its length may differ from the central directory entry's.
    """
    header = file.read_at(_LOCAL_HEADER[1].size, member.header_offset)
    return member.header_offset + len(header) + sum(_unpack(_LOCAL_HEADER, header))


def read_member(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Stream the uncompressed bytes of a stored or deflated member in bounded chunks."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"member {member.name} has the unknown compression {member.method}"
        )
    start = data_offset(file, member)
    chunks = (
        file.read_at(min(_READ_BYTES, member.size - offset), start + offset)
        for offset in range(0, member.size, _READ_BYTES)
    )
    return chunks if member.method == STORED else inflate(chunks, -zlib.MAX_WBITS)


def inflate(chunks: Iterator[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams in bounded chunks."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk, _READ_BYTES)
            if decompressor.eof:
                chunk = decompressor.unused_data
                decompressor = zlib.decompressobj(window_bits)
            else:
                chunk = decompressor.unconsumed_tail
    yield decompressor.flush()


def _directory_extent(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and offset."""
    signature, layout = _END
    file_size = file.size()
    tail_size = min(
        file_size, _ZIP64_LOCATOR[1].size + layout.size + _MAX_COMMENT_BYTES
    )
    tail = file.read_at(tail_size, file_size - tail_size)
    # The archive comment may contain the signature, so find the record whose comment ends at EOF.
    pos = tail.rfind(signature, 0, max(0, len(tail) - layout.size + len(signature)))
    while pos >= 0 and pos + layout.size + _unpack(_END, tail, pos)[-1] != len(tail):
        pos = tail.rfind(signature, 0, pos)
    if pos < 0:
        raise ValueError("no ZIP directory found")
    locator_pos = pos - _ZIP64_LOCATOR[1].size
    if locator_pos >= 0 and tail.startswith(_ZIP64_LOCATOR[0], locator_pos):
        (offset,) = _unpack(_ZIP64_LOCATOR, tail, locator_pos)
        return _unpack(_ZIP64_END, file.read_at(_ZIP64_END[1].size, offset))
    return _unpack(_END, tail, pos)[:3]


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels with the values from the ZIP64 extra field, in order."""
    if _ZIP64_SENTINEL not in values:
        return values
    pos = 0
    while pos + 4 <= len(extra):
        header_id, size = struct.unpack_from("<HH", extra, pos)
        if header_id == _ZIP64_EXTRA:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_ZIP64_SENTINEL)}Q", extra, pos + 4)
            )
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        pos += 4 + size
    raise ValueError("a ZIP64 field is missing")


def _unpack(record: tuple[bytes, struct.Struct], data: bytes, offset: int = 0) -> tuple:
    signature, layout = record
    if len(data) < offset + layout.size or not data.startswith(signature, offset):
        raise ValueError(f"no ZIP record {signature!r} where one is announced")
    return layout.unpack_from(data, offset)[1:]
