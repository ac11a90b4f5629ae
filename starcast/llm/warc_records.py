"""Serialize and parse single WARC 1.1 records (ISO 28500), and build their index keys."""

import re
import zlib
from collections.abc import Mapping
from typing import NamedTuple

GZIP_WINDOW = 16 + zlib.MAX_WBITS

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_URL_PATTERN = re.compile(r"(?:[a-z][a-z0-9+.-]*://)?(?:www\d*\.)?([^/?#]*)([^#]*)")


class Record(NamedTuple):
    """A parsed record: WARC fields keyed by lower-case name, optional HTTP header, and payload."""

    fields: dict[str, str]
    http_header: bytes | None
    payload: bytes


def serialize(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as a standalone gzip member, omitting fields whose value is ``None``."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    compressor = zlib.compressobj(level, wbits=GZIP_WINDOW)
    return (
        compressor.compress(b"".join([header, _BLANK_LINE, block, _BLANK_LINE]))
        + compressor.flush()
    )


def parse(data: bytes) -> Record:
    """Parse one uncompressed or gzipped record. Raises ``ValueError`` if it is malformed."""
    try:
        record = zlib.decompress(data, GZIP_WINDOW) if data[:2] == _GZIP_MAGIC else data
    except zlib.error as error:
        raise ValueError(f"damaged gzip member: {error}") from error
    header, separator, body = record.partition(_BLANK_LINE)
    if not separator or not header.startswith(b"WARC/"):
        raise ValueError("no WARC record")
    unfolded = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace"))
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    fields = {name.lower(): value.strip(" \t") for name, _, value in pairs}
    content_length = int(fields.get("content-length", -1))
    if not 0 <= content_length <= len(body):
        raise ValueError("WARC record without its whole content")
    if not fields.get("content-type", "").startswith("application/http"):
        return Record(fields, None, body[:content_length])
    http_header, _, payload = body[:content_length].partition(_BLANK_LINE)
    return Record(fields, http_header, payload)


def escape_url(url: str) -> str:
    """Percent-encode spaces and control characters that would break a header line."""
    return re.sub(r"[\x00-\x20\x7f]", lambda match: f"%{ord(match[0]):02X}", url)


def index_key(url: str) -> str:
    """Return a SURT-style key, with the host reversed so that a site's pages sort together."""
    host, path_and_query = _URL_PATTERN.match(url.lower()).groups()
    return f"{','.join(reversed(host.split('.')))}){path_and_query or '/'}"
