"""Serialize and parse WARC records (ISO 28500), either uncompressed or as one gzip member per record."""

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

READ_AHEAD_BYTES = 1 << 20
INITIAL_HEADER_READ_BYTES = 1 << 10

_BLANK_LINE = b"\r\n\r\n"
_PLAIN_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_HEADER_PATTERN = re.compile(
    rb"WARC/1\.[01]\r\n((?:[\w-]+:[^\r\n]*\r\n(?:[ \t][^\r\n]*\r\n)*+)++)\r\n"
)
_PARTIAL_HEADER_PATTERN = re.compile(
    rb"WARC/1\.[01]\r\n(?:(?:[\w-]+:|[ \t])[^\r\n]*+\r\n)*+[^\r\n]*+\r?"
)
_CONTENT_LENGTH_PATTERN = re.compile(rb"(?im)^Content-Length:[ \t]*(\d{1,18})[ \t]*\r$")
_GZIP = 16 + zlib.MAX_WBITS


class Record(NamedTuple):
    """A record's header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes


def format_record(
    fields: Mapping[str, object], block: bytes, compress: bool = False
) -> bytes:
    """Serialize a record, omitting ``fields`` that are None. Field values must not contain line breaks."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
    record = b"".join([header, block, _BLANK_LINE])
    return zlib.compress(record, 1, _GZIP) if compress else record


def _is_partial_header(raw: bytes) -> bool:
    """Return whether ``raw`` is an incomplete WARC header."""
    return _PARTIAL_HEADER_PATTERN.fullmatch(raw) is not None


class ArchiveSplit:
    """Reader for the byte range ``[start, end)`` of an archive. Records starting in it may end anywhere in the file."""

    def __init__(
        self, file: pa.NativeFile, start: int, end: int, compressed: bool
    ) -> None:
        self.file = file
        self.start = start
        self.end = end
        self.compressed = compressed
        self.size = file.size()
        self.data = file.read_at(min(end + READ_AHEAD_BYTES, self.size) - start, start)

    def magic_offsets(self) -> Iterator[int]:
        """Yield every offset where a record's magic bytes occur. Some may be false positives inside payloads."""
        magic = _GZIP_MAGIC if self.compressed else _PLAIN_MAGIC
        position = -1
        while (
            position := self.data.find(
                magic, position + 1, self.end - self.start + len(magic) - 1
            )
        ) >= 0:
            yield self.start + position

    def successor(self, offset: int) -> int | None:
        """Return the offset of the next record, or None if no well-formed record starts at ``offset``."""
        if self.compressed:
            return self._inflate(offset, keep=False)[1]
        raw = self._read(offset, INITIAL_HEADER_READ_BYTES)
        while (
            not (header := _HEADER_PATTERN.match(raw))
            and offset + len(raw) < self.size
            and _is_partial_header(raw)
        ):
            raw = self._read(offset, 4 * len(raw))
        if not (length_match := header and _CONTENT_LENGTH_PATTERN.search(header[1])):
            return None
        end = offset + header.end() + int(length_match[1])
        return (
            end + len(_BLANK_LINE)
            if self._read(end, len(_BLANK_LINE)) == _BLANK_LINE
            else None
        )

    def record(self, offset: int, successor: int) -> Record:
        """Parse the record that starts at ``offset`` and ends at ``successor``."""
        raw = (
            self._inflate(offset, keep=True)[0]
            if self.compressed
            else self._read(offset, successor - offset)
        )
        header = _HEADER_PATTERN.match(raw)
        lines = (
            header[1]
            .decode(errors="replace")
            .replace("\r\n ", " ")
            .replace("\r\n\t", " ")
            .split("\r\n")[:-1]
        )
        fields = {
            name.lower(): value.strip(" \t")
            for name, value in (line.split(":", 1) for line in lines)
        }
        return Record(fields, raw[header.end() : -len(_BLANK_LINE)])

    def _read(self, offset: int, count: int) -> bytes:
        if offset + count <= self.start + len(self.data):
            return self.data[offset - self.start : offset - self.start + count]
        return (
            self.file.read_at(min(count, self.size - offset), offset)
            if offset < self.size
            else b""
        )

    def _inflate(self, offset: int, keep: bool) -> tuple[bytes, int | None]:
        """Decompress the gzip member at ``offset`` and return its contents and end offset.

        The end offset is None unless the member holds exactly one record. If ``keep`` is False, only a prefix long
        enough to parse the header is returned.
        """
        decompressor = zlib.decompressobj(_GZIP)
        chunks = []
        size = 0
        buffer_limit = INITIAL_HEADER_READ_BYTES
        while not decompressor.eof and (
            compressed_chunk := self._read(offset, 1 << 12)
        ):
            offset += len(compressed_chunk)
            try:
                chunk = decompressor.decompress(compressed_chunk)
            except zlib.error:
                return b"", None
            if keep or size < buffer_limit:
                chunks.append(chunk)
            if (
                not keep
                and size < buffer_limit <= size + len(chunk)
                and _is_partial_header(b"".join(chunks))
            ):
                buffer_limit = 4 * (size + len(chunk))
            size += len(chunk)
        raw = b"".join(chunks)
        length_match = (
            decompressor.eof
            and (header := _HEADER_PATTERN.match(raw))
            and _CONTENT_LENGTH_PATTERN.search(header[1])
        )
        is_record = (
            length_match
            and header.end() + int(length_match[1]) + len(_BLANK_LINE) == size
        )
        return raw, offset - len(decompressor.unused_data) if is_record else None
