"""Find record boundaries in a block from the middle of a text file. Runs on executors.

A block may start inside a quoted cell or a JSON string, which cannot be determined from the block alone. Each *dialect*
therefore lists its possible parser states as `openings`, prefixes that put the parser in each state, and the block is
scanned once per prefix. A dialect also frames a range of complete records as a standalone file, which is valid if and
only if that range of the original file is.
"""

import re
from codecs import BOM_UTF8
from typing import NamedTuple, Protocol

import numpy as np

from hearthmill.sources.file_formats import DELIMITERS
from hearthmill.sources.storage import StoredFile

# Records longer than this are not read, since a single task would have to hold them in memory.
MAX_SPLIT_BYTES = 256 << 20


class ScanTransition(NamedTuple):
    """The parser state change from a scan. `border` is the offset after the first separator at minimum depth."""

    end_state: int
    border: int | None
    border_depth: int = 0
    end_depth: int = 0


class Dialect(Protocol):
    openings: tuple[bytes, ...]
    record_depth: int

    def scan(self, text: bytes) -> ScanTransition: ...

    def framed(
        self, file: StoredFile, start: int, stop: int, is_last: bool
    ) -> bytes: ...


class DelimitedDialect:
    """Delimited text, with three parser states: where a quote would open a cell, in unquoted text, or inside quotes."""

    openings, record_depth = (b"", b"x", b'"'), 0

    def __init__(self, delimiter: str, cr_ends_records: bool = False):
        terminators = r"\r\n" if cr_ends_records else r"\n"
        unquoted = f"[^{delimiter}{terminators}]"
        # Match a complete quoted cell, or a quote inside unquoted text, where it is a literal character.
        quoting = f'(?<!{unquoted})"(?:[^"]++|"")*+"|(?<={unquoted})"'
        record = f'(?:[^"{terminators}]++|{quoting})*+[{terminators}]'
        self._closed = re.compile(f'(?:[^"]++|{quoting})*+'.encode())
        self._record = re.compile(record.encode())
        self._header = re.compile(rf"(?:\r?[{terminators}])*+{record}".encode())

    def scan(self, text: bytes) -> ScanTransition:
        # An appended quote opens a cell, is a literal, or closes a cell. Telling the last two apart takes a second scan.
        if not self._closed.fullmatch(text + b'"'):
            end_state = 0
        else:
            end_state = 1 if self._closed.fullmatch(text) else 2
        record_match = self._record.match(text)
        return ScanTransition(end_state, record_match and record_match.end())

    def framed(self, file: StoredFile, start: int, stop: int, is_last: bool) -> bytes:
        header = self._read_header(file)
        return header + file.between(max(start, len(header)), stop)

    def _read_header(self, file: StoredFile) -> bytes:
        """Read the file up to the end of its first non-empty record."""
        read_size = 1 << 14
        while read_size <= MAX_SPLIT_BYTES:
            prefix = file.between(0, read_size)
            bom = BOM_UTF8 if prefix.startswith(BOM_UTF8) else b""
            if header_match := self._header.match(prefix[len(bom) :]):
                return bom + header_match[0]
            if len(prefix) < read_size:
                return prefix
            read_size *= 4
        raise ValueError(f"no header ends within {MAX_SPLIT_BYTES:,} bytes")


class JsonLinesDialect:
    openings, record_depth = (b"",), 0

    def scan(self, text: bytes) -> ScanTransition:
        return ScanTransition(0, text.find(b"\n") + 1 or None)

    def framed(self, file: StoredFile, start: int, stop: int, is_last: bool) -> bytes:
        # Prepend a newline so that a BOM at the start of a later split is rejected, as it would be mid-file.
        return b"\n" * (start > 0) + file.between(start, stop)


class JsonArrayDialect:
    """A JSON array, with three parser states: outside a string, inside a string, or just after a backslash.

    Records end at commas at nesting depth 1. Valid splits always combine into a valid document, so it does not matter
    where a malformed document is split.
    """

    openings, record_depth = (b"", b'"', b'"\\'), 1

    _MARKS = bytes(byte in b'",[]{}' for byte in range(256))
    _EMPTY = re.compile(rb"(?:%b)?\s*\[\s*\]\s*" % BOM_UTF8)

    def scan(self, text: bytes) -> ScanTransition:
        unescaped = text.replace(b"\\\\", b"  ").replace(b'\\"', b"  ")
        offsets = np.flatnonzero(np.frombuffer(unescaped.translate(self._MARKS), bool))
        tokens = np.frombuffer(unescaped, np.uint8)[offsets]
        in_string = np.logical_xor.accumulate(tokens == ord('"'))
        end_state = 1 + unescaped.endswith(b"\\") if in_string[-1:].any() else 0

        offsets = offsets[~in_string]
        tokens = tokens[~in_string]
        depth_deltas = np.isin(tokens, list(b"[{")).astype(np.int8) - np.isin(
            tokens, list(b"]}")
        )
        commas = np.flatnonzero(tokens == ord(","))
        if not len(commas):
            return ScanTransition(end_state, None, 0, int(depth_deltas.sum()))
        depths = np.cumsum(depth_deltas, dtype=np.int32)[commas]
        return ScanTransition(
            end_state,
            int(offsets[commas[depths.argmin()]]) + 1,
            int(depths.min()),
            int(depth_deltas.sum()),
        )

    def framed(self, file: StoredFile, start: int, stop: int, is_last: bool) -> bytes:
        records = file.between(start, stop)
        document = b"[" * (start > 0) + (records if is_last else records[:-1] + b"]")
        if self._EMPTY.fullmatch(document):
            raise ValueError("a comma lacks a record on one side")
        return document


DIALECTS: dict[str, Dialect] = {
    **{name: DelimitedDialect(delimiter) for name, delimiter in DELIMITERS.items()},
    "json": JsonArrayDialect(),
    "jsonl": JsonLinesDialect(),
}


def passages(dialect: Dialect, block: bytes, start: int) -> list[ScanTransition]:
    """Return the block's transition from each possible start state, with record boundaries as file offsets."""
    stop = start + len(block)
    content = block if start else block.removeprefix(BOM_UTF8)

    def scan_with_prefix(prefix: bytes) -> ScanTransition:
        transition = dialect.scan(prefix + content)
        return transition._replace(
            border=transition.border
            and transition.border - len(prefix) - len(content) + stop
        )

    return [scan_with_prefix(prefix) for prefix in dialect.openings]
