"""Streaming parser that reads the ``results`` array of an arbitrarily large export one record at a time.

Spark's JSON reader loads such a document as a single value. It also rejects a whole record that contains a very
long number or deep nesting, even in a field outside the schema, and it reformats numbers that are read as strings.
"""

import json
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple, TextIO

import pyarrow as pa

CHUNK_CHARACTERS = 1 << 18

# Array fields that some exports write as a scalar when there is only one element.
_MAY_BE_BARE = {"therapeutic_category"}

_SPACE = re.compile(r"[ \t\r\n]*")
# Within this many characters of a chunk boundary, a parse error or the end of a number may be due to truncation.
_CUT_MARGIN = 16


class ResultsMetadata(NamedTuple):
    """The index of ``results`` among a document's top-level keys (``place``) and its record count (``length``)."""

    place: int
    length: int


class _RawJson(str):
    """JSON text that is preserved verbatim, such as a numeric literal."""


def validate_document(stream: TextIO) -> ResultsMetadata:
    """Validate a whole document. Raises ``ValueError`` unless it is one object with a ``results`` array of objects."""
    reader, results = _JsonStreamReader(stream), None
    for key_index, key in enumerate(reader.keys()):
        object_count = reader.skip()
        if key == "results":
            results = (
                None
                if object_count is None
                else ResultsMetadata(key_index, object_count)
            )
    if reader.peek():
        raise ValueError("more text follows the document")
    if results is None:
        raise ValueError("it has no 'results' list of objects")
    return results


def read_results(stream: TextIO, results: ResultsMetadata) -> Iterator[dict]:
    """Yield the records of a document that has passed ``validate_document``. Numbers are preserved as strings."""
    reader = _JsonStreamReader(stream)
    for key_index, _ in enumerate(reader.keys()):
        if key_index == results.place:
            yield from (reader.value() for _ in reader.items("[", "]"))
            return
        reader.skip()


def make_converter(
    kind: pa.DataType, allow_scalar: bool = False
) -> Callable[[object], object]:
    """Build a function that coerces a JSON value to the Arrow type ``kind``, dropping keys not in the schema.

    Non-string values in string fields are serialized as JSON. Other type mismatches become null.
    """
    if pa.types.is_struct(kind):
        converters = [
            (field.name, make_converter(field.type, field.name in _MAY_BE_BARE))
            for field in kind
        ]
        return lambda value: (
            {name: fn(value.get(name)) for name, fn in converters}
            if type(value) is dict
            else None
        )
    if pa.types.is_list(kind):
        convert_item = make_converter(kind.value_type)

        def convert_list(value: object) -> list | None:
            if type(value) is list:
                return [convert_item(item) for item in value]
            return [convert_item(value)] if allow_scalar and value is not None else None

        return convert_list
    if pa.types.is_boolean(kind):
        return lambda value: value if type(value) is bool else None
    return _encode_utf8


def _encode_utf8(value: object) -> bytes | None:
    """Encode a value as UTF-8. Unpaired surrogates from JSON escapes cannot be encoded and become ``?``."""
    if value is None:
        return None
    return (value if isinstance(value, str) else _serialize_json(value)).encode(
        errors="replace"
    )


def _serialize_json(value: object) -> str:
    """Serialize a value as compact JSON, using an explicit stack to avoid the recursion limit on deep nesting."""
    parts, stack = [], [value]
    while stack:
        value = stack.pop()
        if isinstance(value, dict | list):
            is_object = isinstance(value, dict)
            members = (
                [[key, _RawJson(":"), value[key]] for key in value]
                if is_object
                else [[item] for item in value]
            )
            tokens = [
                token for member in members for token in (_RawJson(","), *member)
            ][1:]
            parts.append("{" if is_object else "[")
            stack += [_RawJson("}" if is_object else "]"), *reversed(tokens)]
        else:
            parts.append(
                value
                if isinstance(value, _RawJson)
                else json.dumps(value, ensure_ascii=False)
            )
    return "".join(parts)


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


class _JsonStreamReader:
    """Incremental JSON reader that buffers only the current chunk or the value being decoded."""

    def __init__(self, stream: TextIO):
        self._stream, self._text, self._at = stream, "", 0
        self._decoder = json.JSONDecoder(
            parse_int=_RawJson, parse_float=_RawJson, parse_constant=_reject_constant
        )

    def _read_on(self) -> bool:
        chunk = self._stream.read(max(CHUNK_CHARACTERS, len(self._text) - self._at))
        if chunk:
            self._text, self._at = self._text[self._at :] + chunk, 0
        return bool(chunk)

    def peek(self) -> str:
        """Return the next non-whitespace character without consuming it, or an empty string at EOF."""
        while True:
            self._at = _SPACE.match(self._text, self._at).end()
            if self._at < len(self._text) or not self._read_on():
                return self._text[self._at : self._at + 1]

    def expect(self, token: str) -> None:
        if self.peek() != token:
            raise ValueError(
                f"expected {token!r} but found {self.peek() or 'the end'!r}"
            )
        self._at += 1

    def value(self) -> object:
        self.peek()
        while True:
            margin_start = len(self._text) - _CUT_MARGIN
            try:
                value, end = self._decoder.raw_decode(self._text, self._at)
            except json.JSONDecodeError as error:
                if (
                    error.pos < margin_start
                    and not error.msg.startswith("Unterminated")
                ) or not self._read_on():
                    raise ValueError(
                        f"{error.msg}: {self._text[error.pos : error.pos + _CUT_MARGIN]!r}"
                    ) from error
            else:
                if end < margin_start or not self._read_on():
                    self._at = end
                    return value

    def items(self, opening: str, closing: str) -> Iterator[None]:
        """Yield at the start of each array element or object member. The caller must consume it."""
        self.expect(opening)
        if self.peek() != closing:
            yield
            while self.peek() == ",":
                self._at += 1
                yield
        self.expect(closing)

    def keys(self) -> Iterator[str]:
        """Yield each key of an object, leaving the reader positioned at its value."""
        for _ in self.items("{", "}"):
            if self.peek() != '"':
                raise ValueError("expected a key")
            key = self.value()
            self.expect(":")
            yield key

    def skip(self) -> int | None:
        """Skip the next value one item at a time. If it is an array of objects, return its length."""
        if self.peek() == "{":
            for _ in self.keys():
                self.value()
        elif self.peek() == "[":
            length = object_count = 0
            for length, _ in enumerate(self.items("[", "]"), start=1):
                object_count += type(self.value()) is dict
            return length if object_count == length else None
        else:
            self.value()
        return None
