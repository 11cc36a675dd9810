"""Parse and serialize JSON at any nesting depth without losing numeric precision."""

import json
import re
from collections.abc import Iterator, Sequence
from itertools import pairwise

_TOKENS = re.compile(r'"(?:[^"\\]++|\\.)*+"|[^"\[\]{}]++|.', re.DOTALL)
_NUMBER = re.compile(r"(-?)(\d+)\.?(\d*)(?:[eE]([+-]?)0*(\d*))?")
# Cap zero padding, since a short exponent can expand to more zeros than a table cell can hold.
_MAX_ZEROS = 2**20
# Target chunk size. Parsed values use roughly 20 times as much memory as their JSON text.
RUN_BYTES = 2**18
_SPACE = r"[ \t\n\r]*+"
_MEMBER = re.compile(rf'{_SPACE}[{{,]{_SPACE}("(?:[^"\\]++|\\.)*+"){_SPACE}:{_SPACE}')
_FIRST_ITEM = re.compile(rf"\[{_SPACE}(?!\])")
_AFTER_ITEM = re.compile(rf"{_SPACE}([,\]]){_SPACE}")


class Number(str):
    """The original text of a JSON number, distinguished from a JSON string by its type."""


class _SyntaxToken(str):
    """A bracket or separator."""


def parse(text: str) -> object:
    """Parse a JSON value, keeping numbers as ``Number``. Raise ValueError on invalid JSON."""
    try:
        return _parse_level([text], [])
    except RecursionError:
        return _parse_bottom_up(text)


def parse_in_chunks(
    json_bytes: bytes | memoryview, name: str
) -> tuple[object, Iterator[list]]:
    """Parse UTF-8 JSON and return the value and an iterator of chunks of the array at key ``name``.

    A large array is left empty in the returned value and never parsed all at once. Invalid JSON
    raises ValueError, either from this call or while iterating over the chunks.
    """
    try:
        offsets = (
            _find_array_split_offsets(json_bytes, name)
            if len(json_bytes) > RUN_BYTES
            else []
        )
    except RecursionError:
        offsets = []
    if offsets:
        value = parse(
            str(json_bytes[: offsets[0] + 1], "utf-8")
            + str(json_bytes[offsets[-1] :], "utf-8")
        )
        chunk_texts = (
            str(json_bytes[start + 1 : end], "utf-8")
            for start, end in pairwise(offsets)
        )
        return value, (parse(f"[{text}]") for text in chunk_texts)
    value = parse(str(json_bytes, "utf-8"))
    items = value.get(name) if type(value) is dict else None
    return value, iter([items] if items and type(items) is list else [])


def format_plain_number(literal: str) -> str:
    """Format a number literal as a decimal with no exponent or trailing fractional zeros.

    A literal that would need more than ``_MAX_ZEROS`` zeros is returned as is, which is lossless.
    """
    if literal.isdigit():
        return literal
    sign, integer_part, fraction, exponent_sign, exponent = _NUMBER.fullmatch(
        literal
    ).groups("")
    digits = (integer_part + fraction).lstrip("0")
    if not digits:
        return "0"
    decimal_pos = len(digits) - len(fraction) + float(f"{exponent_sign}0{exponent}")
    digits = digits.rstrip("0")
    if not -_MAX_ZEROS <= decimal_pos <= len(digits) + _MAX_ZEROS:
        return literal
    if (decimal_pos := int(decimal_pos)) <= 0:
        return f"{sign}0.{'0' * -decimal_pos}{digits}"
    return f"{sign}{digits[:decimal_pos].ljust(decimal_pos, '0')}.{digits[decimal_pos:]}".removesuffix(
        "."
    )


def to_compact_json(value: object) -> str:
    """Serialize a parsed value as compact JSON, with numbers in plain decimal notation."""
    parts, stack = [], [iter([value])]
    while stack:
        for item in stack[-1]:
            if type(item) in (list, dict):
                stack.append(_iter_container_tokens(item))
                break
            if type(item) is Number:
                parts.append(format_plain_number(item))
            elif type(item) is _SyntaxToken:
                parts.append(item)
            else:
                parts.append(json.dumps(item, ensure_ascii=False))
        else:
            stack.pop()
    return "".join(parts)


def _iter_container_tokens(container: list | dict) -> Iterator[object]:
    opening, closing = map(_SyntaxToken, "[]" if type(container) is list else "{}")
    yield opening
    for index, item in enumerate(container):
        if index:
            yield _SyntaxToken(",")
        yield item
        if type(container) is dict:
            yield from (_SyntaxToken(":"), container[item])
    yield closing


def _find_array_split_offsets(json_bytes: bytes | memoryview, name: str) -> list[int]:
    """Return byte offsets of the brackets and chunk-boundary commas of the array at key ``name``.

    ``name`` must be ASCII. If the key is duplicated, its last occurrence is used.
    """
    # JSON syntax is ASCII, so decoding as Latin-1 preserves both the structure and byte offsets.
    text = str(json_bytes, "latin-1")
    skip_value = json.JSONDecoder(parse_float=bool, parse_int=bool).raw_decode
    offsets, position = [], 0
    while member := _MEMBER.match(text, position):
        is_target_key = json.loads(member[1]) == name
        if not (is_target_key and (delimiter := _FIRST_ITEM.match(text, member.end()))):
            offsets = [] if is_target_key else offsets
            position = skip_value(text, member.end())[1]
            continue
        offsets = [member.end()]
        while text[offsets[-1]] != "]":
            if not (
                delimiter := _AFTER_ITEM.match(
                    text, skip_value(text, delimiter.end())[1]
                )
            ):
                raise ValueError("an array is not closed")
            if delimiter[1] == "]" or delimiter.start(1) - offsets[-1] > RUN_BYTES:
                offsets.append(delimiter.start(1))
        position = delimiter.end()
    return offsets


def _parse_bottom_up(text: str) -> object:
    """Parse containers innermost first, using ``NaN`` as a placeholder for nested containers."""
    stack: list[tuple[list[str], list]] = [([], [])]
    for token in _TOKENS.findall(text):
        if token in ("[", "{"):
            stack.append(([], []))
        stack[-1][0].append(token)
        if token in ("]", "}") and len(stack) > 1:
            value = _parse_level(*stack.pop())
            stack[-1][0].append(" NaN ")
            stack[-1][1].append(value)
    if len(stack) > 1:
        raise ValueError("an array or object is not closed")
    return _parse_level(*stack[0])


def _parse_level(tokens: Sequence[str], nested_values: list) -> object:
    nested_values.reverse()

    def resolve_placeholder(constant: str) -> object:
        if not nested_values:
            raise ValueError(f"{constant} is not JSON")
        return nested_values.pop()

    text = "".join(tokens)
    return json.loads(
        text, parse_float=Number, parse_int=Number, parse_constant=resolve_placeholder
    )
