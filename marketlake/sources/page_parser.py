"""Executor-side JSON parser for API pages. It has no size or depth limit and keeps the last of duplicate keys."""

import json
import re
from typing import NamedTuple

_NEXT_BRACKET_PATTERN = re.compile(
    r'((?:[^][{}"]++|"(?:[^"\\]++|\\.?)*+"?)*+)([][{}]|\Z)', re.DOTALL
)


class _RawNumber(str):
    """A JSON number kept as its source text to preserve every digit."""


class _NestedValue(NamedTuple):
    """A JSON array or object and its source span. Nested children are replaced by ``[index]`` placeholders."""

    value: list | dict
    span: slice


# int() rejects the literals NaN and Infinity, which are not valid JSON.
_decode = json.JSONDecoder(
    parse_int=_RawNumber, parse_float=_RawNumber, parse_constant=int
).decode


def _replace_surrogates(text: str) -> str:
    return text.encode(errors="replace").decode()


class Page:
    """A response body parsed into ``elements``; ``is_bare`` flags a bare object. Raises ``ValueError`` on bad JSON."""

    def __init__(self, body: str | None):
        self._body = body or ""
        self._nested: list[_NestedValue] = []
        root = self._open(self._decode_inside_out())
        payload = self._open(root.get("data")) if isinstance(root, dict) else root
        self.is_bare = isinstance(root, dict) and not isinstance(payload, list)
        self.elements = (
            list(map(self._open, payload))
            if isinstance(payload, list)
            else [root] * self.is_bare
        )

    def _decode_inside_out(self) -> object:
        """Decode one array or object at a time, innermost first, to avoid the decoder's recursion limit."""
        stack: list[tuple[int, list[str]]] = [(0, [])]
        for match in _NEXT_BRACKET_PATTERN.finditer(self._body):
            stack[-1][1].append(match[1])
            if match[2] in ("[", "{"):
                stack.append((match.start(2), [match[2]]))
            elif match[2]:
                start, parts = stack.pop()
                self._nested.append(
                    _NestedValue(
                        _decode("".join(parts) + match[2]), slice(start, match.end())
                    )
                )
                stack[-1][1].append(f"[{len(self._nested) - 1}]")
        return _decode("".join(stack[-1][1]))

    def _open(self, value: object) -> object:
        return self._nested[int(value[0])].value if isinstance(value, list) else value

    def _field(self, value: object) -> dict:
        if isinstance(value, list):
            nested = self._nested[int(value[0])]
            empty_json = "[]" if isinstance(nested.value, list) else "{}"
            return {
                "like": empty_json,
                "text": self._body[nested.span] if nested.value else empty_json,
            }
        if isinstance(value, str):
            return {
                "like": "0.5" if isinstance(value, _RawNumber) else '""',
                "text": _replace_surrogates(value),
            }
        return {"like": json.dumps(value), "text": None}

    def records(self) -> list[dict | None]:
        """Return each object's fields as ``text`` and a same-type placeholder, ``like``. Non-objects become None."""
        return [
            (
                {
                    _replace_surrogates(name): self._field(value)
                    for name, value in element.items()
                }
                if isinstance(element, dict)
                else None
            )
            for element in self.elements
        ]
