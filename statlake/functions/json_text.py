"""Whether a text is one complete JSON document, however deeply nested."""

from __future__ import annotations

import json
import re

_TOKEN = re.compile(r"""[ \t\n\r]*(?:(?P<mark>[][{}:,])
    |(?P<text>"(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*")
    |(?P<value>-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?|true|false|null|NaN|-?Infinity))""", re.VERBOSE)
_PAIRS = {"]": "[", "}": "{"}


def is_json(text: str | None) -> bool:
    """Python's parser decides; it gives up on deep nesting, which is then checked level by level."""
    if text is None:
        return False
    try:
        json.loads(text)
        return True
    except ValueError:
        return False
    except RecursionError:
        return _nested_json(text)


def _nested_json(text: str) -> bool:
    """``wanted`` says what may come next: a value, a key, or a mark after one of them."""
    inside, wanted, at = [], "value", 0
    while found := _TOKEN.match(text, at):
        at = found.end()
        mark, empty = found["mark"], wanted.endswith("or end")
        if mark in _PAIRS:
            if not inside or inside.pop() != _PAIRS[mark] or not (wanted == "mark" or empty):
                return False
            wanted = "mark"
        elif mark in ("[", "{"):
            if not wanted.startswith("value"):
                return False
            inside.append(mark)
            wanted = "value or end" if mark == "[" else "key or end"
        elif mark == ",":
            if wanted != "mark" or not inside:
                return False
            wanted = "value" if inside[-1] == "[" else "key"
        elif mark == ":":
            if wanted != "colon":
                return False
            wanted = "value"
        elif wanted.startswith("value"):
            wanted = "mark"
        elif wanted.startswith("key") and found["text"]:
            wanted = "colon"
        else:
            return False
    return not inside and wanted == "mark" and not text[at:].strip(" \t\n\r")
