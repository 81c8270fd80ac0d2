"""What is wrong with a line that isn't exactly one JSON value, and which record it held.

A small reader walks the line token by token with a stack of open objects and
arrays, so it tells text that stops too early from text that was never JSON.
"""

from __future__ import annotations

import json
import re

REPEATED_KEY, CUT_OFF, TRAILING_TEXT, NOT_JSON = "repeated key", "cut off", "trailing text", "not JSON"

_CHARS = r'"[^"\\\x00-\x1f]*(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1f]*)*'
_SPACE = re.compile(r"[ \t\r\n]*")
_STRING = re.compile(_CHARS + '"')
_SCALAR = re.compile(_CHARS + r'"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null')
#: The beginning of a scalar, up to the end of the text.
_BEGUN = re.compile(
    r"(?:" + _CHARS + r"(?:\\(?:u[0-9a-fA-F]{0,3})?)?"
    r"|-?(?:0|[1-9][0-9]*)(?:\.(?:[0-9]+(?:[eE][+-]?[0-9]*)?)?|[eE][+-]?[0-9]*)?|-"
    r"|t(?:ru?)?|f(?:a(?:ls?)?)?|n(?:ul?)?)\Z"
)


def examine(text: str, member: str) -> tuple[str, str | None]:
    """The damage of ``text`` and the JSON text of ``member`` of the object that starts it.

    The damage is the first that holds: ``repeated key`` for a complete value,
    which then failed for its keys; ``cut off`` if more text could complete
    it; ``trailing text`` if a complete value starts it; ``not JSON``.  The
    member is None in text that isn't JSON, and where the object lacks or
    repeats it or stops before a comma or brace shows that its value is whole.
    """
    closes: list[str] = []
    want, at = "value", 0
    times, begin, end, found = 0, None, 0, None
    while True:
        at = _SPACE.match(text, at).end()
        if want == "next" and not closes:
            damage = REPEATED_KEY if at == len(text) else TRAILING_TEXT
            break
        if at == len(text):
            damage = CUT_OFF
            break
        c = text[at]
        if want == "next" and c in (",", closes[-1]):
            if len(closes) == 1 and begin is not None:
                found, begin = text[begin:end], None
            at += 1
            if c == ",":
                want = "key" if closes[-1] == "}" else "value"
            else:
                closes.pop()
                end = at
        elif want in ("first key", "first value") and c == closes[-1]:
            closes.pop()
            want, at = "next", at + 1
            end = at
        elif want in ("key", "first key") and (name := _STRING.match(text, at)):
            own = len(closes) == 1 and json.loads(name.group()) == member
            times += own
            want, at = "colon", name.end()
        elif want == "colon" and c == ":":
            want, at = "value", at + 1
            if own:
                begin, own = _SPACE.match(text, at).end(), False
        elif want in ("value", "first value") and c in "{[":
            closes.append("}" if c == "{" else "]")
            want, at = "first key" if c == "{" else "first value", at + 1
        else:
            whole = _SCALAR.match(text, at) if want in ("value", "first value") else None
            begun = want != "next" and want != "colon" and (c == '"' or "key" not in want) and _BEGUN.match(text, at)
            if begun and not (whole and whole.end() == len(text)):
                damage = CUT_OFF
                break
            if not whole:
                return NOT_JSON, None
            want, at = "next", whole.end()
            end = at
    return damage, found if times == 1 else None
