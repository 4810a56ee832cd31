"""Chat template: role markers around each turn, with escaping to prevent marker injection."""

from __future__ import annotations

import re
from collections.abc import Iterator

START_MARKER = "<s>\n"

# Opening and closing markers for each known role. Other roles are written by name in a generic turn.
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
_ROLE = "[ROLE]"
_TURN = "[TURN]"
_END_TURN = "[/TURN]"

# All template markers, plus the prefix of tokenizer special tokens such as <|endoftext|>.
CONTROL_STRINGS = (
    "<s>",
    "<|",
    _ROLE,
    _TURN,
    _END_TURN,
    *sum(ROLE_MARKERS.values(), ()),
)

_CONTROL_PATTERN = re.compile("(" + "|".join(map(re.escape, CONTROL_STRINGS)) + ")")
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_ROLE_BY_MARKER = {opening: role for role, (opening, _) in ROLE_MARKERS.items()}


def escape(text: str) -> str:
    """Double every backslash and insert a backslash after the first character of each control string."""
    return _CONTROL_PATTERN.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
    )


def unescape(text: str) -> str:
    """Reverse :func:`escape`."""
    return _ESCAPE_PATTERN.sub(r"\1", text)


def render_turn(role: str, text: str) -> tuple[str, str, str]:
    """Return the opening marker, escaped text and closing marker of a turn."""
    opening, closing = ROLE_MARKERS.get(role) or (
        f"{_ROLE}{escape(role)}{_TURN}",
        _END_TURN,
    )
    return opening, escape(text), closing + "\n"


def parse_turns(formatted_text: str) -> Iterator[tuple[str, str]]:
    """Yield ``(role, text)`` for each turn in a formatted window."""
    parts = _CONTROL_PATTERN.split(formatted_text)
    for preceding_text, marker, content in zip(parts[::2], parts[1::2], parts[2::2]):
        if marker in _ROLE_BY_MARKER:
            yield _ROLE_BY_MARKER[marker], unescape(content)
        elif marker == _TURN:
            yield unescape(preceding_text), unescape(content)
