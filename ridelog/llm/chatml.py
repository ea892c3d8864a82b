"""The ChatML template, with escaping to prevent control token injection from message text."""

import re
from collections.abc import Sequence
from urllib.parse import quote, unquote

_START, _END = "<|im_start|>", "<|im_end|>"
_TURN_PATTERN = re.compile(
    rf"{re.escape(_START)}([^\n]*)\n(.*?){re.escape(_END)}\n", re.DOTALL
)
_TOKEN_START_PATTERN = re.compile(r"<(?=\\*\|)")
_ESCAPED_TOKEN_START_PATTERN = re.compile(r"<\\(?=\\*\|)")


def render(turns: Sequence[tuple[str, str]]) -> str:
    """Render (role, text) pairs as a ChatML string. Special characters in roles are percent-encoded."""
    return "".join(
        [f"{_START}{quote(role)}\n{escape(text)}{_END}\n" for role, text in turns]
    )


def parse(rendered: str) -> list[tuple[str, str]]:
    """Parse the output of ``render`` back into (role, text) pairs."""
    return [
        (unquote(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(rendered)
    ]


def escape(text: str) -> str:
    r"""Escape ``<|`` as ``<\|``, ``<\|`` as ``<\\|``, and so on. Other backslashes are unchanged."""
    return _TOKEN_START_PATTERN.sub(r"<\\", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED_TOKEN_START_PATTERN.sub("<", text)
