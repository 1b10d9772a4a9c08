"""Chat template that delimits turns with control tokens and renders attachments as placeholders."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

TURN = "<|turn|>"
SAYS = "<|says|>"
END = "<|end|>"

# Input may contain control tokens from this or other common templates: <|...|>, <s>, </s>,
# <<SYS>>, <</SYS>>, [INST] and [/INST]. Escape them with a backslash after the opening bracket.
# Sequences that already have backslashes there get one more, so escaping is reversible.
_CONTROL_TOKEN_SUFFIX = r"\\*+(?:\||/?s>|/?SYS>|/?INST\])"
_ESCAPE_PATTERN = re.compile(rf"([<\[])(?={_CONTROL_TOKEN_SUFFIX})")
_UNESCAPE_PATTERN = re.compile(rf"([<\[])\\(?={_CONTROL_TOKEN_SUFFIX})")
_TURN_PATTERN = re.compile("(.*?)".join(map(re.escape, (TURN, SAYS, END))), re.DOTALL)


def escape(text: str) -> str:
    """Escape all control tokens in ``text``."""
    return _ESCAPE_PATTERN.sub(r"\1\\", text)


def unescape(text: str) -> str:
    """Restore text that was escaped by ``escape``."""
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the unescaped role and text of each turn. Attachments remain as placeholders."""
    for role, text in _TURN_PATTERN.findall(formatted):
        yield unescape(role), unescape(text)


class AttachmentTokenCosts(NamedTuple):
    """Settings for estimating how many tokens a model's encoders produce per attachment."""

    patch_pixels: int = 28
    max_image_tokens: int = 4_096
    tokens_per_second: float = 25.0
    tokens_per_page: int = 1_024
    unknown_size_tokens: int = 256


class TurnFlattener:
    """Visitor that renders a turn's content parts in order and records their offsets.

    ``runs`` holds the escaped text runs and ``spans`` their ranges. ``attachments`` holds the kind,
    URI, offset and expanded token count of each placeholder. Offsets are in code points.
    """

    def __init__(
        self,
        role: str | None,
        parts: list[dict] | None,
        token_costs: AttachmentTokenCosts,
    ) -> None:
        self.role = escape(role or "")
        self.runs: list[str] = []
        self.spans: list[tuple[int, int]] = []
        self.attachments: list[tuple[str, str | None, int, int]] = []
        self._expansion = token_costs
        self._pieces: list[str] = []
        self._pending: list[str] = []
        self._length = 0

        self._write(TURN + self.role + SAYS)
        for part in filter(None, parts or ()):
            self.visit(part)
        self._end_run()
        self.text = "".join(self._pieces) + END

    def visit(self, part: dict) -> None:
        """Dispatch on part type. Treat an unknown type as a document if it has a URI, else text."""
        fallback = self.visit_document if part.get("uri") else self.visit_text
        getattr(self, f"visit_{part.get('type')}", fallback)(part)

    def visit_text(self, part: dict) -> None:
        self._pending.append(part.get("text") or "")

    def visit_image(self, part: dict) -> None:
        patch_size = self._expansion.patch_pixels
        n_patches = math.prod(
            math.ceil(_get_attachment_size(part, dim) / patch_size)
            for dim in ("width", "height")
        )
        self._attach("image", part, min(n_patches, self._expansion.max_image_tokens))

    def visit_audio(self, part: dict) -> None:
        n_tokens = (
            _get_attachment_size(part, "seconds") * self._expansion.tokens_per_second
        )
        self._attach("audio", part, math.ceil(n_tokens))

    def visit_document(self, part: dict) -> None:
        self._attach(
            "document",
            part,
            _get_attachment_size(part, "pages") * self._expansion.tokens_per_page,
        )

    def _attach(self, kind: str, part: dict, n_tokens: int) -> None:
        self._end_run()
        n_tokens = n_tokens or self._expansion.unknown_size_tokens
        self.attachments.append((kind, part.get("uri"), self._length, n_tokens))
        self._write(f"<|{kind}|>")

    def _end_run(self) -> None:
        # Escape adjacent text parts together to catch control tokens that span a part boundary.
        if run := escape("".join(self._pending)):
            self.runs.append(run)
            self.spans.append((self._length, self._length + len(run)))
            self._write(run)
        self._pending.clear()

    def _write(self, text: str) -> None:
        self._pieces.append(text)
        self._length += len(text)


def _get_attachment_size(part: dict, field: str) -> float:
    """Return an attachment's size field, or 0 if it is missing or out of range."""
    value = part.get(field)
    return value if value is not None and 0 < value < 2**31 else 0
