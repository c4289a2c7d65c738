"""A chat template for turns made of typed content parts.

A turn is rendered as `<|im_start|>role`, a newline, its content, `<|im_end|>` and a newline.
Attachments appear in the content as placeholders such as `<|image|>`. To prevent special token
injection, each `<` in text that precedes zero or more backslashes and a `|` gets an extra backslash.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, fields
from math import ceil, prod
from typing import Any
from urllib.parse import quote, unquote

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
_TO_ESCAPE = re.compile(r"<(?=\\*\|)")
_ESCAPED = re.compile(r"<\\(?=\\*\|)")


def escape(text: str) -> str:
    """Escape `text` so that no part of it can be parsed as a special token."""
    return _TO_ESCAPE.sub(r"<\\", text)


def unescape(text: str) -> str:
    """Undo `escape`."""
    return _ESCAPED.sub("<", text)


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped content of each formatted turn."""
    for turn in formatted.split(TURN_END)[:-1]:
        role, _, content = turn.removeprefix(TURN_START).partition("\n")
        yield unquote(role), unescape(content)


@dataclass(frozen=True)
class ChatTemplate:
    """Settings for which role to train on and how many tokens each placeholder expands to."""

    trained_role: str = "assistant"
    image_patch_pixels: int = 28
    audio_tokens_per_second: float = 25.0
    tokens_per_page: int = 512
    unmeasured_tokens: int = 256


@dataclass(frozen=True)
class TextPart:
    text: str | None

    def accept(self, visitor: "TurnWriter") -> None:
        visitor.visit_text(self)


@dataclass(frozen=True)
class ImagePart:
    uri: str | None
    width: int | None
    height: int | None

    def accept(self, visitor: "TurnWriter") -> None:
        visitor.visit_image(self)


@dataclass(frozen=True)
class AudioPart:
    uri: str | None
    seconds: float | None

    def accept(self, visitor: "TurnWriter") -> None:
        visitor.visit_audio(self)


@dataclass(frozen=True)
class DocumentPart:
    uri: str | None
    pages: int | None

    def accept(self, visitor: "TurnWriter") -> None:
        visitor.visit_document(self)


Part = TextPart | ImagePart | AudioPart | DocumentPart
_PART_TYPES = {
    "text": TextPart,
    "image": ImagePart,
    "audio": AudioPart,
    "document": DocumentPart,
}


def typed_part(record: dict[str, Any]) -> Part:
    """Convert a record to a `Part`. An unknown type is a document if it has a `uri`, else text."""
    part_cls = _PART_TYPES.get(record.get("type")) or (
        DocumentPart if record.get("uri") else TextPart
    )
    return part_cls(*(record.get(field.name) for field in fields(part_cls)))


class TurnWriter:
    """Visitor that renders one turn's parts in order and records loss and attachment spans."""

    def __init__(self, template: ChatTemplate, role: str) -> None:
        self._template = template
        self._is_trained = role == template.trained_role
        self._pieces = []
        self._length = 0
        self._pending_text = []
        self._loss_spans, self._attachments = [], []
        self._append(f"{TURN_START}{quote(role)}\n")

    def _append(self, text: str) -> dict[str, int]:
        self._pieces.append(text)
        self._length += len(text)
        return {"start": self._length - len(text), "length": len(text)}

    def _flush_text(self) -> None:
        """Escape and write adjacent text parts together, since a special token could span them."""
        if text := escape("".join(self._pending_text)):
            span = self._append(text)
            if self._is_trained:
                self._loss_spans.append(span)
        self._pending_text = []

    def _attach(self, part_type: str, uri: str | None, *dims: float) -> None:
        """Write a placeholder whose token count is the product of `dims`, each rounded up."""
        self._flush_text()
        n_tokens = self._template.unmeasured_tokens
        if all(0 < dim < 2**31 for dim in dims):
            n_tokens = prod(map(ceil, dims))
        metadata = {"type": part_type, "uri": uri, "n_tokens": n_tokens}
        self._attachments.append(self._append(f"<|{part_type}|>") | metadata)

    def visit_text(self, part: TextPart) -> None:
        self._pending_text.append(part.text or "")

    def visit_image(self, part: ImagePart) -> None:
        patch_size = self._template.image_patch_pixels
        self._attach(
            "image",
            part.uri,
            (part.width or 0) / patch_size,
            (part.height or 0) / patch_size,
        )

    def visit_audio(self, part: AudioPart) -> None:
        self._attach(
            "audio",
            part.uri,
            (part.seconds or 0) * self._template.audio_tokens_per_second,
        )

    def visit_document(self, part: DocumentPart) -> None:
        self._attach(
            "document", part.uri, (part.pages or 0) * self._template.tokens_per_page
        )

    def write(self, parts: Iterable[Part]) -> dict[str, Any]:
        """Return the `formatted` turn with its `loss_spans` and `attachments`."""
        for part in parts:
            part.accept(self)
        self._flush_text()
        self._append(TURN_END)
        return {
            "formatted": "".join(self._pieces),
            "loss_spans": self._loss_spans,
            "attachments": self._attachments,
        }
