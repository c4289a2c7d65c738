"""Load byte-pair encoding (BPE) vocabularies from the JSON format of the `tokenizers` library."""

import json
import os
import re
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


@dataclass(frozen=True)
class Vocabulary:
    """Token ids, rank-ordered merges as (left, right, merged) id rows, and preprocessing config."""

    ids: dict[str, int]
    merges: np.ndarray
    special_ids: dict[bytes, int]
    word_end: str
    normalizer: dict[str, Any] | None
    pre_tokenizer: dict[str, Any] | None


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> Vocabulary:
    """Read a local BPE tokenizer file, raising ValueError if it uses unsupported options."""
    spec = json.loads(Path(path).read_text("utf-8"))
    model = spec["model"]
    added_tokens = spec["added_tokens"]
    unsupported = [
        option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)
    ] + [
        option
        for option in _UNSUPPORTED_TOKEN_OPTIONS
        if any(token[option] for token in added_tokens)
    ]
    if model["type"] != "BPE" or unsupported:
        raise ValueError(
            f"{path} is not a plain BPE tokenizer: {unsupported or model['type']}"
        )
    ids = model["vocab"]
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
    return Vocabulary(
        ids=ids,
        merges=np.array(merges, np.int32).reshape(-1, 3),
        special_ids={token["content"].encode(): token["id"] for token in added_tokens},
        word_end=model.get("end_of_word_suffix") or "",
        normalizer=spec["normalizer"],
        pre_tokenizer=spec["pre_tokenizer"],
    )


def byte_alphabet() -> list[str]:
    """Map each byte to its Latin-1 character if visible, else to a placeholder from U+0100 up."""
    placeholders = map(chr, range(0x100, 0x200))
    latin1_chars = map(chr, range(0x100))
    return [
        char if char.isprintable() and char != " " else next(placeholders)
        for char in latin1_chars
    ]


def special_spans(
    data: np.ndarray, offsets: np.ndarray, special_tokens: list[bytes]
) -> np.ndarray:
    """Return (start, end) spans of leftmost-longest special token matches in concatenated texts."""
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
    )
    text_bounds = pairwise(offsets.tolist()) if special_tokens else ()
    spans = [
        match.span()
        for start, end in text_bounds
        for match in pattern.finditer(data, start, end)
    ]
    return np.array(spans, np.int64).reshape(-1, 2)
