"""Vectorised word boundary detection (pre-tokenization) for byte-level BPE.

A word is an English contraction; a run of letters, numbers or other visible characters with an
optional leading space; or any remaining whitespace.
"""

import re
from functools import cache

import numpy as np
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

OTHER, LETTER, NUMBER, SPACE = range(4)
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")
# Higher Unicode planes contain no letters, numbers or whitespace.
_CLASSIFIED_CODE_POINTS = 0x40000


@cache
def character_kinds() -> np.ndarray:
    """Classify code points with the `tokenizers` regex engine, to match its Unicode version."""
    code_points = np.arange(_CLASSIFIED_CODE_POINTS, dtype="<u4")
    characters = code_points.tobytes().decode("utf-32-le", "replace")
    char_classes = np.full(len(code_points), OTHER, np.uint8)
    for char_class, pattern in (
        (LETTER, r"\p{L}+"),
        (NUMBER, r"\p{N}+"),
        (SPACE, r"\s+"),
    ):
        matches = Split(Regex(pattern), "removed", invert=True).pre_tokenize_str(
            characters
        )
        for _, (start, end) in matches:
            char_classes[start:end] = char_class
    return char_classes


def _classify_bytes(data: np.ndarray, char_classes: np.ndarray) -> np.ndarray:
    """Label each UTF-8 byte with the class of the character it belongs to."""
    byte_classes = char_classes[data]
    non_ascii_idx = np.flatnonzero(data >= 0x80)
    non_ascii = data[non_ascii_idx]
    code_points = np.frombuffer(non_ascii.tobytes().decode().encode("utf-32-le"), "<u4")
    byte_classes[non_ascii_idx] = char_classes.take(code_points, mode="clip")[
        np.cumsum(non_ascii >= 0xC0) - 1
    ]
    return byte_classes


def word_boundaries(
    data: np.ndarray, text_offsets: np.ndarray, char_classes: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the offsets from 0 to `len(data)` where a word starts or ends.

    `text_offsets` delimits the texts to split independently, and includes 0 and `len(data)`.
    """
    byte_classes = _classify_bytes(data, char_classes)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[text_offsets] = True
    is_word_boundary = is_text_boundary.copy()
    is_word_boundary[1:-1] |= byte_classes[1:] != byte_classes[:-1]

    # Split off the last whitespace character before a word. If it is a space, it prefixes the word.
    last_space = np.flatnonzero(
        (byte_classes[:-1] == SPACE)
        & (byte_classes[1:] != SPACE)
        & ~is_text_boundary[1:-1]
    )
    is_word_boundary[last_space + 1] = data[last_space] != ord(" ")
    while (is_continuation_byte := data[last_space] & 0xC0 == 0x80).any():
        last_space -= is_continuation_byte
    is_word_boundary[last_space] = True

    spans = np.array([match.span() for match in _CONTRACTION.finditer(data)], np.int64)
    start, end = spans.reshape(-1, 2).T
    is_contraction = (
        is_word_boundary[start]
        & ~is_text_boundary[start + 1]
        & ~is_text_boundary[end - 1]
    )
    is_word_boundary[start[is_contraction] + 1] = False
    is_word_boundary[end[is_contraction]] = True
    return is_word_boundary
