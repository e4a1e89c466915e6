r"""Pre-tokenization for byte-level BPE: splits a batch of texts into words before merging.

Word boundaries are computed for all bytes at once from the classes of adjacent characters. The
result is equivalent to the pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from __future__ import annotations

import re
import sys
from collections.abc import Sequence

import numpy as np
from tokenizers import Regex, normalizers

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def character_classes() -> np.ndarray:
    """Return each code point's character class, using the Unicode version of ``tokenizers``."""
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    all_chars = code_points.tobytes().decode("utf-32-le")
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, negated_pattern in (
        (_LETTER, r"\P{L}+"),
        (_NUMBER, r"\P{N}+"),
        (_SPACE, r"\S+"),
    ):
        class_chars = normalizers.Replace(Regex(negated_pattern), "").normalize_str(
            all_chars
        )
        classes[np.frombuffer(class_chars.encode("utf-32-le"), "<u4")] = char_class
    return classes


def find_word_bounds(
    data: np.ndarray,
    text_bounds: np.ndarray,
    classes: np.ndarray,
    special_tokens: Sequence[bytes],
) -> np.ndarray:
    """Return word boundary offsets in the UTF-8 bytes ``data``. Each special token is one word."""
    longest_first = sorted(special_tokens, key=len, reverse=True)
    special_regex = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
    is_hard_boundary = np.zeros(len(data) + 1, bool)
    is_hard_boundary[text_bounds] = True
    match_spans = (match.span() for match in special_regex.finditer(data.data))
    special_spans = [
        (start, end)
        for start, end in match_spans
        if not is_hard_boundary[start + 1 : end].any()
    ]
    is_hard_boundary[np.array(special_spans, np.int64).ravel()] = True

    byte_classes = _classify_bytes(data, classes)
    is_boundary = is_hard_boundary.copy()
    is_boundary[1:-1] |= byte_classes[1:] != byte_classes[:-1]

    # Split the last character off each whitespace run. An ASCII space then prefixes the next word.
    last_space = np.flatnonzero(
        (byte_classes[:-1] == _SPACE)
        & (byte_classes[1:] != _SPACE)
        & ~is_hard_boundary[1:-1]
    )
    is_boundary[last_space[data[last_space] == ord(" ")] + 1] = False
    while (is_continuation := data[last_space] & 0xC0 == 0x80).any():
        last_space -= is_continuation
    is_boundary[last_space] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for suffix in _CONTRACTIONS:
        starts = apostrophes
        for offset, letter in enumerate(suffix, 1):
            starts = starts[~is_hard_boundary[starts + offset]]
            starts = starts[data[starts + offset] == letter]
        is_boundary[starts + 1] = False
        is_boundary[starts + 1 + len(suffix)] = True

    for start, end in special_spans:
        is_boundary[start + 1 : end] = False
    return np.flatnonzero(is_boundary)


def _classify_bytes(data: np.ndarray, classes: np.ndarray) -> np.ndarray:
    byte_classes = classes[data]
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    byte_classes[non_ascii] = classes[code_points][
        np.cumsum(data[non_ascii] >= 0xC0) - 1
    ]
    return byte_classes
