"""Vectorized pre-tokenization of text batches for byte-level BPE.

``PATTERN`` defines the pre-tokens. Whether a match starts at a character depends only on a few surrounding
characters, so boundaries can be computed from character class arrays without allocating a string per match.
"""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import regex

# The pre-tokenization pattern used to train the public rank files. Merges never cross pre-token boundaries.
PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
SIGN, LETTER, NUMBER, SPACE = range(4)


def find_pretoken_boundaries(
    data: bytes, text_bounds: np.ndarray | None = None
) -> np.ndarray:
    """Return the start offset of each pre-token in UTF-8 ``data``, followed by the end offset of the data.

    ``text_bounds`` holds the start of each text and the end of the last one. By default, ``data`` is a single text.
    """
    byte_values = np.frombuffer(data + bytes(2), np.uint8)
    classes = _classify_bytes(data)
    is_text_boundary = np.zeros(len(byte_values), bool)
    is_text_boundary[[0, len(data)] if text_bounds is None else text_bounds] = True
    transitions = np.flatnonzero(
        (classes[:-1] != classes[1:]) & ~is_text_boundary[1 : len(data)]
    )

    # A change of character class starts a pre-token, unless a leading space has already started it.
    is_start = is_text_boundary.copy()
    is_start[transitions + 1] = byte_values[transitions] != ord(" ")
    # When text follows a whitespace run, the run's last character (up to three bytes) starts a new pre-token.
    last_space = transitions[classes[transitions] == SPACE]
    for _ in range(2):
        last_space -= is_continuation(byte_values[last_space])
    is_start[last_space] = True

    apostrophes = np.flatnonzero(is_start & (byte_values == ord("'")))
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for i in range(1, len(contraction)):
            matches = matches[
                (byte_values[matches + i] == contraction[i])
                & ~is_text_boundary[matches + i]
            ]
        is_start[matches + 1], is_start[matches + len(contraction)] = False, True
    return np.flatnonzero(is_start)


def is_continuation(byte_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of UTF-8 continuation bytes."""
    return byte_values & 0xC0 == 0x80


def _classify_bytes(data: bytes) -> np.ndarray:
    """Return the class of the character that each byte belongs to."""
    table = _class_table()
    byte_values = np.frombuffer(data, np.uint8)
    classes = np.frombuffer(bytearray(data).translate(table[:256].tobytes()), np.uint8)
    non_ascii = np.flatnonzero(byte_values >= 0x80)
    code_points = np.frombuffer(
        byte_values[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    classes[non_ascii] = table[code_points][
        np.cumsum(~is_continuation(byte_values[non_ascii])) - 1
    ]
    return classes


@cache
def _class_table() -> np.ndarray:
    """Build a lookup table from Unicode code point to character class."""
    table = np.full(sys.maxunicode + 1, SIGN, np.uint8)
    characters = (
        np.arange(len(table), dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    for char_class, pattern in (
        (LETTER, r"\p{L}+"),
        (NUMBER, r"\p{N}+"),
        (SPACE, r"\s+"),
    ):
        for match in regex.finditer(pattern, characters):
            table[match.start() : match.end()] = char_class
    return table
