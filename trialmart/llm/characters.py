"""Represent texts as code point arrays, so the classifiers can compute hashed features without looping over words."""

import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np

from trialmart.llm.arrays import counts_to_offsets

BLOCK_CHARS = 2**17
SPACE = ord(" ")

_LAST_BOUNDARY_PATTERNS = (
    re.compile(r".*(?:\n|[.!?] )", re.DOTALL),
    re.compile(r".*\s", re.DOTALL),
)
_PLANES_WITH_LETTERS = 4
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


class TextBlock(NamedTuple):
    """Passages from several texts concatenated into one array, each terminated by a newline."""

    codes: np.ndarray
    starts: np.ndarray
    rows: np.ndarray
    text_offsets: np.ndarray

    def letters(self) -> np.ndarray:
        """Return lowercased code points, replacing everything except letters and combining marks with a space."""
        return _build_case_fold_table().take(self.codes, mode="clip")

    def passages_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, side="right") - 1


@cache
def _build_case_fold_table() -> np.ndarray:
    characters = map(chr, range(_PLANES_WITH_LETTERS << 16))
    return np.array(
        [
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else SPACE
            for c in characters
        ],
        np.uint32,
    )


def _split_passages(text: str) -> Iterator[tuple[int, str]]:
    start = 0
    while len(text) - start > BLOCK_CHARS:
        boundaries = (
            pattern.match(text, start, start + BLOCK_CHARS)
            for pattern in _LAST_BOUNDARY_PATTERNS
        )
        end = next(
            (boundary.end() for boundary in boundaries if boundary), start + BLOCK_CHARS
        )
        yield start, text[start:end]
        start = end
    yield start, text[start:]


def _build_block(passages: list[tuple[int, int, str]]) -> TextBlock:
    rows, text_offsets, texts = zip(*passages)
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    return TextBlock(
        codes,
        counts_to_offsets([len(text) + 1 for text in texts])[:-1],
        np.array(rows),
        np.array(text_offsets),
    )


def blocks(texts: Iterable[bytes | None]) -> Iterator[TextBlock]:
    """Yield UTF-8 texts in blocks of bounded size. Long texts are split at sentence, or else word, boundaries."""
    buffer, size = [], 0
    for row, text in enumerate(texts):
        for offset, passage in _split_passages((text or b"").decode(errors="replace")):
            buffer.append((row, offset, passage))
            size += len(passage) + 1
            if size >= BLOCK_CHARS:
                yield _build_block(buffer)
                buffer, size = [], 0
    if buffer:
        yield _build_block(buffer)


@cache
def _compute_powers(base: int) -> np.ndarray:
    return np.cumprod(np.full(2 * BLOCK_CHARS + 1, base, np.uint64))


def hash_to_buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Hash 64-bit values uniformly into `2**bits` buckets."""
    return (
        ((hashes ^ (hashes >> 31)) * np.uint64(_ODD_MULTIPLIER)) >> (64 - bits)
    ).view(np.int64)


class RollingHash:
    """Computes the polynomial hash of any span of a block's code points in constant time."""

    def __init__(self, codes: np.ndarray):
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(
            codes * _compute_powers(_ODD_MULTIPLIER)[: len(codes)], out=self._sums[1:]
        )

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * _compute_powers(
            pow(_ODD_MULTIPLIER, -1, 2**64)
        )[starts]
