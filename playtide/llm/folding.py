"""Text normalization for passage matching, with an offset mapping back to the original text."""

import sys
import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from playtide.llm.arrays import sizes_to_bounds

SPACE = ord(" ")


class NormalizedText(NamedTuple):
    """Normalized code points, their original offsets, and the boundaries between texts."""

    points: np.ndarray
    origins: np.ndarray
    bounds: np.ndarray


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of ``texts`` and the boundaries between texts."""
    points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return points, sizes_to_bounds([len(text) for text in texts])


class TextNormalizer:
    """Lowercases text and collapses each run of non-word characters into a single space.

    Words consist of letters, marks and numbers. Accents are preserved, and leading and trailing
    spaces are trimmed from each text. The code point lookup table is populated lazily.
    """

    def __init__(self):
        self._forms = np.zeros(sys.maxunicode + 1, np.uint32)

    def _look_up(self, points: np.ndarray) -> np.ndarray:
        normalized = self._forms.take(points)
        if normalized.all():
            return normalized
        for point in np.unique(points[normalized == 0]).tolist():
            is_word_char = unicodedata.category(chr(point))[0] in "LMN"
            self._forms[point] = ord(chr(point).lower()[0]) if is_word_char else SPACE
        return self._forms.take(points)

    def fold(self, points: np.ndarray, bounds: np.ndarray) -> NormalizedText:
        """Normalize each text in ``points``, as delimited by ``bounds``."""
        normalized = self._look_up(points)
        is_word_char = normalized != SPACE
        follows_word = np.concatenate([[False], is_word_char])
        follows_word[bounds] = False
        origins = np.flatnonzero(is_word_char | follows_word[:-1])
        ends = np.searchsorted(origins, bounds)
        last_idx = ends[ends > 0] - 1
        origins = np.delete(origins, last_idx[~is_word_char[origins[last_idx]]])
        return NormalizedText(
            normalized.take(origins), origins, np.searchsorted(origins, bounds)
        )
