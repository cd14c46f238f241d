"""Hashed word features that the text classifiers share."""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np

DIMENSIONS = 1 << 20
WORD = re.compile(rb"[a-z\x80-\xff]+")


def hashed(values: np.ndarray, salt: int) -> np.ndarray:
    """Spread whole numbers over the feature space."""
    mixed = (values.astype(np.uint64) + np.uint64(salt)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(44)).astype(np.int32)


def word_hashes(text: bytes | None) -> np.ndarray:
    """A number for each run of letters (or other characters beyond ASCII), A-Z lower-cased."""
    return np.array([crc32(word) for word in WORD.findall(text.lower())] if text else [], np.uint64)


def word_features(text: bytes | None, skip: int = 1) -> np.ndarray:
    """Which features a text has, once each: its words, pairs of neighbours, and skip-grams
    (pairs with up to ``skip`` words between them)."""
    words = word_hashes(text)
    found = [hashed(words, 1)]
    for gap in range(1, skip + 2):
        found.append(hashed(words[:-gap] * np.uint64(31) + words[gap:], 2 + gap))
    return np.unique(np.concatenate(found))
