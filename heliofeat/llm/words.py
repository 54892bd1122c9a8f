"""Hashing the words of many texts at once.

Words are maximal runs of characters other than space, tab, line feed, vertical
tab, form feed and carriage return. Everything runs on arrays of code points, so
the cost per word does not depend on Python objects.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BLANKS = r"[\x20\x09-\x0D]"


@dataclass
class Words:
    """Words of a list of texts in order."""

    points: np.ndarray  # code points of all texts, a space after each text
    begins: np.ndarray  # first code point of each word
    ends: np.ndarray  # past its last code point
    hashes: np.ndarray  # 64-bit hash of each word
    offsets: np.ndarray  # first word of each text, and the number of words
    text_begins: np.ndarray  # first code point of each text


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit numbers (the splitmix64 finaliser)."""
    with np.errstate(over="ignore"):
        x = x.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def split_words(texts: list[str], fold_ascii: bool = False) -> Words:
    """Words of each text; with ``fold_ascii`` the letters A-Z are lower-cased first."""
    points = np.frombuffer("".join([f"{text} " for text in texts]).encode("utf-32-le"), "<u4")
    if fold_ascii:
        points = np.where((points >= 65) & (points <= 90), points + 32, points)
    solid = ~((points == 0x20) | ((points >= 0x09) & (points <= 0x0D)))
    edges = np.diff(solid.astype(np.int8), prepend=0)
    begins, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    text_ends = np.cumsum([0, *(len(text) + 1 for text in texts)])
    offsets = np.searchsorted(begins, text_ends)
    if not len(begins):
        return Words(points, begins, ends, np.zeros(0, np.uint64), offsets, text_ends[:-1])
    lengths = ends - begins
    places = np.flatnonzero(solid)
    within = places - np.repeat(begins, lengths)
    with np.errstate(over="ignore"):
        weighted = points[places].astype(np.uint64) * mixed(np.arange(lengths.max()))[within]
        sums = np.add.reduceat(weighted, np.concatenate([[0], np.cumsum(lengths)[:-1]]))
    return Words(points, begins, ends, mixed(sums ^ mixed(lengths)), offsets, text_ends[:-1])


def runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every ``n`` consecutive words; entry i covers words i to i + n - 1."""
    size = max(0, len(hashes) - n + 1)
    total = np.zeros(size, np.uint64)
    with np.errstate(over="ignore"):
        for i in range(n):
            total = total * np.uint64(0xD6E8FEB86659FD93) + hashes[i:i + size]
    return mixed(total)
