"""Counts that quality rules and the quality classifier take from texts, for whole slices of them at once."""

from __future__ import annotations

import numpy as np

from starloom.llm.words import _BYTE_BASE, _BYTE_VALUES, Words, mix, run_hashes, window_hashes, window_starts

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True


def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set between consecutive bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[bounds])


def characters_in_words(words: Words) -> np.ndarray:
    """Code points of each text that are not white space."""
    white = np.zeros(256, bool)
    white[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
    begins_solid = ~white & ((np.arange(256) & 0xC0) != 0x80)
    return per_text(begins_solid[words.data], words.bounds)


def symbols(words: Words) -> np.ndarray:
    return per_text(SYMBOLS[words.data], words.bounds)


def _seen_before(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each hash stands earlier in its text, and whether it stands there twice or more."""
    keys = mix(hashes + mix(owner.astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, often = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    often[order[1:][same]] = True
    often[order[:-1][same]] = True
    return later, often


def _full_lines(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of each line that holds a word."""
    breaks = np.flatnonzero(words.data == 0x0A)
    starts = np.unique(np.concatenate([words.bounds[:-1], breaks + 1]))
    starts = starts[starts < len(words.data)]
    ends = np.append(starts[1:], len(words.data))
    # A line ends before its line feed; the last of a text ends with the text.
    ends = ends - (words.data[ends - 1] == 0x0A) if len(ends) else ends
    full = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[full], ends[full]
    return starts, ends, np.searchsorted(words.bounds, starts, "right") - 1


def full_lines(words: Words) -> np.ndarray:
    """Lines of each text that hold a word."""
    return np.bincount(_full_lines(words)[2], minlength=len(words.counts))


def repeated_lines(words: Words) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line."""
    starts, ends, owner = _full_lines(words)
    later, _ = _seen_before(owner, run_hashes(_BYTE_VALUES[words.data], starts, ends, _BYTE_BASE))
    return np.bincount(owner[later], minlength=len(words.counts))


def in_repeated_windows(words: Words, hashes: np.ndarray, width: int = 3) -> np.ndarray:
    """For each word, whether it lies in a window of ``width`` words that its text holds twice or more."""
    starts = window_starts(words.counts, width)
    owner = np.repeat(np.arange(len(words.counts)), np.maximum(words.counts - width + 1, 0))
    _, often = _seen_before(owner, window_hashes(hashes, starts, width))
    change = np.zeros(len(words) + width + 1, np.int32)
    change[starts[often]] += 1
    change[starts[often] + width] -= 1
    return np.cumsum(change)[: len(words)] > 0
