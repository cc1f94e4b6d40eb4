"""Suffixes of highly repetitive text in corpus order, by prefix-free parsing.

A rolling hash picks trigger strings, and every trigger starts a phrase, which reaches
over the next trigger. Repetitive text has few distinct phrases. Their suffixes (the
dictionary) and the suffixes of the sequence of phrases (the parse) are sorted apart.
A suffix of the text is a suffix of one phrase followed by a suffix of the parse, so
the two orders combine into that of the whole text.
"""

from __future__ import annotations

import numpy as np

TRIGGER = 8  # bytes the rolling hash looks at
PHRASE = 32  # one string in so many is a trigger


def rolling_hashes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every ``TRIGGER`` neighbouring bytes as one number, and its hash."""
    grams = text.astype(np.uint64)
    for width in (1, 2, 4):
        grams = grams[:-width] | grams[width:] << np.uint64(8 * width)
    hashes = grams * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(32)
    return grams, hashes * np.uint64(0xD6E8FEB86659FD93)


def suffix_ranks(symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rank of each suffix of several sequences written one after the other; equal suffixes share a rank.

    ``symbols`` are numbers from 0, and ``ends`` says for every position where its sequence
    ends. Each round doubles the length by which suffixes are compared, and sorts only
    those that are still tied.
    """
    at = np.arange(len(symbols))
    base = int(symbols.max(initial=0)) + 2
    length = max(1, 62 // base.bit_length())
    key = np.zeros(len(at), np.int64)
    for step in range(length):
        inside = np.where(at + step < ends, symbols[np.minimum(at + step, len(at) - 1)].astype(np.int64) + 1, 0)
        key = key * base + inside
    rank, tied = np.zeros(len(at), np.int64), at
    while len(tied):
        order = np.argsort(key)
        tied, key = tied[order], key[order]
        place, old = np.arange(len(tied)), rank[tied]
        new = np.flatnonzero(np.append(True, np.diff(key) != 0))
        sizes = np.diff(np.append(new, len(tied)))
        group = np.maximum.accumulate(np.where(np.append(True, np.diff(old) != 0), place, 0))
        rank[tied] = old + np.repeat(new, sizes) - group
        tied = tied[(np.repeat(sizes, sizes) > 1) & (ends[tied] - tied >= length)]
        later = np.where(tied + length < ends[tied], rank[np.minimum(tied + length, len(at) - 1)] + 1, 0)
        key = rank[tied] * (len(at) + 1) + later
        length *= 2
    return rank


def _ends(lengths: np.ndarray) -> np.ndarray:
    return np.repeat(np.cumsum(lengths), lengths)


def corpus_order(pieces: list[bytes], starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes at ``starts`` in lexicographic order, and the joined text's numbers for every 8 bytes.

    ``starts`` are places in the joined text; each suffix ends with its piece. Suffixes
    that begin alike stand next to each other.
    """
    joined = b"".join(pieces)
    lengths = np.array([len(p) for p in pieces])
    ends = _ends(lengths)
    grams, hashes = rolling_hashes(np.frombuffer(joined, np.uint8))
    triggers = np.flatnonzero(hashes >> np.uint64(32) < 2**32 // PHRASE)
    triggers = triggers[triggers + TRIGGER <= ends[triggers]]
    phrases = np.union1d(triggers, (np.cumsum(lengths) - lengths)[lengths > 0])
    piece_end = ends[phrases]
    stops = np.minimum(np.append(phrases[1:], len(joined)) + TRIGGER, piece_end)

    dictionary: dict[bytes, int] = {}
    parse = np.array([dictionary.setdefault(joined[a:b], len(dictionary)) for a, b in zip(phrases, stops)])
    sizes = np.array([len(p) for p in dictionary])
    places = np.cumsum(sizes) - sizes
    dictionary_ranks = suffix_ranks(np.frombuffer(b"".join(dictionary), np.uint8), _ends(sizes))
    parse_ranks = suffix_ranks(dictionary_ranks[places][parse], np.searchsorted(phrases, piece_end))

    phrase = np.searchsorted(phrases, starts, "right") - 1
    first = dictionary_ranks[places[parse[phrase]] + starts - phrases[phrase]]
    following = np.append(parse_ranks + 1, 0)[phrase + 1]
    following[stops[phrase] == piece_end[phrase]] = 0
    return starts[np.lexsort((following, first))], grams


def repeated_starts(pieces: list[bytes], copies: np.ndarray, span: int) -> list[np.ndarray]:
    """For every piece, whether the ``span`` bytes from each place on also start anywhere else.

    A piece with two copies or more repeats all of its strings. ``span`` is at least 8.
    """
    windows = np.array([max(0, len(p) - span + 1) for p in pieces])
    begins = np.cumsum([0, *map(len, pieces[:-1])])
    starts = np.repeat(begins - (np.cumsum(windows) - windows), windows) + np.arange(windows.sum())
    repeated = np.zeros(begins[-1] + len(pieces[-1]) + 1, bool)
    if len(starts):
        order, grams = corpus_order(pieces, starts)
        alike = np.arange(len(order) - 1)  # neighbours that agree so far
        for offset in [*range(0, span - TRIGGER, TRIGGER), span - TRIGGER]:
            alike = alike[grams[order[alike] + offset] == grams[order[alike + 1] + offset]]
        repeated[order[alike]] = repeated[order[alike + 1]] = True
    return [repeated[b : b + n] | (c > 1) for b, n, c in zip(begins, windows, copies)]
