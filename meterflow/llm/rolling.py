"""Hashes of all runs of a given length in a sequence, with numpy.

``prefixes`` and ``between`` are fast and serve to find candidates; texts can be
made whose hashes collide. ``exact_prefixes`` and ``exact_between`` decide: modulo a prime and with a
base drawn at random, two different runs of n bytes are equal with a chance of n in 2**61.
"""

from __future__ import annotations

import secrets

import numpy as np

#: Odd, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15


INVERSE = pow(BASE, -1, 1 << 64)


def powers(base: int, size: int) -> np.ndarray:
    """Powers 0 to ``size - 1`` of ``base``, modulo 2**64."""
    factors = np.full(size, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors, out=factors)


def mixed(values: np.ndarray) -> np.ndarray:
    """Each 64-bit number scrambled, one to one, so that all bits depend on all bits."""
    values = values ^ (values >> np.uint64(33))
    values *= np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


def prefixes(values: np.ndarray) -> np.ndarray:
    """Polynomial hashes of the first 0, 1, ... values."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.add(values, 1, out=out[1:], dtype=np.uint64, casting="unsafe")
    out[1:] *= powers(BASE, len(values))
    return np.cumsum(out, out=out)


def between(prefix: np.ndarray, begin: np.ndarray, end: np.ndarray, inverse: np.ndarray | None = None) -> np.ndarray:
    """Hashes of the runs from ``begin`` to ``end``; equal runs have equal hashes wherever they lie.

    ``inverse`` are the powers of ``INVERSE``, for callers that ask often.
    """
    return mixed((prefix[end] - prefix[begin]) * (powers(INVERSE, len(prefix)) if inverse is None else inverse)[begin])


def runs_of(prefix: np.ndarray, length: int) -> np.ndarray:
    """``between`` for the runs of ``length`` from every place."""
    hashes = prefix[length:] - prefix[: len(prefix) - length]
    hashes *= powers(INVERSE, len(hashes))
    return mixed(hashes)


PRIME = (1 << 61) - 1
#: Drawn by the driver and sent to all tasks with their functions.
EXACT_BASE = secrets.randbelow(PRIME - 1000) + 500
EXACT_INVERSE = pow(EXACT_BASE, -1, PRIME)


def _reduced(values: np.ndarray) -> np.ndarray:
    values = (values & np.uint64(PRIME)) + (values >> np.uint64(61))
    return np.minimum(values, values - np.uint64(PRIME))  # below PRIME, the difference wraps around


def times(a: np.ndarray, b: np.ndarray | int) -> np.ndarray:
    """Products modulo ``PRIME`` of numbers below it, from halves whose products fit 64 bits."""
    b = np.asarray(b, np.uint64)
    half, low = np.uint64(31), np.uint64((1 << 31) - 1)
    a1, a0, b1, b0 = a >> half, a & low, b >> half, b & low
    middle = a1 * b0 + a0 * b1
    # 2**61 is 1, so what lies above moves down.
    return _reduced(np.uint64(2) * a1 * b1 + (middle >> np.uint64(30)) + ((middle & np.uint64((1 << 30) - 1)) << half) + a0 * b0)


def exact_powers(base: int, size: int) -> np.ndarray:
    """Powers 0 to ``size - 1`` of ``base``, modulo ``PRIME``."""
    out = np.ones(size, np.uint64)
    known = 1
    while known < size:
        more = min(known, size - known)
        out[known : known + more] = times(out[:more], pow(base, known, PRIME))
        known += more
    return out


def exact_prefixes(data: np.ndarray, forward: np.ndarray | None = None) -> np.ndarray:
    """Polynomial hashes of the first 0, 1, ... bytes of ``data``, at most 2**30; ``forward`` are the powers of ``EXACT_BASE``, if known."""
    forward = exact_powers(EXACT_BASE, len(data)) if forward is None else forward[: len(data)]
    terms = times(data.astype(np.uint64) + np.uint64(1), forward)
    low, high = np.cumsum(terms & np.uint64((1 << 31) - 1)), np.cumsum(terms >> np.uint64(31))
    return np.concatenate([np.zeros(1, np.uint64), _reduced(_reduced(low) + times(_reduced(high), 1 << 31))])


def exact_between(prefix: np.ndarray, begin: np.ndarray, end: np.ndarray, inverse: np.ndarray | None = None) -> np.ndarray:
    """Hashes of the runs from ``begin`` to ``end``; ``inverse`` are the powers of ``EXACT_INVERSE``, for callers that ask often."""
    inverse = exact_powers(EXACT_INVERSE, len(prefix)) if inverse is None else inverse
    return mixed(times(_reduced(prefix[end] + np.uint64(PRIME) - prefix[begin]), inverse[begin]))


def word_edges(data: np.ndarray, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the words of ``data``, which is ``texts`` with a blank after each, begin and end, and where each text's words begin (one more at the end)."""
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(np.diff(blank, prepend=True))
    begin, end = edges[::2], edges[1::2]
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    return begin, end, np.concatenate([[0], np.searchsorted(begin, text_ends)])


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word between ASCII blanks in ``texts``, and where each text's words begin (one more at the end)."""
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    begin, end, firsts = word_edges(data, texts)
    return between(prefixes(data), begin, end), firsts


def run_starts(firsts: np.ndarray, length: int) -> np.ndarray:
    """Where runs of ``length`` begin that lie in one text; text i reaches from ``firsts[i]`` to ``firsts[i + 1]``."""
    change = np.zeros(firsts[-1] + 1, np.int64)
    np.add.at(change, firsts[:-1], 1)
    np.add.at(change, np.maximum(firsts[1:] - length + 1, firsts[:-1]), -1)
    return np.flatnonzero(np.cumsum(change)[:-1])


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    so_far = np.minimum.accumulate(blocks, axis=1).ravel()
    to_come = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(to_come[:count], so_far[width - 1 : width - 1 + count])
