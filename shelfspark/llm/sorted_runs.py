"""Sorted runs of byte strings, stored without the bytes that neighbours share, and merged without reading those again."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

END = (-1, b"")


def sort_strings(rows: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of fixed-width rows, equal ones by `doc`, and how many bytes each then shares with the one before."""
    first = np.argsort(doc, kind="stable")
    order = first[np.argsort(rows[first].view(f"S{rows.shape[1]}").ravel(), kind="stable")]
    ordered = rows[order]
    differs = ordered[1:] != ordered[:-1]
    shared = np.where(differs.any(axis=1), differs.argmax(axis=1), rows.shape[1])
    return order, np.append(0, shared)[:len(order)]


def read_run(shared: bytes, sizes: bytes, tails: bytes) -> Iterator[tuple[int, bytes]]:
    """Each string of a run, with the number of bytes that it shares with the one before."""
    at, string = 0, b""
    for same, size in zip(shared, sizes, strict=True):
        end = at + size - same
        string = string[:same] + tails[at:end]
        at = end
        yield same, string


def merge_runs(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, int, bytes]]:
    """Merge sorted runs with a loser tree: (bytes shared with the string before, run, string) in order.

    Every loser remembers how many bytes it shares with the string that beat it. Of two strings, the one that shares
    more with the last winner comes first; only when both share the same number of bytes are they compared, from there on.
    """
    leaves = 1 << (len(runs) - 1).bit_length() if runs else 0
    shares, owners, strings = [None] * leaves, [0] * leaves, [b""] * leaves

    def climb(shared: int, run: int, string: bytes) -> tuple[int, int, bytes] | None:
        at = (run + leaves) >> 1
        while at:
            other = shares[at]
            if other is None:  # the first of two to arrive here while the tree is filled
                shares[at], owners[at], strings[at] = shared, run, string
                return None
            if other > shared:
                shares[at], shared = shared, other
                owners[at], run = run, owners[at]
                strings[at], string = string, strings[at]
            elif other == shared >= 0:
                rival = strings[at]
                shortest = min(len(string), len(rival))
                difference = int.from_bytes(string[shared:shortest]) ^ int.from_bytes(rival[shared:shortest])
                common = shortest - (difference.bit_length() + 7) // 8
                if rival[common:common + 1] < string[common:common + 1]:
                    owners[at], run = run, owners[at]
                    strings[at], string = string, rival
                shares[at] = common
            at >>= 1
        return shared, run, string

    best = None
    for run in range(leaves):
        shared, string = next(runs[run], END) if run < len(runs) else END
        best = climb(shared, run, string)
    while best is not None and best[0] >= 0:
        yield best
        run = best[1]
        shared, string = next(runs[run], END)
        best = climb(shared, run, string)
