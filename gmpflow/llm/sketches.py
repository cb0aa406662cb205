"""Similarity sketches of sets: equal-length rows whose shared entries estimate Jaccard similarity."""

from __future__ import annotations

import numpy as np

from gmpflow.llm.words import mix

_STEP = 0xD1342543DE82EF95


def similarity_sketches(sets: list[np.ndarray], size: int) -> np.ndarray:
    """One row of ``size`` unsigned integers for each non-empty set of 64-bit hashes.

    Works in up to ``2 * size`` rounds, as fast similarity sketching does. In each of
    the first ``size`` rounds every element is thrown into one bin by a hash of its own
    and the bin keeps the least value. Round ``size + i`` throws all elements into bin
    ``i``, so that every bin is sure to be filled. A bin filled in an earlier round
    always beats a later one, and a set whose bins are all filled takes no further part;
    both hold for any two sets alike, so equal entries keep the probability of the sets'
    similarity while large sets need only one or two rounds.
    """
    empty = np.iinfo(np.uint64).max
    sketch = np.full((len(sets), size), empty, dtype=np.uint64)
    lengths = np.array([len(s) for s in sets], dtype=np.int64)
    open_rows = np.flatnonzero(lengths)
    if not len(open_rows):
        return sketch
    elements = np.concatenate([sets[i] for i in open_rows])
    owner = np.repeat(open_rows, lengths[open_rows])
    flat = sketch.reshape(-1)
    for step in range(2 * size):
        thrown = (elements ^ np.uint64((step + 1) * _STEP % (1 << 64))) * np.uint64(_STEP)
        thrown ^= thrown >> np.uint64(32)
        thrown *= np.uint64(_STEP)
        # the highest bits choose the bin, the 54 lowest are the value, the round comes before both
        bins = ((thrown >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64) if step < size else step - size
        np.minimum.at(flat, owner * size + bins, (thrown & np.uint64((1 << 54) - 1)) | np.uint64(step << 54))
        filled = ~(sketch[open_rows] == empty).any(axis=1)
        if filled.any():
            done = np.zeros(len(sets), dtype=bool)
            done[open_rows[filled]] = True
            open_rows = open_rows[~filled]
            if not len(open_rows):
                break
            keep = ~done[owner]
            elements, owner = elements[keep], owner[keep]
    return sketch


def band_keys(sketches: np.ndarray, rows: int) -> np.ndarray:
    """Signed 64-bit keys, one per band of ``rows`` sketch entries; the band's number is mixed in."""
    bands = sketches.shape[1] // rows
    parts = sketches[:, : bands * rows].reshape(len(sketches), bands, rows)
    keys = np.broadcast_to(mix(np.arange(1, bands + 1, dtype=np.uint64)), parts.shape[:2])
    for k in range(rows):
        keys = mix(keys * np.uint64(_STEP) + parts[:, :, k])
    return keys.astype(np.int64)
