"""DartMinHash signatures of weighted sets.

Each element owns a region: its weight wide, and endless in time.  Darts fall
on the regions at random, one per unit of area, at places that depend only on
the element, so equal elements of different sets are hit by the same darts.
A dart also names one coordinate of the signature, and the earliest dart of a
coordinate is its value.  Two sets agree in a coordinate with a probability
equal to their weighted Jaccard similarity (the plain one for weights of 1).

Only darts up to a horizon are looked at, chosen so that a set gets enough of
them to fill all coordinates; its cost is its size plus the darts, not size
times coordinates.  A set with a coordinate left empty is thrown at again with
a later horizon, which changes none of the coordinates that were filled.
"""

from __future__ import annotations

import numpy as np

from tagloom.llm.words import mix

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_STEP = np.uint64(0xD1342543DE82EF95)


def _uniform(h: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1]."""
    return ((h >> np.uint64(11)).astype(np.float64) + 1) / (1 << 53)


def signatures(elements: np.ndarray, weights: np.ndarray, sets: np.ndarray, n_sets: int, size: int) -> np.ndarray:
    """A row of `size` 32-bit values per set; all-ones throughout for an empty set.

    elements: 64-bit hashes; weights: above 0; sets: the set of each element.
    """
    # Strips of width 1; a dart beyond a strip's share of the weight misses.
    strips = np.ceil(weights).astype(np.int64)
    of = np.repeat(np.arange(len(elements)), strips)
    layer = np.arange(len(of)) - np.repeat(np.cumsum(strips) - strips, strips)
    width = np.minimum(1.0, weights[of] - layer)
    strip, sets = mix(elements[of] + layer.astype(np.uint64) * _STEP), sets[of]

    earliest = np.full(n_sets * size, _EMPTY)
    total = np.bincount(sets, width, n_sets)
    horizon = np.divide(size * (np.log(size) + 4), total, out=np.zeros(n_sets), where=total > 0)
    throw = np.arange(len(strip))
    while len(throw):
        h, at, row, share = strip[throw], np.zeros(len(throw)), sets[throw], width[throw]
        while len(h):
            # The few elements of short sets need very many darts each, so these are thrown together.
            darts = np.empty((min(64, max(1, 4096 // len(h))), len(h)), np.uint64)
            for k in range(len(darts)):
                darts[k] = h = mix(h + _STEP)
            times = np.cumsum(np.vstack([at, -np.log(_uniform(darts))]), axis=0)[1:]
            live = times < horizon[row]
            dart, of_strip = mix(darts[live] ^ _STEP), np.nonzero(live)[1]
            hit = _uniform(mix(dart)) <= share[of_strip]
            place = row[of_strip[hit]] * size + (dart[hit] % np.uint64(size)).astype(np.int64)
            when = times[live][hit].astype(np.float32).view(np.uint32).astype(np.uint64)
            np.minimum.at(earliest, place, (when << np.uint64(32)) | (dart[hit] >> np.uint64(32)))
            on = live[-1]
            h, at, row, share = h[on], times[-1][on], row[on], share[on]
        lacking = (earliest.reshape(n_sets, size) == _EMPTY).any(axis=1) & (total > 0)
        horizon *= 2
        throw = throw[lacking[sets[throw]]]
    return (earliest & np.uint64(0xFFFFFFFF)).reshape(n_sets, size)


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for each `rows` coordinates of each set."""
    parts = signature.reshape(len(signature), -1, rows)
    keys = np.broadcast_to(np.arange(parts.shape[1], dtype=np.uint64), parts.shape[:2]).copy()
    for k in range(rows):
        keys = mix(keys * _STEP + parts[:, :, k] + np.uint64(1))
    return keys
