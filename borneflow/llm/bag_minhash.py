"""BagMinHash signatures: min-wise hashing of multisets.

Every shingle runs a Poisson process over its weight. The weight axis is cut
into the intervals (0,1], (1,2], (2,4], (4,8] and so on; an interval's points
come in order of time, each with a place in the interval, and count when the
place lies within the shingle's weight. Two documents thus share the points of
their common weight. Points are dealt to registers at random, and the earliest
point of a register is its value: two registers agree with a chance equal to
the weighted Jaccard similarity. Only points up to the time by which all
registers are likely filled are made, so a long document costs little more
than one hash for each shingle.
"""

from __future__ import annotations

import numpy as np

from borneflow.llm.hashing import mix

_STEP = np.uint64(0x9E3779B97F4A7C15)
_LEVEL = np.uint64(0xD1B54A32D192ED03)


def _multisets(shingles: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each document with their counts: (document,
    shingle, count)."""
    ordered = shingles.copy()
    ends = np.cumsum(sizes)
    for a, b in zip(ends - sizes, ends, strict=True):
        ordered[a:b].sort()
    owner = np.repeat(np.arange(len(sizes)), sizes)
    new = np.ones(len(ordered), dtype=bool)
    new[1:] = (ordered[1:] != ordered[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    return owner[at], ordered[at], np.diff(np.append(at, len(ordered)))


def signatures(shingles: np.ndarray, sizes: np.ndarray, registers: int) -> np.ndarray:
    """One row of ``registers`` 32-bit values per document. Documents without
    shingles get zeros."""
    owner, element, weight = _multisets(shingles, sizes)
    # A row for each interval that the weight reaches: level 0 is (0,1], level l is (2**(l-1), 2**l].
    levels = np.ceil(np.log2(weight)).astype(np.int64) + 1
    row = np.repeat(np.arange(len(owner)), levels)
    level = np.arange(len(row)) - np.repeat(np.cumsum(levels) - levels, levels)
    owner, weight = owner[row], weight[row]
    low = np.where(level > 0, 1 << np.maximum(level - 1, 0), 0)
    rate = np.maximum(low, 1).astype(float)
    state = mix(element[row] + level.astype(np.uint64) * _LEVEL)

    best = np.full(len(sizes) * registers, np.inf)
    limit = registers * (np.log(registers) + 6) / np.maximum(sizes, 1)
    time = np.zeros(len(row))
    active = np.arange(len(row))
    waiting = []
    while len(active):
        state[active] += _STEP
        draw = mix(state[active])
        time[active] -= np.log(((draw >> np.uint64(11)).astype(float) + 0.5) / 2.0**53) / rate[active]
        early = time[active] <= limit[owner[active]]
        waiting.append(active[~early])
        active, draw = active[early], mix(draw[early] ^ _LEVEL)
        _register(best, time, active, draw, owner, low, rate, weight, registers)
        if not len(active):
            # Documents with an empty register go on for twice the time.
            empty = np.isinf(best.reshape(-1, registers)).any(axis=1) & (sizes > 0)
            if not empty.any():
                break
            rows = np.concatenate(waiting)
            rows = rows[empty[owner[rows]]]
            limit[empty] *= 2
            # Their next points are drawn already; take those that are due.
            while len(rows):
                due = rows[time[rows] <= limit[owner[rows]]]
                waiting = [rows[time[rows] > limit[owner[rows]]]]
                if len(due):
                    _register(best, time, due, mix(mix(state[due]) ^ _LEVEL), owner, low, rate, weight, registers)
                    active = due
                    break
                limit[empty] *= 2
    best[np.isinf(best)] = 0
    return best.astype(np.float32).view(np.uint32).reshape(-1, registers)


def _register(best, time, rows, draw, owner, low, rate, weight, registers) -> None:
    """Give the points of ``rows`` to their registers if their place lies
    within the weight."""
    place = low[rows] + ((draw >> np.uint64(32)).astype(float) / 2.0**32 * rate[rows]).astype(np.int64)
    inside = place < weight[rows]
    slot = owner[rows] * registers + (draw % np.uint64(registers)).astype(np.int64)
    np.minimum.at(best, slot[inside], time[rows[inside]])
