"""Grammar compression of token ids by repeated pair replacement (Re-Pair), in numpy.

Frequent pairs of neighbouring symbols become new symbols, round after round. Every rule keeps the number of ids that
it stands for, so a reader can find and expand any stretch without expanding what stands before it.
"""

from __future__ import annotations

import numpy as np

SYMBOLS = 1 << 16
_SLOTS = 1 << 18


def _slots(pairs: np.ndarray) -> np.ndarray:
    return (pairs * np.uint32(2654435761)) >> np.uint32(32 - 18)


def compress(ids: np.ndarray, ends: np.ndarray, first_rule: int, least: int = 16, gain: float = 0.03) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``symbols, ends, rules`` for ids below ``first_rule``; ``rules`` has the pair of symbol ``first_rule + i`` in row i.

    ``ends`` are the positions behind the last id of every document; no pair reaches over them. Each round replaces
    the pairs seen at least ``least`` times, the most frequent first as far as symbols below 2^16 last, and rounds
    end when one shortens the symbols by less than ``gain``.
    """
    symbols, ends = ids.astype(np.uint16), np.asarray(ends, dtype=np.int64)
    rules = np.empty((0, 2), dtype=np.uint16)
    while (free := SYMBOLS - first_rule - len(rules)) > 0 and len(symbols) > 1:
        pairs = (symbols[:-1].astype(np.uint32) << np.uint32(16)) | symbols[1:]
        inner = np.ones(len(pairs), dtype=bool)
        inner[ends[(ends > 0) & (ends < len(symbols))] - 1] = False
        seen = np.sort(pairs[inner])
        starts = np.flatnonzero(np.concatenate([[True], seen[1:] != seen[:-1]])) if len(seen) else np.empty(0, dtype=np.int64)
        counts = np.diff(np.append(starts, len(seen)))
        often = np.flatnonzero(counts >= least)
        if not len(often):
            break
        # Half of the free symbols at most: later rounds build on this one's.
        often = often[np.argsort(-counts[often], kind="stable")[: max(1, free // 2)]]
        chosen = seen[starts[often]]
        # Of pairs that share a slot of the lookup table the most frequent goes first; the others wait for a round.
        chosen = chosen[np.sort(np.unique(_slots(chosen), return_index=True)[1])]
        pair_at, rule_at = np.zeros(_SLOTS, dtype=np.uint32), np.full(_SLOTS, -1, dtype=np.int32)
        pair_at[_slots(chosen)], rule_at[_slots(chosen)] = chosen, np.arange(len(chosen))
        slots = _slots(pairs)
        hits = np.flatnonzero((pair_at[slots] == pairs) & (rule_at[slots] >= 0) & inner)
        # Of matches that overlap in a row, every second one counts.
        run = np.concatenate([[True], np.diff(hits) > 1])
        place = np.arange(len(hits))
        hits = hits[(place - np.maximum.accumulate(np.where(run, place, 0))) % 2 == 0]
        size = len(symbols)
        symbols[hits] = first_rule + len(rules) + rule_at[slots[hits]]
        keep = np.ones(size, dtype=bool)
        keep[hits + 1] = False
        symbols = symbols[keep]
        ends = ends - np.searchsorted(hits, ends)
        rules = np.concatenate([rules, np.stack([chosen >> np.uint32(16), chosen & np.uint32(0xFFFF)], axis=1).astype(np.uint16)])
        if len(hits) < gain * size:
            break
    return symbols, ends, rules


def expansion_lengths(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """Number of ids behind every symbol: 1 for an id, the sum of its parts for a rule."""
    lengths = np.ones(first_rule + len(rules), dtype=np.int64)
    for i, (left, right) in enumerate(rules.tolist()):
        lengths[first_rule + i] = lengths[left] + lengths[right]
    return lengths


def expand(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids behind ``symbols``, as unsigned 32-bit numbers; ``lengths`` are the rules' expansion lengths."""
    used = np.unique(symbols)
    needed = np.zeros(first_rule + len(rules), dtype=bool)
    needed[used] = True
    for i in range(len(rules) - 1, -1, -1):
        if needed[first_rule + i]:
            needed[rules[i]] = True
    text: dict[int, np.ndarray] = {}
    part = lambda s: text[s] if s >= first_rule else np.array([s], dtype="<u4")
    for i, (left, right) in enumerate(rules.tolist()):
        if needed[first_rule + i]:
            text[first_rule + i] = np.concatenate([part(left), part(right)])
    own = np.ones(first_rule + len(rules), dtype=np.int32)
    own[first_rule:] = lengths
    starts = np.zeros(first_rule + len(rules), dtype=np.int32)
    flat = [part(s) for s in used.tolist()]
    starts[used] = np.concatenate([[0], np.cumsum([len(x) for x in flat])[:-1]]) if len(flat) else 0
    flat = np.concatenate(flat) if flat else np.empty(0, dtype="<u4")
    each = own[symbols]
    total = np.cumsum(each, dtype=np.int32)
    if not len(total):
        return flat
    at = np.repeat(starts[symbols] - (total - each), each)
    at += np.arange(total[-1], dtype=np.int32)
    return flat.take(at)
