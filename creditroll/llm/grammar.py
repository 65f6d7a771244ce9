"""Re-Pair grammar compression (Larsson and Moffat, 1999) for the token ids of one shard.

Frequent pairs of adjacent symbols are repeatedly replaced with new symbols. Each pass replaces many pairs at once;
when two overlap, the more frequent one takes priority, as in the sequential algorithm. Passes continue until no pair
is frequent. Merging cannot make an infrequent pair frequent, so each pass scans less data than the previous one.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from creditroll.llm.arrays import factorize, lengths_to_offsets

# A rule stores two symbols and a length, so a rule with fewer occurrences would make the shard larger.
MIN_PAIR_COUNT = 5


class Grammar(NamedTuple):
    """Symbols below ``len(terminals)`` map to token ids, and higher symbols to the rules ``lefts[i], rights[i]``.

    ``lengths`` holds the number of ids each rule expands to, and ``sequence`` holds the symbols of the whole shard.
    """

    terminals: np.ndarray
    lefts: np.ndarray
    rights: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decompress the ids in ``[start, stop)``, using the rule lengths to skip symbols outside that range."""
        n_terminals = len(self.terminals)
        lengths = np.concatenate([np.ones(n_terminals, np.int64), self.lengths])
        offsets = lengths_to_offsets(lengths[self.sequence])
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, stop)
        ids = np.empty(stop - start, np.uint32)
        symbols = self.sequence[first:last].astype(np.intp)
        positions = offsets[first:last] - start
        while len(symbols):
            in_range = (positions < len(ids)) & (positions + lengths[symbols] > 0)
            is_terminal = symbols < n_terminals
            leaves = np.flatnonzero(in_range & is_terminal)
            nonterminals = np.flatnonzero(in_range & ~is_terminal)
            ids[positions[leaves]] = self.terminals[symbols[leaves]]
            rules = symbols[nonterminals] - n_terminals
            positions = positions[nonterminals]
            symbols = np.concatenate(
                [self.lefts[rules], self.rights[rules]], dtype=np.intp
            )
            positions = np.concatenate(
                [positions, positions + lengths[symbols[: len(rules)]]]
            )
        return ids


def _find_frequent_pairs(
    keys: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return keys seen at least ``min_count`` times, rarest first, and each input's 1-based rank among them, or 0."""
    sorted_keys = np.sort(keys)
    repeated = sorted_keys[min_count - 1 :].compress(
        sorted_keys[min_count - 1 :] == sorted_keys[: len(keys) - min_count + 1]
    )
    frequent_keys, counts = np.unique(repeated, return_counts=True)
    # Random tie-breaking replaces about a third of a repeated passage's pairs per pass; ordered might replace only one.
    frequent_keys = frequent_keys[
        np.argsort(counts + np.random.default_rng(0).random(len(counts)))
    ]
    return (
        frequent_keys,
        pc.index_in(keys, pa.array(frequent_keys)).fill_null(-1).to_numpy() + 1,
    )


def _find_replacement_positions(pair_ranks: np.ndarray, min_count: int) -> np.ndarray:
    """Return positions where a pair outranks both overlapping pairs, if it does so at least ``min_count`` times."""
    priority = np.pad(pair_ranks, 1)
    # In a run of identical symbols, skip every second pair to avoid overlaps.
    repeats = (
        np.flatnonzero((pair_ranks[1:] == pair_ranks[:-1]) & (pair_ranks[1:] > 0)) + 1
    )
    run_starts = np.maximum.accumulate(
        np.where(np.diff(repeats, prepend=-1) > 1, repeats, 0)
    )
    priority[repeats[(repeats - run_starts) % 2 == 0] + 1] = 0
    # A pair that is frequent only because it overlaps itself must not block its neighbours.
    if len(repeats):
        priority *= (np.bincount(priority) >= min_count).take(priority)
    positions = np.flatnonzero(
        (priority[1:-1] > priority[:-2]) & (priority[1:-1] > priority[2:])
    )
    selected_ranks = pair_ranks[positions]
    return positions[np.bincount(selected_ranks).take(selected_ranks) >= min_count]


def compress(ids: np.ndarray, min_count: int = MIN_PAIR_COUNT) -> Grammar:
    """Compress ``ids`` losslessly until no pair in the sequence has ``min_count`` non-overlapping occurrences."""
    sequence, terminals = factorize(ids)
    sequence = sequence.astype(np.uint32)
    lengths = np.ones(len(terminals), np.uint32)
    lefts = rights = sequence[:0]
    keep_mask = np.ones(len(sequence), bool)
    # Track the positions of symbols that can still be paired, and whether each can pair with the next one.
    active = np.arange(len(sequence))
    can_pair = active < len(sequence) - 1
    while len(starts := np.flatnonzero(can_pair)) >= min_count:
        symbols = sequence.take(active)
        keys = (
            symbols[:-1].astype(np.uint32 if len(lengths) < 2**16 else np.uint64)
            * len(lengths)
            + symbols[1:]
        )
        pair_ranks = np.zeros(len(active), np.int32)
        frequent_keys, pair_ranks[starts] = _find_frequent_pairs(
            keys.take(starts), min_count
        )
        positions = _find_replacement_positions(pair_ranks, min_count)
        if not len(positions):
            break
        is_rule = (
            np.bincount(pair_ranks[positions], minlength=len(frequent_keys) + 1) > 0
        )
        left, right = np.divmod(frequent_keys[is_rule[1:]], len(lengths))
        sequence[active[positions]] = (len(lengths) - 1 + np.cumsum(is_rule)).take(
            pair_ranks[positions]
        )
        keep_mask[active[positions + 1]] = False
        lefts = np.concatenate([lefts, left])
        rights = np.concatenate([rights, right])
        lengths = np.concatenate([lengths, lengths[left] + lengths[right]])
        can_pair = pair_ranks > 0
        still_active = can_pair | np.roll(can_pair, 1)
        still_active[positions + 1], can_pair[positions] = (
            False,
            can_pair[positions + 1],
        )
        active = active.compress(still_active)
        can_pair = can_pair.compress(still_active)
    return Grammar(
        terminals.to_numpy(),
        lefts,
        rights,
        lengths[len(terminals) :],
        sequence.compress(keep_mask),
    )
