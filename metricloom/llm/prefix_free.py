"""Suffix sorting with prefix-free parsing (Boucher et al., 2019).

A rolling hash selects fixed-width substrings as triggers. A phrase runs from one trigger to the end
of the next, so phrase suffixes that contain the closing trigger form a prefix-free set. Two text
suffixes can therefore be compared by the remainder of their current phrase, with ties broken by
the phrases that follow. Byte-level sorting is needed only for the dictionary of distinct phrases,
which is small when the text is repetitive.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc

from metricloom.llm import batches

_HASH_BASE = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Triggers:
    """Substrings of `width` bytes whose minimum rolling hash is in the first or last position.

    These are closed syncmers (Edgar, 2021). Unlike selecting hashes that are 0 modulo some number,
    they bound the gaps in any text: a trigger starts within every `reach` consecutive positions.
    """

    width: int
    reach: int

    @classmethod
    def inside_every(cls, length: int) -> "Triggers":
        """Create sparse triggers such that every `length`-byte string contains a full trigger."""
        reach = max(1, length * 4 // 9)
        return cls(width=length - reach + 1, reach=reach)

    def find(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and text index of each trigger fully contained in one text."""
        if len(data) < self.width:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        hashes = _rolling_hashes(data, self.width - self.reach)
        minima = _sliding_minima(hashes, self.reach + 1)
        starts = np.flatnonzero(
            (minima == hashes[: -self.reach]) | (minima == hashes[self.reach :])
        )
        text_ids = batches.offsets_to_parent_indices(np.searchsorted(starts, offsets))
        in_bounds = starts + self.width <= offsets[text_ids + 1]
        return starts[in_bounds], text_ids[in_bounds]


def suffix_order(
    data: np.ndarray, offsets: np.ndarray, positions: np.ndarray, triggers: Triggers
) -> np.ndarray:
    """Return the permutation that sorts `positions` by suffix. Suffixes stop at text boundaries."""
    trigger_starts, text_ids = triggers.find(data, offsets)

    # Each text starts a new phrase, and each trigger ends one phrase and starts the next.
    parse_offsets = np.searchsorted(trigger_starts, offsets) + np.arange(len(offsets))
    trigger_phrase_ids = np.arange(len(trigger_starts)) + text_ids + 1
    phrase_text_ids = batches.offsets_to_parent_indices(parse_offsets)
    phrase_starts = offsets[phrase_text_ids]
    phrase_ends = offsets[phrase_text_ids + 1]
    last_positions = phrase_ends - 1
    phrase_starts[trigger_phrase_ids] = last_positions[trigger_phrase_ids - 1] = (
        trigger_starts
    )
    phrase_ends[trigger_phrase_ids - 1] = trigger_starts + triggers.width

    parse = batches.substrings(
        data, phrase_starts, phrase_ends - phrase_starts
    ).dictionary_encode()
    dictionary, entry_offsets = batches.unpack_strings(parse.dictionary)
    entry_starts = entry_offsets[parse.indices.to_numpy()]

    phrase_ids = np.searchsorted(last_positions, positions)
    dict_positions = entry_starts[phrase_ids] + positions - phrase_starts[phrase_ids]
    dict_ranks = _dictionary_suffix_ranks(
        dictionary, entry_offsets, [entry_starts, dict_positions]
    )

    phrases_after = (
        parse_offsets[phrase_text_ids + 1] - np.arange(len(entry_starts)) - 1
    )
    parse_ranks = _parse_suffix_ranks(dict_ranks[entry_starts], phrases_after)
    next_ranks = np.where(phrases_after > 0, np.roll(parse_ranks, -1), 0)
    return np.argsort(dict_ranks[dict_positions] << 32 | next_ranks[phrase_ids])


def _dictionary_suffix_ranks(
    dictionary: np.ndarray,
    entry_offsets: np.ndarray,
    requested_positions: list[np.ndarray],
) -> np.ndarray:
    """Compute the dictionary's inverse suffix array at `requested_positions`.

    Equal suffixes receive the same rank.
    """
    is_requested = np.zeros(len(dictionary) + 1, bool)
    is_requested[np.concatenate(requested_positions)] = True
    starts = np.flatnonzero(is_requested[:-1])
    ends = entry_offsets[
        batches.offsets_to_parent_indices(np.searchsorted(starts, entry_offsets)) + 1
    ]
    suffixes = batches.substrings(dictionary, starts, ends - starts)
    ranks = np.zeros(len(is_requested), np.int64)
    ranks[starts] = pc.rank(suffixes, tiebreaker="dense").to_numpy()
    return ranks


def _parse_suffix_ranks(ranks: np.ndarray, phrases_after: np.ndarray) -> np.ndarray:
    """Compute the parse's inverse suffix array by prefix doubling, stopping at text boundaries."""
    stride = 1
    while stride <= phrases_after.max(initial=0):
        next_ranks = np.where(phrases_after >= stride, np.roll(ranks, -stride), 0)
        ranks = np.unique(ranks << 32 | next_ranks, return_inverse=True)[1] + 1
        stride *= 2
    return ranks


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of each sliding window of `width` bytes."""
    hashes = np.ones(len(data) - width + 1, np.uint32)
    for shift in range(width):
        hashes += data[shift : shift + len(hashes)]
        hashes *= _HASH_BASE
    return hashes


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
