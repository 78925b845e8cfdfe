"""Aho-Corasick matching and count-only Viterbi, vectorized across many short words one byte position at a time."""

import itertools
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa

from leadsieve.llm.batches import lengths_to_offsets, run_starts
from leadsieve.llm.words import to_delimited_bytes


class PieceAutomaton:
    """An Aho-Corasick automaton over the UTF-8 bytes of scored pieces, with a 1 KiB transition table per state.

    Each state is a prefix of a piece, and a match is a state for a complete piece. State 0 is the empty prefix.
    """

    def __init__(self, scores: Mapping[str, float]):
        piece_scores = {piece.encode(): score for piece, score in scores.items()}
        prefixes = sorted(
            {piece[:end] for piece in piece_scores for end in range(len(piece) + 1)},
            key=len,
        )
        state_by_prefix = {prefix: state for state, prefix in enumerate(prefixes)}
        parents = np.array([state_by_prefix[prefix[:-1]] for prefix in prefixes])
        last_bytes = np.array([0, *(prefix[-1] for prefix in prefixes[1:])])

        self.lengths = np.array([len(prefix) for prefix in prefixes])
        self.scores = np.array(
            [piece_scores.get(prefix, np.nan) for prefix in prefixes]
        )
        self.transitions = np.zeros((len(prefixes), 256), np.int32)
        failure_links, self._longest, self._next_shorter, self.shortest_length = (
            np.zeros((4, len(prefixes)), np.int64)
        )
        for start, end in itertools.pairwise(
            [*run_starts(self.lengths)[1:], len(prefixes)]
        ):
            states = np.arange(start, end)
            failure_links[states] = suffixes = self.transitions[
                failure_links[parents[states]], last_bytes[states]
            ]
            self.transitions[parents[states], last_bytes[states]] = states
            self.transitions[states] = self.transitions[suffixes]
            self._next_shorter[states] = shorter = self._longest[suffixes]
            self._longest[states] = longest = np.where(
                np.isnan(self.scores[states]), shorter, states
            )
            self.shortest_length[states] = np.where(
                shorter > 0, self.shortest_length[suffixes], self.lengths[longest]
            )

    def matches(self, states: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices in `states` where a piece ends and the corresponding match states, longest match first."""
        indices = np.arange(len(states))
        match_states = self._longest[states]
        while len(active := np.flatnonzero(match_states)):
            indices = indices[active]
            match_states = match_states[active]
            yield indices, match_states
            match_states = self._next_shorter[match_states]


def count_pieces_vectorized(
    words: pa.Array,
    automaton: PieceAutomaton,
    unknown_score: float,
    byte_fallback: bool,
) -> np.ndarray:
    """Count the pieces in each word's best segmentation, using one iteration per byte of the longest word.

    Matches are tried longest first, then the unknown character. Only a strictly higher score replaces an earlier one.
    """
    data, offsets = to_delimited_bytes(words, "", "")
    char_lengths = _utf8_char_lengths(data)
    order = np.argsort(-np.diff(offsets))
    starts = offsets[order]
    lengths = np.diff(offsets)[order]

    # Lattice row p has one cell per word of at least p bytes. Those words come first, as the order is longest first.
    row_widths = np.searchsorted(
        -lengths, -np.arange(lengths.max(initial=0) + 1), "right"
    )
    row_offsets = lengths_to_offsets(row_widths)
    best_scores = np.full(row_offsets[-1], -np.inf)
    piece_counts = np.zeros(row_offsets[-1], np.int32)
    ends_with_unknown = np.zeros(row_offsets[-1], bool)
    best_scores[: len(words)] = 0

    def relax_edges(
        end: int, indices: np.ndarray, sizes: np.ndarray, scores: np.ndarray | float
    ) -> tuple[np.ndarray, ...]:
        prev_cells = row_offsets[end - sizes] + indices
        cells = row_offsets[end] + indices
        path_scores = best_scores[prev_cells] + scores
        improved = np.flatnonzero(path_scores > best_scores[cells])
        cells = cells[improved]
        best_scores[cells] = path_scores[improved]
        return cells, prev_cells[improved], improved

    states = np.zeros(len(words), np.int32)
    for end, width in enumerate(row_widths[1:].tolist(), start=1):
        positions = starts[:width] + (end - 1)
        states = automaton.transitions[states[:width], data[positions]]
        for indices, match_states in automaton.matches(states):
            cells, prev_cells, _ = relax_edges(
                end,
                indices,
                automaton.lengths[match_states],
                automaton.scores[match_states],
            )
            piece_counts[cells] = piece_counts[prev_cells] + 1

        unknown_indices = np.flatnonzero(
            automaton.shortest_length[states] != char_lengths[positions]
        )
        sizes = char_lengths[positions[unknown_indices]]
        cells, prev_cells, improved = relax_edges(
            end, unknown_indices, sizes, unknown_score
        )
        piece_counts[cells] = piece_counts[prev_cells] + (
            sizes[improved] if byte_fallback else ~ends_with_unknown[prev_cells]
        )
        ends_with_unknown[cells] = True

    counts = np.empty(len(words), np.int64)
    counts[order] = piece_counts[row_offsets[lengths] + np.arange(len(words))]
    return counts


def _utf8_char_lengths(data: np.ndarray) -> np.ndarray:
    """Return each UTF-8 character's byte length at the position of its last byte, and 0 elsewhere."""
    boundaries = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    char_lengths = np.zeros(len(data), np.int32)
    char_lengths[boundaries[1:] - 1] = np.diff(boundaries)
    return char_lengths
