"""Exact token counts under a unigram language model, without materializing the tokens."""

import math
import re
from functools import cached_property
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from leadsieve.llm.batches import map_slices, lengths_to_offsets
from leadsieve.llm.lockstep import PieceAutomaton, count_pieces_vectorized
from leadsieve.llm.tables import select_id_and_text
from leadsieve.llm.words import to_delimited_bytes

# Unigram tokenizers score an unknown character this far below their lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0

# SentencePiece replaces spaces with this marker. A word is a run of markers plus the text that follows it.
_SPACE_MARKER = "▁".encode()
_MARKER_WITHIN_PIECE = re.compile("[^▁]▁")

# Longer words are too rare to benefit from vectorization, so they are segmented one at a time.
_MAX_VECTORIZED_WORD_BYTES = 64


class UnigramTokenCounter:
    """Count tokens in the best-scoring segmentation, using a SentencePiece model's pieces, scores and normalizer.

    Follows the rules of `tokenizers.models.Unigram`. Scores are summed in double precision. When two paths reach a
    position with the same score, the one with the longer last piece wins. An out-of-vocabulary character falls back
    to its UTF-8 bytes if the vocabulary has byte pieces; otherwise a run of such characters counts as one token.

    A BPE model is also treated as a unigram vocabulary, so the counts differ from those its merges would produce.
    """

    def __init__(self, path: str | Path):
        self._model = Path(path).read_bytes()

    def count(self, text: str) -> int:
        """Return the token count of the full text."""
        return int(self.count_each([text])[0])

    def count_each(self, texts: list[str]) -> np.ndarray:
        """Return the token count of each full text, segmenting each distinct word only once."""
        data, text_offsets = to_delimited_bytes(
            pa.array(map(self._processor.normalize, texts), pa.large_string()), "", ""
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if not self._pieces_span_words:
            is_boundary[_word_starts(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        encoded = words.dictionary_encode()
        token_offsets = lengths_to_offsets(
            self._count_words(encoded.dictionary)[encoded.indices.to_numpy()]
        )
        return np.diff(token_offsets[np.searchsorted(boundaries, text_offsets)])

    def _count_words(self, words: pa.Array) -> np.ndarray:
        is_short = pc.binary_length(words).to_numpy() <= _MAX_VECTORIZED_WORD_BYTES
        short_words = words.filter(is_short)
        counts = np.empty(len(words), np.int64)
        counts[is_short] = count_pieces_vectorized(
            short_words, self._tables, self._unknown_score, self._has_byte_pieces
        )
        counts[~is_short] = [
            self._viterbi(word) for word in words.filter(~is_short).to_pylist()
        ]
        return counts

    def _viterbi(self, text: str) -> int:
        """Count tokens with Viterbi, storing only the best score and token count per position (no backtracking)."""
        best_scores = [0.0] + [-math.inf] * len(text)
        token_counts = [0] * (len(text) + 1)
        matches = self._automaton.iter(text)
        if not self._characters.issuperset(text):
            matches = self._with_unknowns(text, matches)
        unknown_end = -1
        # Matches are ordered by end position, then longest first, so a strict comparison implements the tie-break.
        for last_index, (length, score, n_tokens) in matches:
            end = last_index + 1
            start = end - length
            if best_scores[start] + score > best_scores[end]:
                if n_tokens is None:
                    n_tokens, unknown_end = unknown_end != start, end
                best_scores[end], token_counts[end] = (
                    best_scores[start] + score,
                    token_counts[start] + n_tokens,
                )
        return token_counts[-1]

    def _with_unknowns(self, text: str, matches) -> list:
        """Add a match for each unknown character. Its token count is None if it may merge with a preceding unknown."""
        unknown_matches = [
            (
                position,
                (
                    1,
                    self._unknown_score,
                    len(character.encode()) if self._has_byte_pieces else None,
                ),
            )
            for position, character in enumerate(text)
            if character not in self._characters
        ]
        return sorted([*matches, *unknown_matches], key=lambda match: match[0])

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _scores(self) -> dict[str, float]:
        model = self._processor
        special_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = (
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        )
        return {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in normal_ids
        }

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, score in self._scores.items():
            automaton.add_word(piece, (len(piece), score, 1))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _characters(self) -> frozenset[str]:
        return frozenset(piece for piece in self._scores if len(piece) == 1)

    @cached_property
    def _unknown_score(self) -> float:
        return min(self._scores.values()) - _UNKNOWN_PENALTY

    @cached_property
    def _has_byte_pieces(self) -> bool:
        return self._processor.is_byte(self._processor.piece_to_id("<0x00>"))

    @cached_property
    def _pieces_span_words(self) -> bool:
        return "▁" not in self._characters or any(
            map(_MARKER_WITHIN_PIECE.search, self._scores)
        )

    @cached_property
    def _tables(self) -> PieceAutomaton:
        return PieceAutomaton(self._scores)


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return the byte offset of each run of space markers in normalized text."""
    markers = np.flatnonzero(data == _SPACE_MARKER[0])
    markers = markers[
        (data[markers + 1] == _SPACE_MARKER[1])
        & (data[markers + 2] == _SPACE_MARKER[2])
    ]
    return markers[np.diff(markers, prepend=markers[:1]) != len(_SPACE_MARKER)]


def count_tokens(documents: DataFrame, vocabulary_path: str | Path) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each row, using `UnigramTokenCounter` with a SentencePiece model.

    No shuffle is needed, and the vocabulary is serialized with the tasks. Null or empty texts have zero tokens, and
    long texts are not truncated. Rows are counted independently, so null ids and duplicate rows are preserved.
    """
    counter = UnigramTokenCounter(vocabulary_path)
    # Workers reuse broadcast values across tasks, so this dict caches each worker's first counter and its automata.
    worker_cache = documents.sparkSession.sparkContext.broadcast({})

    def count_batch_tokens(batch: pa.RecordBatch) -> dict:
        counts = worker_cache.value.setdefault("counter", counter).count_each(
            batch["text"].to_pylist()
        )
        return {
            "doc_id": batch["doc_id"],
            "n_bytes": batch["n_bytes"],
            "n_tokens": counts,
        }

    texts = select_id_and_text(documents).selectExpr(
        "*", "bigint(octet_length(text)) AS n_bytes"
    )
    return map_slices(
        texts, count_batch_tokens, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )
