"""Benchmark contamination detection using a prefix-filtered set join (Chaudhuri, Ganti and Kaushik, ICDE 2006).

Each window of a benchmark item is represented as a set of (word shingle, offset) tokens. A document span that contains
enough of these tokens must contain at least one from any sufficiently large subset, so only the rarest few (the window's
prefix) are joined to the corpus. Each match gives a candidate position for the window, which is bounds-checked and then
verified by comparing the words.

Neither table is collected or broadcast without a size check. Corpus scans apply a bounded-size Bloom filter, so tasks
only emit shingles that might match.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadsieve.llm.batches import (
    to_list_array,
    map_slices,
    lengths_to_offsets,
    concat_ranges,
)
from leadsieve.llm.tables import select_id_and_text, without_ids, working_tables
from leadsieve.llm.words import Words
from leadsieve.operators.joins import lookup
from leadsieve.sources.scratch import stored

_PROBES_DDL = "array<struct<shingle: bigint, position: bigint, words_before: bigint, context: array<string>>>"


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for matching benchmark passages and flagging a document as contaminated.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter. It matches a document
    span of the same length that has at least a `containment` fraction of its shingles at the same offsets. A containment
    of 1 requires an exact match, and `shingle_words` then only affects performance. A document is contaminated if
    matches cover at least `hit_share` of its words.
    """

    window_words: int = 13
    shingle_words: int = 3
    containment: Fraction = Fraction(1)
    hit_share: Fraction = Fraction(1, 20)

    def __post_init__(self):
        if (
            not 1 <= self.shingle_words <= self.window_words
            or not 0 < self.containment <= 1
        ):
            raise ValueError(
                "A shingle must fit in a window, and containment is above 0 and at most 1"
            )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `contaminated`, and the matched `item_ids` and `spans` for every row.

    `benchmark` has `item_id` and `text` columns. Text is tokenized by `leadsieve.llm.words`. `item_ids` holds distinct
    strings in ascending order. Each span has the zero-based `start` and exclusive `end` of a run of matched words.

    Null or empty text has no words in either table, and long text is never truncated. Each document row is evaluated
    independently, so null ids and duplicate rows pass through. Duplicate items count once, and an item with a null id
    matches words but is not listed. Shingle frequency ties are broken by hash, which never affects the result.
    """
    texts = select_id_and_text(documents)
    with working_tables(documents.sparkSession) as materialize:
        tokens = materialize(_build_window_tokens(benchmark, rule))
        frequencies = materialize(
            _count_shingle_frequencies(texts, _ShingleBloomFilter(tokens))
        )
        prefixes = materialize(_select_prefix_tokens(tokens, frequencies, rule))
        doc_probes = materialize(
            _build_probes(texts, _ShingleBloomFilter(prefixes), rule).withColumn(
                "row", F.monotonically_increasing_id()
            )
        )

        candidates = lookup(
            doc_probes.select("row", "n_words", F.inline("probes")),
            prefixes,
            ["shingle"],
            "inner",
        )
        doc_matches = doc_probes.drop("probes").join(
            _merge_spans(_verify_candidates(candidates, rule)), "row", "left"
        )
        n_hit = F.coalesce("n_hit", F.lit(0))
        meets_threshold = (
            n_hit * rule.hit_share.denominator
            >= F.col("n_words") * rule.hit_share.numerator
        )
        return stored(
            doc_matches.select(
                "doc_id",
                "n_words",
                n_hit.alias("n_hit"),
                ((n_hit > 0) & meets_threshold).alias("contaminated"),
                F.coalesce("item_ids", F.array()).alias("item_ids"),
                F.coalesce("spans", F.array()).alias("spans"),
            )
        )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop contaminated rows, preserving all columns. Rows sharing an id (including null) are dropped together."""
    contamination = find_contamination(documents, benchmark, rule)
    return without_ids(
        documents, stored(contamination.filter("contaminated").select("doc_id"))
    )


class _ShingleBloomFilter:
    """Blocked Bloom filter over a table's `shingle` hashes. Each sets four bits in one 64-bit cell; capped at 32 MB."""

    _MOST_CELLS = 1 << 22
    _CELLS_PER_SHINGLE = 4
    _BIT_FIELDS = (40, 46, 52, 58)

    def __init__(self, shingles: DataFrame):
        count, self._sizes = shingles.agg(
            F.count("*"), F.collect_set("shingle_words")
        ).first()
        cells = np.zeros(
            min(1 << (count * self._CELLS_PER_SHINGLE).bit_length(), self._MOST_CELLS),
            np.int64,
        )
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))"
            for shift in self._BIT_FIELDS
        )
        cell_masks = (
            shingles.groupBy(F.expr(f"shingle & {len(cells) - 1}"))
            .agg(F.expr(f"bit_or({mask_sql})"))
            .toArrow()
        )
        cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
        self._cells = cells.view(np.uint64)

    def matches(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the positions, hashes and word counts of the shingles that pass the filter, sorted by position."""
        hits = np.concatenate(
            [np.empty((3, 0), np.int64), *self._matches_by_size(words)], axis=1
        )
        return tuple(np.ascontiguousarray(hits[:, np.argsort(hits[0], kind="stable")]))

    def _matches_by_size(self, words: Words) -> Iterator[np.ndarray]:
        for size in self._sizes:
            shingles = words.shingles(size)
            cells = self._cells[shingles.view(np.int64) & (len(self._cells) - 1)]
            positions = np.flatnonzero((cells != 0) & (words.remaining >= size))
            for shift in self._BIT_FIELDS:
                positions = positions[
                    cells[positions] >> (shingles[positions] >> shift & 63) & 1 == 1
                ]
            yield np.stack(
                [
                    positions,
                    shingles[positions].view(np.int64),
                    np.full(len(positions), size),
                ]
            )


def _build_window_tokens(benchmark: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Explode the benchmark into one row per `shingle` and `offset` of each `window` of each `item_id`."""

    def tokenize_items(batch: pa.RecordBatch) -> dict:
        words = Words.of(batch["text"])
        return {
            "item_id": batch["item_id"],
            "words": to_list_array(
                words.offsets, words.at(np.arange(len(words.codes)))
            ),
            "shingles": to_list_array(
                words.offsets, words.shingles(rule.shingle_words).view(np.int64)
            ),
        }

    texts = benchmark.selectExpr("string(item_id) AS item_id", "string(text) AS text")
    items = map_slices(
        texts,
        tokenize_items,
        "item_id string, words array<string>, shingles array<bigint>",
    )
    length = F.least(F.size("words"), F.lit(rule.window_words))
    shingle_words = F.least(length, F.lit(rule.shingle_words))
    window_starts = F.explode(F.sequence(F.lit(1), F.size("words") - length + 1))
    windows = items.filter(F.size("words") > 0).withColumn("first", window_starts)
    return windows.select(
        "item_id",
        F.slice("words", "first", length).alias("window"),
        shingle_words.alias("shingle_words"),
        F.slice("shingles", "first", length - shingle_words + 1).alias("shingles"),
    ).select(
        "item_id",
        "window",
        "shingle_words",
        F.posexplode("shingles").alias("offset", "shingle"),
    )


def _count_shingle_frequencies(
    texts: DataFrame, bloom_filter: _ShingleBloomFilter
) -> DataFrame:
    """Count the corpus-wide occurrences of each `shingle` that passes the Bloom filter."""

    def count_shingles(batch: pa.RecordBatch) -> dict:
        shingles, counts = np.unique(
            bloom_filter.matches(Words.of(batch["text"]))[1], return_counts=True
        )
        return {"shingle": shingles, "frequency": counts}

    counts = map_slices(
        texts.select("text"), count_shingles, "shingle bigint, frequency bigint"
    )
    return counts.groupBy("shingle").agg(F.sum("frequency").alias("frequency"))


def _shingle_count() -> Column:
    return F.size("window") - F.col("shingle_words") + 1


def _min_matching_shingles(rule: ContaminationRule) -> Column:
    return F.ceil(
        _shingle_count() * rule.containment.numerator / rule.containment.denominator
    ).cast("int")


def _select_prefix_tokens(
    tokens: DataFrame, frequencies: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Select each window's rarest tokens (allowed mismatches plus one), then drop those absent from the corpus."""
    window_keys = ["item_id", "window", "shingle_words"]
    token_frequencies = lookup(tokens, frequencies, ["shingle"]).fillna(
        0, ["frequency"]
    )
    by_rarity = F.sort_array(F.collect_set(F.struct("frequency", "shingle", "offset")))
    prefix = F.slice(
        "by_rarity", 1, _shingle_count() - _min_matching_shingles(rule) + 1
    )
    sorted_tokens = token_frequencies.groupBy(*window_keys).agg(
        by_rarity.alias("by_rarity")
    )
    return (
        sorted_tokens.select(*window_keys, F.inline(prefix))
        .filter("frequency > 0")
        .drop("frequency")
    )


def _build_probes(
    texts: DataFrame, bloom_filter: _ShingleBloomFilter, rule: ContaminationRule
) -> DataFrame:
    """Return each document's `n_words` and candidate shingles, each with the context words a window could cover."""

    def extract_probes(batch: pa.RecordBatch) -> dict:
        words = Words.of(batch["text"])
        batch_positions, shingles, sizes = bloom_filter.matches(words)
        doc_positions = (
            batch_positions
            - words.offsets[
                np.searchsorted(words.offsets, batch_positions, "right") - 1
            ]
        )
        # A shingle shorter than `shingle_words` is an entire item, so it needs no extra context.
        context_radius = np.where(
            sizes == rule.shingle_words, rule.window_words - sizes, 0
        )
        words_before = np.minimum(context_radius, doc_positions)
        lengths = words_before + np.minimum(
            sizes + context_radius, words.remaining[batch_positions]
        )
        contexts = to_list_array(
            lengths_to_offsets(lengths),
            words.at(concat_ranges(batch_positions - words_before, lengths)),
        )
        fields = {
            "shingle": shingles,
            "position": doc_positions,
            "words_before": words_before,
            "context": contexts,
        }
        probes = to_list_array(
            np.searchsorted(batch_positions, words.offsets),
            pa.record_batch(fields).to_struct_array(),
        )
        return {"doc_id": batch["doc_id"], "n_words": words.counts, "probes": probes}

    return map_slices(
        texts, extract_probes, f"doc_id bigint, n_words bigint, probes {_PROBES_DDL}"
    )


def _verify_candidates(candidates: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Return the `start` and `end` of each candidate window that passes the bounds check and the word comparison."""
    length = F.size("window")
    start = F.col("position") - F.col("offset")
    in_bounds = (length <= F.col("n_words")) & start.between(
        0, F.col("n_words") - length
    )
    span_words = F.slice(
        "context", (F.col("words_before") - F.col("offset") + 1).cast("int"), length
    )
    aligned = candidates.withColumn("stretch", F.when(in_bounds, span_words)).filter(
        in_bounds
    )

    def shingle_matches(index: Column) -> Column:
        return F.slice("stretch", index, "shingle_words") == F.slice(
            "window", index, "shingle_words"
        )

    is_match = F.col("stretch") == F.col("window")
    if rule.containment < 1:
        is_match |= F.size(
            F.filter(F.sequence(F.lit(1), _shingle_count()), shingle_matches)
        ) >= _min_matching_shingles(rule)
    return aligned.filter(is_match).select(
        "row", "item_id", start.alias("start"), (start + length).alias("end")
    )


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge the overlapping or adjacent matches of each `row` into spans."""
    intervals = matches.groupBy("row", "start", "end").agg(
        F.collect_set("item_id").alias("item_ids")
    )
    window_spec = Window.partitionBy("row").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_start_flags = intervals.withColumn("opens", F.col("start") > prev_max_end)
    item_ids = F.sort_array(
        F.array_distinct(F.flatten(F.collect_set("item_ids")))
    ).alias("item_ids")
    with_span_ids = with_start_flags.withColumn(
        "span", F.count_if("opens").over(window_spec)
    )
    spans = with_span_ids.groupBy("row", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), item_ids
    )
    return spans.groupBy("row").agg(
        F.sum(F.col("end") - F.col("start")).alias("n_hit"),
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
        item_ids,
    )
