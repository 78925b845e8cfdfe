"""Tests that token files round-trip token IDs and unigram counts match the tokenizer's Viterbi segmentation."""

import os
import struct
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from leadsieve.llm.token_counts import UnigramTokenCounter, count_tokens
from leadsieve.llm.token_files import read_tokens, write_tokens
from leadsieve.llm.tokenizing import TextEncoder, resolve_tokenizer_path
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpus import documents, generate_words

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "It's  İstanbul,\tΟΔΟΣ 12 é\x1c😀<|endoftext|>!",
    "  a ▁ \n\n 𓀀𓀁 <0x41> <s>",
]
ROWS = [
    (None, "no id"),
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            " ".join(generate_words("long", 20_000)),
            *(" ".join(generate_words(n, 60)) for n in range(80)),
        ],
        start=-3,
    ),
    *[(2**40, "A repeated row.")] * 2,
]
TEXT_FRAGMENTS = [*"aZéÉßÿİΣ'st.,!<|>7 \n\t ́\x1c\x00😀", "the", "'ll", "<|endoftext|>"]


def build_sentencepiece_model(scores: dict[str, float]) -> bytes:
    """Build a synthetic unigram model protobuf with `<unk>` first and a normalizer that only marks spaces."""
    pieces = [("<unk>", 0, 2), *((piece, score, 1) for piece, score in scores.items())]
    fields = [
        b"\n%c%b\x15%b\x18%c" % (len(p.encode()), p.encode(), struct.pack("<f", s), k)
        for p, s, k in pieces
    ]
    return (
        b"".join(b"\n%c%b" % (len(field), field) for field in fields)
        + b"\x1a\x02\x20\x00"
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_per_word_encoding_matches_tokenizer(name):
    encoder = TextEncoder(resolve_tokenizer_path(name))
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))

    @settings(deadline=None, database=None, max_examples=300)
    @given(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text())
    def assert_ids_match(text):
        assert (
            encoder.encode(text).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )

    assert_ids_match()


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_token_files_round_trip_as_one_stream_in_doc_id_order(
    spark, tmp_path, plane_bits
):
    path = resolve_tokenizer_path("word_bpe_49k.json")
    expected = []
    offset = 0
    tokenizer = Tokenizer.from_file(str(path))
    for doc_id, text in ROWS:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append(
            (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")), ids)
        )
        offset += len(ids)

    write_options = {
        "plane_bits": plane_bits,
        "block_ids": 1_001,
        "file_ids": 1_500,
        "range_bytes": 10_000,
    }
    manifest = write_tokens(
        documents(spark, ROWS[::-1]), str(tmp_path), path, 1, **write_options
    ).collect()
    assert 1 < len({entry.range for entry in manifest}) < len(manifest)
    tokens_df = read_tokens(spark, str(tmp_path))
    assert (
        sorted(collect_rows(tokens_df.drop("file")), key=lambda row: row[1]) == expected
    )

    # Deliberately corrupt the first plane of one file.
    with (tmp_path / manifest[0].file).open("r+b") as file:
        os.pwrite(file.fileno(), b"damage", 12)
    with pytest.raises(Exception, match="ZstdError"):
        read_tokens(spark, str(tmp_path)).collect()


def test_counts_match_unigram_tokenizer_on_real_vocabulary(spark):
    path = resolve_tokenizer_path("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=str(path))
    # Score special and byte pieces so low that they never match their literal text.
    pieces = [
        (model.id_to_piece(n), model.get_score(n) if n > 258 else -1e9)
        for n in range(len(model))
    ]
    unigram = Unigram(pieces, unk_id=0, byte_fallback=True)
    expected = [
        (
            n,
            len((text or "").encode()),
            len(unigram.tokenize(model.normalize(text or ""))),
        )
        for n, text in ROWS
    ]
    assert_rows(count_tokens(documents(spark, ROWS), path), expected)
    assert count_tokens(documents(spark, []), path).isEmpty()


@settings(deadline=None, database=None, max_examples=300)
@given(
    scores=st.dictionaries(
        st.text("ab▁", min_size=1, max_size=4),
        st.integers(0, 1),
        min_size=1,
        max_size=25,
    ),
    text=st.text("aab ?", max_size=30),
)
def test_counts_match_unigram_tokenizer_on_ties_and_unknown_characters(
    tmp_path_factory, scores, text
):
    # Set each piece's cost close to its length so that segmentations with different token counts often tie.
    scores = {piece: -float(len(piece) + extra) for piece, extra in scores.items()}
    path = tmp_path_factory.getbasetemp() / "made-up.model"
    path.write_bytes(build_sentencepiece_model(scores))
    unigram = Unigram([("<unk>", 0.0), *scores.items()], unk_id=0, byte_fallback=False)
    assert UnigramTokenCounter(path).count(text) == len(
        unigram.tokenize(text and "▁" + text.replace(" ", "▁"))
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    scores=st.dictionaries(
        st.text("aé😀", min_size=1, max_size=4),
        st.integers(0, 1),
        min_size=1,
        max_size=25,
    ),
    repeated=st.lists(
        st.tuples(st.text("aaé😀 —", max_size=12), st.sampled_from([1, 5, 70])),
        max_size=6,
    ),
)
def test_batch_counts_match_unigram_tokenizer_on_mixed_word_lengths(
    tmp_path_factory, scores, repeated
):
    scores = {
        piece: -float(len(piece) + extra)
        for piece, extra in (scores | {"▁": 0, "▁▁": 0, "▁a": 1}).items()
    }
    path = tmp_path_factory.getbasetemp() / "made-up.model"
    path.write_bytes(build_sentencepiece_model(scores))
    unigram = Unigram([("<unk>", 0.0), *scores.items()], unk_id=0, byte_fallback=False)
    texts = [text * repeat_count for text, repeat_count in repeated]
    expected = [
        len(unigram.tokenize(text and "▁" + text.replace(" ", "▁"))) for text in texts
    ]
    assert UnigramTokenCounter(path).count_each(texts).tolist() == expected
