"""Encode text with a `tokenizers` file, caching token ids per word when that cannot change the result."""

import json
import os
import re
import zlib
from array import array
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

# Preprocessing used by lowercasing word-level BPE. It drops whitespace and never matches across it.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORDWISE_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Latin-1 letters followed by simple punctuation. The preprocessing above only lowercases and splits off the letters.
_PLAIN_WORD = re.compile(r'([A-Za-zÀ-ÖØ-öø-ÿ]+)([!"#$%&()*,.:;?]*)')


def resolve_tokenizer_path(name: str) -> Path:
    """Return `name` as a path if it exists, otherwise resolve it against the `TOKENIZER_DIR` directory."""
    path = (
        Path(name)
        if Path(name).exists()
        else Path(os.environ.get("TOKENIZER_DIR", ""), name)
    )
    if not path.exists():
        raise FileNotFoundError(
            f"No tokenizer file {name}: give its path, or set TOKENIZER_DIR to its folder"
        )
    return path


class WordCache(dict):
    """Memoize a function of a single word. The cache is cleared when it is full."""

    LONGEST_WORD = 64

    def __init__(self, function: Callable[[str], object], most_words: int):
        super().__init__()
        self._function = function
        self._most_words = most_words

    def __missing__(self, word: str):
        result = self._function(word)
        if len(self) >= self._most_words:
            self.clear()
        if len(word) <= self.LONGEST_WORD:
            self[word] = result
        return result


class _PackedCache:
    """A fixed-size, direct-mapped cache from letter sequences to bytes, with no Python object per entry.

    Each word hashes to one slot holding the entry length, the word, a zero byte and the result. Collisions overwrite.
    """

    _SLOTS, _SLOT_BYTES = 1 << 20, 48

    def __init__(self, function: Callable[[str], bytes]):
        self._function, self._table = function, bytearray(
            self._SLOTS * self._SLOT_BYTES
        )

    def __getitem__(self, letters: str) -> bytes:
        key, table = letters.encode() + b"\0", self._table
        slot = zlib.crc32(key) % self._SLOTS * self._SLOT_BYTES
        if table.startswith(key, slot + 1, slot + table[slot]):
            return bytes(table[slot + 1 + len(key) : slot + table[slot]])
        result = self._function(letters)
        length = 1 + len(key) + len(result)
        if length <= self._SLOT_BYTES:
            table[slot : slot + length] = b"%c%b%b" % (length, key, result)
        return result


class TextEncoder:
    """Produce the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    The contents of the tokenizer file are serialized with the encoder, so executors do not need the file.
    """

    def __init__(self, path: str | Path):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        vocabulary = config["model"]["vocab"]
        ids = (
            vocabulary.values()
            if isinstance(vocabulary, dict)
            else range(len(vocabulary))
        )
        self.largest_id = max(*ids, *(token["id"] for token in config["added_tokens"]))
        self._wordwise = (
            (config["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers")
            == _WORDWISE_PRE_TOKENIZERS
            and all(
                re.fullmatch(r"<\S+>", token["content"])
                for token in config["added_tokens"]
            )
        )

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of the full text."""
        if not self._wordwise:
            return np.frombuffer(self._packed_ids(text), np.uint32)
        words = text.replace("\n", " ").split(" ")
        return np.frombuffer(b"".join(map(self._words.__getitem__, words)), np.uint32)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _words(self) -> WordCache:
        tokenize = self._tokenizer.model.tokenize
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str

        def encode_letters(letters: str) -> bytes:
            tokens = tokenize(
                letters if letters.isascii() else pre_tokenize(letters)[0][0]
            )
            return array("I", [token.id for token in tokens]).tobytes()

        # BPE merging is the expensive step, so words that differ only in case and punctuation share a cache entry.
        bpe_cache = _PackedCache(encode_letters)
        fallback_cache = WordCache(self._packed_ids, most_words=20_000)

        def encode_word(word: str) -> bytes:
            match = _PLAIN_WORD.fullmatch(word)
            return (
                bpe_cache[match[1].lower()] + fallback_cache[match[2]]
                if match
                else fallback_cache[word]
            )

        return WordCache(encode_word, most_words=80_000)

    def _packed_ids(self, text: str) -> bytes:
        return array(
            "I", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()
