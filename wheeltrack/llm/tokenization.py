"""Loads tokenizer files once on the driver and encodes texts with them on the executors."""

import hashlib
import json
import os
import re
from array import array
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wheeltrack.llm.arrays import (
    HashIndex,
    to_binary_column,
    from_binary_column,
    changes,
    hash_spans,
    lengths_to_offsets,
)
from wheeltrack.llm.texts import is_ascii_whitespace, split_batches_by_bytes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Token ids are stored as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = "<u4"
TOKEN_ID_BYTES = 4

MAX_CACHED_WORDS = 1_500_000
_REINDEX_GROWTH_FACTOR = 1.25

_LIBRARY_BY_EXTENSION = {".json": "tokenizers", ".model": "sentencepiece"}

# Preprocessing config of uncased word-level BPE tokenizers. It drops whitespace and splits letters
# from punctuation, so a word's token ids do not depend on its context.
_WORDWISE_PREPROCESSING_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
_SPECIAL_TOKEN_PATTERN = re.compile(r"<[\w|/]+>")
# Leading bytes of special tokens and combining accents, which are processed before lowercasing.
_CASE_SENSITIVE_BYTES = b"<\xcc\xcd"
_IS_LOWERCASE = np.array([chr(code_point).islower() for code_point in range(256)])
_LOWERCASE_LETTERS = "".join(map(chr, np.flatnonzero(_IS_LOWERCASE)))
_LOWERCASE_WORD_PATTERN = re.compile(f"[{_LOWERCASE_LETTERS}]+")


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a Hugging Face tokenizers `.json` file or a SentencePiece `.model` file."""

    library: str
    content: bytes

    @classmethod
    def read(cls, name: str, directory: str | None = None) -> "TokenizerFile":
        """Read a local tokenizer file. `directory` defaults to `$TOKENIZER_DIR`."""
        path = Path(directory or os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), name)
        if path.suffix not in _LIBRARY_BY_EXTENSION:
            raise ValueError(
                f"{name} must end in one of {', '.join(_LIBRARY_BY_EXTENSION)}"
            )
        return cls(_LIBRARY_BY_EXTENSION[path.suffix], path.read_bytes())

    def version_digest(self) -> str:
        """Return a SHA-256 digest of the file contents and the tokenizer library version."""
        library_version = f"{self.library} {version(self.library)}\n"
        return hashlib.sha256(library_version.encode() + self.content).hexdigest()

    def load(self) -> Callable[[list[str]], list[list[int]]]:
        """Return a batch encode function that applies no special tokens, truncation or padding."""
        if self.library == "sentencepiece":
            return SentencePieceProcessor(
                model_proto=self.content, num_threads=1
            ).encode
        encode = self.steps.encode_batch_fast
        return lambda texts: [
            encoding.ids for encoding in encode(texts, add_special_tokens=False)
        ]

    @cached_property
    def steps(self) -> Tokenizer:
        # Disable parallelism by default because each Spark task gets one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def is_wordwise(self) -> bool:
        """Return whether encoding word by word gives the same ids as encoding the whole text."""
        if self.library != "tokenizers":
            return False
        config = json.loads(self.content)
        special_tokens = [token["content"] for token in config["added_tokens"]]
        return (
            all(
                config[step] == expected
                for step, expected in _WORDWISE_PREPROCESSING_CONFIG.items()
            )
            and all(map(_SPECIAL_TOKEN_PATTERN.fullmatch, special_tokens))
            and not config["model"].get("dropout")
        )


class Encoder:
    """Encodes texts to token ids, using a per-word cache when that does not affect the result."""

    def __init__(self, tokenizer: TokenizerFile) -> None:
        self._encode = tokenizer.load()
        self._is_wordwise = tokenizer.is_wordwise()
        if self._is_wordwise:
            # All-lowercase words need no preprocessing other than the byte-level mapping.
            pre_tokenize = tokenizer.steps.pre_tokenizer.pre_tokenize_str
            self._byte_spelling = {
                ord(letter): pre_tokenize(letter)[0][0] for letter in _LOWERCASE_LETTERS
            }
            self._merge = tokenizer.steps.model.tokenize
        self._forget()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the per-text offsets into it."""
        if not self._is_wordwise:
            return _flatten_token_ids(
                self._encode([text])[0] for text in texts.to_pylist()
            )
        if len(self._hashes) > MAX_CACHED_WORDS:
            self._forget()
        positions = []
        n_words = []
        missing_hashes = []
        missing_words = []
        for chunk in split_batches_by_bytes([pa.record_batch({"text": texts})]):
            data, text_starts, starts, ends = _split_into_words(chunk["text"])
            hashes = hash_spans(data, starts, ends)
            positions.append(self._index.find(hashes))
            n_words.append(np.diff(np.searchsorted(starts, text_starts)))
            missing = np.flatnonzero(positions[-1] < 0)
            missing_hashes.append(hashes[missing])
            missing_words.append(_extract_spans(data, starts[missing], ends[missing]))
        positions = np.concatenate(positions)
        positions[positions < 0] = self._learn(
            np.concatenate(missing_hashes), pa.concat_arrays(missing_words)
        )
        ids, word_offsets = from_binary_column(
            self._ids.take(positions), TOKEN_ID_DTYPE
        )
        return ids, word_offsets[lengths_to_offsets(np.concatenate(n_words))]

    def _forget(self) -> None:
        self._hashes, self._ids = np.empty(0, np.uint64), pa.array([], pa.binary())
        self._index = HashIndex(self._hashes)

    def _learn(self, hashes: np.ndarray, words: pa.Array) -> np.ndarray:
        """Return the cache positions of unindexed words, encoding and caching any new ones."""
        n_indexed = len(self._index.owners)
        positions = HashIndex(self._hashes[n_indexed:]).find(hashes)
        uncached = np.flatnonzero(positions < 0)
        positions += n_indexed
        first_indices = HashIndex(hashes[uncached]).owners
        is_first = first_indices == np.arange(len(first_indices))
        positions[uncached] = len(self._hashes) + np.cumsum(is_first)[first_indices] - 1

        new_words = (
            words.take(uncached[is_first])
            .cast(pa.string())
            .to_numpy(zero_copy_only=False)
        )
        new_ids = to_binary_column(*_flatten_token_ids(map(self._word_ids, new_words)))
        self._ids = pa.concat_arrays([self._ids, new_ids])
        self._hashes = np.concatenate([self._hashes, hashes[uncached[is_first]]])
        if len(self._hashes) > _REINDEX_GROWTH_FACTOR * n_indexed:
            self._index = HashIndex(self._hashes)
        return positions

    def _word_ids(self, word: str) -> list[int]:
        if not _LOWERCASE_WORD_PATTERN.fullmatch(word):
            return self._encode([word])[0]
        byte_level_word = (
            word if word.isascii() else word.translate(self._byte_spelling)
        )
        return [token.id for token in self._merge(byte_level_word)]


def _extract_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    spans_and_gaps = to_binary_column(
        data, np.append(np.column_stack([starts, ends]), len(data))
    )
    return spans_and_gaps.take(np.arange(0, len(spans_and_gaps), 2))


def _flatten_token_ids(sequences: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    ids, offsets = array("I"), [0]
    for sequence in sequences:
        ids.fromlist(sequence)
        offsets.append(len(ids))
    return np.array(ids, TOKEN_ID_DTYPE), np.array(offsets)


def _split_into_words(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the concatenated bytes, the text offsets, and the word start and end offsets.

    To let `Road,` reuse the cache entry for `road`, a period or comma after a lowercase letter
    starts a new word, and A-Z are lowercased in texts where that cannot change the token ids.
    """
    encoded = [
        text if any(byte in text for byte in _CASE_SENSITIVE_BYTES) else text.lower()
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    data = np.frombuffer(b" ".join([*encoded, b""]), np.uint8)
    punct_indices = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    # UTF-8 encodes U+00C0 to U+00FF as the byte 0xC3 followed by the code point minus 64.
    prev_byte = data[punct_indices - 1]
    prev_char = np.where(
        data[punct_indices - 2] == 0xC3,
        prev_byte + 64,
        np.where(prev_byte < 128, prev_byte, 0),
    )
    in_word = ~is_ascii_whitespace(data)
    is_boundary = changes(in_word)
    is_boundary[punct_indices[_IS_LOWERCASE[prev_char]]] = True
    boundaries = np.flatnonzero(is_boundary)
    word_indices = np.flatnonzero(in_word[boundaries])
    return (
        data,
        lengths_to_offsets([len(text) + 1 for text in encoded]),
        boundaries[word_indices],
        boundaries[word_indices + 1],
    )
