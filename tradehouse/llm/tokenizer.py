"""Byte-level BPE tokenizers loaded from ``tokenizers`` JSON files.

Text is normalised and pre-tokenized into *pieces*, which are encoded independently. Within a
batch, each distinct word is pre-tokenized once and each distinct piece is encoded once.
"""

import json
import os
import unicodedata
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers

from tradehouse.llm.batches import (
    sizes_to_offsets,
    list_offsets,
    chunk_slices,
    split_words,
    to_lists,
)

WORD_BPE = "word_bpe_49k.json"

#: Bytes of text encoded per batch. Larger batches deduplicate more words but use more memory.
BATCH_BYTES = 40 * 2**20
_CHUNK_BYTES = 2**19

# Preprocessing config of tokenizers that lowercase and drop whitespace, as found in their JSON.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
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

#: Ranges stable across Unicode versions: Latin, Greek, Cyrillic, punctuation, kana, Han and Hangul.
STABLE_UNICODE_RANGES = (
    (0, 0x52F),
    (0x2000, 0x206F),
    (0x3000, 0x30FF),
    (0x4E00, 0x9FA5),
    (0xAC00, 0xD7A3),
)


def read_tokenizer(name: str = WORD_BPE, directory: str | None = None) -> str:
    """Read a tokenizer definition from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )


def byte_alphabet() -> list[str]:
    """Build the byte-to-character table, remapping non-visible bytes sequentially from U+0100."""
    code_points = iter(range(0x100, 0x200))
    chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else chr(next(code_points))
        for char in chars
    ]


class Tokenizer:
    """Batch encoder matching ``tokenizers`` without special tokens, padding or truncation."""

    def __init__(self, definition: str):
        self.spec = json.loads(definition)
        self.library = tokenizers.Tokenizer.from_str(definition)
        added_tokens = self.spec["added_tokens"]
        pre_tokenizer = self.spec["pre_tokenizer"] or {}
        pre_tokenizers = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
        options = ("single_word", "lstrip", "rstrip", "normalized")
        if pre_tokenizers[-1].get("type") != "ByteLevel" or any(
            t[o] for t in added_tokens for o in options
        ):
            raise ValueError(
                "Only byte-level tokenizers with literal added tokens are supported"
            )

        self.added_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self.added_ids, key=len, reverse=True)
        self._added = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._alphabet = byte_alphabet()
        self._byte_of = {ord(char): byte for byte, char in enumerate(self._alphabet)}
        normalizers = (self.spec["normalizer"] or {}).get("normalizers")
        self._is_word_wise = (normalizers, pre_tokenizers) == (
            _WORD_NORMALIZERS,
            _WORD_SPLITTERS,
        )

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, pa.ListArray]]:
        """Encode non-null ``texts``, yielding consecutive row slices with one id list per text."""
        slices = list(chunk_slices(pc.binary_length(texts).to_numpy(), _CHUNK_BYTES))
        words, word_offsets = zip(
            *(self._words(texts[rows]) for rows in slices), strict=True
        )
        words = pa.chunked_array(words).dictionary_encode()
        unique_words = (
            words.chunk(0).dictionary if words.num_chunks else pa.array([], pa.string())
        )
        indices = np.concatenate(
            [np.empty(0, np.int32), *(chunk.indices for chunk in words.chunks)]
        )
        ids_by_word = self._encode_words(unique_words)
        starts = sizes_to_offsets([offsets[-1] for offsets in word_offsets])
        for rows, offsets, start in zip(slices, word_offsets, starts, strict=False):
            yield rows, _concat_lists(
                ids_by_word, indices[start : start + offsets[-1]], offsets
            )

    def encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each piece to token ids with the underlying ``tokenizers`` model."""
        tokenize = self.library.model.tokenize
        alphabet = self._alphabet
        byte_level_pieces = (
            (
                piece
                if piece.isascii() and piece.isalpha()
                else _to_byte_alphabet(piece, alphabet)
            )
            for piece in pieces.to_numpy(zero_copy_only=False)
        )
        ids = [[token.id for token in tokenize(piece)] for piece in byte_level_pieces]
        return pa.array(ids, pa.list_(pa.int32()))

    def bytes_of(self, token: str) -> bytes:
        """Decode a vocabulary token to its raw bytes."""
        return token.translate(self._byte_of).encode("latin-1")

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        return (
            split_words(texts)
            if self._is_word_wise
            else (texts, np.arange(len(texts) + 1))
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        pieces = pa.concat_arrays(
            [self._cut(chunk) for chunk in _split_into_chunks(words)]
        )
        # Prepend the added tokens so they get the lowest dictionary indices.
        added_tokens = pa.array(list(self.added_ids), pa.string())
        encoded = pa.concat_arrays([added_tokens, pieces.flatten()]).dictionary_encode()
        ids_by_piece = [
            pa.array(
                [[token_id] for token_id in self.added_ids.values()],
                pa.list_(pa.int32()),
            ),
            *map(
                self.encode_pieces,
                _split_into_chunks(encoded.dictionary[len(added_tokens) :]),
            ),
        ]
        indices = encoded.indices.to_numpy()[len(added_tokens) :]
        return _concat_lists(
            pa.concat_arrays(ids_by_piece), indices, list_offsets(pieces)
        )

    def _cut(self, words: pa.Array) -> pa.ListArray:
        """Normalise and pre-tokenize each word into pieces.

        The Python path is several times faster than ``tokenizers`` but uses different Unicode
        tables, so words containing characters the two may disagree on fall back to the library.
        """
        stable_ranges = "".join(
            rf"\x{{{low:x}}}-\x{{{high:x}}}" for low, high in STABLE_UNICODE_RANGES
        )
        fallback_mask = pc.match_substring_regex(
            words, f"[^{stable_ranges}]" if self._is_word_wise else ""
        )
        for token in self.added_ids:
            fallback_mask = pc.or_(fallback_mask, pc.match_substring(words, token))
        findall = regex.compile(_WORD_PATTERN).findall
        normalize = unicodedata.normalize
        pairs = zip(
            words.to_numpy(zero_copy_only=False),
            np.asarray(fallback_mask).tolist(),
            strict=True,
        )
        # The library lowercases one character at a time, so it never applies the final sigma rule.
        pieces = [
            (
                self._cut_by_library(word)
                if needs_fallback
                else findall(normalize("NFC", word).replace("Σ", "σ").lower())
            )
            for word, needs_fallback in pairs
        ]
        return pa.array(pieces, pa.list_(pa.string()))

    def _cut_by_library(self, text: str) -> list[str]:
        normalizer, pieces = self.library.normalizer, []
        for segment in filter(None, self._added.split(text)):
            if segment in self.added_ids:
                pieces.append(segment)
                continue
            normalized = (
                segment if normalizer is None else normalizer.normalize_str(segment)
            )
            pre_tokenized = self.library.pre_tokenizer.pre_tokenize_str(normalized)
            pieces += [self.bytes_of(piece).decode() for piece, _ in pre_tokenized]
        return pieces


def _to_byte_alphabet(piece: str, alphabet: list[str]) -> str:
    return piece.encode().decode("latin-1").translate(alphabet)


def _split_into_chunks(strings: pa.Array) -> list[pa.Array]:
    sizes = pc.binary_length(strings).to_numpy()
    return [strings[rows] for rows in chunk_slices(sizes, _CHUNK_BYTES // 4)] or [
        strings
    ]


def _concat_lists(
    lists: pa.ListArray, indices: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Gather ``lists`` at ``indices`` and concatenate each group delimited by ``offsets``."""
    gathered = lists.take(indices)
    return to_lists(gathered.flatten(), gathered.offsets.to_numpy()[offsets])
