"""BPE encoding and decoding, with merges vectorized in NumPy.

The symbols of many words are stored in one flat array. Each iteration looks up the rank of every
adjacent pair by binary search over the sorted merge rule keys, merges the lowest-ranked pairs of
all words at once, and removes fully merged words from the working set.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce

from tradehouse.llm.batches import (
    Batches,
    sizes_to_offsets,
    from_binary,
    list_offsets,
    run_start_mask,
    split_batches,
    to_lists,
)
from tradehouse.llm.steps import build_output_schema
from tradehouse.llm.text import valid_utf8_text
from tradehouse.llm.tokenizer import BATCH_BYTES, Tokenizer, byte_alphabet

_NO_MERGE_RANK = np.iinfo(np.int32).max


class BytePairCodec(Tokenizer):
    """A tokenizer that reimplements BPE merging and decoding, matching the library's output."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        model = self.spec["model"]
        self._decoder = (self.spec["decoder"] or {}).get("type")
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
            raise ValueError("Only plain BPE models are supported")
        if self._decoder not in (None, "ByteLevel"):
            raise ValueError(f"The decoder {self._decoder} is not supported")

        ids = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        self._inner_ids = np.array([ids[byte] for byte in byte_alphabet()])
        self._final_ids = np.array([ids[byte + suffix] for byte in byte_alphabet()])
        rules = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        left, right, self._merged = np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in rules]
        ).T
        ranks = np.arange(len(left), dtype=np.int32)
        rank_by_token = np.full(max(ids.values()) + 1, -1)
        rank_by_token[self._merged] = ranks
        if (np.maximum(rank_by_token[left], rank_by_token[right]) >= ranks).any():
            raise ValueError(
                "A merge rule comes before a rule that makes one of its parts"
            )
        order = np.argsort(_pair_keys(left, right))
        self._keys = _pair_keys(left, right)[order]
        self._ranks = ranks[order]
        self._longest_token = max(map(len, ids))

        to_bytes = self.bytes_of if self._decoder else str.encode
        tokens = {token_id: to_bytes(token) for token, token_id in ids.items()}
        tokens |= {
            token_id: token.encode() for token, token_id in self.added_ids.items()
        }
        self._tokens = pa.array([*map(tokens.get, range(max(tokens) + 1))], pa.binary())

    def encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each pre-tokenized piece as a list of token ids."""
        data, offsets = from_binary(pieces, np.uint8)
        symbols = self._inner_ids[data]
        symbols[offsets[1:] - 1] = self._final_ids[data[offsets[1:] - 1]]
        word_ids = np.repeat(np.arange(len(pieces), dtype=np.int32), np.diff(offsets))
        # Once a word is fully merged, each symbol is output at the position of its first byte.
        positions = np.arange(len(data), dtype=np.int32)
        output = np.full(len(data), -1, np.int32)
        ranks = np.full(len(data), _NO_MERGE_RANK, np.int32)
        is_stale = np.ones(len(data), bool)
        while len(symbols):
            pairs = np.flatnonzero(is_stale[:-1] & (word_ids[:-1] == word_ids[1:]))
            ranks[is_stale] = _NO_MERGE_RANK
            ranks[pairs] = self._rank_of(symbols[pairs], symbols[pairs + 1])
            starts = np.flatnonzero(run_start_mask(word_ids))
            sizes = np.diff(starts, append=len(word_ids))
            is_active = np.repeat(
                np.minimum.reduceat(ranks, starts) < _NO_MERGE_RANK, sizes
            )
            output[positions[~is_active]] = symbols[~is_active]

            merge_indices = self._next_merges(ranks, word_ids)
            symbols[merge_indices] = self._merged[ranks[merge_indices]]
            is_active[merge_indices + 1] = False
            is_stale = np.zeros(len(symbols), bool)
            is_stale[merge_indices] = is_stale[merge_indices - 1] = True
            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            word_ids = word_ids[active]
            positions = positions[active]
            ranks, is_stale = ranks[active], is_stale[active]
        return to_lists(output[output >= 0], sizes_to_offsets(output >= 0)[offsets])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, including special tokens.

        Out-of-vocabulary ids raise an error. If the tokenizer defines no decoder, the raw token
        strings are joined with spaces.
        """
        tokens = to_lists(self._tokens.take(ids.flatten()), list_offsets(ids))
        if self._decoder is None:
            return pc.binary_join(tokens, b" ").view(pa.string())
        joined = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([data.decode(errors="replace") for data in joined], pa.string())

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = _pair_keys(left, right)
        indices = np.searchsorted(self._keys[:-1], keys)
        return np.where(
            self._keys[indices] == keys, self._ranks[indices], _NO_MERGE_RANK
        )

    def _next_merges(self, ranks: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return indices of pairs that sequential BPE (lowest rank, leftmost first) also merges.

        Only pairs within the maximum token length can consume a pair's symbols. A pair therefore
        only needs the lowest rank in its own and the two adjacent blocks, so very long words take
        few iterations.
        """
        is_block_start = run_start_mask(word_ids)
        is_block_start[:: self._longest_token] = True
        blocks = np.flatnonzero(is_block_start)
        block_min = np.minimum.reduceat(ranks, blocks)
        continued = np.flatnonzero(~run_start_mask(word_ids[blocks]))
        local_min = block_min.copy()
        local_min[continued] = np.minimum(
            local_min[continued], block_min[continued - 1]
        )
        local_min[continued - 1] = np.minimum(
            local_min[continued - 1], block_min[continued]
        )
        local_min[local_min == _NO_MERGE_RANK] = -1
        pairs = np.flatnonzero(
            ranks == np.repeat(local_min, np.diff(blocks, append=len(ranks)))
        )

        # Pairs overlap in a run of identical symbols, so merge every other one from the run start.
        is_run_start = run_start_mask(pairs - np.arange(len(pairs)))
        run_start = pairs[is_run_start][np.cumsum(is_run_start) - 1]
        return pairs[
            ((pairs - run_start) % 2 == 0) & (ranks[run_start - 1] != ranks[run_start])
        ]


def encode_documents(
    docs: DataFrame, tokenizer_json: str, decode: bool = False
) -> DataFrame:
    """Tokenize each full document using ``tokenizer_json``, returning ``doc_id`` and ``ids``.

    If ``decode`` is set, a ``decoded`` column holds the text decoded from those ids. Null text
    yields no ids, and invalid UTF-8 bytes are replaced with U+FFFD. Each input row produces one
    output row regardless of ``doc_id``, and empty input gives an empty result. Needs no shuffle.
    """

    def encode_batches(batches: Batches) -> Batches:
        codec = BytePairCodec(tokenizer_json)
        for batch in split_batches(batches, limit=BATCH_BYTES):
            for rows, ids in codec.encode(batch["text"]):
                decoded = {"decoded": codec.decode(ids)} if decode else {}
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][rows], "ids": ids} | decoded
                )

    added_fields = "ids array<int>, decoded string" if decode else "ids array<int>"
    texts = docs.select("doc_id", valid_utf8_text())
    return texts.mapInArrow(
        encode_batches, build_output_schema(texts, ["doc_id"], added_fields)
    )


def decode_documents(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """Return ``doc_id`` and the text ``decoded`` from ``ids``; null ids yield an empty string."""

    def decode_batches(batches: Batches) -> Batches:
        codec = BytePairCodec(tokenizer_json)
        for batch in batches:
            yield batch.drop_columns("ids").append_column(
                "decoded", codec.decode(batch["ids"])
            )

    ids = encoded.select("doc_id", coalesce(array_compact("ids"), array()).alias("ids"))
    return ids.mapInArrow(
        decode_batches, build_output_schema(ids, ["doc_id"], "decoded string")
    )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left << 32 | right
