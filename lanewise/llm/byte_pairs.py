"""Linear-time byte-level BPE, using longest-match search with backtracking.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible:
running BPE on the pair's bytes yields the same two tokens (van Antwerpen and Neubeck, 2024). The
encoder picks the longest token compatible with the previous one, and backtracks if there is none.
No position is entered twice, and the merge loop only runs on token pairs, with its results cached.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import count, pairwise
from os import PathLike
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lanewise.llm.arrays import (
    binary_column,
    flatten_bytes,
    list_column,
    lengths_to_offsets,
    segment_sums,
)
from lanewise.llm.splitting import PreTokenizer
from lanewise.llm.tasks import Columns, map_column

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_VOCABULARY_BYTES = 32 << 20

# With both caches full, a worker uses about 250 MB.
_MAX_CACHED_PIECES = 1_200_000
_MAX_CACHED_PAIRS = 1_000_000
_MAX_CACHED_PIECE_LENGTH = 64


class Tokenizer:
    """Byte-level BPE tokenizer built from a vocabulary and a split pattern. Ids are merge ranks."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._splitter = PreTokenizer(pattern)

    def __getstate__(self) -> dict:
        """Pickle only the vocabulary and pre-tokenizer. Workers build their own trie and caches."""
        return {"_ranks": self._ranks, "_splitter": self._splitter}

    @classmethod
    def load(
        cls,
        path: str | PathLike,
        pattern: str = SPLIT_PATTERN,
        max_bytes: int = MAX_VOCABULARY_BYTES,
    ) -> Tokenizer:
        """Load a vocabulary file with one Base64 token and its rank per line.

        The file size is limited to ``max_bytes`` because every task holds the vocabulary in memory.
        """
        if Path(path).stat().st_size > max_bytes:
            raise ValueError(f"{path} is larger than {max_bytes} bytes")
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, texts: pa.Array | pa.ChunkedArray) -> pa.Array:
        """Encode each text as token ids. Null is treated as empty, and invalid UTF-8 as U+FFFD."""
        split = self._splitter.pieces
        encode_piece = self._piece_ids.__getitem__
        encoded = [
            b"".join(map(encode_piece, split(text.decode(errors="replace"))))
            for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        ]
        ids = np.frombuffer(b"".join(encoded), np.int32)
        return list_column(
            ids, lengths_to_offsets(np.array(list(map(len, encoded)))) // ids.itemsize
        )

    def decode(self, id_lists: pa.Array | pa.ChunkedArray) -> pa.Array:
        """Decode each id list to bytes, or to null if it is null or has a null or unknown id."""
        bounds = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        data, offsets = flatten_bytes(tokens)
        is_valid = id_lists.is_valid()
        if tokens.null_count:
            invalid_counts = segment_sums(
                tokens.is_null().to_numpy(zero_copy_only=False), bounds
            )
            is_valid = pc.and_(is_valid, invalid_counts == 0)
        texts = binary_column(np.frombuffer(data, np.uint8), offsets[bounds])
        return pc.if_else(is_valid, texts, None)

    @cached_property
    def _piece_ids(self) -> _PieceCache:
        return _PieceCache(_BacktrackingEncoder(self._ranks).packed_ids)

    @cached_property
    def _spellings(self) -> pa.Array:
        """Token bytes indexed by id, with nulls for unused ids and a trailing null sentinel."""
        tokens_by_rank = {
            rank: token.encode("latin-1") for token, rank in self._ranks.items()
        }
        return pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 2)],
            pa.large_binary(),
        )


def encode_texts(
    documents: DataFrame,
    tokenizer: Tokenizer,
    round_trip: bool = False,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns and the ``token_ids`` of each full ``text``, without a shuffle.

    ``round_trip`` also decodes the ids into a binary ``decoded`` column in the same pass. There are
    no special tokens. A null or empty text yields no ids. Rows are encoded independently,
    regardless of their id and other columns. Empty input returns no rows.
    """
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_batch(piece: pa.Table) -> Columns:
        ids = broadcast_tokenizer.value.encode(piece["text"])
        return {"token_ids": ids} | (
            {"decoded": broadcast_tokenizer.value.decode(ids)} if round_trip else {}
        )

    schema = "token_ids array<int>" + ", decoded binary" * round_trip
    return map_column(documents, "text", encode_batch, schema, keep)


def decode_tokens(
    encoded: DataFrame, tokenizer: Tokenizer, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, returned with the ``keep`` columns.

    ``decoded`` is null if the list is null or contains a null or unknown id.
    """
    broadcast_tokenizer = encoded.sparkSession.sparkContext.broadcast(tokenizer)

    def decode_batch(piece: pa.Table) -> Columns:
        return {"decoded": broadcast_tokenizer.value.decode(piece["token_ids"])}

    return map_column(encoded, "token_ids", decode_batch, "decoded binary", keep)


@dataclass(eq=False, slots=True)
class _Token:
    """A vocabulary entry used by the backtracking encoder.

    ``shorter`` is the longest token that is a proper prefix of this one. ``followers`` caches
    whether a given token may follow it.
    """

    text: str
    length: int
    packed_id: bytes
    shorter: _Token | None
    followers: dict[_Token, bool] = field(default_factory=dict)


class _BacktrackingEncoder:
    """Encoder for pre-tokenized pieces. Bytes are held as Latin-1 so the trie can store them."""

    def __init__(self, ranks: Mapping[str, int]) -> None:
        self._ranks = ranks
        self._longest_length = max(map(len, ranks))
        self._start = _Token("", 0, b"", None)
        self._pairs_learnt = count(1)
        self._trie = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        # Map each trie path to its longest token. Sorting ensures that prefixes are added first.
        self._longest_token: dict[str, _Token] = {}
        for text in sorted(ranks):
            self._trie.add_word(text)
            prefix_token = None
            for length in range(1, len(text)):
                prefix_token = self._longest_token.setdefault(
                    text[:length], prefix_token
                )
            packed_id = np.int32(ranks[text]).tobytes()
            self._longest_token[text] = _Token(text, len(text), packed_id, prefix_token)

    def packed_ids(self, match: str) -> bytes:
        """Encode one match of the split pattern as packed int32 token ids."""
        piece = match.encode().decode("latin-1")
        trie = self._trie
        longest_token = self._longest_token
        max_token_length = self._longest_length
        if piece in self._ranks:
            return longest_token[piece].packed_id
        stack = []
        previous = self._start
        dead_ends = set()
        position = 0
        size = len(piece)
        token = longest_token[piece[: trie.longest_prefix(piece)]]
        while True:
            if token is None:
                dead_ends.add(position)
                position -= previous.length
                previous, token = stack.pop(), previous.shorter
                continue
            end = position + token.length
            is_compatible = previous.followers.get(token)
            if is_compatible is None:
                is_compatible = self._learn_pair(previous, token)
            if not is_compatible or end in dead_ends:
                token = token.shorter
                continue
            stack.append(previous)
            if end == size:
                return b"".join([entry.packed_id for entry in stack]) + token.packed_id
            position = end
            previous = token
            lookahead = piece[end : end + max_token_length]
            token = longest_token[lookahead[: trie.longest_prefix(lookahead)]]

    def _learn_pair(self, left: _Token, right: _Token) -> bool:
        """Check and cache whether running BPE on two tokens' bytes yields the same two tokens."""
        parts = list(left.text + right.text)
        ranks = self._ranks
        while merges := [
            (ranks[a + b], index)
            for index, (a, b) in enumerate(pairwise(parts))
            if a + b in ranks
        ]:
            _, index = min(merges)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        if next(self._pairs_learnt) % _MAX_CACHED_PAIRS == 0:
            for token in self._longest_token.values():
                token.followers.clear()
        is_compatible = parts == (
            [left.text, right.text] if left.text else [right.text]
        )
        left.followers[right] = is_compatible
        return is_compatible


class _PieceCache(dict):
    """Cache of encodings for short pieces, cleared entirely when it reaches its size limit."""

    def __init__(self, compute: Callable[[str], bytes]) -> None:
        super().__init__()
        self._compute = compute

    def __missing__(self, piece: str) -> bytes:
        result = self._compute(piece)
        if len(self) >= _MAX_CACHED_PIECES:
            self.clear()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = result
        return result
