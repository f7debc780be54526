"""Byte-pair encoding (BPE) by dynamic programming over prefixes, and the corresponding decoder.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is *compatible*, meaning that their
concatenation encodes as those two tokens. Each prefix of a word therefore has one possible last token: among the tokens
that end there, the one compatible with the last token of the preceding prefix. Encoding is linear in the word length.

Tokenizers use the JSON format of the `tokenizers` library, which is only used for normalization and pre-tokenization.
"""

import json
import math
import os
import re
import string
from collections.abc import Sequence
from functools import lru_cache
from pathlib import Path
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tablewright.llm.batches import (
    to_binary_array,
    flatten_utf8,
    broadcast_worker_state,
    with_batch_columns,
)
from tablewright.llm.columns import named

_BATCH_BYTES = 3 << 20
_CHUNK_CACHE_SIZE = 1 << 18
_PAIR_CACHE_SIZE = 1 << 17

# Byte-level vocabularies map printable bytes to themselves, and all other bytes to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_REMAPPED_BYTES = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 0x100)
)
# Code point offset that marks a word's last character for the automaton, moving it outside the byte-level alphabet.
_WORD_END_SHIFT = 0x200
# Whether a character that starts with a given UTF-8 byte can be whitespace.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# Split pattern for tokenizers that use an end-of-word suffix.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def load_tokenizer(name: str, directory: str | None = None) -> dict:
    """Load a byte-level BPE tokenizer. Relative names resolve against `directory` (default: `$TOKENIZER_DIR`).

    Raises `ValueError` for settings where token ids are not guaranteed to match the `tokenizers` library.
    """
    path = (
        Path(name)
        if os.path.isabs(name)
        else Path(directory or os.environ["TOKENIZER_DIR"], name)
    )
    tokenizer = json.loads(path.read_text(encoding="utf-8"))
    if unsupported_setting := _find_unsupported_setting(tokenizer):
        raise ValueError(f"Unsupported {unsupported_setting} in {path}")
    return tokenizer


def encode(
    docs_df: DataFrame,
    tokenizer: dict,
    text_column: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Tokenize each text into a `token_ids` column, without truncation. Null or empty text yields an empty array.

    No special tokens are added, but any that appear literally in the text are mapped to their ids.
    """
    get_encoder = broadcast_worker_state(docs_df, tokenizer, Encoder)
    return with_batch_columns(
        docs_df,
        [named(text_column)],
        lambda texts: [get_encoder().encode(texts)],
        "token_ids array<int>",
        keep,
        _BATCH_BYTES,
    )


def decode(
    docs_df: DataFrame,
    tokenizer: dict,
    ids_column: str = "token_ids",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add the `decoded` text, including special tokens. Null and unknown ids are skipped; a null list yields ''."""
    get_decoder = broadcast_worker_state(docs_df, tokenizer, Decoder)
    return with_batch_columns(
        docs_df,
        [named(ids_column)],
        lambda id_lists: [get_decoder().decode(id_lists)],
        "decoded string",
        keep,
    )


def round_trip(
    docs_df: DataFrame,
    tokenizer: dict,
    text_column: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Encode and decode in one pass, adding `packed_ids` (little-endian 32-bit integers) and `decoded` columns."""
    get_codec = broadcast_worker_state(
        docs_df, tokenizer, lambda config: (Encoder(config), Decoder(config))
    )

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        encoder, decoder = get_codec()
        ids = encoder.encode(texts)
        return [
            to_binary_array(ids.values.to_numpy(), 4 * ids.offsets.to_numpy()),
            decoder.decode(ids),
        ]

    return with_batch_columns(
        docs_df,
        [named(text_column)],
        encode_and_decode,
        "packed_ids binary, decoded string",
        keep,
        _BATCH_BYTES,
    )


class WordEncoder:
    """Encodes one word at a time with a BPE model's vocabulary and merges."""

    def __init__(self, model: dict):
        vocabulary = model["vocab"]
        self._suffix = model.get("end_of_word_suffix") or ""
        self._ranks: dict[tuple[int, int], int] = {}
        self._made_by: dict[int, tuple[int, int, int]] = {}
        self._suffixes = ahocorasick.Automaton()

        reachable = {token for token in vocabulary if len(self._symbols(token)) == 1}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = vocabulary[left], vocabulary[right]
            # A merge is unreachable if an earlier merge would cross the boundary between its two tokens.
            if left in reachable and right in reachable and self._compatible(*pair):
                self._ranks[pair] = rank
                self._made_by[vocabulary[left + right]] = rank, *pair
                reachable.add(left + right)
        for token in reachable:
            symbols = self._symbols(token)
            self._suffixes.add_word(symbols, (vocabulary[token], len(symbols)))
        self._suffixes.make_automaton()
        self._known_compatible = lru_cache(_PAIR_CACHE_SIZE)(self._compatible)

    def encode(self, word: str) -> list[int]:
        """Return a word's token ids by finding the last token of every prefix, then backtracking from the end."""
        symbols = self._symbols(word + self._suffix)
        is_compatible = self._known_compatible
        last_tokens = [None] * len(symbols)
        for end, match in self._suffixes.iter(symbols):
            if last_tokens[end] is None:
                token_id, length = match
                if length > end or is_compatible(
                    last_tokens[end - length][0], token_id
                ):
                    last_tokens[end] = match
        ids, end = [], len(symbols) - 1
        while end >= 0:
            token_id, length = last_tokens[end]
            ids.append(token_id)
            end -= length
        return ids[::-1]

    def _symbols(self, token: str) -> str:
        """Convert a token to one character per symbol, encoding the end-of-word suffix in the preceding character."""
        stem = token.removesuffix(self._suffix)
        return (
            token
            if stem == token or not stem
            else stem[:-1] + chr(ord(stem[-1]) + _WORD_END_SHIFT)
        )

    def _compatible(self, left: int, right: int) -> bool:
        """Check that no merge across the token boundary takes priority, by undoing adjacent merges in reverse order."""
        left_rank_limit = right_rank_limit = math.inf
        while True:
            boundary_rank = self._ranks.get((left, right))
            # Break rank ties in favor of the leftmost merge.
            if (
                boundary_rank is not None
                and boundary_rank < left_rank_limit
                and boundary_rank <= right_rank_limit
            ):
                return False
            left_merge = self._made_by.get(left)
            right_merge = self._made_by.get(right)
            if left_merge and (not right_merge or left_merge[0] > right_merge[0]):
                left_rank_limit, _, left = left_merge
            elif right_merge:
                right_rank_limit, right, _ = right_merge
            else:
                return True


class Encoder:
    """Encodes batches of texts by splitting them into chunks that no token spans and encoding each distinct chunk once.

    A chunk starts at the last space before a word, and wherever an ASCII non-letter follows an ASCII letter.
    """

    def __init__(self, tokenizer: dict):
        self._words = WordEncoder(tokenizer["model"])
        self._special = {
            token["content"]: token["id"] for token in tokenizer["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._around_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split
        preprocessor_config = tokenizer | {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        preprocessor = Tokenizer.from_str(json.dumps(preprocessor_config))
        self._normalize = (
            preprocessor.normalizer.normalize_str if tokenizer["normalizer"] else str
        )
        self._split = preprocessor.pre_tokenizer.pre_tokenize_str
        in_special_token = np.isin(
            np.arange(256), list("".join(self._special).encode())
        )
        self._ends_letters = (np.arange(256) < 0x80) & ~_IS_LETTER & ~in_special_token
        self._packed_ids = lru_cache(_CHUNK_CACHE_SIZE)(self._encode_chunk)

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        data, text_offsets = flatten_utf8(texts)
        is_chunk_start = np.zeros(len(data) + 1, bool)
        is_chunk_start[:-2] = (data[:-1] == ord(" ")) & ~_MAY_BE_SPACE[data[1:]]
        is_chunk_start[1:-1] |= _IS_LETTER[data[:-1]] & self._ends_letters[data[1:]]
        is_chunk_start[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_chunk_start)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        # Cache only short chunks to bound the cache's memory usage as well as its entry count.
        encoded_chunks = [
            self._packed_ids(chunk) if len(chunk) <= 32 else self._encode_chunk(chunk)
            for chunk in chunks.dictionary.to_numpy(zero_copy_only=False)
        ]
        packed, packed_offsets = flatten_utf8(
            pa.array(encoded_chunks, pa.large_binary()).take(chunks.indices)
        )
        return pa.LargeListArray.from_arrays(
            packed_offsets[np.searchsorted(chunk_offsets, text_offsets)] // 4,
            packed.view("<i4"),
        )

    def _encode_chunk(self, chunk: bytes) -> bytes:
        ids = []
        for part in self._around_special(chunk.decode(errors="replace")):
            if part in self._special:
                ids.append(self._special[part])
            else:
                for word, _ in self._split(self._normalize(part)):
                    ids += self._words.encode(word)
        return pack(f"<{len(ids)}i", *ids)


class Decoder:
    """Decodes lists of token ids into text. If the tokenizer has no decoder, tokens are joined with spaces."""

    def __init__(self, tokenizer: dict):
        self._to_bytes = tokenizer["decoder"] is not None
        id_to_bytes = {
            token_id: (
                token.translate(_REMAPPED_BYTES).encode("latin-1")
                if self._to_bytes
                else token.encode()
            )
            for token, token_id in tokenizer["model"]["vocab"].items()
        } | {
            token["id"]: token["content"].encode()
            for token in tokenizer["added_tokens"]
        }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.large_binary()
        )
        self._known = self._spellings.is_valid().to_numpy(zero_copy_only=False)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy().clip(-1, len(self._known) - 1)
        unknown_indices = np.flatnonzero(~self._known[ids])
        offsets = np.append(
            0, id_lists.value_lengths().fill_null(0).to_numpy().cumsum()
        )
        tokens = self._spellings.take(np.delete(ids, unknown_indices))
        token_lists = pa.LargeListArray.from_arrays(
            offsets - np.searchsorted(unknown_indices, offsets), tokens
        )
        joined = pc.binary_join(
            token_lists, pa.scalar(b"" if self._to_bytes else b" ", pa.large_binary())
        )
        if self._to_bytes:
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()],
                pa.large_string(),
            )
        return joined.cast(pa.large_string())


def _find_unsupported_setting(tokenizer: dict) -> str | None:
    """Return the first setting, if any, that needs more than plain BPE merges or could let a token span two chunks."""

    def get_steps(component: str, steps_key: str) -> list[dict]:
        return (
            tokenizer[component].get(steps_key, [tokenizer[component]])
            if tokenizer[component]
            else []
        )

    model = tokenizer["model"]
    *split_steps, byte_level_step = get_steps("pre_tokenizer", "pretokenizers") or [{}]
    word_split_step = {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    supported_normalizers = [{"type": "NFC"}, {"type": "NFD"}, {"type": "Lowercase"}]
    supported_normalizers.append(
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
    )
    matching_options = ("single_word", "lstrip", "rstrip", "normalized")
    checks = {
        "model": model.get("type") == "BPE"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ),
        "normalizer": all(
            step in supported_normalizers
            for step in get_steps("normalizer", "normalizers")
        ),
        "pre-tokenizer": split_steps in ([], [word_split_step])
        and byte_level_step.get("type") == "ByteLevel"
        and not byte_level_step["add_prefix_space"]
        and byte_level_step.get("use_regex", True) != bool(split_steps),
        "decoder": all(
            step["type"] == "ByteLevel" for step in get_steps("decoder", "decoders")
        ),
        "added token": not any(
            " " in token["content"] or any(map(token.get, matching_options))
            for token in tokenizer["added_tokens"]
        ),
    }
    return next(
        (component for component, is_supported in checks.items() if not is_supported),
        None,
    )
