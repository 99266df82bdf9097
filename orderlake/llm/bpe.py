"""Encode and decode text with a byte-level BPE vocabulary in the ``tokenizer.json`` format.

Merges are applied by :mod:`orderlake.llm.merge_tree`. Only pre-tokenization is delegated to the
tokenizers library, so that both classify letters identically in every Unicode version. Each job
runs in a single pass without a shuffle and broadcasts only the vocabulary.
"""

import json
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from orderlake.llm.batches import Columns, map_batches
from orderlake.llm.corpus import select_keyed_texts
from orderlake.llm.merge_tree import MergeRules
from orderlake.llm.pieces import (
    TOKEN_ID_DTYPE,
    PieceCache,
    concat_by_offsets,
    flatten_binary,
    pack_token_ids,
)

# Possible leading bytes of a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = b"\t\n\x0b\x0c\r \xc2\xe1\xe2\xe3"


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokenize each document, returning ``doc_id`` and the token ``ids``.

    Returns one row per input row, including duplicates and rows with a null id. ``ids`` is binary,
    four little-endian bytes per token, and empty for null or empty text. No tokens are added and
    there is no padding or truncation. A special token's literal text is encoded as that token.
    No other column is read.
    """
    codec = docs.sparkSession.sparkContext.broadcast(BytePairCodec(tokenizer_file))

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], codec.value.encode(batch["text"])

    return map_batches(
        select_keyed_texts(docs).drop("text_hash"),
        encode_batch,
        "doc_id long, ids binary",
    )


def decode(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode each row's token ``ids``, returning ``doc_id`` and ``text``.

    Null or empty ids decode to an empty string, and unknown ids are skipped. Invalid UTF-8 is
    replaced with U+FFFD.
    """
    codec = encoded_df.sparkSession.sparkContext.broadcast(
        BytePairCodec(tokenizer_file)
    )

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], codec.value.decode(batch["ids"])

    input_df = encoded_df.select("doc_id", F.coalesce("ids", F.lit(b"")).alias("ids"))
    return map_batches(input_df, decode_batch, "doc_id long, text string")


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode and decode in a single pass, returning ``doc_id``, ``ids`` and ``decoded``."""
    codec = docs.sparkSession.sparkContext.broadcast(BytePairCodec(tokenizer_file))

    def round_trip_batch(batch: pa.RecordBatch) -> Columns:
        ids = codec.value.encode(batch["text"])
        return batch["doc_id"], ids, codec.value.decode(ids)

    schema = "doc_id long, ids binary, decoded string"
    return map_batches(
        select_keyed_texts(docs).drop("text_hash"), round_trip_batch, schema
    )


class BytePairCodec:
    """BPE encoder and decoder. Raises ``ValueError`` unless the file is plain byte-level BPE."""

    def __init__(self, tokenizer_file: str):
        spec = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(spec):
            raise ValueError(
                f"{tokenizer_file} is not a plain byte-level BPE tokenizer"
            )
        vocab = spec["model"]["vocab"]
        merges = spec["model"]["merges"]
        pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in merges)
        self._rules = MergeRules(
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        )
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }

        char_to_byte = _build_char_to_byte_map()
        self._letter_ids = np.zeros(max(char_to_byte) + 1, np.int64)
        self._letter_ids[list(char_to_byte)] = [
            vocab[chr(code_point)] for code_point in char_to_byte
        ]
        self._spellings = {
            token_id: token.translate(char_to_byte).encode("latin-1")
            for token, token_id in vocab.items()
            if token not in self._special
        } | {token_id: token.encode() for token, token_id in self._special.items()}

    def encode(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        """Encode each text as packed token ids."""
        data, offsets = flatten_binary(texts)
        # A space always starts a token, unless the next byte may be whitespace or a special token.
        is_word_start = np.ones(256, bool)
        is_word_start[
            [*_WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in self._special)]
        ] = False
        space_idx = np.flatnonzero(data[:-1] == ord(" "))
        return self._cache.encode(
            data, offsets, space_idx[is_word_start[data[space_idx + 1]]]
        )

    def decode(self, ids: pa.BinaryArray) -> list[str]:
        """Decode each sequence of packed token ids to text."""
        data, offsets = flatten_binary(ids)
        tokens = self._tokens.take(
            np.minimum(data.view(TOKEN_ID_DTYPE), len(self._tokens) - 1)
        )
        texts = concat_by_offsets(tokens, offsets // TOKEN_ID_DTYPE.itemsize)
        return [text.decode(errors="replace") for text in texts.to_pylist()]

    @cached_property
    def _cache(self) -> PieceCache:
        return PieceCache(self._encode_pieces, capacity=300_000)

    @cached_property
    def _tokens(self) -> pa.BinaryArray:
        """Token bytes indexed by id, with a trailing empty entry for out-of-range ids."""
        token_ids = range(max(self._spellings) + 2)
        return pa.array(
            [self._spellings.get(token_id, b"") for token_id in token_ids], pa.binary()
        )

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        pre_tokenize = ByteLevel(
            add_prefix_space=False, use_regex=True
        ).pre_tokenize_str
        special_tokens = sorted(self._special, key=len, reverse=True)
        special_pattern = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        words, piece_offsets, special_ids = [], [0], {}
        for piece in pieces:
            for part in special_pattern.split(piece):
                if part in self._special:
                    # Use a one-character placeholder, replaced by the token's id after merging.
                    special_ids[len(words)] = self._special[part]
                    words.append("!")
                else:
                    words += [word for word, _ in pre_tokenize(part)]
            piece_offsets.append(len(words))

        symbols = self._letter_ids[
            np.frombuffer("".join(words).encode("utf-16-le"), "<u2")
        ]
        ids, offsets = self._rules.apply(
            symbols, np.fromiter(map(len, words), np.int64)
        )
        ids[offsets[list(special_ids)]] = list(special_ids.values())
        return pack_token_ids(ids, offsets[piece_offsets])


def _build_char_to_byte_map() -> dict[int, int]:
    """Map vocabulary code points to the bytes they represent. Printable bytes map to themselves."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return dict(zip(printable, printable)) | dict(enumerate(non_printable, start=256))


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and not spec.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            " " in token["content"]
            or any(map(token.get, ("lstrip", "rstrip", "single_word")))
            for token in spec["added_tokens"]
        )
    )
