"""Text encoding in Spark tasks using any Hugging Face ``tokenizers`` tokenizer."""

import json
import struct
from functools import cached_property
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import Model

from orderlake.llm.hashing import expand_ranges
from orderlake.llm.pieces import (
    TOKEN_ID_DTYPE,
    PieceCache,
    flatten_binary,
    pack_token_ids,
)

_WORD_BATCH_SIZE = 256
_SPACE, _STOP = 1, 2
_BYTE_CLASSES = np.zeros(256, np.uint8)
_BYTE_CLASSES[list(b" \t\n\r")], _BYTE_CLASSES[list(b".,;:!?")] = _SPACE, _STOP
_PROBE_TEXT = " It's The  U.S.,\tisn't it?!\n\nYes: no; maybe. "
_WORD_PATTERN = {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}


class LibraryEncoder:
    """Tokenizer wrapper that is serialized as JSON and initialized lazily on each worker.

    With ``by_word``, each distinct word is encoded once and cached, which is several times faster.
    This requires a tokenizer that drops whitespace, is case-insensitive, and splits letters from
    punctuation. Raises ``ValueError`` if per-word and full-text encoding differ on a probe text.
    """

    def __init__(self, tokenizer_file: str, by_word: bool):
        self._spec = Path(tokenizer_file).read_text(encoding="utf-8")
        self._by_word = by_word
        if self.encode(pa.array([_PROBE_TEXT.encode()])) != [
            self._encode_whole(_PROBE_TEXT)
        ]:
            raise ValueError(f"{tokenizer_file} can't be applied word by word")

    def __getstate__(self) -> dict:
        return {"_spec": self._spec, "_by_word": self._by_word}

    def encode(self, texts: pa.BinaryArray) -> list[bytes]:
        """Return packed token IDs per text, without adding special tokens, padding or truncating."""
        if not self._by_word:
            return [
                self._encode_whole(text.decode(errors="replace"))
                for text in texts.to_pylist()
            ]
        original, offsets = flatten_binary(texts)
        lowercased = original.tobytes().lower()
        data = np.frombuffer(lowercased, np.uint8)
        byte_classes = np.frombuffer(lowercased.translate(_BYTE_CLASSES), np.uint8)
        delimiters = np.flatnonzero(byte_classes != 0)
        after_letter = (data[delimiters - 1] >= ord("a")) & (
            data[delimiters - 1] <= ord("z")
        )
        split_points = delimiters[(byte_classes[delimiters] == _SPACE) | after_letter]
        data = _restore_significant_case(data, original, offsets, split_points)
        return self._cache.encode(data, offsets, split_points).to_pylist()

    @cached_property
    def _cache(self) -> PieceCache:
        return PieceCache(self._encode_words)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._spec)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _word_model(self) -> Model | None:
        """The tokenizer's model, or None if preprocessing might alter plain (a-z) words."""
        spec = json.loads(self._spec)
        added_tokens = (token["content"] for token in spec.get("added_tokens", ()))
        if any(map(set(punctuation).isdisjoint, added_tokens)):
            return None
        steps = spec.get("normalizer"), spec.get("pre_tokenizer")
        return (
            self._tokenizer.model if all(map(_preserves_plain_words, steps)) else None
        )

    def _encode_whole(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, TOKEN_ID_DTYPE).tobytes()

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode words, bypassing preprocessing for a-z words as it costs more than the model."""
        if self._word_model is None:
            return self._encode_joined(words)
        tokenize = self._word_model.tokenize
        encoded = [b""] * len(words)
        pending = {}
        for index, piece in enumerate(words):
            word = piece.lstrip(" \t\n\r")
            if word.isascii() and word.isalpha() and word.islower():
                ids = [token.id for token in tokenize(word)]
                encoded[index] = struct.pack(f"<{len(ids)}I", *ids)
            else:
                pending[index] = piece
        for index, packed in zip(
            pending, self._encode_joined(list(pending.values())), strict=True
        ):
            encoded[index] = packed
        return encoded

    def _encode_joined(self, words: list[str]) -> list[bytes]:
        """Encode each batch of words as one string, then split the tokens by start offset."""
        encoded = []
        for batch_start in range(0, len(words), _WORD_BATCH_SIZE):
            batch = words[batch_start : batch_start + _WORD_BATCH_SIZE]
            encoding = self._tokenizer.encode(
                " " + " ".join(batch), add_special_tokens=False
            )
            token_starts = np.array([start for start, _ in encoding.offsets])
            boundaries = np.cumsum([0, *map(len, batch)]) + np.arange(len(batch) + 1)
            encoded += pack_token_ids(
                np.array(encoding.ids), token_starts.searchsorted(boundaries)
            )
        return encoded


def _preserves_plain_words(step: dict | None) -> bool:
    """Whether a normalizer or pre-tokenizer is known to leave a word of a to z as it is."""
    match step:
        case None | {"type": "NFC" | "Lowercase" | "Whitespace"}:
            return True
        case {"normalizers": steps} | {"pretokenizers": steps}:
            return all(map(_preserves_plain_words, steps))
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            return True
        case {
            "type": "Split",
            "pattern": pattern,
            "behavior": "Removed",
            "invert": True,
        }:
            return pattern == _WORD_PATTERN
        case {"type": "ByteLevel", "add_prefix_space": False}:
            return True
    return False


def _restore_significant_case(
    lowercased: np.ndarray,
    original: np.ndarray,
    offsets: np.ndarray,
    split_points: np.ndarray,
) -> np.ndarray:
    """Restore the original case of pieces that may contain a special token or a combining mark.

    Tokenizers match special tokens and apply Unicode composition before lowercasing.
    """
    is_boundary = np.zeros(len(original) + 1, bool)
    is_boundary[split_points] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    changed_pieces = boundaries.searchsorted(
        np.flatnonzero(lowercased != original), "right"
    )
    changed_pieces = changed_pieces[np.diff(changed_pieces, prepend=0) > 0]
    piece_idx, byte_idx = expand_ranges(
        boundaries[changed_pieces - 1], boundaries[changed_pieces]
    )
    needs_restore = np.zeros(len(changed_pieces), bool)
    needs_restore[
        piece_idx[(original[byte_idx] >= 0x80) | (original[byte_idx] == ord("<"))]
    ] = True
    data = lowercased.copy()
    byte_idx = byte_idx[needs_restore[piece_idx]]
    data[byte_idx] = original[byte_idx]
    return data
