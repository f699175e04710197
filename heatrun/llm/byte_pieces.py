"""Byte-level BPE vocabulary: word boundaries for pre-tokenization and the mapping from token ids to bytes."""

import json
import string
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa

from heatrun.llm.batches import to_binary_array, flatten_bytes

# Bytes that a byte-level vocabulary maps to the same code point. The rest map, in order, to code points from 256 up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

_CUT_BEFORE, _CUT_BETWEEN = 1, 2


class ByteVocabulary:
    """Vocabulary loaded from a ``tokenizers`` file with a byte-level pre-tokenizer and decoder, and no normalizer."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text("utf-8"))
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        if (
            config["normalizer"]
            or config["model"].get("dropout")
            or {pre_tokenizer.get("type"), (config["decoder"] or {}).get("type")}
            != {"ByteLevel"}
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(
                token["single_word"] or token["lstrip"] or token["rstrip"]
                for token in added_tokens
            )
            or any(
                character.isspace()
                for token in added_tokens
                for character in token["content"]
            )
        ):
            raise ValueError(
                f"{path} is no plain byte-level BPE tokenizer, so its words cannot be encoded one by one"
            )
        self._markers = [token["content"].encode() for token in added_tokens]
        self._ids = config["model"]["vocab"] | {
            token["content"]: token["id"] for token in added_tokens
        }

    @property
    def id_type(self) -> np.dtype:
        """The narrowest dtype that holds every token id."""
        return np.dtype("<u2" if max(self._ids.values()) < 2**16 else "<u4")

    def pieces(self) -> pa.Array:
        """Return each token's bytes indexed by token id, with a trailing null for out-of-range ids."""
        unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
            chr(n): byte for n, byte in enumerate(unprintable, 256)
        }
        pieces = {
            token_id: (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )
            for token, token_id in self._ids.items()
        }
        return pa.array(map(pieces.get, range(max(pieces) + 2)), pa.binary())

    def cuts(self) -> np.ndarray:
        """Return flags for each pair of adjacent bytes, marking where the tokenizer splits regardless of context.

        Only ASCII rules are used, which avoids having to match the tokenizer's Unicode tables. A word may therefore
        contain further boundaries, which the tokenizer finds when it encodes that word.
        """
        byte = np.arange(256)
        char_classes = (string.whitespace, string.ascii_letters, string.digits)
        is_space, is_letter, is_digit = (
            np.isin(byte, list(chars.encode())) for chars in char_classes
        )
        is_ascii = byte < 0x80
        is_word_start = ~is_space & ~np.isin(
            byte, [*_WHITESPACE_LEAD_BYTES, *(marker[0] for marker in self._markers)]
        )
        # Split off the last whitespace before a word. A space prefixes the word; other whitespace is its own word.
        cut_before = np.outer(is_space, is_word_start)
        cut_between = (
            np.outer(is_space & (byte != ord(" ")), is_word_start)
            | np.outer(is_ascii & ~is_space, is_space)
            | np.outer(is_letter, is_ascii & ~is_letter)
            | np.outer(is_digit, is_ascii & ~is_digit)
        )
        for marker in self._markers:
            for pair in pairwise(marker):
                cut_between[pair] = False
        return (
            (cut_before * _CUT_BEFORE + cut_between * _CUT_BETWEEN)
            .astype(np.uint8)
            .ravel()
        )


def split_words(texts: pa.Array, cuts: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly into words, returning the flattened words and the word offset of each text."""
    data, offsets = flatten_bytes(texts)
    inner_offsets = offsets[(offsets > 0) & (offsets < len(data))]
    flags = cuts.take(data[:-1].astype(np.uint16) << 8 | data[1:])
    flags[inner_offsets - 1] = _CUT_BETWEEN
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = flags & _CUT_BETWEEN
    is_boundary[:-2] |= (flags & _CUT_BEFORE).view(bool)
    word_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, word_offsets), np.searchsorted(word_offsets, offsets)
