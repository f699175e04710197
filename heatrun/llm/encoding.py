"""Encode text to token ids with a ``tokenizers`` file, caching per word when that gives identical results."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from heatrun.llm.batches import to_binary_array, flatten_bytes
from heatrun.llm.shingles import is_space

TOKEN_ID_DTYPE = np.dtype("<u4")
ENCODE_BYTES = 2 << 20

# Config of tokenizers that lowercase, drop whitespace and never merge a letter with the punctuation after it.
_PER_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PER_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

# Limit the cache's memory use, even for scripts that have no spaces between words.
_MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_WORD_LENGTH = 32
_WORDS_PER_CALL = 256


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


class BroadcastEncoder:
    """Broadcasts a tokenizer file read on the driver and builds one encoder per Python worker.

    Workers retain broadcast values between tasks, so the encoder's word cache is reused across tasks.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._shared: Broadcast = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text("utf-8")}
        )

    def get(self) -> "Encoder":
        """Return this worker's encoder, creating it on first use."""
        state = self._shared.value
        if "encoder" not in state:
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["encoder"] = Encoder(state["definition"])
        return state["encoder"]


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._markers = [token["content"] for token in config["added_tokens"]]
        suffix = config["model"].get("end_of_word_suffix")
        self._wordwise = (
            bool(suffix)
            and (config["normalizer"] or {}).get("normalizers") == _PER_WORD_NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers", [])[:1]
            == [_PER_WORD_SPLIT]
            and all(
                token.startswith("<") and token.strip("<|>").isalpha()
                for token in self._markers
            )
        )
        if self._wordwise:
            vocabulary = self._tokenizer.get_vocab()
            self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets. Null texts produce no tokens."""
        if not self._wordwise:
            data, offsets = flatten_bytes(
                pa.array(self._each(texts.fill_null("").to_pylist()), pa.large_binary())
            )
            return data.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize
        words, word_offsets = self._words(texts)
        words = words.dictionary_encode()
        ids = self._looked_up(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        data, offsets = flatten_bytes(
            pa.array(ids, pa.large_binary()).take(words.indices)
        )
        return (
            data.view(TOKEN_ID_DTYPE),
            offsets[word_offsets] // TOKEN_ID_DTYPE.itemsize,
        )

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at guaranteed token boundaries, returning the words and each text's first word index."""
        # Added tokens are matched before lowercasing, so preserve the case of any text that may contain one.
        data, offsets = flatten_bytes(
            pc.if_else(pc.match_substring(texts, "<"), texts, pc.ascii_lower(texts))
        )
        space_mask = is_space(data)
        is_start = np.ones(len(data), bool)
        after_letter = data[:-1] - np.uint8(ord("a")) < 26
        is_start[1:] = space_mask[:-1] | after_letter & (
            (data[1:] == ord(".")) | (data[1:] == ord(","))
        )
        is_start[offsets[offsets < len(data)]] = True
        non_space_mask = ~space_mask
        word_bytes = data[non_space_mask]
        words = to_binary_array(
            word_bytes,
            np.append(np.flatnonzero(is_start[non_space_mask]), len(word_bytes)),
        )
        return words, np.searchsorted(
            np.flatnonzero(is_start & non_space_mask), offsets
        )

    def _looked_up(self, words: list[bytes]) -> list[bytes]:
        if len(self._known) > _MAX_CACHED_WORDS:
            self._known.clear()
        ids = list(map(self._known.get, words))
        misses = {
            i: words[i].decode(errors="replace")
            for i, word_ids in enumerate(ids)
            if word_ids is None
        }
        for is_alpha, encode in ((True, self._together), (False, self._each)):
            indices = [i for i, word in misses.items() if word.isalpha() == is_alpha]
            for start in range(0, len(indices), _WORDS_PER_CALL):
                batch = indices[start : start + _WORDS_PER_CALL]
                for i, word_ids in zip(batch, encode([misses[i] for i in batch])):
                    ids[i] = word_ids
        self._known.update(
            (words[i], ids[i])
            for i in misses
            if len(words[i]) <= _MAX_CACHED_WORD_LENGTH
        )
        return ids

    def _together(self, words: list[str]) -> list[bytes]:
        """Encode alphabetic words as a single text for speed, then split the ids after each end-of-word token."""
        joined = self._each([" ".join(words)])[0]
        ends = (
            (np.flatnonzero(self._ends_word[np.frombuffer(joined, TOKEN_ID_DTYPE)]) + 1)
            * TOKEN_ID_DTYPE.itemsize
        ).tolist()
        if len(ends) != len(words):
            return self._each(words)
        return [joined[start:end] for start, end in zip([0, *ends], ends)]

    def _each(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [
            np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes() for encoding in encodings
        ]
