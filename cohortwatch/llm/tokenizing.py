"""Exact tokenization with a per-worker pre-token cache, calling the tokenizer library only on cache misses.

A byte-level BPE tokenizer splits text into *pre-tokens* (a word with its leading space, a number, a run of
punctuation) and encodes each independently. This module vectorizes the splitting over a batch. Other tokenizer
types and texts containing special tokens fall back to full-text encoding, which is slower but yields the same ids.
"""

import json
import os
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cohortwatch.llm.arrays import to_arrow_binary, lengths_to_offsets, concat_ranges
from cohortwatch.llm.slot_table import SlotTable
from cohortwatch.llm.words import LOW_BYTE_MASKS, chunks, sliding_uint64_view, flatten

KEY_LIMBS = 3
MAX_KEY_BYTES = 8 * KEY_LIMBS - 1
CACHE_BITS = 21
CACHED_IDS = 1 << 23
LIBRARY_CALL_BYTES = 1 << 15

# Character classes. The first four are non-whitespace; non-ASCII whitespace is left to the tokenizer.
LETTER, NUMBER, OTHER, APOSTROPHE, SPACE, BREAK, WIDE_SPACE, UNKNOWN = range(8)


class Vocabulary(NamedTuple):
    """The content of a ``tokenizers`` file (.json) or a ``sentencepiece`` file (.model)."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Read the tokenizer file on the driver. Relative paths resolve against ``TOKENIZER_DIR``, if set."""
        file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
        if file.suffix not in (".json", ".model"):
            raise ValueError(
                f"{file} is neither a tokenizers .json file nor a sentencepiece .model file."
            )
        return cls(file.suffix, file.read_bytes())


class PreTokens(NamedTuple):
    """Slices of ``data`` between consecutive ``bounds``; ``offsets[i]`` indexes the first pre-token of text ``i``."""

    data: bytes
    bounds: np.ndarray
    offsets: np.ndarray

    @classmethod
    def uncut(cls, texts: pa.Array) -> "PreTokens":
        return cls(*flatten(texts), np.arange(len(texts) + 1))

    def strings(self) -> pa.Array:
        return to_arrow_binary(self.data, self.bounds)

    def keys(self) -> np.ndarray:
        """Pack each pre-token into a key whose last byte is its length plus one. Lossless up to ``MAX_KEY_BYTES``."""
        limbs = sliding_uint64_view(self.data)
        starts = self.bounds[:-1]
        lengths = np.diff(self.bounds)
        keys = np.zeros((KEY_LIMBS, len(starts)), np.uint64)
        for limb in range(KEY_LIMBS):
            indices = np.flatnonzero(lengths > 8 * limb) if limb else slice(None)
            keys[limb, indices] = (
                limbs[starts[indices] + 8 * limb]
                & LOW_BYTE_MASKS[np.minimum(lengths[indices] - 8 * limb, 8)]
            )
        keys[-1] |= np.minimum(lengths + 1, 255).view(np.uint64) << np.uint64(56)
        return keys


def decode_keys(keys: np.ndarray) -> pa.Array:
    """Decode untruncated cache keys back into pre-tokens."""
    packed = (key.astype("<u8").tobytes() for key in keys.T)
    return pa.array([key[: key[-1] - 1] for key in packed], pa.large_binary())


class ByteLevelSplitter:
    """Split texts only at byte-level pre-tokenizer boundaries where each side can be encoded independently."""

    def __init__(self, special_tokens: list[str]):
        self._special_strings = special_tokens
        self._probe = ByteLevel(add_prefix_space=False)
        self._classes = np.full(1 << 21, UNKNOWN, np.uint8)
        self._learn(np.arange(128))
        self._classes[[ord("'"), ord(" ")]] = APOSTROPHE, SPACE
        self._classes[ord("\t") : ord("\r") + 1] = BREAK
        self._byte_classes = self._classes[:128].tobytes() + bytes([WIDE_SPACE]) * 128

    def _learn(self, code_points: np.ndarray) -> None:
        """Classify unseen code points with the tokenizer's own regex to avoid Unicode version mismatches."""
        for code_point in np.unique(
            code_points[self._classes[code_points] == UNKNOWN]
        ).tolist():
            self._classes[code_point] = WIDE_SPACE
            if code_point < 0xD800 or 0xE000 <= code_point < 0x110000:
                for char_class, sample in ((LETTER, "a"), (NUMBER, "1"), (OTHER, ".")):
                    if len(self._probe.pre_tokenize_str(sample + chr(code_point))) == 1:
                        self._classes[code_point] = char_class

    def _classify(self, data: bytes) -> np.ndarray:
        """Return the character class for each UTF-8 byte."""
        classes = np.frombuffer(
            bytearray(data + bytes(3)).translate(self._byte_classes), np.uint8
        )
        byte_values = np.frombuffer(data + bytes(3), np.uint8)
        lead_indices = np.flatnonzero(byte_values >= 0xC0)
        char_sizes = (
            2
            + (byte_values[lead_indices] >= 0xE0)
            + (byte_values[lead_indices] >= 0xF0)
        )
        for size in (2, 3, 4):
            starts = lead_indices[char_sizes == size]
            code_points = byte_values[starts].astype(np.int64) & 0x7F >> size
            for byte_offset in range(1, size):
                code_points = (
                    code_points << 6 | byte_values[starts + byte_offset] & 0x3F
                )
            self._learn(code_points)
            classes[starts[:, None] + np.arange(size)] = self._classes[
                code_points, None
            ]
        return classes[: len(data)]

    def __call__(self, texts: pa.Array) -> PreTokens:
        data, text_offsets = flatten(texts)
        classes = self._classify(data)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        is_non_space = classes <= APOSTROPHE
        is_space = (classes == SPACE) | (classes == BREAK)
        is_last_space = is_space[:-1] & is_non_space[1:] & ~is_boundary[1:-1]
        prev_classes = classes[:-1]
        curr_classes = classes[1:]
        # Do not split on a class change after an apostrophe, which may start a contraction.
        is_class_change = (
            (prev_classes < APOSTROPHE)
            & is_non_space[1:]
            & (prev_classes != np.minimum(curr_classes, OTHER))
        )
        is_boundary[1:-1] |= (
            is_class_change
            | is_non_space[:-1] & is_space[1:]
            | is_last_space & (prev_classes == BREAK)
        )
        is_boundary[:-2] |= is_last_space
        for special_token in self._special_strings:
            if special_token.encode() in data:
                for text_index in pc.indices_nonzero(
                    pc.match_substring(texts, special_token)
                ).to_pylist():
                    is_boundary[
                        text_offsets[text_index] + 1 : text_offsets[text_index + 1]
                    ] = False
        bounds = np.flatnonzero(is_boundary)
        return PreTokens(data, bounds, np.searchsorted(bounds, text_offsets))


class Encoder:
    """A tokenizer wrapper with a cache of about 100 MB. Adds no BOS, EOS or padding tokens and never truncates."""

    def __init__(self, suffix: str, content: bytes):
        self.split = PreTokens.uncut
        if suffix == ".model":
            self._library = sentencepiece.SentencePieceProcessor(model_proto=content)
        else:
            self._library = Tokenizer.from_buffer(content)
            self._library.no_truncation()
            self._library.no_padding()
            pre_tokenizer = self._library.pre_tokenizer
            is_plain_byte_level = (
                isinstance(pre_tokenizer, ByteLevel)
                and pre_tokenizer.use_regex
                and not pre_tokenizer.add_prefix_space
            )
            if is_plain_byte_level and self._library.normalizer is None:
                self.split = ByteLevelSplitter(
                    [token["content"] for token in json.loads(content)["added_tokens"]]
                )
        self._forget()

    def _forget(self) -> None:
        self._cache = SlotTable.empty(CACHE_BITS, KEY_LIMBS)
        self._pool = np.empty(CACHED_IDS, np.uint32)
        self._used = 0

    def _ask_library(self, strings: pa.Array) -> tuple[list[int], np.ndarray]:
        texts = [string.decode(errors="replace") for string in strings.to_pylist()]
        if isinstance(self._library, Tokenizer):
            encoded = self._library.encode(
                texts, is_pretokenized=True, add_special_tokens=False
            )
            return encoded.ids, np.bincount(
                np.array(encoded.word_ids, np.int64), minlength=len(texts)
            )
        ids_per_text = self._library.encode(texts, num_threads=1)
        return [token for ids in ids_per_text for token in ids], np.array(
            [len(ids) for ids in ids_per_text], np.int64
        )

    def _encode_into_pool(self, strings: pa.Array) -> np.ndarray:
        """Append each string's token ids to the pool and return its offset (high 32 bits) and length (low 32 bits)."""
        ids, lengths = self._ask_library(strings)
        offsets = self._used + lengths_to_offsets(lengths)
        if offsets[-1] > len(self._pool):
            self._pool = np.resize(self._pool, offsets[-1] * 5 // 4)
        self._pool[self._used : offsets[-1]] = ids
        self._used = offsets[-1]
        return (offsets[:-1] << 32 | lengths).view(np.uint64)

    def look_up(
        self, keys: np.ndarray, strings: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pre-token's pool offset and token count. Offsets are only valid until the next call."""
        if self._used > CACHED_IDS:
            self._forget()
        spans, miss_indices = self._cache.find(keys)
        if len(miss_indices):
            dict_encoded = strings.take(miss_indices).dictionary_encode()
            unique_misses = dict_encoded.dictionary
            new_spans = np.concatenate(
                [
                    self._encode_into_pool(unique_misses[row_slice])
                    for row_slice in chunks(unique_misses, LIBRARY_CALL_BYTES)
                ]
            )
            spans[miss_indices] = new_spans[dict_encoded.indices.to_numpy()]
            is_cacheable = pc.binary_length(unique_misses).to_numpy() <= MAX_KEY_BYTES
            self._cache.put(
                PreTokens.uncut(unique_misses).keys()[:, is_cacheable],
                new_spans[is_cacheable],
            )
        return spans.view(np.int64) >> 32, spans.view(np.int64) & 0xFFFFFFFF

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        pre_tokens = self.split(texts)
        starts, lengths = self.look_up(pre_tokens.keys(), pre_tokens.strings())
        return (
            self._pool.take(concat_ranges(starts, lengths)),
            lengths_to_offsets(lengths)[pre_tokens.offsets],
        )
