"""Text encoding with a ``tokenizers`` tokenizer, caching token ids per word when that does not affect the output."""

from __future__ import annotations

import json
import string
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from paysieve.llm.batches import to_binary_array, lengths_to_offsets, flatten_texts

ID_TYPE = np.dtype("<u4")

_REMEMBERED_BYTES = 20 * 2**20
_WORD_SLOTS = 2**21
_WORDS_PER_CALL = 500

_OTHER, _SPACE, _LINE_FEED, _VISIBLE, _ALPHANUMERIC, _PUNCTUATION = range(6)
_BYTE_CLASS_TABLE = np.full(256, _OTHER, np.uint8)
_BYTE_CLASS_TABLE[ord(" ")] = _SPACE
_BYTE_CLASS_TABLE[ord("\n")] = _LINE_FEED
_BYTE_CLASS_TABLE[list((string.ascii_letters + string.digits).encode())] = _ALPHANUMERIC
_BYTE_CLASS_TABLE[list(string.punctuation.encode())] = _PUNCTUATION
# UTF-8 lead bytes that never start a whitespace character.
_BYTE_CLASS_TABLE[[*range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = _VISIBLE


class Encoder:
    """Tokenizer wrapper that uses a per-word cache for byte-level BPE and encodes whole texts otherwise.

    No special tokens are added, and special-token strings in the input are treated as ordinary text.
    """

    def __init__(self, tokenizer_json: str):
        self._token_bytes = _get_token_lengths(json.loads(tokenizer_json))
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget_words()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offset of each text. Texts must be non-null, valid UTF-8."""
        if self._token_bytes is None:
            ids = [self._encode([text]) for text in texts.to_pylist()]
            return np.concatenate(ids), lengths_to_offsets(
                np.array(list(map(len, ids)))
            )
        data, text_starts = flatten_texts(texts)
        split_offsets = _find_safe_splits(data, text_starts)
        words = to_binary_array(data, split_offsets).dictionary_encode()
        ids, word_starts = flatten_texts(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            ids.view(ID_TYPE),
            word_starts[np.searchsorted(split_offsets, text_starts)]
            // ID_TYPE.itemsize,
        )

    def _ids_of(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Look up token ids in a direct-mapped cache. On a miss or collision, encode the word and replace its slot."""
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget_words()
        slots = (
            np.fromiter(map(hash, words.to_numpy(False)), np.int64, len(words))
            % _WORD_SLOTS
        )
        entries = self._entry_in_slot[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._words.take(entries), words).to_numpy(False)
        )
        entries[misses] = self._entry_in_slot[slots[misses]] = len(
            self._words
        ) + np.arange(len(misses))
        for start in range(0, len(misses), _WORDS_PER_CALL):
            self._learn(words.take(misses[start : start + _WORDS_PER_CALL]))
        return self._ids.take(entries)

    def _learn(self, words: pa.BinaryArray) -> None:
        data, word_starts = flatten_texts(words)
        ids = self._encode(words.cast(pa.string()).to_numpy(False).tolist())
        self._words.extend(data, word_starts)
        self._ids.extend(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), word_starts)
            * ID_TYPE.itemsize,
        )

    def _forget_words(self) -> None:
        self._words, self._ids = _ByteStrings(), _ByteStrings()
        self._entry_in_slot = np.zeros(_WORD_SLOTS, np.int32)

    def _encode(self, segments: list[str]) -> np.ndarray:
        """Encode each segment independently and return the concatenated token ids."""
        return np.array(
            self._tokenizer.encode(
                segments, is_pretokenized=True, add_special_tokens=False
            ).ids,
            ID_TYPE,
        )


class _ByteStrings:
    """An append-only list of byte strings, far more compact than Python objects. Entry 0 is the empty string."""

    def __init__(self):
        self._data = bytearray()
        self._offsets = array("i", [0, 0])

    def __len__(self) -> int:
        return len(self._offsets) - 1

    @property
    def nbytes(self) -> int:
        return len(self._data) + len(self._offsets) * self._offsets.itemsize

    def extend(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self._offsets.fromlist((len(self._data) + offsets[1:]).tolist())
        self._data += data.tobytes()

    def take(self, indices: np.ndarray) -> pa.BinaryArray:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers).take(indices)


def _find_safe_splits(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return the text boundaries and the offsets where the byte-level regex always splits, regardless of context.

    It always splits between an ASCII letter or digit and punctuation, before a space followed by a visible character,
    and on both sides of a line feed followed by a visible character.
    """
    byte_classes = _BYTE_CLASS_TABLE[data]
    is_split = np.zeros(len(data) + 1, bool)
    is_split[text_starts] = True
    before_visible = (byte_classes[1:] >= _VISIBLE) & ~is_split[1:-1]
    line_feeds = before_visible & (byte_classes[:-1] == _LINE_FEED)
    is_split[:-2] |= line_feeds | before_visible & (byte_classes[:-1] == _SPACE)
    is_split[1:-1] |= line_feeds | (byte_classes[:-1] == _ALPHANUMERIC) & (
        byte_classes[1:] == _PUNCTUATION
    )
    return np.flatnonzero(is_split)


def _get_token_lengths(config: dict) -> np.ndarray | None:
    """Return each token's byte length, indexed by id, or ``None`` if the tokenizer is not a plain byte-level BPE."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    required_settings = {
        "type": "ByteLevel",
        "use_regex": True,
        "add_prefix_space": False,
    }
    if (
        any(pre_tokenizer.get(key) != value for key, value in required_settings.items())
        or model.get("type") != "BPE"
        or any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        or sum(len(token) == 1 for token in model["vocab"]) < 256
        or config.get("normalizer")
        or not all(token["special"] for token in config.get("added_tokens", []))
    ):
        return None
    lengths = np.zeros(max(model["vocab"].values()) + 1, np.int64)
    lengths[list(model["vocab"].values())] = list(map(len, model["vocab"]))
    return lengths
