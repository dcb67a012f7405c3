"""Batch tokenization using a Hugging Face ``tokenizers`` JSON file."""

import itertools
import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from labelmill.llm.batches import to_binary_array
from labelmill.llm.token_ids import ID_TYPE, WordwiseEncoder, as_binary


class JsonTokenizer:
    """Produces the same ids as the ``tokenizers`` library, without adding special tokens, truncating or padding.

    For plain byte-level BPE, each distinct word is encoded only once, which is several times faster.
    """

    def __init__(self, config_json: str):
        self._tokenizer = Tokenizer.from_str(config_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = (
            WordwiseEncoder(self._encode_words)
            if _is_plain_byte_level(json.loads(config_json))
            else None
        )
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each text, packed as little-endian uint32."""
        if self._by_word is None:
            return list(map(self._encode_whole, texts.to_pylist()))
        # Added tokens such as <|endoftext|> are matched before pre-tokenization, so they may span word boundaries.
        added_mask = np.zeros(len(texts), bool)
        for added_token in self._tokenizer.get_added_tokens_decoder().values():
            added_mask |= pc.match_substring(texts, added_token.content).to_numpy(
                zero_copy_only=False
            )
        ids = iter(self._by_word(texts.filter(~added_mask)).to_pylist())
        return [
            self._encode_whole(texts[i].as_py()) if has_added else next(ids)
            for i, has_added in enumerate(added_mask)
        ]

    def _encode_whole(self, text: str) -> bytes:
        return as_binary(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _encode_words(self, words: list[str], batch_size: int = 256) -> pa.Array:
        """Encode words in batches, then split the ids back into words using each token's byte length."""
        batches = (
            [words[start : start + batch_size]]
            for start in range(0, len(words), batch_size)
        )
        encode_batch = self._tokenizer.encode_batch_fast
        batch_ids = (
            encode_batch(batch, is_pretokenized=True, add_special_tokens=False)[0].ids
            for batch in batches
        )
        ids = np.fromiter(itertools.chain.from_iterable(batch_ids), ID_TYPE)
        word_offsets = np.cumsum([0, *(len(word.encode()) for word in words)])
        id_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), word_offsets, "right"
        )
        return to_binary_array(ids, id_offsets * ID_TYPE.itemsize)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(symbol in model["vocab"] for symbol in ByteLevel.alphabet())
    )
