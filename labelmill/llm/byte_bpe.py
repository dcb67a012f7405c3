"""Encode and decode texts with a byte-level BPE vocabulary in tiktoken's rank format, without a shuffle."""

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.errors import SettingsError
from labelmill.llm.backtracking import BacktrackingEncoder, Merges
from labelmill.llm.batches import (
    to_binary_array,
    flatten_bytes,
    slice_batches,
    with_arrow_columns,
)
from labelmill.llm.documents import text_or_empty
from labelmill.llm.token_ids import (
    ENCODER_SLICE_BYTES,
    ID_TYPE,
    WordwiseEncoder,
    as_binary,
    read_file,
)

#: GPT-2's pre-tokenization regex, which splits a text into pieces that are encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE tokenizer, defined by a broadcast vocabulary and a pre-tokenization pattern."""

    merges: Broadcast
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> "ByteBpe":
        """Load a file with one base64-encoded token and its rank per line. All 256 single-byte tokens are required."""
        lines = filter(None, map(bytes.split, read_file(spark, path).splitlines()))
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if sum(len(token) == 1 for token in ranks) < 256:
            raise SettingsError(
                f"{path} is no byte-level vocabulary: it lacks some single bytes"
            )
        return cls(
            spark.sparkContext.broadcast(vars(Merges.from_ranks(ranks))), pattern
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize each text in full, adding ``token_ids`` (packed little-endian uint32) and ``n_tokens``.

        No special tokens are used. Null and empty texts produce no ids. Encoding takes linear time, even for a text
        that is a single very long word. Only the ``text`` column is read.
        """
        encode_batches = partial(_encode, merges=self.merges, pattern=self.pattern)
        encoded = with_arrow_columns(
            docs, [text_or_empty("text")], encode_batches, "token_ids binary"
        )
        return encoded.withColumn(
            "n_tokens", (F.length("token_ids") / ID_TYPE.itemsize).cast("long")
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into a binary ``decoded`` column, empty for null input. An unknown id fails the job."""
        ids = F.coalesce("token_ids", F.lit(b"")).alias("token_ids")
        return with_arrow_columns(
            encoded, [ids], partial(_decode, merges=self.merges), "decoded binary"
        )


def _encode(
    batches: Iterator[pa.RecordBatch], merges: Broadcast, pattern: str
) -> Iterator[dict]:
    encode_piece = BacktrackingEncoder(Merges(**merges.value)).encode
    pretokenize = regex.compile(pattern).findall

    def encode_texts(texts: list[str]) -> pa.Array:
        ids = (
            [
                rank
                for piece in pretokenize(text)
                for rank in encode_piece(piece.encode())
            ]
            for text in texts
        )
        return pa.array(list(map(as_binary, ids)), pa.large_binary())

    word_encoder = WordwiseEncoder(encode_texts)
    for batch in slice_batches(batches, ENCODER_SLICE_BYTES):
        texts = batch["text"]
        # A custom pattern may match across word boundaries, so per-word encoding is only safe with the default.
        yield {
            "token_ids": (
                word_encoder(texts)
                if pattern == SPLIT_PATTERN
                else encode_texts(texts.to_pylist())
            )
        }


def _decode(batches: Iterator[pa.RecordBatch], merges: Broadcast) -> Iterator[dict]:
    tokens_by_rank = {
        rank: token.encode("latin-1") for token, rank in merges.value["ranks"].items()
    }
    vocabulary = pa.array(
        [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
        pa.large_binary(),
    )
    for batch in slice_batches(batches, column="token_ids"):
        id_bytes, offsets = flatten_bytes(batch["token_ids"])
        tokens = vocabulary.take(id_bytes.view(ID_TYPE))
        if tokens.null_count:
            raise ValueError("token_ids holds an id that the vocabulary lacks")
        data, token_offsets = flatten_bytes(tokens)
        yield {
            "decoded": to_binary_array(data, token_offsets[offsets // ID_TYPE.itemsize])
        }
