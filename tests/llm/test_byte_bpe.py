"""Tests that the backtracking BPE encoder matches tiktoken and round-trips through decoding."""

import base64
import itertools
import random
import struct
from pathlib import Path

import pytest
import tiktoken
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from labelmill.errors import SettingsError
from labelmill.llm import token_ids
from labelmill.llm.backtracking import BacktrackingEncoder, Merges
from labelmill.llm.byte_bpe import SPLIT_PATTERN, ByteBpe
from labelmill.llm.queries import RANKS_FILE
from labelmill.llm.token_ids import resolve_tokenizer_path
from tests.llm.corpus import documents

FRAGMENTS = (
    *(
        "the",
        "ing",
        "A",
        "z",
        "'s",
        "'",
        "re",
        "'ll",
        "12",
        "٣",
        ".",
        "--",
        "[",
        "@",
        "é",
        "日本",
        "😀",
        "Привет",
        "\0",
    ),
    *(" ", " ", " ", "\n", "\r\n", "\t", "\x1c", "\x85", "\xa0", " ", "　", "​", "é"),
)


def make_mixed_texts(n):
    rng = random.Random(0)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(60))) for _ in range(n)]


def unpack_token_ids(ids):
    return list(struct.unpack(f"<{len(ids) // 4}I", ids))


def make_tiktoken_encoding(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize(
    ("name", "pattern"),
    [
        (RANKS_FILE, SPLIT_PATTERN),
        ("byte_bpe_multi_50k.tiktoken", SPLIT_PATTERN),
        (RANKS_FILE, r"\S+\s*|\s+"),
    ],
)
def test_token_ids_match_tiktoken_and_round_trip(spark, name, pattern):
    lines = map(
        bytes.split, Path(resolve_tokenizer_path(name)).read_bytes().splitlines()
    )
    reference = make_tiktoken_encoding(
        {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
    )
    texts = [
        None,
        "",
        "<|endoftext|>",
        "a" * 9001,
        " " * 5000 + "x",
        "=-" * 3000,
        *make_mixed_texts(3000),
    ]
    bpe = ByteBpe.load(spark, resolve_tokenizer_path(name), pattern)
    for row in bpe.decode(bpe.encode(documents(spark, texts))).collect():
        assert unpack_token_ids(row.token_ids) == reference.encode_ordinary(
            row.text or ""
        ), row.text
        assert (row.n_tokens, row.decoded) == (
            len(row.token_ids) // 4,
            (row.text or "").encode(),
        )


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_matches_tiktoken_on_all_short_texts(seed):
    rng = random.Random(seed)
    ranks = {bytes([byte]): byte for byte in range(256)}
    sample = "".join(rng.choices("ab", k=400))
    for rank in range(256, 280):
        encoding = make_tiktoken_encoding(ranks)
        adjacent_pairs = list(itertools.pairwise(encoding.encode_ordinary(sample)))
        ranks[encoding.decode_bytes(rng.choice(adjacent_pairs))] = rank
    encoder = BacktrackingEncoder(Merges.from_ranks(ranks))
    reference = make_tiktoken_encoding(ranks)
    for text in map("".join, itertools.product("ab", repeat=10)):
        assert encoder.encode(text.encode()) == reference.encode_ordinary(text)


def test_cache_eviction_does_not_change_token_ids(spark, set_conf, monkeypatch):
    bpe = ByteBpe.load(spark, f"file://{resolve_tokenizer_path(RANKS_FILE)}")
    docs = documents(spark, make_mixed_texts(500))
    expected = bpe.encode(docs).collect()
    monkeypatch.setattr(token_ids, "MAX_REMEMBERED_BYTES", 200)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    assert bpe.encode(docs).collect() == expected
    with pytest.raises(PythonException):
        bpe.decode(
            docs.withColumn("token_ids", F.lit(struct.pack("<I", 99_999)))
        ).collect()


def test_rejects_vocabulary_missing_single_bytes(spark, tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(SettingsError, match="single bytes"):
        ByteBpe.load(spark, str(tmp_path / "ranks"))
