"""Tests that packing follows the sum-of-squares rule and preserves the tokenizer's output."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from labelmill.llm.packing import SumOfSquaresPacker, assemble_sequences, pack_documents
from labelmill.llm.queries import TOKENIZER_FILE, packed_pieces
from labelmill.llm.token_ids import as_binary, resolve_tokenizer_path
from tests.helpers import assert_same_rows
from tests.llm.corpus import documents
from tests.llm.test_byte_bpe import make_mixed_texts, unpack_token_ids


def validate_packed_sequences(pieces, capacity):
    """Assert that no sequence has gaps, overlaps or overflow, and return the token count per sequence."""
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset == token_counts[piece.sequence_id]
            and 0 < piece.length <= capacity - piece.offset
        )
        token_counts[piece.sequence_id] += piece.length
    return token_counts


def test_each_placement_minimizes_sum_of_squares():
    rng = random.Random(0)
    capacity = 20
    loads = Counter()
    packer = SumOfSquaresPacker(capacity)

    def placement_cost(bin_id, size):
        levels = Counter(
            level
            for level in (loads + Counter({bin_id: size})).values()
            if level < capacity
        )
        return sum(count**2 for count in levels.values())

    for size in rng.choices(range(1, capacity + 1), k=400):
        candidates = [
            bin_id
            for bin_id in [*loads, len(loads)]
            if loads[bin_id] + size <= capacity
        ]
        best = min(
            (placement_cost(bin_id, size), -loads[bin_id]) for bin_id in candidates
        )
        bin_id, offset = packer.place(size)
        assert (placement_cost(bin_id, size), -offset) == best and offset == loads[
            bin_id
        ]
        loads[bin_id] += size


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_pieces_contain_each_token_exactly_once(spark, name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    texts = [
        None,
        "",
        "a  <|endoftext|>b",
        " a" * 31,
        " a" * 32,
        *make_mixed_texts(2000),
    ]
    pieces = pack_documents(
        documents(spark, texts),
        resolve_tokenizer_path(name),
        sequence_length=32,
        end_id=7,
    ).collect()
    validate_packed_sequences(pieces, 32)
    ids = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(ids[piece.doc_id]) and piece.length == len(
            unpack_token_ids(piece.token_ids)
        )
        ids[piece.doc_id] += unpack_token_ids(piece.token_ids)
    for doc_id, text in enumerate(texts):
        assert ids[doc_id] == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            7,
        ], text
    assert all(piece.doc_tokens == len(ids[piece.doc_id]) for piece in pieces)


def test_packing_is_independent_of_row_order_within_partition(spark):
    rows = [
        (None, "no id"),
        (1, "twice"),
        (1, "twice"),
        *enumerate(make_mixed_texts(99)),
    ]
    dfs = (
        documents(spark, ordered_rows).coalesce(1)
        for ordered_rows in (rows, rows[::-1])
    )
    assert_same_rows(
        *(
            pack_documents(docs, resolve_tokenizer_path(TOKENIZER_FILE), 64).collect()
            for docs in dfs
        )
    )


def test_sequences_are_assembled_and_padded(spark):
    pieces = pack_documents(
        documents(spark, ["a", "b c"]).coalesce(1),
        resolve_tokenizer_path(TOKENIZER_FILE),
        8,
    )
    (sequence,) = assemble_sequences(pieces, 8, pad_id=9).collect()
    assert unpack_token_ids(sequence.token_ids) == [64, 0, 65, 269, 0, 9, 9, 9]
    assert (sequence.doc_ids, sequence.lengths) == ([0, 1], [2, 3])


def test_packed_corpus_has_low_padding_and_preserves_all_tokens(spark, generated_dir):
    pieces = packed_pieces(spark, generated_dir).collect()
    token_counts = validate_packed_sequences(pieces, 1024)
    assert token_counts.total() > 0.98 * 1024 * len(token_counts)
    assert all(
        piece.length == piece.doc_tokens for piece in pieces if piece.doc_tokens <= 1024
    )

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILE))
    offsets = Counter()
    docs = spark.read.parquet(f"{generated_dir}/documents.parquet").collect()
    ids = {doc.doc_id: [*tokenizer.encode(doc.text).ids, 0] for doc in docs}
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == offsets[piece.doc_id]
        offsets[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            as_binary(ids[piece.doc_id][piece.start : offsets[piece.doc_id]])
        )
    assert offsets == {doc_id: len(token_ids) for doc_id, token_ids in ids.items()}
