"""End-to-end tests that each corpus pipeline stage handles its injected defects and leaves other data unchanged."""

from collections import defaultdict

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from labelmill.llm.queries import TOKENIZER_FILE
from labelmill.llm.token_ids import resolve_tokenizer_path
from labelmill.workspace import materialize
from tests.llm.corpus import ZipfTextGenerator, documents
from tests.llm.test_byte_bpe import unpack_token_ids


def test_packed_tokens_reflect_all_stages(spark):
    gen = ZipfTextGenerator()
    clean = {doc_id: gen.text(120) for doc_id in [*range(60), None]}
    # The password is a dummy test value.
    dirty = {doc_id: f"{clean[doc_id]}\nAll rights reserved" for doc_id in range(10)}
    dirty[20] = f"{clean[20]} password: opensesame"
    rows = [
        (doc_id, text, None, f"site{doc_id}")
        for doc_id, text in (clean | dirty).items()
    ]
    rows += [
        rows[30],
        (100, gen.edited(clean[31], 1), None, None),
        (101, None),
        (102, "too short"),
        (103, "a " * 99),
    ]
    rows += [(200 + n, clean[32], None, f"mirror{n}") for n in range(6)]
    docs = documents(spark, rows).withColumns(
        {"n_chars": F.length("text").cast("long"), "kept": F.lit("theirs")}
    )

    *filters, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filters:
        before, docs = docs, materialize(stage(spark, docs, ""))
        assert docs.dtypes == before.dtypes
    assert all(
        (row.n_chars, row.kept) == (len(row.text), "theirs") for row in docs.collect()
    )

    ids = defaultdict(list)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILE))
    for piece in pack(spark, docs, "").orderBy("start").collect():
        ids[piece.doc_id] += unpack_token_ids(piece.token_ids)
    texts = {
        doc_id: tokenizer.decode(token_ids[:-1]) for doc_id, token_ids in ids.items()
    }
    assert texts == clean | {0: dirty[0], 20: f"{clean[20]} [SECRET]"}


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
