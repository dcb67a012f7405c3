"""Edge case tests for document operators: nulls, huge texts, duplicates, column name conflicts and empty input."""

import pytest
from pyspark.sql import functions as F

from labelmill.llm.boilerplate import remove_boilerplate
from labelmill.llm.byte_bpe import ByteBpe
from labelmill.llm.merkle import with_fingerprints
from labelmill.llm.nbsvm import NbSvm
from labelmill.llm.near_duplicates import NearDuplicateDetector
from labelmill.llm.packing import pack_documents
from labelmill.llm.quality_rules import QualityRules
from labelmill.llm.queries import RANKS_FILE, TOKENIZER_FILE
from labelmill.llm.secret_scan import redact_secrets, scan_secrets
from labelmill.llm.token_ids import resolve_tokenizer_path
from tests.helpers import assert_same_rows
from tests.llm.corpus import ZipfTextGenerator, documents

ROWS = [
    (None, None, None, None),
    (None, "no id"),
    (1, ""),
    (2, " \n\t"),
    (3, "twice"),
    (3, "twice"),
    (3, "the same id"),
    (4, ZipfTextGenerator().text(200_000).replace(" an ", "\n")),
    (5, "ab" * 300_000),
    (-(2**63), "lowest id"),
    (2**63 - 1, "lowest id"),
]
CONFLICTING_COLUMNS = (
    "kept",
    "score",
    "tree",
    "secrets",
    "group",
    "count",
    "label",
    "start",
    "partition",
    "_row",
    "_fields",
)
OPERATORS = {
    "boilerplate": remove_boilerplate,
    "secrets": lambda docs: redact_secrets(scan_secrets(docs)),
    "rules": lambda docs: QualityRules.fit(docs).judge(docs),
    "classifier": lambda docs: NbSvm.fit(
        docs, docs.select("doc_id", F.lit(1).alias("label"))
    ).score(docs),
    "fingerprints": with_fingerprints,
    "tokens": lambda docs: ByteBpe.load(
        docs.sparkSession, resolve_tokenizer_path(RANKS_FILE)
    ).encode(docs),
    "packing": lambda docs: pack_documents(
        docs, resolve_tokenizer_path(TOKENIZER_FILE)
    ).filter("start = 0"),
    "duplicates": NearDuplicateDetector().components,
}


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize("name", OPERATORS)
def test_returns_one_row_per_input_row(spark, name, rows):
    docs = documents(spark, rows).withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "a.b`c"], F.lit("theirs"))
    )
    result = OPERATORS[name](docs)
    actual = result.collect()
    assert len(set(result.columns)) == len(result.columns)
    assert_same_rows([(row.doc_id,) for row in actual], [row[:1] for row in rows])
    if "text" in result.columns:
        assert all(
            row[column] == "theirs"
            for row in actual
            for column in ("_row", "_fields", "a.b`c")
        )
