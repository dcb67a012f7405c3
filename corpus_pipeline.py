"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and processes the
full output of the previous stage. All stages except the last preserve the document columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.llm.boilerplate import remove_boilerplate
from labelmill.llm.documents import apply_preserving_columns
from labelmill.llm.near_duplicates import NearDuplicateDetector
from labelmill.llm.packing import pack_documents
from labelmill.llm.quality_rules import QualityRules
from labelmill.llm.queries import DOCUMENTS, TOKENIZER_FILE
from labelmill.llm.secret_scan import redact_secrets, scan_secrets
from labelmill.llm.token_ids import resolve_tokenizer_path
from labelmill.operators.frames import repartition_if_small
from labelmill.queries.tables import read_table
from labelmill.workspace import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or outside their language's perplexity range."""
    return apply_preserving_columns(
        repartition_if_small(docs),
        lambda df: QualityRules.fit(df).judge(df).filter("kept"),
    )


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by five or more sources from all but their first document; drop documents this empties."""
    has_content = (F.col("n_removed_lines") == 0) | F.col("text").rlike(r"\S")
    return apply_preserving_columns(
        docs, lambda df: remove_boilerplate(df, keep_first=True).filter(has_content)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (at least 80% similarity on five-word shingles)."""
    return apply_preserving_columns(
        docs, NearDuplicateDetector(shingle_words=5, min_percent=80).drop
    )


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and other high-entropy tokens with a placeholder."""
    return apply_preserving_columns(docs, lambda df: redact_secrets(scan_secrets(df)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into 1024-token sequences, returning one row per segment with its token IDs and checksum."""
    return pack_documents(docs, resolve_tokenizer_path(TOKENIZER_FILE)).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", redact_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
