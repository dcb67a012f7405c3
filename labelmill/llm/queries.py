"""Predefined queries over a corpus directory containing the ``documents``, ``labels`` and ``pages`` tables.

Each query takes ``(spark, data_dir)``, applies one operator to a full table and returns results for every row, with
large values replaced by hashes. Where a SQL equivalent exists, ``<QUERY>_SQL`` provides it in the DuckDB dialect.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.llm.boilerplate import remove_boilerplate
from labelmill.llm.byte_bpe import ByteBpe
from labelmill.llm.nbsvm import NbSvm
from labelmill.llm.near_duplicates import NearDuplicateDetector
from labelmill.llm.packing import pack_documents
from labelmill.llm.quality_rules import QualityRules
from labelmill.llm.secret_scan import scan_secrets
from labelmill.llm.token_ids import resolve_tokenizer_path
from labelmill.llm.warc import WarcCollection
from labelmill.operators.frames import repartition_if_small
from labelmill.queries.tables import read_table
from labelmill.workspace import scratch_path

DOCUMENTS = "documents"
LABELS = "labels"
PAGES = "pages"

#: File names under ``TOKENIZER_DIR`` for the same vocabulary in two formats.
RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"

#: Minimum score to classify a document as high quality. False negatives cost more than false positives.
MIN_QUALITY_SCORE = 0.3


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines found in five or more sources, and return each document with its total and removed line counts."""
    cleaned = remove_boilerplate(_read_documents(spark, data_dir))
    return cleaned.select("doc_id", "source", "text", "n_lines", "n_removed_lines")


BOILERPLATE_REMOVAL_SQL = r"""
WITH numbered AS (SELECT row_number() OVER () AS row_no, *, string_split(text, chr(10)) AS parts FROM documents),
lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (SELECT row_no, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM numbered)
),
widespread AS (SELECT content FROM lines WHERE content <> '' GROUP BY content HAVING count(DISTINCT [source]) >= 5),
rest AS (
    SELECT row_no, string_agg(line, chr(10) ORDER BY place) AS text, count(*) AS n_left
    FROM lines ANTI JOIN widespread USING (content) GROUP BY row_no
)
SELECT doc_id, source, CASE WHEN numbered.text IS NOT NULL THEN coalesce(rest.text, '') END AS text,
    CASE WHEN numbered.text <> '' THEN len(parts) ELSE 0 END AS n_lines,
    coalesce(len(parts), 0) - coalesce(n_left, 0) AS n_removed_lines
FROM numbered LEFT JOIN rest USING (row_no)
"""


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a hash of its regex spans, and all spans as kind:start:end."""
    secrets = F.col("secrets")

    def count_findings(kind: str) -> Column:
        return (
            F.size(F.filter(secrets, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return scan_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_findings, ("assign", "access", "hex")),
        F.sha2(
            format_spans(F.filter(secrets, lambda span: span["kind"] != "random")), 256
        ).alias("base_sha256"),
        format_spans(secrets).alias("spans"),
        count_findings("random"),
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back via the index, and return record metadata, payload size and digest."""
    collection = WarcCollection(spark, scratch_path(spark, "warc"))
    collection.write(repartition_if_small(read_table(spark, data_dir, PAGES)))
    return collection.read_pages().select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


ARCHIVE_ROUND_TRIP_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
referring AS (
    SELECT *, if(strlen(payload) >= 100, nullif(min(page_id) OVER (PARTITION BY payload), page_id), NULL) AS first
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
    CASE WHEN first IS NULL THEN 'response' ELSE 'revisit' END AS record_type, first AS refers_to
FROM referring
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the base rules and its language's perplexity bounds."""
    docs = _read_documents(spark, data_dir)
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    perplexity_cols = ("perplexity", "min_perplexity", "max_perplexity")
    return (
        QualityRules.fit(docs)
        .judge(docs)
        .select("doc_id", *metric_cols, "base_failed", "kept", *perplexity_cols)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the quality labels, holding out 20% of the ids, and score every document."""
    docs = _read_documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = (
        read_table(spark, data_dir, LABELS)
        .filter(~held_out)
        .select("doc_id", F.col("quality").alias("label"))
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    scored = NbSvm.fit(docs, labels).score(docs)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return its token count and hashes of the token ids and decoded text."""
    bpe = ByteBpe.load(spark, resolve_tokenizer_path(RANKS_FILE))
    return bpe.decode(bpe.encode(_read_documents(spark, data_dir))).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's position and a checksum of its token ids."""
    pieces = pack_documents(
        read_table(spark, data_dir, DOCUMENTS), resolve_tokenizer_path(TOKENIZER_FILE)
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates at 85% Jaccard similarity of 3-word shingles and flag each cluster's document to keep."""
    return NearDuplicateDetector(shingle_words=3, min_percent=85).components(
        _read_documents(spark, data_dir)
    )


DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
sets AS (
    SELECT doc_id, list_distinct(
        [array_to_string(words[n:n + 2], ' ') FOR n IN range(1, greatest(len(words) - 1, 2)) IF len(words) > 0]
    ) AS shingles
    FROM split
),
entries AS (SELECT DISTINCT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM entries a JOIN entries b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reach AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION SELECT reach.doc_id, links.other FROM reach JOIN links ON reach.other = links.doc_id
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reach GROUP BY doc_id) USING (doc_id)
"""


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, DOCUMENTS))
