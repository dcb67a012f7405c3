"""Detect and redact credentials in text using only Spark expressions, without a shuffle.

Three regexes match common credential formats. Any other long token is reported as 'random' unless the tests in
``randomness`` classify it as ordinary text. Multiple-testing correction is applied per text, so rows are independent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmill.errors import require_at_least
from labelmill.functions.binding import evaluate_once
from labelmill.llm.arrays import prefix_scan, extract_substrings
from labelmill.llm.documents import text_or_empty, recount_chars
from labelmill.llm.randomness import filter_random_tokens

#: Secret kinds, in tie-break order for spans with the same start. The first three are detected by regex.
SECRET_KINDS = ("assign", "access", "hex", "random")

# Match an assignment to a credential-like name, an access key id, and a long lowercase hex string.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
LONG_HEX_PATTERN = r"[0-9a-f]{24,}"
MIN_ASSIGNED_CHARS = 6


def scan_secrets(
    docs: DataFrame, min_token_length: int = 20, false_discovery_rate: float = 0.02
) -> DataFrame:
    """Add a ``secrets`` array with each finding's ``kind``, ``start`` and exclusive ``end``, sorted by start and kind.

    Offsets are in code points. Spans may overlap, and an assignment's span includes the name. ``false_discovery_rate``
    bounds the expected proportion of truly random tokens among those classified as ordinary in each text. Null and
    empty texts have no secrets, and runtime is roughly linear in text length. Only ``text`` is read, so null ids and
    duplicate rows need no special handling.
    """
    require_at_least(2, min_token_length=min_token_length)
    text = text_or_empty("text")
    assignments = F.filter(
        _find_matches(text, ASSIGNMENT_PATTERN),
        lambda match: F.length(F.regexp_extract(match["value"], ASSIGNMENT_PATTERN, 2))
        >= MIN_ASSIGNED_CHARS,
    )
    random_tokens = evaluate_once(
        _find_long_tokens(text, min_token_length),
        lambda tokens: filter_random_tokens(
            tokens, min_token_length, false_discovery_rate
        ),
    )
    matches_by_kind = (
        assignments,
        _find_matches(text, ACCESS_KEY_PATTERN),
        _find_matches(text, LONG_HEX_PATTERN),
        random_tokens,
    )
    sorted_spans = F.sort_array(
        F.concat(
            *(
                _to_sortable_spans(matches, rank)
                for rank, matches in enumerate(matches_by_kind)
            )
        )
    )
    kinds = F.lit(list(SECRET_KINDS))
    return docs.withColumn(
        "secrets",
        F.transform(
            sorted_spans,
            lambda span: F.struct(
                kinds[span["rank"]].alias("kind"), *_span_bounds(span)
            ),
        ),
    )


def redact_secrets(scanned_docs: DataFrame, placeholder: str = "[SECRET]") -> DataFrame:
    """Replace the ``secrets`` spans in ``text`` with ``placeholder``, merging overlapping spans.

    Texts without secrets, including nulls, are unchanged. ``n_chars`` is recomputed if present.
    """
    secrets, text = F.col("secrets"), F.col("text")

    def make_span(start: Column, end: Column) -> Column:
        return F.struct(start.alias("start"), end.alias("end"))

    gap_starts = F.array_prepend(
        prefix_scan(secrets["end"], F.greatest), F.lit(0).cast("long")
    )
    gaps = F.zip_with(
        gap_starts,
        F.array_append(secrets["start"], F.length(text).cast("long")),
        make_span,
    )
    non_secret_segments = extract_substrings(
        text, F.filter(gaps, lambda span: span["start"] <= span["end"])
    )
    redacted = F.when(
        F.size(secrets) > 0, F.array_join(non_secret_segments, placeholder)
    ).otherwise(text)
    return recount_chars(scanned_docs.withColumn("text", redacted))


def _find_matches(text: Column, pattern: str) -> Column:
    """Return each leftmost match's ``start``, ``end`` and ``value``, using a prefix sum of gap and match lengths."""

    def add_offsets(matches: Column) -> Column:
        gaps = F.when(
            F.size(matches) > 0, F.slice(F.split(text, pattern), 1, F.size(matches))
        ).otherwise(matches)
        ends = prefix_scan(
            F.zip_with(
                gaps,
                matches,
                lambda gap, value: F.length(gap).cast("long") + F.length(value),
            )
        )
        return F.zip_with(
            matches,
            ends,
            lambda value, end: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return evaluate_once(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def _find_long_tokens(text: Column, min_length: int) -> Column:
    """Find long alphanumeric tokens and long tokens with base64 punctuation, since a key in a path may be either."""

    def combine_candidates(base64_tokens: Column) -> Column:
        alnum_tokens = _find_matches(
            F.when(F.size(base64_tokens) > 0, text).otherwise(""),
            f"[A-Za-z0-9]{{{min_length},}}",
        )
        return F.concat(
            alnum_tokens,
            F.filter(base64_tokens, lambda token: token["value"].rlike("[+/_-]")),
        )

    return evaluate_once(
        _find_matches(text, f"[A-Za-z0-9+/_-]{{{min_length},}}"), combine_candidates
    )


def _to_sortable_spans(matches: Column, rank: int) -> Column:
    def to_ranked_span(match: Column) -> Column:
        start, end = _span_bounds(match)
        return F.struct(start, F.lit(rank).alias("rank"), end)

    return F.transform(matches, to_ranked_span)


def _span_bounds(span: Column) -> tuple[Column, Column]:
    return span["start"].alias("start"), span["end"].alias("end")
