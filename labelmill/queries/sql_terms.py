"""DuckDB SQL fragments that mirror the library's text processing, used to build each query's reference SQL."""

from collections.abc import Mapping, Sequence

_WHITESPACE_CHARS = r"\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"


def strip(text: str) -> str:
    """Strip leading and trailing whitespace."""
    return f"regexp_replace({text}, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g')"


def words(text: str) -> str:
    """Split text on whitespace into a list of words."""
    return f"regexp_extract_all({text}, '[^{_WHITESPACE_CHARS}]+')"


def normalize_text(text: str) -> str:
    """Lowercase and trim text, collapsing whitespace to single spaces."""
    return f"array_to_string({words(f'lower({text})')}, ' ')"


def pieces(text: str) -> str:
    """Split text on the word 'dan' (Indonesian for 'and') and tokenize each non-blank segment."""
    delimited = f"array_to_string([if(lower(word) = 'dan', chr(10), word) FOR word IN {words(text)}], ' ')"
    return f"[{words('piece')} FOR piece IN string_split({delimited}, chr(10)) IF regexp_matches(piece, '[^ ]')]"


def json_string(text: str) -> str:
    """JSON-encode text with lowercase escapes, using a line feed as a temporary placeholder for escaped backslashes."""
    escaped = rf"replace(to_json({text})::VARCHAR, '\\', chr(10))"
    for digit in "ABCDEF":
        escaped = rf"regexp_replace({escaped}, '(\\u00[01]){digit}', '\1{digit.lower()}', 'g')"
    return rf"replace({escaped}, chr(10), '\\')"


def json_list(items: str) -> str:
    """Serialize a list of strings as a JSON array."""
    return f"""'[' || array_to_string([coalesce({json_string("item")}, 'null') FOR item IN {items}], ', ') || ']'"""


def strict_json(text: str) -> str:
    """Parse strict JSON, or return null. DuckDB would otherwise accept trailing commas, NaN and Infinity."""
    without_strings = rf"""regexp_replace({text}, '"(?:[^"\\]|\\.)*"', '""', 'g')"""
    is_nonstandard = rf"regexp_matches({without_strings}, '(?i),\s*[\]}}]|nan|inf')"
    return f"if(json_valid({text}) AND NOT {is_nonstandard}, {text}, NULL)::JSON"


def json_member(json: str, key: str) -> str:
    """Extract a key's value from a JSON object, using the last occurrence if the key is duplicated."""
    return f"list_reverse(json_extract({json}, '$.*'))[list_position(list_reverse(json_keys({json})), '{key}')]"


def items(json: str) -> str:
    """Extract the elements of a JSON array, or return null for any other type."""
    return f"if(json_type({json}) = 'ARRAY', json_extract({json}, '$[*]'), NULL)"


def stripped_string(json: str) -> str:
    """Extract and strip a JSON string, or return null for any other type."""
    text = f"({json} ->> '$')"
    return f"if(json_type({json}) = 'VARCHAR', {strip(text)}, NULL)"


def rule_labels(text: str) -> str:
    """Compute the rule categorizer's labels as JSON text, or '[]' for null or blank input."""
    labels = (
        f"[array_to_string(piece_words[:5], ' ') FOR piece_words IN {pieces(text)}]"
    )
    return f"""if({strip(text)} <> '', coalesce(nullif({json_list(labels)}, '[]'), '["Lainnya"]'), '[]')"""


def iso_time(timestamp: str, separator: str = "T") -> str:
    """Format a timestamp as an ISO string, including microseconds only when nonzero."""
    return f"replace(strftime({timestamp}, '%Y-%m-%d{separator}%H:%M:%S.%f'), '.000000', '')"


def decimal_to_double(decimal: str) -> str:
    """Convert a decimal to the nearest double."""
    return f"{decimal}::VARCHAR::DOUBLE"


def batch_index(window: str, size: int) -> str:
    """Compute each row's 1-based batch index in window order."""
    return f"(row_number() OVER ({window}) - 1) // {size} + 1"


def value_counts(columns_by_table: Mapping[str, Sequence[str]]) -> str:
    """Build a subquery counting ``n_rows`` per ``column_name`` and stripped, non-blank ``raw_value``."""
    unpivoted = " UNION ALL ".join(
        f"SELECT '{column}' AS column_name, {strip(f'{column}::VARCHAR')} AS raw_value FROM {table}"
        for table, columns in columns_by_table.items()
        for column in columns
    )
    return f"(SELECT column_name, raw_value, count(*) AS n_rows FROM ({unpivoted}) WHERE raw_value <> '' GROUP BY ALL)"


def text_column_profile(tables: Sequence[str]) -> str:
    """Build a subquery with each string column's ordinal position, non-blank row count and UUID row count."""
    unpivoted = " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, column_name, {strip('cell')} AS cell "
        f"FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM {table}) ON COLUMNS(*) INTO NAME column_name VALUE cell)"
        for table in tables
    )
    uuid_pattern = (
        "[0-9a-f]{8}-[0-9a-f]{4}-[1-5][0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}"
    )
    return f"""(
        SELECT table_name, column_name, ordinal_position AS column_no, count(*) FILTER (cell <> '') AS text_rows,
               count(*) FILTER (regexp_full_match(lower(cell), '{uuid_pattern}')) AS uuid_rows
        FROM information_schema.columns LEFT JOIN ({unpivoted}) USING (table_name, column_name)
        WHERE data_type = 'VARCHAR' AND table_name IN {list(tables)} GROUP BY ALL
    )"""


def value_batches(values: str, size: int) -> str:
    """Build a subquery adding ``batch_index`` and ``overlong``, set if a batch has a value over 2000 code points."""
    return f"""(
        SELECT *, max(length(raw_value)) OVER (PARTITION BY column_name, batch_index) > 2000 AS overlong
        FROM (SELECT *, {batch_index("PARTITION BY column_name ORDER BY raw_value", size)} AS batch_index FROM {values})
    )"""


def label_set(labels: str) -> str:
    """Deduplicate and sort labels, dropping nulls."""
    return f"list_sort(list_distinct({labels}))"


def usable_labels(labels: str) -> str:
    """Deduplicate labels, dropping nulls and empty strings."""
    return f"[usable FOR usable IN list_distinct({labels}) IF usable <> '']"


def labels_or_placeholder(labels: str) -> str:
    """Return the distinct non-empty labels, falling back to ['(none)']."""
    return f"coalesce(nullif({usable_labels(labels)}, []), ['(none)'])"


EVENT_VALUES = value_counts({"event_raw_staging": ["raw_value"]})

EVENT_RECORDS = f"""(
    SELECT source_event_id AS id, source_event_id::VARCHAR AS source_event_id, {strip("raw_value")} AS raw_value
    FROM event_raw_staging WHERE source_event_id IS NOT NULL AND {strip("raw_value")} <> ''
)"""

CURRENT_MAPPINGS = """(
    SELECT * FROM value_mappings
    QUALIFY row_number() OVER (PARTITION BY column_name, raw_value ORDER BY categorized_at DESC, mapping_id DESC) = 1
)"""

EVENT_MAPPINGS = f"(SELECT * FROM {CURRENT_MAPPINGS} WHERE column_name = 'raw_value')"
