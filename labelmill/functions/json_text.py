"""JSON serialization in the format that consumers expect, and stricter parsing than Spark's default."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from labelmill.functions.binding import evaluate_once

KEEP_NULLS = {"ignoreNullFields": "false"}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "_seal"
# Matches up to and including the next comma or colon outside a string literal.
_UP_TO_SEPARATOR = r'\G(?:"(?:[^"\\]++|\\.)*+"|[^",:]++)*+[,:]'
# Matches all but the last digit of a control character's escape sequence, unless its backslash is itself escaped.
_CONTROL_ESCAPE = r"(?<!\\)((?:\\\\)*+\\u00[01])"


def to_json_text(value: Column | str) -> Column:
    """Serialize an array, struct or map to a JSON string such as ``["a", "b"]``. Null input returns null.

    Each comma and colon is followed by one space, null fields and elements are preserved, non-ASCII characters are
    left unescaped, and control characters are escaped with lowercase hex digits.
    """
    spaced = F.regexp_replace(F.to_json(value, KEEP_NULLS), _UP_TO_SEPARATOR, "$0 ")
    normalized = spaced
    for digit in "ABCDEF":
        normalized = F.regexp_replace(
            normalized, _CONTROL_ESCAPE + digit, "$1" + digit.lower()
        )
    return F.when(spaced.contains("\\u00"), normalized).otherwise(spaced)


def parse_strict_json_object(
    text: Column | str, variant_fields: tuple[str, ...] = ()
) -> Column:
    """Parse the given fields into a struct of variants. Return null unless the text is exactly one JSON object.

    Duplicate keys use the last value. Spark's parsers ignore trailing content after the first value, so the text is
    wrapped in an array whose second and last element must be a sentinel containing the text's hash.
    """
    text_hash = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["),
        text,
        F.lit(f',{{"{_SENTINEL_FIELD}":'),
        text_hash.cast("string"),
        F.lit("}]"),
    )
    fields = "".join(f"{name}: variant, " for name in variant_fields)
    items = F.from_json(
        wrapped,
        f"array<struct<{fields}{_SENTINEL_FIELD}: string>>",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        has_sentinel = (F.array_size(parsed) == 2) & (
            F.get(parsed, 1)[_SENTINEL_FIELD] == text_hash.cast("string")
        )
        return F.when(has_sentinel, F.get(parsed, 0))

    return evaluate_once(items, unwrap_if_valid)
