"""Text expressions shared by all jobs.

Whitespace is Unicode White_Space plus U+001C to U+001F, matching Python's ``str.strip`` and ``str.split``, so that
expressions and categorizers trim and tokenize values the same way. Zero-width characters are not whitespace.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Separates multiple items within one value: Indonesian for "and".
CONJUNCTION = "dan"

_WORD_PATTERN = r"[^\p{IsWhite_Space}\x1c-\x1f]+"
_NUMBER_PATTERN = "[0-9]+"
# A hyphenated UUID of version 1 to 5 with the RFC 4122 variant.
_UUID_PATTERN = (
    r"(?i)\A[0-9a-f]{8}-[0-9a-f]{4}-[1-5][0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}\z"
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    text = F.col(text) if isinstance(text, str) else text
    # Fast path: most strings start and end with visible ASCII, and checking that costs a third as much as btrim.
    last_byte = F.substring(text.cast("binary"), -1, 1)
    is_trimmed = F.ascii(text).between(ord("!"), ord("~")) & last_byte.between(
        b"!", b"~"
    )
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def has_text(text: Column | str) -> Column:
    """Return whether the text contains a non-whitespace character. Null input returns null."""
    return strip(text) != ""


def is_uuid(text: Column | str) -> Column:
    """Return whether the entire stripped text is a UUID of version 1 to 5."""
    return strip(text).rlike(_UUID_PATTERN)


def words(text: Column | str) -> Column:
    """Split the text into words on whitespace. Punctuation stays attached to its word."""
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def extract_lowercase_words(text: Column | str) -> Column:
    """Return the lowercased words of the text, in order."""
    return words(F.lower(text))


def text_form(text: Column | str) -> Column:
    """Lowercase the text and collapse whitespace, so that case and spacing variants compare equal."""
    return F.array_join(extract_lowercase_words(text), " ")


def extract_numbers(text: Column | str) -> Column:
    """Extract the numbers in order. They distinguish specifications, such as 'pipa 2 inci' and 'pipa 3 inci'."""
    return F.regexp_extract_all(text, F.lit(_NUMBER_PATTERN), 0)


def specification(form: Column | str) -> Column:
    """Extract each number and its unit (the following letters) from a ``text_form``, to tell '2 gb' from '2 tb'."""
    return F.regexp_extract_all(
        F.regexp_replace(form, r"(?<=[0-9]) (?=\p{L})", ""),
        F.lit(_NUMBER_PATTERN + r"\p{L}*"),
        0,
    )


def mask_numbers(text: Column | str) -> Column:
    """Replace every number in the text with '0'."""
    return F.regexp_replace(text, _NUMBER_PATTERN, "0")


def pieces(text: Column | str) -> Column:
    """Split the text on ``CONJUNCTION``, preserving order, collapsing whitespace and dropping empty parts."""
    normalized = F.array_join(words(text), " ")
    delimited = F.regexp_replace(
        normalized, rf"(?i) ?(?<![^ ]){CONJUNCTION}(?![^ ]) ?", "\n"
    )
    return F.array_remove(F.split(delimited, "\n"), "")
