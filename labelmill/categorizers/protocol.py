"""The request and reply protocol for categorizers.

A reply is a single strict JSON object::

    {"column_description": "...", "mappings": [{"raw_value": "...", "labels": ["..."]}]}

Live calls and call log audits both use ``read_reply``, so they always validate a reply the same way.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

from labelmill.functions.labels import MAX_LABEL_WORDS

OK = "ok"
LONG_LABEL = "long_label"


class BatchRequest(NamedTuple):
    """Input to one call. ``correction`` is set if the previous reply for these values exceeded the label word limit."""

    column_name: str
    column_hint: str | None
    raw_values: Sequence[str]
    correction: bool = False


#: Returns the reply text for a request, or raises. It is pickled and sent to the executors.
Categorizer = Callable[[BatchRequest], str]


class ValueLabels(NamedTuple):
    """One mapping from a reply, with whitespace stripped. Values of the wrong type are parsed as None."""

    raw_value: str | None
    labels: list[str | None] | None


class ParsedReply(NamedTuple):
    """A reply's validation result (``OK`` or the first error) and any content that could be parsed."""

    verdict: str
    message: str | None = None
    column_description: str | None = None
    mappings: list[ValueLabels] | None = None


def get_model_name(categorizer: Categorizer) -> str:
    """Return the model name for records and mappings: ``model_name`` if set, else the function or class name."""
    return getattr(categorizer, "model_name", None) or getattr(
        categorizer, "__name__", type(categorizer).__name__
    )


def format_reply(
    column_description: str, mappings: Iterable[tuple[str, Sequence[str]]]
) -> str:
    """Serialize ``(raw_value, labels)`` pairs as a JSON reply."""
    items = [
        {"raw_value": raw_value, "labels": labels} for raw_value, labels in mappings
    ]
    return json.dumps({"column_description": column_description, "mappings": items})


def read_reply(text: str | None, requested: Iterable[str | None]) -> ParsedReply:
    """Parse and validate a reply. Blank labels, unrequested values and extra top-level keys are allowed."""
    if not text or text.isspace():
        return ParsedReply("empty", "the reply is empty")
    try:
        root = json.loads(text, parse_int=float, parse_constant=_reject_json_constant)
    except (ValueError, RecursionError) as error:
        return ParsedReply("not_json", f"the reply is no strict JSON: {error}")
    if not isinstance(root, dict):
        return ParsedReply("not_object", "the reply is no JSON object")

    description = _clean_string(root.get("column_description"))
    items = root.get("mappings")
    mappings = (
        [_parse_mapping_item(item) for item in items]
        if isinstance(items, list)
        else None
    )
    verdict, message = next(
        _iter_validation_errors(description, items, mappings, requested), (OK, None)
    )
    return ParsedReply(verdict, message, description, mappings)


def _iter_validation_errors(
    description: str | None,
    items: list,
    mappings: list[ValueLabels] | None,
    requested: Iterable[str | None],
) -> Iterator[tuple[str, str]]:
    """Yield validation errors in priority order. Consume only the first: later checks assume earlier ones passed."""
    if not description:
        yield "no_description", "the reply doesn't describe the column"
    if not mappings:
        yield "no_mappings", "the reply has no mappings"
    first_index_by_value = {}
    for index, (raw_value, labels) in enumerate(mappings):
        if (
            not raw_value
            or not labels
            or None in labels
            or len(items[index]) != len(ValueLabels._fields)
        ):
            yield "bad_mapping", f"mapping {index + 1} isn't just a raw_value with a list of labels"
        if max(len(label.split()) for label in labels) > MAX_LABEL_WORDS:
            yield LONG_LABEL, f"a label in {labels!r} has more than {MAX_LABEL_WORDS} words"
        if first_index_by_value.setdefault(raw_value, index) != index:
            yield "repeated_value", f"{raw_value!r} is mapped twice"
    for raw_value in requested:
        if raw_value is not None and raw_value.strip() not in first_index_by_value:
            yield "missing_value", f"{raw_value!r} has no mapping"


def _parse_mapping_item(item: object) -> ValueLabels:
    if not isinstance(item, dict):
        return ValueLabels(None, None)
    labels = item.get("labels")
    return ValueLabels(
        _clean_string(item.get("raw_value")),
        (
            [_clean_string(label) for label in labels]
            if isinstance(labels, list)
            else None
        ),
    )


def _clean_string(value: object) -> str | None:
    if not isinstance(value, str):
        return None
    # JSON escapes can produce lone surrogates, which cannot be encoded as UTF-8.
    return (
        value if value.isascii() else value.encode(errors="replace").decode()
    ).strip()


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is no JSON number")
