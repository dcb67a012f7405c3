"""A rule-based categorizer that requires no model."""

import itertools
from dataclasses import dataclass

from labelmill.categorizers.protocol import BatchRequest, format_reply
from labelmill.functions.labels import MAX_LABEL_WORDS, OTHER_LABEL
from labelmill.functions.text import CONJUNCTION


@dataclass(frozen=True)
class RuleCategorizer:
    """Splits a value on the conjunction 'dan' and uses the first five words of each part as a label.

    It is free and deterministic, so it suits dry runs and testing a new source or target.
    """

    model_name: str = "rules-v1"

    def __call__(self, request: BatchRequest) -> str:
        description = request.column_hint or f"Values of {request.column_name}"
        return format_reply(
            description, ((value, self.labels(value)) for value in request.raw_values)
        )

    @staticmethod
    def labels(value: str) -> list[str]:
        """Return the labels for a value, preserving order and duplicates."""
        groups = itertools.groupby(
            value.split(), key=lambda word: word.lower() == CONJUNCTION
        )
        labels = [
            " ".join(itertools.islice(group, MAX_LABEL_WORDS))
            for is_conjunction, group in groups
            if not is_conjunction
        ]
        return labels or [OTHER_LABEL]
