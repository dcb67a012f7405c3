"""Array expressions that run in near-linear time in the array length."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from labelmill.functions.binding import evaluate_once


def total(values: Column, data_type: str = "long") -> Column:
    """Return the sum of an array, or 0 if it is empty."""
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the cumulative sum of an array, or its inclusive scan under another associative ``combine``.

    Uses a Hillis-Steele scan with log n passes, because appending to an array in a fold would copy it n times.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda x, i: F.when(i >= offset, combine(acc[i - offset], x)).otherwise(x),
        )

    def scan(items: Column) -> Column:
        last_step = F.log2(F.greatest(F.size(items), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), items, scan_step)

    return evaluate_once(values, scan)


def split_after(
    items: Column, is_chunk_end: Callable[[Column, Column], Column]
) -> Column:
    """Split an array into consecutive chunks after each item where ``is_chunk_end(item, index)`` is true."""

    def split_array(array: Column) -> Column:
        boundaries = F.transform(
            array,
            lambda item, i: F.when(
                (i == F.size(array) - 1) | is_chunk_end(item, i), i + 1
            ),
        )

        def build_chunks(end_offsets: Column) -> Column:
            def slice_chunk(end: Column, i: Column) -> Column:
                start = F.zeroifnull(F.get(end_offsets, i - 1))
                return F.slice(array, start + 1, end - start)

            return F.transform(end_offsets, slice_chunk)

        return evaluate_once(
            F.filter(boundaries, lambda end: end.isNotNull()), build_chunks
        )

    return evaluate_once(items, split_array)


def extract_substrings(text: Column, spans: Column) -> Column:
    """Extract the substring for each ``[start, end)`` span, given as zero-based code point offsets.

    The text is split into characters once, because ``substring`` would rescan it from the beginning for every span.
    """

    def slice_spans(characters: Column) -> Column:
        return F.transform(
            spans,
            lambda span: F.array_join(
                F.slice(characters, span["start"] + 1, span["end"] - span["start"]), ""
            ),
        )

    return evaluate_once(F.split(text, ""), slice_spans)
