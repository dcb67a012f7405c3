"""Pre-load validation: detect column constraint violations and JSON key collisions before data is sent."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmill.functions.json_text import parse_strict_json_object
from labelmill.functions.names import named, normalize_key
from labelmill.operators.columns import require_columns
from labelmill.operators.frames import repartition_if_small


@dataclass(frozen=True)
class ColumnRule:
    """Constraints on a destination column. Values are validated as sent: whitespace counts, and blank is not null."""

    name: str
    required: bool = False
    max_length: int | None = None
    #: Exclusive upper bound on the absolute value.
    magnitude_below: int | None = None

    def violation(self) -> Column:
        """Return 'missing', 'too_long' or 'out_of_range', or null if the value is valid."""
        value = named(self.name)
        violation_expr = F.when(value.isNull() & self.required, "missing")
        if self.max_length is not None:
            violation_expr = violation_expr.when(
                F.length(value) > self.max_length, "too_long"
            )
        if self.magnitude_below is not None:
            violation_expr = violation_expr.when(
                (value >= self.magnitude_below) | (value <= -self.magnitude_below),
                "out_of_range",
            )
        return violation_expr


def find_violations(
    df: DataFrame, id_column: str, rules: Sequence[ColumnRule]
) -> DataFrame:
    """Return one row per ID and column whose value violates its rule, using a single scan and no shuffle."""
    require_columns(df, [id_column, *(rule.name for rule in rules)])
    rule_results = [
        F.struct(
            F.lit(rule.name).alias("column_name"), rule.violation().alias("violation")
        )
        for rule in rules
    ]
    return df.select(named(id_column), F.inline(F.array(rule_results))).filter(
        F.col("violation").isNotNull()
    )


def find_key_collisions(df: DataFrame, payload_column: str) -> DataFrame:
    """Return each top-level JSON key's normalized API name, payload count, and how often a later key overwrites it.

    Payloads that are not a single strict JSON object are ignored. Most payloads share their key list with many others,
    so the lists are aggregated first and each distinct list is normalized once.
    """
    payload = named(payload_column)
    raw_keys = F.when(
        parse_strict_json_object(payload).isNotNull(),
        F.array_distinct(F.json_object_keys(payload)),
    )
    later_keys = F.slice("normalized", F.col("place") + 2, F.array_size("normalized"))
    overwritten_count = F.when(
        F.array_contains(later_keys, F.col("normalized_key")), F.col("n_rows")
    ).otherwise(0)
    return (
        repartition_if_small(df)
        .groupBy(raw_keys.alias("keys"))
        .agg(F.count("*").alias("n_rows"))
        .withColumn("normalized", F.transform("keys", normalize_key))
        .select(
            "n_rows",
            "normalized",
            F.posexplode(F.coalesce("keys", F.array())).alias("place", "raw_key"),
        )
        .withColumn("normalized_key", F.get("normalized", "place"))
        .groupBy("raw_key", "normalized_key")
        .agg(
            F.sum("n_rows").alias("n_rows"), F.sum(overwritten_count).alias("lost_rows")
        )
    )
