"""Read JSON Lines files of categorized records, such as dead letters, and validate them against the record schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.functions.json_text import parse_strict_json_object
from labelmill.functions.text import WHITE_SPACE, has_text
from labelmill.functions.times import parse_zoned_time
from labelmill.operators.frames import repartition_if_small
from labelmill.operators.mappings import RECORD_COLUMNS
from labelmill.sinks.files import JsonLinesSink
from labelmill.workspace import materialize


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line under a folder into a ``line_text`` column, splitting on line feeds only."""
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True).toDF(
        "line_text"
    )


def validate_record_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each non-blank ``line_text``, replacing it with ``is_valid``, the record fields and ``bad_line``.

    A valid line is a single strict JSON object with exactly the record's keys; only ``confidence_score`` may be missing
    or null. Strings are trimmed and the timestamp is converted to UTC. Invalid lines get null record fields and keep
    their raw text in ``bad_line``.
    """
    passthrough_columns = lines_df.drop("line_text").columns
    non_blank_df = repartition_if_small(lines_df).filter(has_text("line_text"))
    parsed_df = non_blank_df.withColumn(
        "_json", parse_strict_json_object("line_text", RECORD_COLUMNS)
    )
    score = F.col("_json.confidence_score")
    typed_df = parsed_df.withColumns(
        {
            "source_event_id": _variant_to_trimmed_string(
                F.col("_json.source_event_id")
            ),
            "raw_value": _variant_to_trimmed_string(F.col("_json.raw_value")),
            "labels": F.transform(
                F.col("_json.labels").try_cast("array<variant>"),
                _variant_to_trimmed_string,
            ),
            "confidence_score": score.try_cast("double"),
            "model_name": _variant_to_trimmed_string(F.col("_json.model_name")),
            "categorized_at": _variant_to_string(F.col("_json.categorized_at")),
            "_score_type": F.coalesce(F.schema_of_variant(score), F.lit("VOID")),
        }
    ).withColumn("categorized_at", parse_zoned_time(F.col("categorized_at")))

    is_numeric = F.col("_score_type").rlike("^(BIGINT|DECIMAL|DOUBLE)")
    is_valid = (
        (F.col("source_event_id") != "")
        & (F.col("raw_value") != "")
        & (F.col("model_name") != "")
        & (F.array_size("labels") > 0)
        & F.forall("labels", lambda label: label.isNotNull())
        & F.col("categorized_at").isNotNull()
        & (
            (F.col("_score_type") == "VOID")
            | (is_numeric & F.col("confidence_score").between(0, 1))
        )
        & (
            F.array_size(
                F.array_except(
                    F.json_object_keys("line_text"), F.lit(list(RECORD_COLUMNS))
                )
            )
            == 0
        )
    )
    return typed_df.withColumn("is_valid", F.coalesce(is_valid, F.lit(False))).select(
        *passthrough_columns,
        "is_valid",
        *(
            F.when(F.col("is_valid"), F.col(name)).alias(name)
            for name in RECORD_COLUMNS
        ),
        F.when(~F.col("is_valid"), F.col("line_text")).alias("bad_line"),
    )


def quarantine_bad_lines(lines_df: DataFrame, quarantine_path: str) -> DataFrame:
    """Return the materialized ``validate_record_lines`` result and overwrite ``quarantine_path`` with the bad lines."""
    validated_df = materialize(validate_record_lines(lines_df))
    JsonLinesSink(quarantine_path).load_lines(
        validated_df.filter(~F.col("is_valid")).select("bad_line")
    )
    return validated_df


def _variant_to_string(variant: Column) -> Column:
    return F.when(F.schema_of_variant(variant) == "STRING", variant.cast("string"))


def _variant_to_trimmed_string(variant: Column) -> Column:
    return F.btrim(_variant_to_string(variant), F.lit(WHITE_SPACE))
