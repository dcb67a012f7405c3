"""Recursive conversion of typed columns to JSON- and CSV-serializable values."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    NullType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from labelmill.errors import SettingsError
from labelmill.functions.names import rename_by_position
from labelmill.functions.times import to_utc_ntz, format_iso_timestamp

_JSON_NATIVE_TYPES = (
    StringType,
    IntegralType,
    FloatType,
    DoubleType,
    BooleanType,
    VariantType,
)


@dataclass(frozen=True)
class Encoding:
    """Serialization options for values that have no native JSON type."""

    time_separator: str
    utc_suffix: str
    #: Render decimals, binary, intervals, etc. as strings. Otherwise decimals become doubles and the rest are rejected.
    as_text: bool


LOAD_ENCODING = Encoding(time_separator="T", utc_suffix="Z", as_text=False)
CSV_ENCODING = Encoding(time_separator="T", utc_suffix="+00:00", as_text=True)
PREVIEW_ENCODING = Encoding(time_separator=" ", utc_suffix="+00:00", as_text=True)


def to_json_safe(df: DataFrame, encoding: Encoding = LOAD_ENCODING) -> DataFrame:
    """Convert decimals, dates and timestamps to JSON-safe types, preserving column names, order and nulls."""
    renamed_df, fields = rename_by_position(df)
    encoded_columns = [
        _encode(value, field.dataType, encoding, field.name) for value, field in fields
    ]
    return renamed_df.select(encoded_columns).toDF(*df.columns)


def _encode(
    value: Column, data_type: DataType, encoding: Encoding, column_name: str
) -> Column:
    def encode_nested(nested_value: Column, nested_type: DataType) -> Column:
        return _encode(nested_value, nested_type, encoding, column_name)

    if _is_json_native(data_type):
        return value
    match data_type:
        case ArrayType():
            return F.transform(
                value, lambda item: encode_nested(item, data_type.elementType)
            )
        case MapType():
            with_encoded_keys = F.transform_keys(
                value, lambda key, _: encode_nested(key, data_type.keyType)
            )
            return F.transform_values(
                with_encoded_keys,
                lambda _, item: encode_nested(item, data_type.valueType),
            )
        case StructType():
            fields = [
                encode_nested(value.getField(field.name), field.dataType).alias(
                    field.name
                )
                for field in data_type
            ]
            return F.when(value.isNotNull(), F.struct(fields))
        case DateType() | NullType():
            return value.cast("string")
        case TimestampNTZType():
            return format_iso_timestamp(value, encoding.time_separator)
        case TimestampType():
            return F.concat(
                format_iso_timestamp(to_utc_ntz(value), encoding.time_separator),
                F.lit(encoding.utc_suffix),
            )
        case DecimalType() if not encoding.as_text:
            return value.cast("double")
        case BinaryType() if encoding.as_text:
            return F.hex(value)
        case _ if encoding.as_text:
            return value.cast("string")
    raise SettingsError(
        f"column '{column_name}' holds {data_type.simpleString()} values, which JSON cannot carry"
    )


def _is_json_native(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _is_json_native(data_type.elementType)
    if isinstance(data_type, StructType):
        return all(_is_json_native(field.dataType) for field in data_type)
    return isinstance(data_type, _JSON_NATIVE_TYPES)
