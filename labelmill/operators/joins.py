"""Joins that handle skewed join keys by broadcasting or salting."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from labelmill.functions.names import named
from labelmill.workspace import materialize_with_metrics

#: Keys with at least this share of the rows are salted across several tasks. There are at most 1 / share such keys.
HOT_KEY_SHARE = 0.002
#: Multiplier that converts Spark's broadcast threshold, meant for compressed files, to an in-memory size limit.
ROW_BYTES_PER_FILE_BYTE = 8

_SLOT_BYTES = 8
_SALT_COLUMN = "_labelmill_salt"
_AQE_INITIAL_PARTITIONS_CONF = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)


@dataclass(frozen=True)
class Measured:
    """A materialized table with upper bounds on its row count and size in bytes, reusable across lookups."""

    rows: DataFrame
    n_rows: int
    n_bytes: int

    @property
    def fits_broadcast(self) -> bool:
        threshold = (
            self.rows.sparkSession._jsparkSession.sessionState()
            .conf()
            .autoBroadcastJoinThreshold()
        )
        return self.n_bytes <= threshold * ROW_BYTES_PER_FILE_BYTE

    def part(self, transform: Callable[[DataFrame], DataFrame]) -> "Measured":
        """Apply a filter, projection or rename. ``transform`` must not add data, as the size bounds are reused."""
        return replace(self, rows=transform(self.rows))

    def renamed(self, *names: str) -> "Measured":
        """Return the table with its columns renamed by position."""
        return self.part(lambda df: df.toDF(*names))


def materialize_with_size(df: DataFrame) -> Measured:
    """Materialize a table and measure its rows in one pass. File sizes are unreliable, as compression ratios vary."""
    row_bytes = sum(
        _estimate_value_bytes(named(field.name), field.dataType) for field in df.schema
    )
    materialized_df, metrics = materialize_with_metrics(
        df, n_rows=F.count("*"), n_bytes=F.sum(row_bytes)
    )
    return Measured(materialized_df, metrics["n_rows"], metrics["n_bytes"] or 0)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | Measured,
    join_keys: Sequence[str],
    how: str = "left",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` with few rows per key, using 'left', 'inner', 'semi' or 'anti'.

    The lookup table is materialized and measured unless it is already ``Measured``. It is broadcast if it fits the
    limit derived from ``autoBroadcastJoinThreshold``; otherwise the join falls back to ``salted_join``.
    """
    measured_lookup = (
        lookup if isinstance(lookup, Measured) else materialize_with_size(lookup)
    )
    if measured_lookup.fits_broadcast:
        return df.join(F.broadcast(measured_lookup.rows), list(join_keys), how)
    return salted_join(df, measured_lookup.rows, join_keys, how, key_source)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join that salts hot keys, including null, and replicates their lookup rows for each salt.

    Detecting hot keys scans the join keys of ``df`` once. Pass ``key_source`` if another DataFrame with the same keys
    is cheaper to scan. The salt is derived from the source partition ID, so it distributes even exact duplicates and
    is deterministic across task retries.
    """
    nullable_schema = df.schema.toNullable()
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(nullable_schema[key].dataType) for key in join_keys)
    )
    key_hashes_df = (df if key_source is None else key_source).select(
        key_hash.alias("hash")
    )
    is_hot_key = key_hash.isin(
        key_hashes_df.freqItems(["hash"], HOT_KEY_SHARE).first()[0]
    )
    conf = df.sparkSession.conf
    num_salts = int(
        conf.get(_AQE_INITIAL_PARTITIONS_CONF, None)
        or conf.get("spark.sql.shuffle.partitions")
    )
    salted_df = df.withColumn(
        _SALT_COLUMN,
        F.when(is_hot_key, F.spark_partition_id() % num_salts).otherwise(0),
    )
    replicated_df = lookup_df.withColumn(
        _SALT_COLUMN,
        F.explode(F.sequence(F.lit(0), F.when(is_hot_key, num_salts - 1).otherwise(0))),
    )
    return salted_df.join(
        replicated_df.hint("merge"), [*join_keys, _SALT_COLUMN], how
    ).drop(_SALT_COLUMN)


def prefilter_by_keys(lookup: Measured, keys_df: DataFrame) -> Measured:
    """Filter a lookup table to the given keys unless it can already be broadcast. Small key sets avoid shuffling it."""
    if lookup.fits_broadcast:
        return lookup
    matched_df = lookup_join(lookup.rows, keys_df.distinct(), keys_df.columns, "semi")
    return materialize_with_size(matched_df.select(lookup.rows.columns))


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in a Spark row: a fixed-width slot plus any variable-length data."""
    if isinstance(data_type, StringType | BinaryType):
        variable_bytes = F.octet_length(value)
    elif isinstance(data_type, StructType):
        variable_bytes = sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            F.lit(0),
        )
    elif isinstance(data_type, ArrayType):
        variable_bytes = F.aggregate(
            value,
            F.lit(0).cast("long"),
            lambda acc, item: acc + _estimate_value_bytes(item, data_type.elementType),
        )
    elif isinstance(data_type, MapType | VariantType):
        variable_bytes = F.octet_length(value.cast("string"))
    else:
        variable_bytes = F.lit(0)
    return F.zeroifnull(variable_bytes).cast("long") + _SLOT_BYTES
