"""Sinks that write a folder of UTF-8 part files in parallel using Spark's commit protocol."""

import abc
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from labelmill.errors import SettingsError, require_non_blank
from labelmill.folders import list_folder
from labelmill.functions.encoding import CSV_ENCODING, PREVIEW_ENCODING, to_json_safe
from labelmill.functions.json_text import KEEP_NULLS, to_json_text
from labelmill.functions.names import named
from labelmill.operators.ordering import ROW_NO
from labelmill.sinks.base import LoadResult
from labelmill.workspace import materialize

# Quotes are escaped by doubling. An explicit line separator preserves line breaks inside fields.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    # The reader defaults this to U+0000 and would then drop that character from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Matches what these sinks write: part files, Spark's markers and staging folders, and checksum files.
_OUTPUT_NAME_PATTERN = re.compile(
    r"\.?(part-.+\.(json|csv|txt)|_SUCCESS|_temporary|spark-staging-.+)(\.crc)?"
)


@dataclass(frozen=True)
class FolderSink(abc.ABC):
    """Base class for file sinks. Each load overwrites the output folder unless ``append`` is set.

    New rows are materialized in scratch space before existing output is overwritten, so a source that fails midway
    leaves that output intact.
    """

    path: str
    append: bool = False

    keeps_order = False

    def __post_init__(self):
        require_non_blank(target_output_path=self.path)

    def check(self, df: DataFrame) -> None:
        self.encode(df)
        self.check_folder(df.sparkSession)

    @abc.abstractmethod
    def encode(self, df: DataFrame) -> DataFrame: ...

    def check_folder(self, spark: SparkSession) -> None:
        """Refuse to overwrite anything but previous sink output, so a mistyped path cannot delete unrelated files."""
        if self.append:
            return
        for name in list_folder(spark, self.path):
            if not _OUTPUT_NAME_PATTERN.fullmatch(name):
                raise SettingsError(
                    f"{self.path} is not an earlier output and won't be replaced: it holds {name}"
                )

    def _write(
        self, df: DataFrame, file_format: str, options: dict[str, str]
    ) -> LoadResult:
        """Write the DataFrame and count its rows in the same pass."""
        self.check_folder(df.sparkSession)
        if not self.append and list_folder(df.sparkSession, self.path):
            df = materialize(df)
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("n_rows"))
        observed_df.write.save(
            self.path, file_format, "append" if self.append else "overwrite", **options
        )
        row_count = observation.get["n_rows"]
        return LoadResult("file", row_count, row_count, path=self.path)


class JsonLinesSink(FolderSink):
    """Writes each row as one JSON object per line, including null fields."""

    def encode(self, df: DataFrame) -> DataFrame:
        return to_json_safe(df.drop(ROW_NO))

    def load(self, df: DataFrame) -> LoadResult:
        return self._write(self.encode(df), "json", KEEP_NULLS)

    def load_lines(self, lines_df: DataFrame) -> LoadResult:
        """Write a single column of already serialized lines verbatim."""
        line = F.col("line")
        # Readers drop a byte order mark at the start of a file, so a line that begins with one must not come first.
        bom_safe_line = F.when(
            line.startswith("\ufeff"), F.concat(F.lit("\n"), line)
        ).otherwise(line)
        return self._write(lines_df.toDF("line").select(bom_safe_line), "text", {})

    def read(self, spark: SparkSession, schema: str | StructType) -> DataFrame:
        """Read the current contents of the output folder."""
        return read_json_lines(spark, self.path, schema)


class CsvSink(FolderSink):
    """Writes CSV with a header in every file. Arrays, maps and structs are serialized as JSON."""

    def encode(self, df: DataFrame) -> DataFrame:
        encoded_df = to_json_safe(df.drop(ROW_NO), CSV_ENCODING)
        nested_columns = [
            field.name
            for field in encoded_df.schema
            if isinstance(field.dataType, (ArrayType, MapType, StructType))
        ]
        return encoded_df.withColumns(
            {name: to_json_text(named(name)) for name in nested_columns}
        )

    def load(self, df: DataFrame) -> LoadResult:
        return self._write(self.encode(df), "csv", _CSV_DIALECT)

    def read(self, spark: SparkSession, schema: str | StructType) -> DataFrame:
        """Read the current contents of the output folder, failing if a header doesn't match the schema."""
        return spark.read.options(**_CSV_DIALECT).csv(
            self.path, schema, enforceSchema=False, mode="FAILFAST"
        )


@dataclass(frozen=True)
class DryRunSink:
    """Replaces the real sink in a dry run, counting rows without loading them.

    If ``path`` is set, all rows are written there as JSON Lines in the preview encoding (decimals as exact strings).
    """

    path: str | None = None

    keeps_order = False

    def check(self, df: DataFrame) -> None:
        if self.path:
            JsonLinesSink(self.path).check(self.encode(df))

    def encode(self, df: DataFrame) -> DataFrame:
        return to_json_safe(df.drop(ROW_NO), PREVIEW_ENCODING)

    def load(self, df: DataFrame) -> LoadResult:
        row_count = (
            JsonLinesSink(self.path).load(self.encode(df)).total_records
            if self.path
            else df.count()
        )
        return LoadResult("dry_run", row_count, loaded_records=0, path=self.path)


def read_json_lines(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read a JSON Lines folder recursively, failing on any line that doesn't match the schema."""
    return spark.read.json(path, schema, mode="FAILFAST", recursiveFileLookup=True)
