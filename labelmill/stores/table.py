"""A versioned Parquet table with atomic appends, for state that must survive a crash at any point."""

import itertools
import math
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from labelmill.errors import SettingsError, require_at_least
from labelmill.folders import has_success_marker, list_folder, write_parquet_with_marker

#: The version of the increment that added the row, starting at 1.
VERSION_COLUMN = "version"

_TAG_PATTERN = r"[\w-]*"
_FOLDER_NAME_PATTERN = re.compile(
    rf"(\d{{12}})\.(increment|merged(\d+)|snapshot)\.({_TAG_PATTERN})\.[0-9a-f]{{32}}"
)
# Folders are nested in version-range buckets of these sizes, named by range start, to keep directory listings short.
_SHELF_SIZES = (100_000, 2_000, 40)
_BUCKET_NAME_PATTERN = re.compile(r"from(\d{12})")


class _VersionFolder(NamedTuple):
    path: str
    #: The folder contains the increments from ``first`` to ``version``, inclusive.
    first: int
    version: int
    tag: str


@dataclass(frozen=True)
class IncrementalTable:
    """Stores each write (an increment) in a new subfolder, which becomes visible only once it has a success marker.

    A failed write leaves the table unchanged, and write cost scales with the increment rather than the table. ``merge``
    reduces multiple increments to the table's rows, for example the latest row per key, and runs on every read. It is
    also used for tiered compaction: every ``compact_every`` increments are compacted into one folder, every
    ``compact_every`` of those into another, and so on. It must therefore be associative: merging in stages must give
    the same result as merging all at once. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str | StructType
    merge: Callable[[DataFrame], DataFrame] | None = None
    compact_every: int = 16

    def __post_init__(self):
        require_at_least(2, compact_every=self.compact_every)

    def read(self) -> DataFrame:
        """Read the current snapshot, including ``VERSION_COLUMN``. Later writes don't affect the result."""
        return self.merge(self.unmerged()) if self.merge else self.unmerged()

    def unmerged(self) -> DataFrame:
        """Read the stored rows without merging. This avoids a shuffle and is enough to check which keys exist."""
        return self._read(self._live_folders())

    def increment(self, version: int) -> DataFrame:
        """Read the rows added by the given version."""
        candidates = itertools.takewhile(
            lambda folder: folder.version == version, self._folders(lambda: version)
        )
        return self._read(
            folder
            for folder in candidates
            if folder.first == version and has_success_marker(self.spark, folder.path)
        )

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        return next((folder.version for folder in self._live_folders()), 0)

    def has_tag(self, tag: str, since: str | None = None) -> bool:
        """Return whether an increment with this tag was committed, searching back no further than the tag ``since``.

        Streams use this to detect replayed micro-batches.
        """
        recent_folders = itertools.takewhile(
            lambda folder: folder.tag != since, self._folders()
        )
        return any(
            folder.tag == tag and has_success_marker(self.spark, folder.path)
            for folder in recent_folders
        )

    def add(self, rows: DataFrame, tag: str = "") -> int:
        """Write an increment and return its version."""
        if not re.fullmatch(_TAG_PATTERN, tag):
            raise SettingsError(
                f"a tag may hold only letters, digits, '_' and '-', not {tag!r}"
            )
        version, compaction_span = self.version() + 1, 1
        self._write(
            rows.withColumn(VERSION_COLUMN, F.lit(version)), version, "increment", tag
        )
        while self.merge and version % (compaction_span * self.compact_every) == 0:
            compaction_span *= self.compact_every
        if compaction_span > 1:
            to_compact = list(
                itertools.takewhile(
                    lambda folder: folder.version > version - compaction_span,
                    self._live_folders(),
                )
            )
            self._write(
                self.merge(self._read(to_compact)),
                version,
                f"merged{to_compact[-1].first}",
                tag,
            )
        return version

    def superseded_folders(self) -> list[str]:
        """List the subfolders superseded by compaction. They can be deleted once reads of older snapshots finish."""
        live_folders = set(self._live_folders())
        latest_version = max((folder.version for folder in live_folders), default=0)
        return sorted(
            folder.path
            for folder in self._folders(lambda: latest_version)
            if folder not in live_folders
        )

    def _folders(
        self,
        get_max_version: Callable[[], float] = lambda: math.inf,
        bucket_path: str = "",
    ) -> Iterator[_VersionFolder]:
        """Yield folders newest first, skipping versions above ``get_max_version()`` without listing their buckets."""
        for name in reversed(list_folder(self.spark, self.path + bucket_path)):
            if (match := _BUCKET_NAME_PATTERN.fullmatch(name)) and max(
                1, int(match[1])
            ) <= get_max_version():
                yield from self._folders(get_max_version, f"{bucket_path}/{name}")
            elif (match := _FOLDER_NAME_PATTERN.fullmatch(name)) and (
                version := int(match[1])
            ) <= get_max_version():
                first_version = (
                    version if match[2] == "increment" else int(match[3] or 1)
                )
                yield _VersionFolder(
                    f"{self.path}{bucket_path}/{name}", first_version, version, match[4]
                )

    def _live_folders(self) -> Iterator[_VersionFolder]:
        """Yield the committed folders that together cover each increment exactly once, newest first."""
        max_version = math.inf
        for folder in self._folders(lambda: max_version):
            if has_success_marker(self.spark, folder.path):
                max_version = folder.first - 1
                yield folder

    def _read(self, folders: Iterable[_VersionFolder]) -> DataFrame:
        return self.spark.read.schema(self._stored_schema()).parquet(
            *(folder.path for folder in folders)
        )

    def _stored_schema(self) -> StructType:
        fields = (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )
        return StructType([*fields, StructField(VERSION_COLUMN, LongType())])

    def _write(self, rows: DataFrame, version: int, kind: str, tag: str) -> None:
        typed_df = rows.select(
            [F.col(field.name).cast(field.dataType) for field in self._stored_schema()]
        )
        bucket_path = "/".join(
            f"from{version - version % size:012d}" for size in _SHELF_SIZES
        )
        write_parquet_with_marker(
            typed_df.write,
            f"{self.path}/{bucket_path}/{version:012d}.{kind}.{tag}.{uuid.uuid4().hex}",
        )
