"""What every sink offers to the jobs."""

from dataclasses import dataclass, field
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame


class LoadFailure(NamedTuple):
    """A batch that was refused on every attempt, with the last reason."""

    batch_index: int
    attempts: int
    reason: str


@dataclass(frozen=True)
class LoadResult:
    """The totals of one load. Records that are neither loaded nor failed were skipped after an abort."""

    sink_type: str
    total_records: int
    loaded_records: int
    failed_records: int = 0
    failed_batches: int = 0
    #: The first few failed batches.
    failures: tuple[LoadFailure, ...] = ()
    #: The folder written, if any.
    path: str | None = None
    #: For an API load, the saved outcome of every batch.
    post_log: DataFrame | None = field(default=None, repr=False, compare=False)

    def to_dict(self) -> dict:
        """The totals as plain data, ready for JSON."""
        totals = {
            name: value for name, value in vars(self).items() if name != "post_log"
        }
        return totals | {"failures": [failure._asdict() for failure in self.failures]}


class Sink(Protocol):
    """A destination for rows."""

    #: Whether the order of the rows matters. If so, jobs number them before any join.
    keeps_order: bool

    def check(self, rows: DataFrame) -> None:
        """Raise now, before any costly work, if a load of these rows is bound to be refused. Runs no job."""

    def encode(self, rows: DataFrame) -> DataFrame:
        """The rows with the names and values that would be delivered."""

    def load(self, rows: DataFrame) -> LoadResult:
        """Encode and deliver all rows."""
