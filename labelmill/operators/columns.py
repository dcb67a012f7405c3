"""Choosing, checking and renaming columns. All of this reads the schema only and starts no job."""

import json
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField

from labelmill.errors import MissingColumnsError, SettingsError
from labelmill.functions.names import rename_by_position, normalize_name


@dataclass(frozen=True)
class TargetColumn:
    """A column to categorize, with an optional hint that tells the categorizer what it holds."""

    name: str
    hint: str | None = None


def validate_target_columns(
    targets: Iterable[TargetColumn | str],
) -> list[TargetColumn]:
    """Check a list of targets: at least one, and no two whose names differ only in case."""
    checked = [
        TargetColumn(target) if isinstance(target, str) else target
        for target in targets
    ]
    if not checked:
        raise SettingsError("name at least one column to categorize")
    repeated = [
        name
        for name, times in Counter(target.name.lower() for target in checked).items()
        if times > 1
    ]
    if repeated:
        raise SettingsError(
            f"target columns must differ by more than case: {', '.join(repeated)}"
        )
    return checked


def parse_target_columns(text: str) -> list[TargetColumn]:
    """Read targets from JSON like ``[{"name": "title", "description": "What was bought"}]``."""
    try:
        items = json.loads(text)
    except ValueError as error:
        raise SettingsError(f"target columns are not valid JSON: {error}") from error
    if not isinstance(items, list):
        raise SettingsError("target columns must be a JSON list")
    return validate_target_columns(map(_parse_target, items))


def _parse_target(item: object) -> TargetColumn:
    match {"description": None} | item if isinstance(item, dict) else item:
        case {"name": str(name), "description": str() | None as hint, **others} if (
            name.strip() and not others
        ):
            return TargetColumn(name.strip(), hint and hint.strip())
    raise SettingsError(
        f"a target column takes a name and an optional description, not {item!r}"
    )


def parse_column_list(text: str) -> tuple[str, ...]:
    """Read a comma-separated list of one or more column names."""
    names = tuple(filter(None, map(str.strip, text.split(","))))
    if not names:
        raise SettingsError("a column list must name at least one column")
    return names


def is_string_field(field: StructField) -> bool:
    """Whether a column holds plain strings."""
    return isinstance(field.dataType, StringType)


def require_columns(
    rows: DataFrame, names: Iterable[str], source_name: str = "the source"
) -> None:
    """Raise one error that names every missing column. Case matters."""
    missing = set(names) - set(rows.columns)
    if missing:
        raise MissingColumnsError(missing, source_name, rows.columns)


def select_columns(
    rows: DataFrame, names: Sequence[str] | None = None, source_name: str = "the source"
) -> DataFrame:
    """The named columns, or all, each once. Where a query returned a name twice, its last column counts."""
    names = list(dict.fromkeys(rows.columns if names is None else names))
    require_columns(rows, names, source_name)
    placed, fields = rename_by_position(rows)
    last_of_name = {field.name: cell for cell, field in fields}
    return placed.select([last_of_name[name] for name in names]).toDF(*names)


def normalize_names(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rename all columns but ``keep`` to API keys. Of those that get the same key the last wins, even where null."""
    return select_columns(
        rows.toDF(
            *(name if name in keep else normalize_name(name) for name in rows.columns)
        )
    )


def find_shadowed_columns(names: Sequence[str]) -> list[str]:
    """The columns that ``normalize_names`` drops because a later one gets the same key."""
    winners = {normalize_name(name): place for place, name in enumerate(names)}.values()
    return [name for place, name in enumerate(names) if place not in winners]
