"""Define the settings for a run and parse them from strings."""

import dataclasses
import typing
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from labelmill.endpoint import DEFAULT_TIMEOUT_SECONDS
from labelmill.errors import SettingsError, require_at_least
from labelmill.operators.columns import parse_column_list
from labelmill.plans.delivery import CATEGORIZE_FLOW, RAW_FLOW

#: The flow that each mode selects.
FLOW_BY_MODE = {
    "raw_to_api": RAW_FLOW,
    "categorize_to_api": CATEGORIZE_FLOW,
    "etl": CATEGORIZE_FLOW,
    "to_api": CATEGORIZE_FLOW,
    "categorize_only": "categorize_only",
    "record_etl": "record_etl",
}

_CHOICES = {
    "mode": tuple(FLOW_BY_MODE),
    "target_type": ("json", "csv", "api"),
    "categorizer": ("chat", "rules"),
}
# Accepted values for boolean settings.
_TRUE_VALUES = ("1", "true", "yes", "y", "on")
_FALSE_VALUES = ("0", "false", "no", "n", "off")


def _define_setting(default: object, description: str, secret: bool = False):
    return dataclasses.field(
        default=default,
        repr=not secret,
        metadata={"help": description, "secret": secret},
    )


@dataclass(frozen=True)
class Settings:
    """Settings that select and configure a job. Each setting's environment variable is its name in upper case."""

    mode: str = _define_setting("raw_to_api", f"the job: {', '.join(FLOW_BY_MODE)}")
    dry_run: bool = _define_setting(
        False, "save the output for inspection and load nothing"
    )
    dry_run_output_path: str | None = _define_setting(
        None, "folder for a dry run; by default a new one in the shared folder"
    )
    state_path: str | None = _define_setting(
        None, "folder for this run's batches and logs; run it again to finish an abort"
    )

    source_path: str | None = _define_setting(
        None, "folder of NAME.parquet tables; without it or DB_URL, Spark's catalog"
    )
    db_url: str | None = _define_setting(
        None, "PostgreSQL URL to read from", secret=True
    )
    db_split_column: str | None = _define_setting(
        None, "number or time column by which to read the database in parallel"
    )
    db_connections: int = _define_setting(8, "connections of a parallel database read")
    source_query: str | None = _define_setting(None, "the SQL query to read")
    table_name: str | None = _define_setting(
        None, "the table to read, instead of a query"
    )
    order_by: tuple[str, ...] = _define_setting(
        (), "columns that order the rows, each as NAME or 'NAME desc'"
    )
    raw_columns: tuple[str, ...] = _define_setting(
        (), "columns to deliver; by default all"
    )
    raw_id_column: str = _define_setting("source_event_id", "the id column")
    raw_value_column: str = _define_setting("raw_value", "the value column")
    source_repeatable: bool = _define_setting(
        False, "the source is cheap to read and doesn't change: save no copy of it"
    )
    source_row_limit: int | None = _define_setting(
        None, "use only the source's first rows"
    )
    preview_row_limit: int = _define_setting(10, "rows shown in the summary")

    do_categorize: bool = _define_setting(
        True, "when off, the categorizing modes deliver rows without labels"
    )
    categorize_columns: tuple[str, ...] = _define_setting(
        (), "columns to categorize; by default one is guessed"
    )
    target_columns_json: str | None = _define_setting(
        None, 'the same with hints: [{"name": ..., "description": ...}]'
    )
    categorizer: str = _define_setting(
        "chat", "'chat' for a remote model, 'rules' for none"
    )
    llm_base_url: str | None = _define_setting(None, "base URL of the chat service")
    llm_model: str | None = _define_setting(None, "the chat model")
    llm_api_key: str | None = _define_setting(
        None, "key for the chat service", secret=True
    )
    batch_process: int = _define_setting(
        10, "values per model call, and rows per post unless set below"
    )
    categorize_max_retries: int = _define_setting(3, "retries of a failed model batch")
    categorize_retry_delay_seconds: float = _define_setting(
        1.0, "pause before such a retry"
    )
    mapping_store_path: str | None = _define_setting(
        None, "folder in which categorize_to_api keeps labels between runs"
    )
    max_parallel_calls: int | None = _define_setting(
        None, "most model calls or posts in flight; by default one per core"
    )
    rate_limit_wait_seconds: float = _define_setting(
        300.0, "how long one call or post may wait for a rate limit to pass"
    )

    target_type: str = _define_setting("json", "json, csv or api")
    target_output_path: str | None = _define_setting(
        None, "folder of a json or csv target"
    )
    target_append: bool = _define_setting(
        False, "add to that folder instead of replacing it"
    )
    target_api_base_url: str | None = _define_setting(None, "base URL of an api target")
    target_api_path_insert_data: str = _define_setting(
        "/api/v1/accounts/{account_uid}/datasets/{dataset_uid}/data",
        "path that rows are posted to",
    )
    target_account_uid: str | None = _define_setting(
        None, "fills {account_uid} in that path"
    )
    target_dataset_uid: str | None = _define_setting(
        None, "fills {dataset_uid} in that path"
    )
    target_access_token: str | None = _define_setting(
        None, "bearer token for the api target", secret=True
    )
    target_api_timeout_seconds: int = _define_setting(
        DEFAULT_TIMEOUT_SECONDS, "timeout of a post"
    )
    load_batch_size: int | None = _define_setting(None, "rows per post")
    load_max_retries: int = _define_setting(3, "retries of a refused post")
    load_retry_delay_seconds: float = _define_setting(2.0, "pause before such a retry")
    load_key: str | None = _define_setting(
        None,
        "start of the batch keys; reuse it so that a rerun's repeats can be dropped",
    )
    dead_letter_path: str | None = _define_setting(
        None, "folder for refused rows; without it a refused batch aborts the load"
    )

    def __post_init__(self):
        for name, choices in _CHOICES.items():
            if getattr(self, name) not in choices:
                raise SettingsError(
                    f"{name} must be one of {', '.join(choices)}, not {getattr(self, name)!r}"
                )
        if self.order_by and not (self.table_name or self.source_query):
            raise SettingsError("order_by needs a table_name or a source_query")
        require_at_least(
            1,
            source_row_limit=self.source_row_limit,
            preview_row_limit=self.preview_row_limit,
            batch_process=self.batch_process,
            load_batch_size=self.load_batch_size,
            max_parallel_calls=self.max_parallel_calls,
            target_api_timeout_seconds=self.target_api_timeout_seconds,
        )
        require_at_least(
            0,
            categorize_max_retries=self.categorize_max_retries,
            categorize_retry_delay_seconds=self.categorize_retry_delay_seconds,
            rate_limit_wait_seconds=self.rate_limit_wait_seconds,
            load_max_retries=self.load_max_retries,
            load_retry_delay_seconds=self.load_retry_delay_seconds,
        )

    @classmethod
    def from_texts(cls, *layers: Mapping[str, str | None]) -> Self:
        """Parse settings from mappings of upper-case names to strings. Later layers take precedence; blanks are ignored."""
        values = {}
        for setting in dataclasses.fields(cls):
            raw_values = [
                text
                for layer in layers
                if (text := (layer.get(setting.name.upper()) or "").strip())
            ]
            if raw_values:
                values[setting.name] = _parse_setting(setting, raw_values[-1])
        return cls(**values)

    @property
    def flow(self) -> str:
        return FLOW_BY_MODE[self.mode]

    def insert_path(self) -> str:
        """Return the API path that rows are posted to, with its placeholders filled in."""
        path_params = {
            "account_uid": self.target_account_uid,
            "dataset_uid": self.target_dataset_uid,
        }
        try:
            return self.target_api_path_insert_data.format_map(
                {name: uid for name, uid in path_params.items() if uid}
            )
        except KeyError as error:
            raise SettingsError(
                f"no setting fills {{{error.args[0]}}} in target_api_path_insert_data"
            ) from error


def _parse_setting(setting: dataclasses.Field, text: str) -> object:
    if typing.get_origin(setting.type) is tuple:
        return parse_column_list(text)
    if setting.type is bool:
        if text.lower() not in _TRUE_VALUES + _FALSE_VALUES:
            raise SettingsError(f"{setting.name} must be true or false, not {text!r}")
        return text.lower() in _TRUE_VALUES
    value_type, *_ = typing.get_args(setting.type) or [setting.type]
    try:
        return value_type(text.lower() if setting.name in _CHOICES else text)
    except ValueError as error:
        raise SettingsError(
            f"{setting.name} must be a number of type {value_type.__name__}, not {text!r}"
        ) from error
