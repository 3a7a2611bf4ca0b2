"""Read and validate the input tables, and derive the join keys and timestamps used by all jobs."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    IntegralType,
    NullType,
    NumericType,
    StringType,
    StructField,
)

from chattermap.functions.keys import post_key, target_hash, target_key
from chattermap.functions.times import event_time
from chattermap.operators.skew import KeyLoads
from chattermap.sources.versions import describe_files


class InputError(ValueError):
    """Raised when an input is missing or fails schema validation."""


@dataclass(frozen=True)
class Field:
    """An input column's target name and type, with its accepted source types and alias."""

    name: str
    sql_type: str
    accepts: tuple[type[DataType], ...]
    alias: str | None = None
    required: bool = True

    @property
    def names(self) -> tuple[str, ...]:
        """The accepted source column names."""
        return (self.name, self.alias) if self.alias else (self.name,)


_INTEGRAL_TYPES = (IntegralType,)
_STRING_TYPES = (StringType,)
_TIMESTAMP_FIELD = Field(
    "timestamp_s", "bigint", (NumericType, StringType), alias="Timestamp"
)

# Names are matched case-insensitively. Aliases are the column names in the network's raw exports.
POST_FIELDS = (
    Field("fid", "bigint", (IntegralType, DecimalType)),
    Field("hash", "string", _STRING_TYPES),
    Field("text", "string", _STRING_TYPES),
    _TIMESTAMP_FIELD,
    Field("parent_cast_id", "string", _STRING_TYPES, alias="ParentCastId"),
)
REACTION_FIELDS = (
    Field("target_cast_id", "string", _STRING_TYPES, alias="TargetCastId"),
    Field("reaction_type", "string", _STRING_TYPES, alias="ReactionType"),
    _TIMESTAMP_FIELD,
    Field("fid", "bigint", (IntegralType, DecimalType), required=False),
)
TOKEN_VECTOR_FIELDS = (
    Field("token", "string", _STRING_TYPES),
    Field("embedding", "array<double>", (ArrayType,)),
)
AUTHOR_VECTOR_FIELDS = (
    Field("user_id", "bigint", _INTEGRAL_TYPES),
    Field("embedding", "array<double>", (ArrayType,)),
    Field("cast_count", "bigint", _INTEGRAL_TYPES),
)
AUTHOR_CLUSTER_FIELDS = (
    Field("user_id", "bigint", _INTEGRAL_TYPES),
    Field("cluster", "bigint", _INTEGRAL_TYPES),
)
MODEL_REPLY_FIELDS = (
    Field("run_id", "bigint", _INTEGRAL_TYPES),
    Field("cluster", "bigint", _INTEGRAL_TYPES),
    Field("attempt", "int", _INTEGRAL_TYPES),
    Field("response", "string", _STRING_TYPES),
)


def read_table(spark: SparkSession, path: str, fields: Sequence[Field]) -> DataFrame:
    """Read a Parquet file or folder, validate and cast ``fields``, and drop all other columns."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        raise InputError(f"Cannot read {path}: {error.getCondition()}") from error
    source_columns = {column.name.lower(): column for column in df.schema}
    return df.selectExpr(
        *(
            f"{_build_cast_expr(field, source_columns, path)} AS {field.name}"
            for field in fields
        )
    )


def _build_cast_expr(
    field: Field, source_columns: dict[str, StructField], path: str
) -> str:
    column = next(
        (
            source_columns[name.lower()]
            for name in field.names
            if name.lower() in source_columns
        ),
        None,
    )
    if column is None:
        if field.required:
            raise InputError(f"{path} has no column {field.name}")
        return f"CAST(NULL AS {field.sql_type})"
    if not isinstance(column.dataType, (*field.accepts, NullType)):
        actual_type = column.dataType.simpleString()
        raise InputError(
            f"Column {column.name} of {path} is {actual_type}, not {field.sql_type}"
        )
    if field == _TIMESTAMP_FIELD and not isinstance(column.dataType, IntegralType):
        return f"try_cast(rint(try_cast(`{column.name}` AS DOUBLE)) AS BIGINT)"
    return f"CAST(`{column.name}` AS {field.sql_type})"


def normalise_posts(posts: DataFrame) -> DataFrame:
    """Add ``post_key``, ``is_reply``, ``parent_key``, ``has_text`` and ``datetime``."""
    is_reply = F.expr("parent_cast_id IS NOT NULL AND parent_cast_id != ''")
    return posts.withColumns(
        {
            "post_key": post_key("hash"),
            "is_reply": is_reply,
            "parent_key": F.when(is_reply, target_key("parent_cast_id")),
            "has_text": F.expr("text IS NOT NULL AND text != ''"),
            "datetime": event_time("timestamp_s"),
        }
    )


def normalise_reactions(reactions: DataFrame) -> DataFrame:
    """Add ``datetime`` and the target post's ``target_hash`` and ``post_key``."""
    target = target_hash("target_cast_id")
    return reactions.withColumns(
        {
            "target_hash": target,
            "post_key": post_key(target),
            "datetime": event_time("timestamp_s"),
        }
    )


class Period(NamedTuple):
    """A half-open interval ``[since, before)`` on ``timestamp_s``. None means unbounded.

    Null timestamps are treated as the latest, so consecutive periods cover every row.
    """

    since: int | None = None
    before: int | None = None

    def rows_of(self, df: DataFrame) -> DataFrame:
        """Filter rows to this period. The predicate is pushed down to the scan."""
        if self.since is not None:
            df = df.where(f"timestamp_s >= {self.since} OR timestamp_s IS NULL")
        return df if self.before is None else df.where(f"timestamp_s < {self.before}")


class Dataset:
    """The input tables, each read and validated on first use.

    Table paths default to ``<folder>/<name>.parquet`` and can be overridden by keyword, as in
    ``Dataset(spark, folder, posts="/exports/casts.parquet")``. If ``period`` is given, posts and
    reactions are filtered to it.
    """

    def __init__(
        self, spark: SparkSession, folder: str, period: Period = Period(), **paths: str
    ):
        self.spark = spark
        self.period = period
        self._folder = str(folder).rstrip("/")
        self._paths = paths

    def path(self, table: str) -> str:
        """Return the path of an input table."""
        return self._paths.get(table, f"{self._folder}/{table}.parquet")

    def describe(self) -> list:
        """Return a fingerprint of the posts and reactions: file metadata and the period, if set."""
        file_metadata = [
            describe_files(self.spark, self.path(table))
            for table in ("posts", "reactions")
        ]
        return (
            file_metadata
            if self.period == Period()
            else [*file_metadata, list(self.period)]
        )

    def _read(self, table: str, fields: Sequence[Field]) -> DataFrame:
        df = read_table(self.spark, self.path(table), fields)
        return self.period.rows_of(df) if _TIMESTAMP_FIELD in fields else df

    @cached_property
    def posts(self) -> DataFrame:
        """Normalised posts, one row per delivery (not deduplicated)."""
        return normalise_posts(self._read("posts", POST_FIELDS))

    @cached_property
    def post_loads(self) -> KeyLoads:
        """Skew statistics for post keys and authors, from one scan shared by a job's joins."""
        return KeyLoads(self.posts, ["post_key", "fid"])

    @cached_property
    def reactions(self) -> DataFrame:
        """Normalised reactions, one row per delivery. ``fid`` is null if absent from the source."""
        return normalise_reactions(self._read("reactions", REACTION_FIELDS))

    @cached_property
    def account_reactions(self) -> DataFrame:
        """Normalised reactions with ``fid`` required, for jobs that need the reacting account."""
        fields = [replace(field, required=True) for field in REACTION_FIELDS]
        return normalise_reactions(self._read("reactions", fields))

    @cached_property
    def token_vectors(self) -> DataFrame:
        """The weights of the word encoder, one row per token."""
        return self._read("token_vectors", TOKEN_VECTOR_FIELDS)

    @cached_property
    def author_vectors(self) -> DataFrame:
        """Saved mean vectors, one row per author."""
        return self._read("author_vectors", AUTHOR_VECTOR_FIELDS)

    @cached_property
    def author_clusters(self) -> DataFrame:
        """Saved cluster labels, one row per author."""
        return self._read("author_clusters", AUTHOR_CLUSTER_FIELDS)

    @cached_property
    def labelled_vectors(self) -> DataFrame:
        """Saved author vectors inner-joined with their cluster labels."""
        return self.author_vectors.join(self.author_clusters, "user_id")

    @cached_property
    def model_replies(self) -> DataFrame:
        """The log of previous LLM calls."""
        return self._read("model_replies", MODEL_REPLY_FIELDS)
