"""Parse untrusted language model replies.

Spark's JSON functions accept trailing text and reject or misparse duplicate keys, and the retry
loop has to validate replies inside the task anyway, so all jobs share one small Python parser.
"""

import json
from typing import Any, NamedTuple, NoReturn

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Fallback for replies that don't specify a theme.
UNKNOWN_THEME = "Unknown"


class Reply(NamedTuple):
    """A successfully parsed reply. Missing or non-string values are None."""

    reply_json: str
    has_theme: bool
    cluster_theme: str | None
    labels: list[str | None]
    explanations: list[str | None]


REPLY_TYPE = pa.struct(
    {
        "reply_json": pa.string(),
        "has_theme": pa.bool_(),
        "cluster_theme": pa.string(),
        "labels": pa.list_(pa.string()),
        "explanations": pa.list_(pa.string()),
    }
)


def parse_reply(response: str | None) -> Reply | None:
    """Parse from the first ``{`` to the last ``}`` as strict JSON. Return None if invalid."""
    _, open_brace, rest = (response or "").partition("{")
    body, close_brace, _ = rest.rpartition("}")
    json_text = open_brace + body + close_brace
    try:
        # Numbers are unused, so parse integers as floats to avoid Python's integer digit limit.
        payload = json.loads(
            json_text, parse_int=float, parse_constant=_reject_json_constant
        )
    except (ValueError, RecursionError):
        return None
    topics = payload.get("topics")
    topics = topics if isinstance(topics, list) else []
    return Reply(
        reply_json=replace_lone_surrogates(json_text),
        has_theme="cluster_theme" in payload,
        cluster_theme=_get_string(payload, "cluster_theme"),
        labels=[_get_string(topic, "label") for topic in topics],
        explanations=[_get_string(topic, "explanation") for topic in topics],
    )


def parse_reply_column(response: Column | str) -> Column:
    """Apply ``parse_reply`` to a column, returning a struct of reply fields or null if invalid."""

    @F.arrow_udf(from_arrow_type(REPLY_TYPE))
    def parse_replies(responses: pa.Array) -> pa.Array:
        return pa.array(
            [parse_reply(text) for text in responses.to_pylist()], REPLY_TYPE
        )

    return parse_replies(response)


def replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates, which JSON allows but UTF-8 cannot encode, with ``?``."""
    return text.encode(errors="replace").decode()


def _reject_json_constant(constant: str) -> NoReturn:
    raise ValueError(f"{constant} is not JSON")


def _get_string(container: Any, key: str) -> str | None:
    value = container.get(key) if isinstance(container, dict) else None
    return replace_lone_surrogates(value) if isinstance(value, str) else None
