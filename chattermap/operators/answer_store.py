"""Cache language model replies to avoid paying for the same prompt twice."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermap.operators.labelling import request_labels
from chattermap.operators.model_clients import ModelClient, get_request_keys
from chattermap.sources.tables import Batch, Output
from chattermap.sources.workspace import materialize

# Columns cached for an accepted reply: its content, the request digest and the pass number.
_CACHED_COLUMN_TYPES = {
    "theme": "string",
    "topics": "string",
    "cluster_theme": "string",
    "labels": "array<string>",
    "explanations": "array<string>",
    "reply_json": "string",
    "response": "string",
    "answered": "string",
    "labelled_in": "int",
}


class ReplyCache:
    """A cache of each cluster's latest accepted reply and the SHA-256 digest of its request.

    The model is not part of the cache key, so pass ``anew=True`` after switching models.
    """

    def __init__(self, output: Output, name: str = "model_answers"):
        self.table = output.table(name)

    def ask(
        self, requests: DataFrame, client: ModelClient, anew: bool = False
    ) -> DataFrame:
        """Run one pass: send new, changed and unanswered requests, and cache the replies.

        Returns one stored row per request, with the columns of ``request_labels``. ``attempts`` is
        0 on a cache hit. A failed request keeps its previous reply, if any, marked as ``stale``.
        ``labelled_in`` is the 1-based number of the pass that produced the reply. Replies for
        clusters without a request stay cached unless ``anew`` is set, which clears the cache.
        """
        keys = get_request_keys(requests)
        pass_number = (self.table.latest_number("pass") or 0) + 1
        requests = requests.withColumn("digest", F.sha2(F.to_json(F.struct("*")), 256))
        if anew or pass_number == 1:
            null_fields_sql = ", ".join(
                f"CAST(NULL AS {data_type}) AS {name}"
                for name, data_type in _CACHED_COLUMN_TYPES.items()
            )
            uncached_requests = requests.selectExpr(
                "*", f"struct({null_fields_sql}) AS kept"
            )
            results = _execute_requests(uncached_requests, client, pass_number)
        else:
            cached_replies = self.table.read().where("labelled")
            cached_replies = cached_replies.select(
                *keys, F.struct(*_CACHED_COLUMN_TYPES).alias("kept")
            )
            joined = materialize(requests.join(cached_replies, keys, "full"))
            is_cache_miss = F.expr(
                "digest IS NOT NULL AND digest IS DISTINCT FROM kept.answered"
            )
            unchanged = joined.where(~is_cache_miss).selectExpr(
                *keys, "digest", "0 AS attempts", "string(NULL) AS error", "kept"
            )
            results = _execute_requests(
                joined.where(is_cache_miss), client, pass_number
            ).unionByName(unchanged)
        updated_cache = results.selectExpr(
            *keys,
            "attempts",
            "kept.answered IS NOT NULL AS labelled",
            "kept.*",
            "kept.answered != digest AS stale",
            "error",
            "digest",
        )
        return self.table.replace(updated_cache, Batch("pass", pass_number)).where(
            "digest IS NOT NULL"
        )


def _execute_requests(
    requests: DataFrame, client: ModelClient, pass_number: int
) -> DataFrame:
    """Send the requests, replacing the cached reply in ``kept`` when the new one is accepted."""
    replies = request_labels(requests, client, carried=("digest", "kept")).withColumns(
        {
            "answered": F.when(F.col("labelled"), F.col("digest")),
            "labelled_in": F.when(F.col("labelled"), pass_number),
        }
    )
    merged_reply_sql = f"IF(labelled OR kept.answered IS NULL, struct({', '.join(_CACHED_COLUMN_TYPES)}), kept) AS kept"
    return replies.selectExpr(
        *get_request_keys(requests), "digest", "attempts", "error", merged_reply_sql
    )
