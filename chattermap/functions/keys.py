"""Join keys for posts, replies and reactions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chattermap.functions.text import SPACE_SEPARATORS


def post_key(post_hash: Column | str) -> Column:
    """Lowercase a hash and trim Unicode spaces. Tabs and line breaks are not trimmed."""
    # Fast path: nearly all hashes are ASCII, where a plain trim is equivalent and much cheaper.
    is_ascii = F.length(post_hash) == F.octet_length(post_hash)
    trimmed = F.btrim(post_hash, F.lit(SPACE_SEPARATORS))
    return F.lower(F.when(is_ascii, F.trim(post_hash)).otherwise(trimmed))


def target_hash(cast_id: Column | str) -> Column:
    """Extract the text after the first colon of ``author:hash``, or the whole ID if it has none."""
    return F.substr(cast_id, F.instr(cast_id, ":") + 1)


def target_key(cast_id: Column | str) -> Column:
    """Return the join key of the post that a reply or reaction references."""
    return post_key(target_hash(cast_id))
