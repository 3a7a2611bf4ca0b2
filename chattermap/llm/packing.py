"""Pack documents into training sequences in corpus order, using minimum-cost split points.

The corpus is one stream of token ids ordered by ``doc_id``. Splitting is free at a document
boundary, penalized at a sentence boundary, and penalized more heavily inside a long sentence.
Dynamic programming finds the splits that minimize padding plus penalties. The stream is solved in
independent runs of about 700 sequences, which costs half a sequence of padding per run.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chattermap.llm.arrays import CHUNK_BYTES, RaggedArray, rebatch_by_size
from chattermap.llm.corpus import select_texts
from chattermap.llm.shards import Shards
from chattermap.llm.tokenizing import SharedTokenizer

# Token suffixes that mark the end of a sentence.
SENTENCE_ENDS = (".", "!", "?", "\n", "。", "！", "？")

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " ids binary"
)


@dataclass(frozen=True)
class PackingCosts:
    """The sequence length and the penalty for each kind of split, measured in padding tokens.

    A sentence longer than ``long_sentence`` tokens may be split at multiples of that length.
    """

    window: int = 2048
    between_sentences: int = 16
    within_sentence: int = 96
    long_sentence: int = 64

    def __post_init__(self) -> None:
        if min(self.window, self.long_sentence) < 1:
            raise ValueError("window and long_sentence must be at least 1")


def pack(
    documents: DataFrame,
    tokenizer: SharedTokenizer,
    end_id: int,
    costs: PackingCosts = PackingCosts(),
    shard_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Pack documents and return one row per document piece, with every token in exactly one piece.

    A piece holds ``length`` token ``ids`` (little-endian 32-bit integers), beginning at ``start``
    within the ``doc_tokens`` tokens of document ``doc_id``, and is placed at ``offset`` in sequence
    ``sequence_id``. Sequence ids increase in corpus order but are not consecutive. The result is
    independent of the input partitioning and of how many runs of ``shard_bytes`` a task processes.

    Every document ends with ``end_id``, so null or empty text produces a one-token piece. Rows that
    share an id are all packed, ordered by text. An empty corpus returns no rows.
    """
    encoder = tokenizer.encoder()
    suffixes = tuple(end.encode() + encoder.word_suffix for end in SENTENCE_ENDS)
    sentence_end_ids = [
        token for token, piece in encoder.pieces().items() if piece.endswith(suffixes)
    ]
    texts = select_texts(documents)
    shards = Shards(texts, shard_bytes)

    def to_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, shard_batches in shards.runs(batches):
            sequence_id = shard_id << 32
            for chunk in rebatch_by_size(shard_batches, limit=shard_bytes):
                token_ids = tokenizer.encoder().encode_texts(chunk["text"], end_id)
                splits = find_optimal_splits(
                    *find_candidate_splits(token_ids, sentence_end_ids, costs),
                    costs.window
                )
                yield _build_piece_batch(
                    chunk["doc_id"], token_ids, splits, sequence_id
                )
                sequence_id += len(splits) - 1

    return shards.gather(texts).mapInArrow(to_pieces, _PIECE_SCHEMA)


def find_candidate_splits(
    token_ids: RaggedArray, sentence_end_ids: list[int], costs: PackingCosts
) -> tuple[np.ndarray, np.ndarray]:
    """Return the allowed split positions, including both stream ends, and their penalties."""
    is_boundary = np.concatenate(
        (
            [True],
            np.isin(
                token_ids.values, np.array(sentence_end_ids, token_ids.values.dtype)
            ),
        )
    )
    is_boundary[token_ids.offsets] = True
    boundaries = np.flatnonzero(is_boundary)

    step = min(costs.long_sentence, costs.window)
    num_inner_splits = (np.diff(boundaries) - 1) // step
    sentence_starts = RaggedArray.from_sizes(
        np.repeat(boundaries[:-1], num_inner_splits), num_inner_splits
    )
    positions = np.sort(
        np.concatenate(
            (boundaries, sentence_starts.values + step * (sentence_starts.places + 1))
        )
    )

    penalties = np.where(
        is_boundary[positions], costs.between_sentences, costs.within_sentence
    )
    penalties[np.searchsorted(positions, token_ids.offsets)] = 0
    return positions, penalties


def find_optimal_splits(
    positions: np.ndarray, penalties: np.ndarray, window: int
) -> np.ndarray:
    """Return the minimum-cost split positions at most ``window`` apart, including both endpoints.

    Each sequence is charged its full window, which is equivalent to charging for padding because
    the total token count is fixed. A position's best predecessor is therefore the cheapest one in
    the preceding window. A monotonic queue tracks that minimum, so the search takes linear time.
    """
    position_list = positions.tolist()
    penalty_list = penalties.tolist()
    cost = [0] * len(position_list)
    predecessors = [0] * len(position_list)
    queue = deque([0])
    for i in range(1, len(position_list)):
        while position_list[i] - position_list[queue[0]] > window:
            queue.popleft()
        predecessors[i] = best = queue[0]
        cost[i] = total = cost[best] + window + penalty_list[i]
        while queue and cost[queue[-1]] >= total:
            queue.pop()
        queue.append(i)
    path = [len(position_list) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return positions[path[::-1]]


def _build_piece_batch(
    doc_ids: pa.Array,
    token_ids: RaggedArray,
    splits: np.ndarray,
    first_sequence_id: int,
) -> pa.RecordBatch:
    pieces = RaggedArray(token_ids.values, np.union1d(splits, token_ids.offsets))
    starts = pieces.offsets[:-1]
    doc_indices = np.searchsorted(token_ids.offsets, starts, "right") - 1
    sequence_indices = np.searchsorted(splits, starts, "right") - 1
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts - token_ids.offsets[doc_indices],
            "length": pieces.sizes,
            "doc_tokens": token_ids.sizes[doc_indices],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": starts - splits[sequence_indices],
            "ids": pieces.to_binary(),
        }
    )
