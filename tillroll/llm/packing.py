"""Pack tokenized documents into training sequences with little padding.

Each document is split into zero or more full-length chunks and a remainder. Remainders are bin-packed
with the minimum bin slack heuristic (Gupta and Ho 1999): each sequence starts with the longest one,
and a subset-sum over the other lengths fills it as tightly as possible. Chunks of equal length are
interchangeable, so planning needs only a length histogram, which has at most `capacity` entries
regardless of corpus size. The plan assigns each chunk a position based on its length and rank.
"""

from collections import Counter
from collections.abc import Collection, Iterator, Mapping
from functools import partial
from itertools import accumulate, pairwise
from struct import pack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    col,
    collect_list,
    concat,
    inline_outer,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)

from tillroll.functions.arrays import constant_array, find_interval_index
from tillroll.llm.batches import map_values
from tillroll.llm.columns import row_salt, text_or_empty
from tillroll.llm.word_encoder import WordEncoder
from tillroll.operators.ranking import number_rows
from tillroll.sources.scratch import stage_as_parquet

CAPACITY = 2048
ID_BYTES = 4

_MAX_HALVINGS = 5
_PIECES_SCHEMA = "array<struct<start: long, total: long, ids: binary>>"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = CAPACITY,
    max_padding: float = 0.04,
    keep: Column | str = "ids",
) -> DataFrame:
    """Tokenize documents, split them into chunks and assign the chunks to sequences.

    Combines `tokenize_and_split` and `assign_to_sequences`, selecting `keep` (such as a checksum)
    in place of the token ids.

    Some lengths pack poorly, for example when many documents are just over half a sequence long. If
    the padding ratio would exceed `max_padding`, remainders of those lengths are split further.
    """

    def split_and_stage(finer: Collection[int]) -> tuple[DataFrame, dict[int, int]]:
        chunks_df = tokenize_and_split(docs, tokenizer_path, end_id, capacity, finer)
        staged_df = _stage_with_salt(chunks_df.select(*chunks_df.columns[:-1], keep))
        return staged_df, _count_by_length(staged_df, capacity)

    staged_df, counts = split_and_stage(())
    if poorly_packed_lengths := _find_poorly_packed_lengths(
        counts, capacity, max_padding
    ):
        staged_df, counts = split_and_stage(poorly_packed_lengths)
    return _apply_packing_plan(staged_df, counts, capacity)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = CAPACITY,
    finer: Collection[int] = (),
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split into chunks of at most `capacity` tokens.

    Returns one row per chunk: `doc_id`, `start` (token offset in the document), `length`,
    `doc_tokens`, and `ids` as little-endian unsigned 32-bit integers. A remainder whose length is in
    `finer` is split further, into chunks of half the capacity, a quarter, and so on.

    A null or empty text produces one chunk containing `end_id`. Duplicate rows each produce their
    own chunks, null ids are preserved, and other columns are ignored. Texts are never truncated.
    """
    encode = partial(
        _tokenize_and_split_batch,
        encoder=WordEncoder(tokenizer_path),
        end_id=end_id,
        capacity=capacity,
        finer=set(finer),
    )
    chunks = map_values(text_or_empty().cast("binary"), encode, _PIECES_SCHEMA, scale=8)
    return docs.select("doc_id", inline_outer(chunks)).select(
        "doc_id",
        "start",
        (F.length("ids") / ID_BYTES).cast("long").alias("length"),
        col("total").alias("doc_tokens"),
        "ids",
    )


def assign_to_sequences(chunks_df: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each chunk from `tokenize_and_split` a zero-based `sequence_id` and an `offset` in that sequence.

    Chunks are contiguous and no sequence exceeds the capacity. Chunks of equal length are assigned
    to sequences in (`doc_id`, `start`) order, and duplicates each get their own position. All columns
    are preserved, except that existing `sequence_id` and `offset` columns are replaced. Empty input
    returns no rows.
    """
    staged_df = _stage_with_salt(chunks_df)
    return _apply_packing_plan(
        staged_df, _count_by_length(staged_df, capacity), capacity
    )


def assemble_sequences(
    assigned_df: DataFrame, pad_id: int = 0, capacity: int = CAPACITY
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `n_tokens`, the chunk start `offsets`, and the padded `ids`.

    A sequence whose length is a power of two is left unpadded, since it can be batched as it is.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "ids")))
    sequences_df = assigned_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    padded_ids = rpad(ids, capacity * ID_BYTES, lit(pack("<I", pad_id)))
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        when(bit_count("n_tokens") == 1, ids).otherwise(padded_ids).alias("ids"),
    )


def plan_sequences(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Given a length histogram, yield each packing pattern (chunk lengths in a sequence) and its repeat count."""
    remaining = Counter(counts)
    while remaining:
        max_length = max(remaining)
        remaining[max_length] -= 1
        pattern = solve_subset_sum(remaining, capacity - max_length) + Counter(
            [max_length]
        )
        remaining[max_length] += 1
        repeats = min(remaining[length] // count for length, count in pattern.items())
        yield pattern, repeats
        for length, count in pattern.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                del remaining[length]


def solve_subset_sum(counts: Mapping[int, int], max_sum: int) -> Counter:
    """Return the multiset of lengths with the largest sum up to `max_sum`, preferring longer lengths.

    Bit s of `reachable` is set if the sum s is reachable. Items of each length are added in groups of
    1, 2, 4 and so on (binary splitting), and the bitset is saved before each group for backtracking.
    """
    reachable = 1
    sum_mask = (2 << max_sum) - 1
    history = []
    for length in range(max_sum, 0, -1):
        remaining = min(counts.get(length, 0), max_sum // length)
        group_size = 1
        while remaining:
            history.append((reachable, length, group_size))
            reachable |= (reachable << length * group_size) & sum_mask
            remaining -= group_size
            group_size = min(2 * group_size, remaining)
        if reachable >> max_sum:
            break
    selected = Counter()
    target = reachable.bit_length() - 1
    for prev_reachable, length, group_size in reversed(history):
        if not prev_reachable >> target & 1:
            selected[length] += group_size
            target -= length * group_size
    return selected


def _stage_with_salt(chunks_df: DataFrame) -> DataFrame:
    """Stage chunks with a temporary salt in `offset`, so that ranking can split large groups of duplicates."""
    return stage_as_parquet(
        chunks_df.drop("sequence_id", "offset").withColumn("offset", row_salt())
    )


def _count_by_length(chunks_df: DataFrame, capacity: int) -> dict[int, int]:
    counts = dict(chunks_df.groupBy("length").count().take(capacity + 1))
    if not all(length and 0 < length <= capacity for length in counts):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}")
    return counts


def _find_poorly_packed_lengths(
    counts: Mapping[int, int], capacity: int, max_padding: float
) -> set[int]:
    """Return the chunk lengths in underfilled sequences, if padding exceeds its budget by at least one sequence."""
    plan = list(plan_sequences(counts, capacity))
    min_fill = (1 - max_padding) * capacity
    if (
        sum(repeats * (min_fill - sum(pattern.elements())) for pattern, repeats in plan)
        < capacity
    ):
        return set()
    return {
        length
        for pattern, _ in plan
        if sum(pattern.elements()) < min_fill
        for length in pattern
    }


def _apply_packing_plan(
    staged_df: DataFrame, counts: Mapping[int, int], capacity: int
) -> DataFrame:
    runs = sorted(_iter_plan_runs(counts, capacity)) or [(0, 1, 0, 0)]
    start_ranks, *layout = zip(*runs)

    ranked_df = number_rows(
        staged_df, ["length", "doc_id", "start", "offset"], "sequence_id", start=0
    ).rows.drop("offset")
    ranked_df = ranked_df.withColumn(
        "offset", find_interval_index(col("sequence_id"), start_ranks)
    )
    start_rank, chunks_per_sequence, start_sequence_id, offset = (
        constant_array(values)[col("offset")] for values in (start_ranks, *layout)
    )
    rank_in_run = col("sequence_id") - start_rank
    return ranked_df.withColumns(
        {
            "sequence_id": start_sequence_id
            + call_function("div", rank_in_run, chunks_per_sequence),
            "offset": offset + rank_in_run % chunks_per_sequence * col("length"),
        }
    )


def _iter_plan_runs(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (start rank, chunks per sequence, start sequence id, offset) for each run of equal-length chunks.

    Ranks refer to the chunks sorted by length.
    """
    lengths = sorted(counts)
    next_rank = dict(zip(lengths, accumulate(map(counts.get, lengths), initial=0)))
    sequence_id = 0
    for pattern, repeats in plan_sequences(counts, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            yield next_rank[length], count, sequence_id, offset
            next_rank[length] += count * repeats
            offset += count * length
        sequence_id += repeats


def _tokenize_and_split_batch(
    texts: list[bytes],
    encoder: WordEncoder,
    end_id: int,
    capacity: int,
    finer: set[int],
) -> list[list[tuple]]:
    split_sizes = [
        capacity >> halvings
        for halvings in range(1, _MAX_HALVINGS + 1)
        if capacity >> halvings
    ]
    chunks_per_text = []
    for ids in encoder.encode(texts):
        ids += pack("<I", end_id)
        num_tokens = len(ids) // ID_BYTES
        starts = list(range(0, num_tokens, capacity))
        for split_size in split_sizes if num_tokens - starts[-1] in finer else ():
            if starts[-1] + split_size < num_tokens:
                starts.append(starts[-1] + split_size)
        spans = pairwise([*starts, num_tokens])
        chunks_per_text.append(
            [
                (start, num_tokens, ids[start * ID_BYTES : end * ID_BYTES])
                for start, end in spans
            ]
        )
    return chunks_per_text
