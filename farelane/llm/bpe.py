"""Byte-level BPE encoding and decoding, implemented as SQL on an embedded DuckDB in each task.

Each word starts as one row per byte. A recursive CTE joins adjacent token pairs to the merge table
and merges each word's leftmost lowest-ranked pair until no mergeable pair remains. Decoding joins
token ids to their bytes and concatenates them in order. Token ids match those of ``tiktoken``.
"""

import base64
import heapq
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import closing
from itertools import chain
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from farelane.llm.arrays import (
    to_binary_array,
    split_batches,
    lengths_to_offsets,
    slice_by_weight,
    get_text_buffers,
)
from farelane.llm.corpus import text_or_empty
from farelane.llm.tokens import (
    ID_TYPE,
    CHUNK_DEDUP_BYTES,
    SPLIT_PATTERN,
    concat_by_offsets,
    encode_by_chunks,
)
from farelane.shipping import ship_library

# The recursive CTE rescans the whole word on every merge, so longer words use an equivalent
# heap-based algorithm.
MAX_RECURSIVE_WORD_LENGTH = 128

_QUERY_BYTES = 1 << 19

# Each row stores its token and the next one (`follower`). An iteration drops the left row of the
# selected pair, writes the merged token to the right row, and updates the previous row's follower.
MERGE_PAIRS_SQL = f"""
WITH RECURSIVE state(word, place, token, follower, settled) AS (
    SELECT word, place, token, follower, false FROM letters
    UNION ALL
    SELECT word,
           CASE WHEN place > site THEN place - 1 ELSE place END,
           CASE WHEN place = site + 1 THEN winner ELSE token END,
           CASE WHEN place = site - 1 THEN winner ELSE follower END,
           winner IS NULL
    FROM state LEFT JOIN (
        SELECT word,
               min(merged * {MAX_RECURSIVE_WORD_LENGTH} + place) AS choice,
               choice // {MAX_RECURSIVE_WORD_LENGTH} AS winner,
               choice % {MAX_RECURSIVE_WORD_LENGTH} AS site
        FROM state JOIN merges USING (token, follower)
        WHERE NOT settled
        GROUP BY word
    ) USING (word)
    WHERE NOT settled AND place IS DISTINCT FROM site
)
SELECT word, token FROM state WHERE settled ORDER BY word, place
"""

# Bytes are stored as hex strings because a token may end in the middle of a UTF-8 character.
LIST_MERGES_SQL = """
SELECT head.token AS token, tail.token AS follower, cuts.token AS merged
FROM (SELECT token, digits, unnest(range(2, length(digits), 2)) AS cut FROM vocabulary) AS cuts
JOIN vocabulary AS head ON head.digits = cuts.digits[:cut]
JOIN vocabulary AS tail ON tail.digits = cuts.digits[cut + 1:]
"""

CONCAT_TOKENS_SQL = """
SELECT owner,
       CASE WHEN count(digits) = count(token)
            THEN unhex(coalesce(string_agg(digits, '' ORDER BY place), '')) END AS content
FROM (
    SELECT owner, place, token FROM ids
    UNION ALL
    SELECT range::INTEGER, NULL, NULL FROM range($owners)
) LEFT JOIN vocabulary USING (token)
GROUP BY owner
ORDER BY owner
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file on the driver. Each line holds a base64-encoded token and its rank."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    docs: DataFrame, ranks: Mapping[bytes, int], verify: bool = False
) -> DataFrame:
    """Tokenize each row's full ``text`` and return its ``doc_id`` and ``token_ids``.

    No special tokens are used. Null text is treated as empty and produces no token ids. Null
    ``doc_id`` values and duplicate rows are preserved, other columns are ignored, and empty input
    gives empty output. There is no shuffle, and each task holds one batch of text at a time.

    Args:
        verify: also decode the token ids in the same pass and return the bytes as ``decoded``.
    """

    def encode_batches(
        codec: Codec, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, CHUNK_DEDUP_BYTES):
            for rows, ids in encode_by_chunks(batch["text"], codec.encode):
                decoded = {"decoded": codec.decode(ids)} if verify else {}
                columns = {
                    "doc_id": batch["doc_id"][rows],
                    "token_ids": ids.cast(pa.binary()),
                }
                yield pa.record_batch(columns | decoded)

    columns_ddl = "token_ids binary, decoded binary" if verify else "token_ids binary"
    return _map_with_codec(
        docs.select("doc_id", text_or_empty().alias("text")),
        ranks,
        encode_batches,
        columns_ddl,
    )


def decode(encoded: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode each row's ``token_ids`` and return its ``doc_id`` and the ``decoded`` bytes.

    Null ``token_ids`` are treated as empty. Rows with out-of-vocabulary ids decode to null.
    """

    def decode_batches(
        codec: Codec, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "decoded": codec.decode(batch["text"])}
            )

    token_ids = encoded.select("doc_id", encoded["token_ids"].alias("text"))
    return _map_with_codec(token_ids, ranks, decode_batches, "decoded binary")


class Codec:
    """A per-task BPE codec that keeps the vocabulary and merge table in an in-memory DuckDB."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._tokens = pa.array(list(ranks), pa.large_binary())
        self._ids = to_binary_array(
            np.fromiter(ranks.values(), ID_TYPE), np.arange(len(ranks) + 1)
        )

        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        vocabulary = {
            "token": pa.array(ranks.values(), pa.int32()),
            "digits": [t.hex() for t in ranks],
        }
        self._database.from_arrow(pa.table(vocabulary)).create("vocabulary")
        self._database.sql(LIST_MERGES_SQL).create("merges")

    def close(self) -> None:
        self._database.close()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        chunks = []
        for span in slice_by_weight(np.diff(get_text_buffers(texts)[1]), _QUERY_BYTES):
            matches = list(map(self._split, texts[span].to_numpy(zero_copy_only=False)))
            words = pa.array(list(chain.from_iterable(matches)), pa.large_string())
            ids = self._encode_words(words.cast(pa.large_binary()))
            chunks.append(
                concat_by_offsets(ids, lengths_to_offsets(list(map(len, matches))))
            )
        return pa.chunked_array(chunks, pa.large_binary()).combine_chunks()

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each packed sequence of token ids to bytes."""
        data, offsets = get_text_buffers(token_ids)
        tokens = data.view("<i4")
        offsets = offsets // ID_TYPE.itemsize
        counts, chunks = np.diff(offsets), []
        for span in slice_by_weight(counts, _QUERY_BYTES // 2):
            row_indices = np.repeat(
                np.arange(span.stop - span.start, dtype=np.int32), counts[span]
            )
            columns = {
                "owner": row_indices,
                "place": np.arange(len(row_indices), dtype=np.int32),
                "token": tokens[offsets[span.start] : offsets[span.stop]],
            }
            self._database.register("ids", pa.table(columns))
            result = self._database.sql(
                CONCAT_TOKENS_SQL, params={"owners": span.stop - span.start}
            )
            chunks.extend(result.to_arrow_table()["content"].chunks)
        return pa.chunked_array(chunks, pa.binary()).combine_chunks()

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word. Words in the vocabulary map directly to their token and skip merging."""
        vocab_indices = pc.index_in(words, self._tokens).fill_null(-1).to_numpy()
        is_long = pc.binary_length(words).to_numpy() > MAX_RECURSIVE_WORD_LENGTH
        matched_rows = np.flatnonzero(vocab_indices >= 0)
        short_rows = np.flatnonzero((vocab_indices < 0) & ~is_long)
        long_rows = np.flatnonzero((vocab_indices < 0) & is_long)
        heap_encoded = [
            _merge_pairs_with_heap(word, self._ranks)
            for word in words.take(long_rows).to_pylist()
        ]
        chunks = [
            self._ids.take(vocab_indices[matched_rows]),
            self._contract(words.take(short_rows)),
            pa.array(heap_encoded, pa.large_binary()),
        ]
        return pa.concat_arrays(chunks).take(
            np.argsort(np.concatenate([matched_rows, short_rows, long_rows]))
        )

    def _contract(self, words: pa.Array) -> pa.Array:
        data, offsets = get_text_buffers(words)
        word_indices = np.repeat(
            np.arange(len(words), dtype=np.int32), np.diff(offsets)
        )
        tokens = self._byte_tokens[data]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = -1
        positions = (np.arange(len(data)) - offsets[word_indices]).astype(np.int32)
        columns = {
            "word": word_indices,
            "place": positions,
            "token": tokens,
            "follower": next_tokens,
        }
        self._database.register("letters", pa.table(columns))
        merged = self._database.execute(MERGE_PAIRS_SQL).fetchnumpy()
        counts = np.bincount(merged["word"], minlength=len(words))
        return to_binary_array(
            merged["token"].astype(ID_TYPE), lengths_to_offsets(counts)
        )


def _merge_pairs_with_heap(word: bytes, ranks: Mapping[bytes, int]) -> bytes:
    """Merge the leftmost lowest-ranked pair until none remains, in O(n log n) steps."""
    ends = {start: start + 1 for start in range(len(word))}
    starts = {end: start for start, end in ends.items()}
    candidates: list[tuple[int, int, int, int]] = []

    def push_candidate(boundary: int) -> None:
        if boundary in starts and boundary in ends:
            start, end = starts[boundary], ends[boundary]
            if (rank := ranks.get(word[start:end])) is not None:
                heapq.heappush(candidates, (rank, start, boundary, end))

    for boundary in range(1, len(word)):
        push_candidate(boundary)
    while candidates:
        _, start, boundary, end = heapq.heappop(candidates)
        if ends.get(start) == boundary and ends.get(boundary) == end:
            del starts[boundary], ends[boundary]
            ends[start], starts[end] = end, start
            push_candidate(start)
            push_candidate(end)
    return np.array(
        [ranks[word[start:end]] for start, end in ends.items()], ID_TYPE
    ).tobytes()


def _map_with_codec(
    df: DataFrame,
    ranks: Mapping[bytes, int],
    process_batches: Callable[
        [Codec, Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]
    ],
    columns_ddl: str,
) -> DataFrame:
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary needs a rank for every single byte")
    ship_library(df.sparkSession)
    broadcast_ranks = df.sparkSession.sparkContext.broadcast(dict(ranks))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with closing(Codec(broadcast_ranks.value)) as codec:
            yield from process_batches(codec, batches)

    return df.mapInArrow(process_partition, f"doc_id {df.dtypes[0][1]}, {columns_ddl}")
