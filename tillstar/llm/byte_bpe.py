"""Byte-level BPE implemented as recursive DuckDB queries within each partition.

Each task opens one in-memory database with the vocabulary and its merge table. The distinct words
of a batch are exploded to one row per byte. Each recursive step joins adjacent tokens to the merge
table and merges every word's leftmost lowest-rank pair, until no mergeable pairs remain.
Decoding joins ids to the vocabulary and concatenates their bytes in order. No shuffle is needed.
"""

from collections.abc import Callable, Iterator
from contextlib import closing

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm import corpus
from tillstar.llm.batches import (
    to_list_array,
    list_lengths,
    lengths_to_offsets,
    parent_indices_and_positions,
    slice_by_size,
)
from tillstar.llm.frames import PassthroughColumns
from tillstar.llm.vocabulary import Vocabulary, WordSplitter, split_at_word_boundaries

# The recursive query scans a word once per merge, so longer words use an equivalent heap algorithm.
LONG_WORD_BYTES = 256

_TEXT_BYTES_AT_ONCE = 48 * 2**20
_ROWS_PER_QUERY = 200_000

# Two tokens can merge if their concatenation is also a token. Its rank is the merge rank.
_CREATE_MERGES_SQL = """
CREATE TABLE merges AS
WITH cuts AS (SELECT id, digits, unnest(range(2, length(digits), 2)) AS cut FROM vocabulary)
SELECT head.id AS token, tail.id AS next_token, cuts.id AS rank
FROM cuts
JOIN vocabulary AS head ON head.digits = cuts.digits[:cut]
JOIN vocabulary AS tail ON tail.digits = cuts.digits[cut + 1:]
"""

# Each row is a token spanning bytes [start, stop) of its word. A merge drops the pair's left row,
# extends its right row and updates next_token on the preceding row.
_ENCODE_SQL = """
WITH RECURSIVE symbols(word, start, stop, token, next_token, done) AS (
    SELECT word, start, start + 1, token, next_token, false FROM word_bytes
    UNION ALL (
        WITH lowest AS (
            SELECT word, min((rank::BIGINT << 32) | (start << 16) | stop) AS pair
            FROM symbols JOIN merges USING (token, next_token)
            WHERE NOT done
            GROUP BY word
        ), chosen AS (
            SELECT word, (pair >> 32)::INT AS merged, ((pair >> 16) & 65535)::INT AS pair_start,
                (pair & 65535)::INT AS pair_middle
            FROM lowest
        )
        SELECT word, if(start = pair_middle, pair_start, start), stop,
            if(start = pair_middle, merged, token), if(stop = pair_start, merged, next_token),
            merged IS NULL
        FROM symbols LEFT JOIN chosen USING (word)
        WHERE NOT done AND start IS DISTINCT FROM pair_start
    )
)
SELECT word, token FROM symbols WHERE done ORDER BY word, start
"""

# A token need not be valid UTF-8, so bytes are concatenated as hexadecimal digits.
_DECODE_SQL = """
SELECT sequence, unhex(string_agg(digits, '' ORDER BY position)) AS bytes, count(*) AS known
FROM tokens JOIN vocabulary USING (id)
GROUP BY sequence
"""


def encode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each document, adding `token_ids` (without special tokens) and `n_tokens`.

    Null or empty text produces no tokens, and texts and words are never truncated. Rows are encoded
    independently, so document ids may be null or duplicated. Other columns are preserved unless
    their names collide with an output column.
    """
    broadcast_ranks = docs_df.sparkSession.sparkContext.broadcast(vocabulary.ranks)

    @F.arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(Codec(Vocabulary(broadcast_ranks.value))) as codec:
            for texts in batches:
                yield from codec.encode(texts)

    passthrough = PassthroughColumns(
        docs_df, token_ids=encode_udf.asNondeterministic()(corpus.text())
    )
    encoded_df = passthrough.rows.withColumn(
        "n_tokens", F.size("token_ids").cast("bigint")
    )
    return passthrough.restore(encoded_df, "token_ids", "n_tokens")


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column.

    A null or empty list decodes to empty bytes. A list with a null or unknown id decodes to null.
    """
    broadcast_ranks = rows.sparkSession.sparkContext.broadcast(vocabulary.ranks)

    @F.arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(Codec(Vocabulary(broadcast_ranks.value))) as codec:
            yield from map(codec.decode, batches)

    return rows.withColumn("decoded", decode_udf(F.col("token_ids").cast("array<int>")))


def round_trip(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in one pass, so callers can verify that tokenization is lossless.

    Adds the columns from `encode`, plus `packed_ids` (the ids as little-endian uint32, the training
    shard format) and `decoded`. Edge cases are handled as in `encode`.
    """
    broadcast_ranks = docs_df.sparkSession.sparkContext.broadcast(vocabulary.ranks)

    @F.arrow_udf("token_ids array<int>, packed_ids binary, decoded binary")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(Codec(Vocabulary(broadcast_ranks.value))) as codec:
            for texts in batches:
                for token_ids in codec.encode(texts):
                    packed_ids = [
                        row.values.to_numpy().astype("<u4").tobytes()
                        for row in token_ids
                    ]
                    fields = [
                        token_ids,
                        pa.array(packed_ids, pa.binary()),
                        codec.decode(token_ids),
                    ]
                    yield pa.StructArray.from_arrays(
                        fields, ["token_ids", "packed_ids", "decoded"]
                    )

    passthrough = PassthroughColumns(
        docs_df, both=round_trip_udf.asNondeterministic()(corpus.text())
    )
    result_df = passthrough.rows.selectExpr(
        "*", "both.*", "bigint(size(both.token_ids)) AS n_tokens"
    )
    return passthrough.restore(
        result_df, "token_ids", "n_tokens", "packed_ids", "decoded"
    )


class Codec:
    """Per-task BPE encoder and decoder backed by an in-memory DuckDB database."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._splitter = WordSplitter()
        ranks = vocabulary.ranks
        self._byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        token_ids = pa.array(ranks.values(), pa.int32())
        self._database.register(
            "ranks", pa.table({"id": token_ids, "bytes": list(ranks)})
        )
        self._database.execute(
            "CREATE TABLE vocabulary AS SELECT id, hex(bytes) digits FROM ranks"
        )
        self._database.execute(_CREATE_MERGES_SQL)

    def close(self) -> None:
        self._database.close()
        _release_unused_memory()

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Encode non-null texts, yielding their token ids in input order in small batches."""
        texts = texts.cast(pa.string())
        for input_slice in slice_by_size(
            pc.binary_length(texts).to_numpy(), _TEXT_BYTES_AT_ONCE
        ):
            distinct_chunks, chunk_indices = _dictionary_encode_lists(
                split_at_word_boundaries(texts[input_slice])
            )
            chunk_token_ids = self._encode_chunks(distinct_chunks)
            _release_unused_memory()
            for output_slice in slice_by_size(
                list_lengths(chunk_indices), _ROWS_PER_QUERY
            ):
                yield _expand_to_token_ids(chunk_indices[output_slice], chunk_token_ids)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or null if it contains an out-of-vocabulary id."""
        lengths = list_lengths(id_lists)
        decoded = [None if length else b"" for length in lengths]
        for row_slice in slice_by_size(lengths, _ROWS_PER_QUERY):
            sequence_indices, positions = parent_indices_and_positions(
                lengths[row_slice]
            )
            tokens = {
                "sequence": sequence_indices,
                "position": positions,
                "id": id_lists[row_slice].flatten(),
            }
            self._database.register("tokens", pa.table(tokens))
            for index, decoded_bytes, matched_count in self._database.execute(
                _DECODE_SQL
            ).fetchall():
                if matched_count == lengths[row_slice.start + index]:
                    decoded[row_slice.start + index] = decoded_bytes
        return pa.array(decoded, pa.binary())

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        distinct_words, word_indices = _dictionary_encode_lists(
            _map_in_chunks(self._split_chunks, chunks)
        )
        return _expand_to_token_ids(
            word_indices,
            _map_in_chunks(self._encode_words, distinct_words.cast(pa.binary())),
        )

    def _split_chunks(self, chunks: list[str]) -> pa.ListArray:
        return pa.array(self._splitter.split(chunks), pa.list_(pa.string()))

    def _encode_words(self, words: list[bytes]) -> pa.ListArray:
        """Encode each word. Single-token and very long words bypass the recursive query."""
        pending_words = list(words)
        word_indices = []
        token_ids = []
        for index, word in enumerate(words):
            if len(word) > LONG_WORD_BYTES or word in self._vocabulary.ranks:
                word_token_ids = self._vocabulary.encode_word(word)
                word_indices += [index] * len(word_token_ids)
                token_ids += word_token_ids
                pending_words[index] = b""
        merged = self._merge(pending_words)
        word_indices = np.concatenate(
            [merged["word"], np.array(word_indices, np.int32)]
        )
        token_ids = np.concatenate([merged["token"], np.array(token_ids, np.int32)])
        lengths = np.bincount(word_indices, minlength=len(words))
        return to_list_array(
            token_ids[np.argsort(word_indices, kind="stable")],
            lengths_to_offsets(lengths),
        )

    def _merge(self, words: list[bytes]) -> dict[str, np.ndarray]:
        word_indices, starts = parent_indices_and_positions(
            np.fromiter(map(len, words), np.int64, len(words))
        )
        token_ids = self._byte_tokens[np.frombuffer(b"".join(words), np.uint8)]
        next_token_ids = pa.array(np.roll(token_ids, -1), mask=np.roll(starts, -1) == 0)
        columns = {
            "word": word_indices,
            "start": starts,
            "token": token_ids,
            "next_token": next_token_ids,
        }
        self._database.register("word_bytes", pa.table(columns))
        return self._database.execute(_ENCODE_SQL).fetchnumpy()


def _release_unused_memory() -> None:
    """Release unused Arrow pool memory so DuckDB and the worker's next task can use it."""
    pa.default_memory_pool().release_unused()


def _dictionary_encode_lists(lists: pa.ListArray) -> tuple[pa.Array, pa.ListArray]:
    """Return the dictionary of distinct values and the lists encoded as indices into it."""
    encoded = lists.flatten().dictionary_encode()
    _release_unused_memory()
    return encoded.dictionary, to_list_array(
        encoded.indices, lengths_to_offsets(list_lengths(lists))
    )


def _expand_to_token_ids(
    index_lists: pa.ListArray, token_ids_by_index: pa.ListArray
) -> pa.ListArray:
    """Look up the token ids for each dictionary index and concatenate them within each list."""
    id_lists = token_ids_by_index.take(index_lists.flatten())
    id_offsets = lengths_to_offsets(list_lengths(id_lists))
    return to_list_array(
        id_lists.flatten(), id_offsets[lengths_to_offsets(list_lengths(index_lists))]
    )


def _map_in_chunks(
    func: Callable[[list], pa.ListArray], values: pa.Array
) -> pa.ListArray:
    row_slices = list(
        slice_by_size(pc.binary_length(values).to_numpy(), _ROWS_PER_QUERY)
    ) or [slice(0)]
    return pa.concat_arrays(
        [func(values[row_slice].to_pylist()) for row_slice in row_slices]
    )
