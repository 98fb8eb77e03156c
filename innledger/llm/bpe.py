"""Byte-level byte pair encoding and decoding, as SQL that DuckDB runs inside each partition's task.

A word starts as one row per byte. A recursive query joins neighbouring tokens to the merge table and
contracts each word's leftmost pair of the lowest rank, until no word has a pair left. Decoding joins
tokens to the vocabulary and aggregates their bytes in order. The ids are those of tiktoken's
``encode_ordinary`` for the same rank file and ``bpe_split.SPLIT_PATTERN``. Nothing is shuffled.
"""

import base64
import heapq
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innledger.llm.arrays import (
    CHUNK_BYTES,
    get_bytes_and_offsets,
    chunks,
    to_list_array,
    get_offsets,
    owners,
    packed,
    positions_within_rows,
    to_struct_array,
    to_offsets,
)
from innledger.llm.bpe_split import build_character_classes, split_by_pattern
from innledger.llm.columns import with_struct_fields

# A row is the token from byte `start` up to `stop`. The winning pair's left row goes, its right row
# takes the merged token, and the row before learns its new neighbour. A word without a pair is done.
BPE_MERGE_SQL = """
WITH RECURSIVE state (word, start, stop, token, following, done) AS (
    SELECT word, start, start + 1, token, following, false FROM letters
    UNION ALL
    SELECT state.word,
           CASE WHEN state.start = best.stop THEN best.start ELSE state.start END,
           state.stop,
           CASE WHEN state.start = best.stop THEN best.rank ELSE token END,
           CASE WHEN state.stop = best.start THEN best.rank ELSE following END,
           best.rank IS NULL
    FROM state LEFT JOIN (
        SELECT word, (pair >> 32)::INTEGER AS rank,
               (pair >> 16 & 65535)::INTEGER AS start, (pair & 65535)::INTEGER AS stop
        FROM (
            SELECT word, min(rank * 4294967296 + (start * 65536 + stop)) AS pair
            FROM state JOIN merges USING (token, following)
            WHERE NOT done
            GROUP BY word
        )
    ) AS best ON state.word = best.word
    WHERE NOT done AND state.start IS DISTINCT FROM best.start
)
SELECT word, token FROM state WHERE done ORDER BY word, start
"""

# Bytes are held as hexadecimal text, because a token may end in the middle of a character.
DECODE_TOKENS_SQL = """
SELECT unhex(string_agg(spelling, '' ORDER BY place)) AS bytes
FROM runs JOIN vocabulary USING (token)
GROUP BY run
ORDER BY run
"""

# The query takes a pass over a word's rows for each merge. Longer words get the same merges from a heap.
MAX_SQL_WORD_LENGTH = 128

# The bytes or ids that a task works on at once, and the bytes of the words or runs in one query.
_BLOCK_ITEMS = 1 << 22
_QUERY_BYTES = 1 << 19


class Vocabulary:
    """Tokens with their ``ranks``, which are also their ids. ``merges`` has every way to make one of two others."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        cuts = (
            (token[:cut], token[cut:], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
        )
        merges = [
            (ranks[left], ranks[right], rank)
            for left, right, rank in cuts
            if left in ranks and right in ranks
        ]
        self.ranks = ranks
        self.merges = pa.table(
            list(np.array(merges, np.int32).reshape(-1, 3).T),
            ["token", "following", "rank"],
        )
        self.classes = build_character_classes()

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Read a local ``.tiktoken`` file: a token in base 64 and its rank on each line."""
        with open(path, "rb") as lines:
            entries = [line.split() for line in lines if line.strip()]
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Add each whole text's ``token_ids``.

    A null text has none, special tokens are ordinary text, and bytes that are not UTF-8 count as U+FFFD.
    """
    token_ids = _make_codec_udf(docs, vocabulary, _Codec.encode, "array<int>")
    return docs.withColumn("token_ids", token_ids(F.make_valid_utf8(text_column)))


def decode(
    rows: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Add the bytes ``decoded`` from each row's ids. A null list gives none; null or unknown ids are skipped."""
    ids = F.col(ids_column).cast("array<int>")
    return rows.withColumn(
        "decoded", _make_codec_udf(rows, vocabulary, _Codec.decode, "binary")(ids)
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """``encode`` and then ``decode``, in one pass and with one database per task."""
    both = _make_codec_udf(
        docs, vocabulary, _Codec.round_trip, "token_ids array<int>, decoded binary"
    )
    return with_struct_fields(docs, both(F.make_valid_utf8(text_column)))


def _make_codec_udf(
    rows: DataFrame, vocabulary: Vocabulary, step: Callable, result_type: str
) -> Callable[..., Column]:
    shared = rows.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with duckdb.connect(config={"threads": "1"}) as database:
            codec = _Codec(database, shared.value)
            for batch in batches:
                for part in chunks(get_offsets(batch), _BLOCK_ITEMS):
                    yield step(codec, batch[part])

    return F.arrow_udf(run, result_type).asNondeterministic()


class _Codec:
    """One task's database. Words repeat a lot, so only the distinct ones of a block go through the queries."""

    def __init__(self, database: duckdb.DuckDBPyConnection, vocabulary: Vocabulary):
        self._database = database
        self._ranks = vocabulary.ranks
        self._classes = vocabulary.classes
        self._spellings = pa.array(self._ranks.keys(), pa.binary())
        self._ids = np.array(list(self._ranks.values()), np.int32)
        self._byte_ids = np.array(
            [self._ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._opens_run = np.zeros(self._ids.max() + 1, bool)
        self._opens_run[self._ids] = [token < b"a" for token in self._ranks]
        spellings = pa.table(
            {"token": self._ids, "spelling": [token.hex() for token in self._ranks]}
        )
        for name, table in {
            "merges": vocabulary.merges,
            "vocabulary": spellings,
        }.items():
            database.register("source", table)
            database.execute(f"CREATE TABLE {name} AS SELECT * FROM source")

    def encode(self, texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        split = [
            split_by_pattern(texts[part], self._classes)
            for part in chunks(get_offsets(texts), CHUNK_BYTES)
        ]
        data, offsets = get_bytes_and_offsets(
            _translate_pieces(split, self._encode_words)
        )
        return to_list_array(data.view(np.int32), offsets // 4)

    def decode(self, token_ids: pa.Array) -> pa.Array:
        split = [
            self._runs(token_ids[part])
            for part in chunks(get_offsets(token_ids), CHUNK_BYTES)
        ]
        return _translate_pieces(split, self._spell)

    def round_trip(self, texts: pa.Array) -> pa.Array:
        token_ids = self.encode(texts)
        return to_struct_array(token_ids=token_ids, decoded=self.decode(token_ids))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Each word's packed ids. A word that is itself a token needs no merges."""
        found = pc.index_in(words, self._spellings).fill_null(-1).to_numpy()
        is_long = np.diff(get_offsets(words)) > MAX_SQL_WORD_LENGTH
        whole = np.flatnonzero(found >= 0)
        queried = np.flatnonzero((found < 0) & ~is_long)
        contracted = self._contract(words.take(queried))
        parts = [
            (whole, self._ids[found[whole]]),
            (queried[contracted["word"]], contracted["token"].to_numpy()),
        ]
        for number in np.flatnonzero((found < 0) & is_long):
            ids = _encode_long_word(words[number].as_py(), self._ranks)
            parts.append((np.full(len(ids), number), np.array(ids, np.int32)))
        numbers, ids = map(np.concatenate, zip(*parts))
        return packed(
            ids[np.argsort(numbers, kind="stable")], to_offsets(np.bincount(numbers))
        )

    def _contract(self, words: pa.Array) -> pa.Table:
        data, offsets = get_bytes_and_offsets(words)
        tokens = self._byte_ids[data]
        following = np.roll(tokens, -1)
        following[offsets[1:] - 1] = -1
        self._offer(
            "letters",
            word=owners(offsets),
            start=positions_within_rows(offsets),
            token=tokens,
            following=following,
        )
        return self._database.sql(BPE_MERGE_SQL).to_arrow_table()

    def _runs(self, token_ids: pa.Array) -> pa.Array:
        """Each row's known ids, cut before spaces, capitals and signs into packed runs that repeat like words."""
        offsets = get_offsets(token_ids)
        ids = token_ids.values[offsets[0] : offsets[-1]].fill_null(-1).to_numpy()
        kept = np.flatnonzero(np.isin(ids, self._ids))
        ids = ids[kept]
        offsets = np.searchsorted(kept, offsets - offsets[0])
        opens = np.append(self._opens_run[ids], True)
        opens[offsets] = True
        cuts = np.flatnonzero(opens)
        return to_list_array(packed(ids, cuts), np.searchsorted(cuts, offsets))

    def _spell(self, runs: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(runs)
        self._offer(
            "runs",
            run=owners(offsets // 4),
            place=positions_within_rows(offsets // 4),
            token=data.view(np.int32),
        )
        return (
            self._database.sql(DECODE_TOKENS_SQL)
            .to_arrow_table()["bytes"]
            .combine_chunks()
        )

    def _offer(self, name: str, **columns: np.ndarray) -> None:
        self._database.register(
            name,
            pa.table({key: values.astype(np.int32) for key, values in columns.items()}),
        )


def _translate_pieces(
    split: Sequence[pa.Array], translator: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """For rows that are lists of binary pieces: the pieces' translations, joined. Each is translated once."""
    coded = pa.chunked_array([rows.values for rows in split]).dictionary_encode()
    if not len(coded):
        return pa.repeat(b"", sum(map(len, split)))
    distinct = coded.chunk(0).dictionary
    codes = pa.concat_arrays([chunk.indices for chunk in coded.chunks])
    parts = chunks(get_offsets(distinct), _QUERY_BYTES)
    data, ends = get_bytes_and_offsets(
        pa.concat_arrays([translator(distinct[part]) for part in parts]).take(codes)
    )
    return packed(
        data,
        ends[
            to_offsets(np.concatenate([np.diff(get_offsets(rows)) for rows in split]))
        ],
    )


def _encode_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The contractions of ``CONTRACT_WORDS`` in the same order, in n log n steps."""
    after = {cut: cut + 1 for cut in range(len(word))}
    before = {cut + 1: cut for cut in range(len(word))}
    pairs: list[tuple[int, int, int]] = []

    def offer(start: int | None) -> None:
        stop = after.get(after.get(start))
        if stop and word[start:stop] in ranks:
            heapq.heappush(pairs, (ranks[word[start:stop]], start, stop))

    for start in range(len(word)):
        offer(start)
    while pairs:
        _, start, stop = heapq.heappop(pairs)
        if after.get(after.get(start)) == stop:
            del after[after[start]]
            after[start], before[stop] = stop, start
            offer(before.get(start))
            offer(start)
    return [ranks[word[start:stop]] for start, stop in pairwise([*after, len(word)])]
