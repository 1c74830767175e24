"""Byte-level BPE: encode whole texts to token ids and decode them, by DuckDB queries inside Spark tasks.

Every distinct piece of a text (a match of the split pattern) becomes rows of
(word, position, token). A recursive query joins neighbouring rows with the
merge table and contracts each word's leftmost pair of lowest rank until no
pair is left. Decoding joins ids with the vocabulary and aggregates the pieces
in order. No rows are shuffled: a document is encoded where it is read.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.llm.memo import Memo
from varloom.llm.words import SPACE_BYTES, span_hashes, text_bytes, text_slices

#: Unicode white space, as a regular expression class lists it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Contractions, letters, digits and other signs with one leading space, and white space.
SPLIT_PATTERN = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
REMEMBERED = 1_500_000
_BATCH_BYTES, _LONG_WORD, _ROW_BUDGET = 200_000, 200, 4_000_000

# A pair's key holds its rank, its position and the distance to the next token, so that one minimum finds all three.
_MERGE_LEFTMOST = """
with recursive step(round, word, pos, tok) as (
  select 0, word, pos, tok from tokens
  union all
  select * from (
    with pairs as materialized (
      select s.*, rank::bigint * 70368744177664 + pos * 256 + (after - pos) as key, rank
      from (select *, lead(tok) over w as following, lead(pos) over w as after, lead(word) over w as same
            from step window w as (order by word, pos)) s
      left join merges on l = tok and r = following and same = word),
    best as (
      select word, min(key) // 70368744177664 as rank, min(key) // 256 % 274877906944 as pos, min(key) % 256 as gap
      from pairs where key is not null group by word)
    select round + 1, word, p.pos, case when p.pos = b.pos then b.rank::int else tok end
    from pairs p join best b using (word)
    where p.pos != b.pos + b.gap and round < $rounds)
)
select word, pos, tok from step join (select word, max(round) as round from step group by word) using (word, round)
order by word, pos
"""

# For long words: contract every occurrence of the lowest pair at once, from the left where they overlap.
_MERGE_EVERYWHERE = """
with recursive step(round, word, pos, tok) as (
  select 0, word, pos, tok from tokens
  union all
  select * from (
    with pairs as materialized (
      select s.*, rank from (select *, lead(tok) over (partition by word order by pos) as following from step) s
      left join merges on l = tok and r = following),
    best as (select word, min(rank) as lowest from pairs where rank is not null group by word),
    hits as (
      select p.*, lowest, coalesce(rank = lowest, false) as hit,
             row_number() over (partition by word order by pos)
             - row_number() over (partition by word, coalesce(rank = lowest, false) order by pos) as run
      from pairs p join best using (word)),
    chosen as (
      select *, hit and row_number() over (partition by word, hit, run order by pos) % 2 = 1 as merged from hits)
    select round + 1, word, pos, case when merged then lowest else tok end
    from (select *, lag(merged, 1, false) over (partition by word order by pos) as taken from chosen)
    where not taken and round < $rounds)
)
select word, pos, tok from step join (select word, max(round) as round from step group by word) using (word, round)
order by word, pos
"""

#: Ids that one query decodes; the bytes of several queries add up to a text.
_DECODED_IDS = 1_000_000
_DECODE = """
select doc, unhex(string_agg(piece, '' order by pos)) as decoded, min(tok) filter (piece is null) as unknown
from ids left join vocabulary using (tok) group by doc order by doc
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Codec:
    """Encoder and decoder of one vocabulary; holds a single-threaded in-memory DuckDB connection."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.memo = Memo()
        self.bytes_as_tokens = np.array([ranks.get(bytes([i]), -1) for i in range(256)], np.int32)
        merges = [(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB", "temp_directory": ""})
        self._table("merges", dict(zip(("l", "r", "rank"), np.array(merges, np.int32).reshape(-1, 3).T, strict=True)))
        self._table("vocabulary", {"tok": np.fromiter(ranks.values(), np.int32), "piece": [t.hex() for t in ranks]})

    def _table(self, name: str, columns: dict) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"create table {name} as select * from given")
        self.db.unregister("given")

    def _contract(self, words: list[bytes], query: str) -> list[bytes]:
        """Token ids of each word, packed; repeats the bounded recursion until every word is at its fixpoint."""
        length = np.fromiter(map(len, words), np.int64)
        word = np.repeat(np.arange(len(words)), length)
        pos = np.arange(len(word)) - np.repeat(np.cumsum(length) - length, length)
        tok = self.bytes_as_tokens[np.frombuffer(b"".join(words), np.uint8)]
        out: list[bytes] = [b""] * len(words)
        while len(word):
            self.db.register("tokens", pa.table({"word": word, "pos": pos, "tok": tok}))
            done = self.db.sql(query, params={"rounds": max(4, _ROW_BUDGET // len(word))}).to_arrow_table()
            before = np.bincount(word, minlength=len(words))
            word, pos, tok = (done[c].to_numpy() for c in ("word", "pos", "tok"))
            count = np.bincount(word, minlength=len(words))
            # A word that ran out of rounds has merged in each of them; one that gave no merge at all is final.
            final = (before - count < max(4, _ROW_BUDGET // int(before.sum()))) & (count > 0)
            ends = np.cumsum(count)
            packed = tok.astype("<u4")
            for i in np.flatnonzero(final):
                out[i] = packed[ends[i] - count[i] : ends[i]].tobytes()
            keep = ~final[word]
            word, pos, tok = word[keep], pos[keep], tok[keep]
        return out

    def _words(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Packed ids of each word, by the merge queries; words of like length go together."""
        out = {w: rank.to_bytes(4, "little") for w in words if (rank := self.ranks.get(w)) is not None}
        pending = sorted((w for w in words if w not in out), key=len)
        ends = np.cumsum(np.fromiter(map(len, pending), np.int64, len(pending)))
        at = 0
        while at < len(pending):
            stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + _BATCH_BYTES, "right")))
            group = pending[at:stop]
            out.update(zip(group, self._contract(group, _MERGE_LEFTMOST if len(group[-1]) <= _LONG_WORD else _MERGE_EVERYWHERE), strict=True))
            at = stop
        return out

    def _learn(self, chunks: list[bytes], keys: np.ndarray) -> None:
        """Encode chunks not met before and remember them and the words they consist of."""
        parts = [[p.encode() for p in _SPLIT.findall(chunk.decode())] for chunk in chunks]
        words = list(set(chain.from_iterable(parts)))
        word_keys = fingerprints(words)
        place, found = self.memo.find(word_keys)
        ids, count = self.memo.gather(place[found])
        ends = np.cumsum(count) * 4
        packed, known = ids.tobytes(), {}
        for i, (stop, n) in enumerate(zip(ends.tolist(), (count * 4).tolist(), strict=True)):
            known[i] = packed[stop - n : stop]
        ids_of = dict(zip((words[i] for i in np.flatnonzero(found)), known.values(), strict=True))
        new = [words[i] for i in np.flatnonzero(~found)]
        ids_of |= self._words(new)
        keys, first = np.unique(np.concatenate([keys, word_keys[~found]]), return_index=True)
        values = [b"".join([ids_of[p] for p in x]) for x in parts] + [ids_of[w] for w in new]
        self.memo.add(keys, [values[i] for i in first])

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each whole text as little-endian unsigned 32-bit integers; null counts as empty."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return [b""] * len(texts)
        if len(self.memo.keys) > REMEMBERED:
            self.memo = Memo()
        start = chunk_starts(data, offsets)
        keys, first, which = np.unique(span_hashes(data, start), return_index=True, return_inverse=True)
        place, found = self.memo.find(keys)
        if not found.all():
            end = np.append(start[1:], len(data))
            raw, new = data.tobytes(), first[~found]
            self._learn([raw[a:b] for a, b in zip(start[new].tolist(), end[new].tolist(), strict=True)], keys[~found])
            place, found = self.memo.find(keys)
        ids, count = self.memo.gather(place[which])
        before = np.append(0, np.cumsum(count))[np.searchsorted(start, offsets)] * 4
        packed = ids.tobytes()
        return [packed[a:b] for a, b in zip(before[:-1].tolist(), before[1:].tolist(), strict=True)]

    def decode(self, ids: pa.Array) -> pa.Array:
        """Bytes of each id sequence, long ones in parts. An id outside the vocabulary is an error."""
        packed, offsets = text_bytes(ids)
        tokens, ends = packed.view("<i4"), offsets // 4
        out: list[list[bytes]] = [[] for _ in range(len(ids))]
        for at in range(0, len(tokens), _DECODED_IDS):
            part = tokens[at : at + _DECODED_IDS]
            doc = np.searchsorted(ends, np.arange(at, at + len(part)), "right") - 1
            self.db.register("ids", pa.table({"doc": doc.astype(np.int32), "pos": np.arange(len(part), dtype=np.int32), "tok": part}))
            done = self.db.sql(_DECODE).to_arrow_table()
            if done["unknown"].null_count < len(done):
                raise ValueError("an id is not in the vocabulary")
            for row, decoded in zip(done["doc"].to_pylist(), done["decoded"].to_pylist(), strict=True):
                out[row].append(decoded)
        return pa.array([b"".join(parts) for parts in out], pa.binary())


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts can be cut without cutting a piece: before white space that follows a sign other than white space.

    Wide white space takes two or three bytes; a place after bytes that may end
    such a sign is left uncut, which only makes the chunk longer.
    """
    space = SPACE_BYTES[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = space[1:] & ~space[:-1]
    at = np.flatnonzero(cut)
    one, two, three = data[at - 1], data[np.maximum(at - 2, 0)], data[np.maximum(at - 3, 0)]
    wide = (two == 0xC2) & ((one == 0x85) | (one == 0xA0)) | (three >= 0xE1) & (three <= 0xE3) & ((two == 0x80) | (two == 0x81) | (two == 0x9A))
    cut[at[wide]] = False
    cut[offsets] = True
    return np.flatnonzero(cut[:-1])


def fingerprints(words: list[bytes]) -> np.ndarray:
    """The fingerprint that :func:`span_hashes` gives each byte string."""
    if not words:
        return np.zeros(0, np.uint64)
    length = np.fromiter(map(len, words), np.int64, len(words))
    return span_hashes(np.frombuffer(b"".join(words), np.uint8), np.cumsum(length) - length)


_SPLIT = regex.compile(SPLIT_PATTERN)
_codecs: dict[int, Codec] = {}


def _codec(shared) -> Codec:
    """The codec of this Python worker; later tasks of the worker use it again."""
    if shared.id not in _codecs:
        _codecs.clear()
        _codecs[shared.id] = Codec(shared.value[0])
    return _codecs[shared.id]


class _Shared:
    """A broadcast vocabulary with a name that stays the same from task to task."""

    def __init__(self, spark: SparkSession, path: str):
        self.data = spark.sparkContext.broadcast([read_ranks(path)])
        self.id = self.data._jbroadcast.id()

    def __getstate__(self):
        return self.id, self.data

    def __setstate__(self, state):
        self.id, self.data = state

    @property
    def value(self):
        return self.data.value


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode(documents: DataFrame, ranks_path: str | None = None, id_column: str = "doc_id", text_column: str = "text", with_decoded: bool = False) -> DataFrame:
    """One row per document: its id and ``ids``, the token ids as packed little-endian unsigned 32-bit integers.

    Whole texts are encoded whatever their length. A null or empty text gives
    empty ``ids``; repeated rows give repeated results; other columns are not
    read. Special tokens are never produced. ``with_decoded`` adds ``decoded``,
    the bytes that :func:`decode` gives for the ids, in the same pass.
    """
    shared = _Shared(documents.sparkSession, ranks_path or default_ranks())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", 4_000_000):
            ids = pa.array(_codec(shared).encode(part["text"]), pa.binary())
            decoded = [_codec(shared).decode(ids)] if with_decoded else []
            yield pa.RecordBatch.from_arrays([part["id"], ids, *decoded], ["id", "ids", "decoded"][: 2 + with_decoded])

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, ids binary" + ", decoded binary" * with_decoded).withColumnRenamed("id", id_column)


def decode(encoded: DataFrame, ranks_path: str | None = None, ids_column: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that the packed token ids stand for; null or empty ids give empty bytes."""
    shared = _Shared(encoded.sparkSession, ranks_path or default_ranks())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, ids_column, 4_000_000):
            yield pa.RecordBatch.from_arrays([*part.columns, _codec(shared).decode(part[ids_column])], [*part.schema.names, "decoded"])

    kept = encoded.drop("decoded")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(run, f"{fields}, decoded binary")


def round_trip_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded bytes."""
    encoded = encode(spark.read.parquet(f"{data_dir}/documents.parquet"), with_decoded=True)
    return encoded.select(
        "doc_id",
        F.floor(F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
