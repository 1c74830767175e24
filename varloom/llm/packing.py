"""Pack tokenized documents into training sequences along a Hilbert curve.

A document's token counts are projected to a few dimensions, and the direction
there gives its place on the curve, so documents of like wording stand next to
each other. Range partitions of the curve are then cut into sequences without
gaps; only the last sequence of a partition is not full.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from varloom.llm.hilbert import hilbert_keys
from varloom.llm.memo import Memo
from varloom.llm.storage import stored
from varloom.llm.words import split_words, text_slices

SEQUENCE = 4096
END_TOKEN = 2
DIMENSIONS, BITS = 4, 12
#: Tokens of one range partition: few enough to sort in memory, a thousand sequences to one that isn't full.
PARTITION_TOKENS = 4_000_000
REMEMBERED = 2_500_000
#: A control sign that stands between words which go through the tokenizer together.
MARK = "\x01"
#: What tokenizers of the CLIP family do to a text before they merge letters.
CLIP_STEPS = {
    "normalizer": {"type": "Sequence", "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
            {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
        ],
    },
}


def _clip_borders() -> np.ndarray:
    """Pairs of ASCII bytes between which a CLIP tokenizer always cuts: letters, signs and single digits stand apart."""
    kind = np.array([0 if i > 127 else 1 if chr(i).isalpha() else 2 if chr(i).isdigit() else 3 for i in range(256)])
    apart = (kind[:, None] != kind) | (kind == 2)
    apart[kind == 0], apart[:, kind == 0] = False, False
    # An apostrophe may belong to the letters after it, as in "it's".
    apart[ord("'"), kind == 1] = False
    return apart


class Encoder:
    """Token ids of whole texts; every distinct word goes through the tokenizer once.

    This suits tokenizers whose pieces never cross white space and drop it. For
    those of the CLIP family a word ends where letters, digits and signs meet,
    so a word with a comma behind it is no new one, and plain ASCII words, which
    the steps before the merges leave as they are, go to the merges directly.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        self.mark = self._ids(MARK)
        # A tokenizer that lower-cases by itself meets fewer different words this way.
        self.folds = self._ids("A") == self._ids("a")
        settings = json.loads(tokenizer)
        clip = all(settings[step] == wanted for step, wanted in CLIP_STEPS.items()) and all(token["special"] for token in settings["added_tokens"])
        self.apart = _clip_borders() if clip else None
        self.model = self.tokenizer.model if clip else None
        self.memo = Memo()
        self.axes = np.random.default_rng(5).standard_normal((self.tokenizer.get_vocab_size(), DIMENSIONS)).astype(np.float32)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Packed ids of each word. Many short calls of the whole tokenizer cost more than a long one, so marks part most words."""
        out: list[bytes] = [b""] * len(words)
        rest = range(len(words))
        if self.model:
            merge, rest = self.model.tokenize, []
            for i, word in enumerate(words):
                if word.isascii() and word.isprintable() and "'" not in word:
                    out[i] = array("I", [token.id for token in merge(word)]).tobytes()
                else:
                    rest.append(i)
        joined = [i for i in rest if len(self.mark) == 1 and MARK not in words[i]]
        for at in range(0, len(joined), 2_000):
            some = joined[at : at + 2_000]
            ids = np.array(self._ids(f" {MARK} ".join([words[i] for i in some])), "<u4")
            cut = np.append(np.flatnonzero(ids == self.mark[0]), len(ids)).tolist()
            packed, start = ids.tobytes(), 0
            for i, end in zip(some, cut, strict=True):
                out[i] = packed[4 * start : 4 * end]
                start = end + 1
        for i in set(rest).difference(joined):
            out[i] = np.array(self._ids(words[i]), "<u4").tobytes()
        return out

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, each with the end token, and where each text's start."""
        found = split_words(texts, fold_case=self.folds, apart=self.apart)
        which, keys = pd.factorize(found.hashes)
        first = np.zeros(len(keys), np.int64)
        first[which] = np.arange(len(which))
        if len(self.memo.keys) > REMEMBERED:
            self.memo = Memo()
        place, known = self.memo.find(keys)
        if not known.all():
            raw, new = found.data.tobytes(), first[~known]
            words = [raw[a:b].decode() for a, b in zip(found.start[new].tolist(), found.end[new].tolist(), strict=True)]
            self.memo.add(keys[~known], self._encode_words(words))
            place, known = self.memo.find(keys)
        ids, count = self.memo.gather(place[which])
        ends = np.append(0, np.cumsum(count))[found.first]
        return np.insert(ids, ends[1:], END_TOKEN), ends + np.arange(len(ends))

    def curve(self, ids: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Place on the Hilbert curve of each document; every document has at least its end token."""
        vectors = np.add.reduceat(self.axes[ids], first[:-1], axis=0, dtype=np.float64)
        vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
        return hilbert_keys(((vectors + 1) / 2 * (2**BITS - 1)).astype(np.int64), BITS)


_encoders: dict[int, Encoder] = {}


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def id_type(tokenizer_path: str | None = None) -> np.dtype:
    """The smallest little-endian type that holds the tokenizer's ids: they are stored and sorted in it."""
    return np.dtype("<u2" if Tokenizer.from_file(tokenizer_path or default_tokenizer()).get_vocab_size() <= 2**16 else "<u4")


def tokenize(documents: DataFrame, tokenizer_path: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, curve, tokens, ids) of every whole text, ids being packed as the type that :func:`id_type` names."""
    with open(tokenizer_path or default_tokenizer(), encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())
    kind = id_type(tokenizer_path)
    key = shared._jbroadcast.id()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _encoders:
            _encoders.clear()
            _encoders[key] = Encoder(shared.value)
        for part in text_slices(batches, "text", 4_000_000):
            ids, first = _encoders[key].encode(part["text"])
            packed, size = ids.astype(kind).tobytes(), kind.itemsize
            rows = [packed[size * a : size * b] for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(_encoders[key].curve(ids, first)), pa.array(np.diff(first)), pa.array(rows, pa.binary())], ["id", "curve", "tokens", "ids"])

    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    return texts.mapInArrow(run, "id bigint, curve bigint, tokens bigint, ids binary")


def _fill(batches: Iterator[pa.RecordBatch], kind: np.dtype) -> Iterator[pa.RecordBatch]:
    """Cut one partition's documents, in their order, at every multiple of the sequence length."""
    base, at = TaskContext.get().partitionId() << 32, 0
    names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    for part in text_slices(batches, "ids", 8_000_000):
        rows, starts, lengths, pieces, places = [], [], [], [], []
        for i, packed in enumerate(part["ids"]):
            packed, start = np.frombuffer(packed.as_py(), kind).astype("<u4"), 0
            while start < len(packed):
                length = min(SEQUENCE - at % SEQUENCE, len(packed) - start)
                rows.append(i)
                starts.append(start)
                lengths.append(length)
                pieces.append(packed[start : start + length].tobytes())
                places.append(at)
                start, at = start + length, at + length
        place, row = np.array(places, np.int64), pa.array(rows, pa.int64())
        columns = [part["id"].take(row), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(pieces, pa.binary()), part["tokens"].take(row), pa.array(base + place // SEQUENCE), pa.array(place % SEQUENCE)]
        yield pa.RecordBatch.from_arrays(columns, names)


def pack(documents: DataFrame, tokenizer_path: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece of a document: its token ids, where it starts there, and its sequence and offset.

    ``ids`` are packed little-endian unsigned 32-bit integers.
    Each document's ids end with the end token, so null and empty texts give
    one token. A document is cut only where a sequence ends. Repeated rows are
    packed as documents of their own; other columns are not read.
    """
    tokens = stored(tokenize(documents, tokenizer_path, id_column, text_column), "zstd")
    total = tokens.agg(F.sum("tokens")).first()[0] or 0
    # Equal documents share a place on the curve; their ids let Spark deal them over several partitions.
    ordered = tokens.repartitionByRange(ceil((total + 1) / PARTITION_TOKENS), "curve", "id").sortWithinPartitions("curve", "id")
    kind = id_type(tokenizer_path)
    schema = "id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    return ordered.select("id", "tokens", "ids").mapInArrow(lambda batches: _fill(batches, kind), schema).withColumnRenamed("id", id_column)


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents with a checksum of their ids."""
    pieces = pack(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
