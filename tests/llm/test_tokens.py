"""Token ids against the tokenizer libraries, round trips and packed sequences; the texts are made up for the tests."""

import os
import random

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from varloom.llm import byte_bpe, packing

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = [
    None, "", " ", "a  b", "a   b\n \n\n c ", "x\x1c y\x85z\xa0 w　q", "日本語のテキスト" * 30, "a" * 3001, "<|endoftext|> x", "I'll don't 'S 123abc !!!",
    "İSTANBUL ŒUVRE é é", "\x01 a\x01b", "word " * 9000, "same text", "same text",
]


def _table(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").selectExpr("*", "'clash' as ids", "1 as tokens")


def test_byte_bpe_equals_the_library_and_decodes_back(spark):
    ranks = byte_bpe.read_ranks(byte_bpe.default_ranks())
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(_table(spark))).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_packed_pieces_hold_every_id_once(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    rows = packing.pack(_table(spark)).toPandas()
    for doc_id, text in enumerate(TEXTS):
        pieces = rows[rows["doc_id"] == doc_id].sort_values("start")
        ids = np.frombuffer(b"".join(pieces["ids"]), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert pieces["start"].tolist() == [0, *np.cumsum(pieces["length"])[:-1]] and set(pieces["doc_tokens"]) == {len(ids)}
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *np.cumsum(sequence["length"])[:-1]] and sequence["length"].sum() <= packing.SEQUENCE
    assert packing.pack(_table(spark).limit(0)).count() == 0


def test_words_with_signs_are_no_new_words_to_the_encoder():
    pick = random.Random(3)
    with open(packing.default_tokenizer(), encoding="utf-8") as file:
        encoder = packing.Encoder(file.read())
    encoder.encode(pa.array([f"{word}{sign}" for word in ("one", "Two", "three", "été") for sign in (",", ".", "!", "?", ")", "%", "#", ";", "7", "42,")]))
    assert len(encoder.memo.keys) < 30
    library = Tokenizer.from_file(packing.default_tokenizer())
    library.encode_special_tokens = True
    texts = ["".join(pick.choices("aStREvelmd''',.7 8-_<|>\x01\x1f\x7fé\u0301\u0338²\n", k=40)) for _ in range(3_000)]
    ids, first = encoder.encode(pa.array(texts))
    for text, a, b in zip(texts, first[:-1], first[1:], strict=True):
        assert ids[a:b].tolist() == [*library.encode(text, add_special_tokens=False).ids, 2], repr(text)


def test_a_text_of_thirty_megabytes_comes_back_whole():
    text = "".join(f"Line {i} of a long text, é.\n" for i in range(1_000_000))
    codec = byte_bpe.Codec(byte_bpe.read_ranks(byte_bpe.default_ranks()))
    ids = codec.encode(pa.array(["short", text, None]))
    assert codec.decode(pa.array(ids, pa.binary())).to_pylist() == [b"short", text.encode(), b""]
