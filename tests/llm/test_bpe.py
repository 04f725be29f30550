"""BPE ids against the tokenizers library, and decoding back to the text."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F
from tokenizers import Tokenizer as Library

from rollfeat.llm import bpe
from rollfeat.sources.tables import read_table


def _texts():
    """Made-up texts with odd white space, long runs, several scripts and the vocabulary's own special token."""
    rng = random.Random(9)
    parts = ["the ", "isn't", " we'LL", "\n\n ", "  ", "\t", "é", "ñandú ", "日本語", "😀", "12345", "!!!", "<|endoftext|>", "<|endof",
             " ", " ", "abcabcabc", "ſ", "\r\n", "á", "०१", "Ⅷ", "\x00", "\x1c", "\x85"]
    texts = ["".join(rng.choices(parts, k=rng.choice([1, 5, 60]))) for _ in range(400)]
    return texts + ["", "x" * 30_000, "".join(rng.choices("abcdeghiornst", k=20_000)), " " * 5000 + "a"]


def test_ids_equal_the_library(spark):
    library = Library.from_file(bpe.tokenizer_path())
    texts = _texts()
    docs = spark.createDataFrame([*enumerate(texts), (len(texts), None)], "doc_id long, text string")
    tokenizer = bpe.Tokenizer(spark, bpe.tokenizer_path())
    encoded = bpe.encode_documents(docs, tokenizer).withColumn("back", tokenizer.decode(F.col("token_ids")))
    rows = sorted(encoded.collect())
    assert [r.token_ids for r in rows] == [library.encode(t, add_special_tokens=False).ids for t in texts] + [[]]
    assert [r.back for r in rows] == [*texts, ""]


def test_digests_of_stored_documents(spark, small_dir):
    library = Library.from_file(bpe.tokenizer_path())
    texts = {r.doc_id: r.text for r in read_table(spark, small_dir, "documents").collect()}
    rows = bpe.token_digests_job(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_invalid_bytes_decode_as_the_library_does(spark):
    library = Library.from_file(bpe.tokenizer_path())
    ids = [library.encode("日本😀é", add_special_tokens=False).ids[k:] for k in range(1, 6)]
    frame = spark.createDataFrame([(x,) for x in ids], "ids array<int>")
    decode = bpe.Tokenizer(spark, bpe.tokenizer_path()).decode
    assert [r[0] for r in frame.select(decode(F.col("ids"))).collect()] == [library.decode(x) for x in ids]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.token_digests(docs, bpe.Tokenizer(spark, bpe.tokenizer_path())).collect() == []
