"""Byte-level BPE encoding and decoding with a published tokenizer file.

A text is cut into pieces (words with their leading space, numbers, punctuation, white space) and
each piece's bytes are merged pair by pair, always the leftmost pair of lowest rank. The ranks of
all adjacent pairs stand in a segment tree whose root names the next merge; a merge changes three
leaves, so a piece of n bytes takes O(n log n) steps however long it is. A task keeps the words it
has met, as most recur.

The tokenizer file is read once where the job starts and sent to the tasks; its size does not depend
on the data.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollfeat.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
#: The split pattern of byte-level BPE vocabularies.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: No piece crosses from a run of other characters into white space, so a text falls into chunks first.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNKS = f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
#: Chunks and pieces a task remembers, and the longest of them in characters; others are merged each time.
REMEMBERED = 500_000
REMEMBERED_LENGTH = 64
#: Token ids that are decoded at a time; a longer text is decoded by itself.
DECODED_AT_ONCE = 1 << 18

_NO_MERGE = 1 << 62


def _byte_names() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    own = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Token ids, merge ranks and added tokens of a byte-level BPE tokenizer file."""

    def __init__(self, text: str):
        content = json.loads(text)
        names, vocab = _byte_names(), content["model"]["vocab"]
        self.byte_ids = [0] * 256
        for name, byte in names.items():
            self.byte_ids[byte] = vocab[name]
        token_bytes = {i: bytes(names[c] for c in token) for token, i in vocab.items()}
        #: (left id, right id) -> (rank, merged id)
        self.merges = {}
        for rank, pair in enumerate(content["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[vocab[left], vocab[right]] = (rank, vocab[left + right])
        self.added = {t["content"]: t["id"] for t in content["added_tokens"]}
        token_bytes |= {i: token.encode() for token, i in self.added.items()}
        #: All tokens' bytes one after another by id, and where each token starts, with the end last.
        in_order = [token_bytes.get(i, b"") for i in range(max(token_bytes) + 1)]
        self.token_data = np.frombuffer(b"".join(in_order), np.uint8)
        self.token_starts = np.cumsum([0, *map(len, in_order)], dtype=np.int32)


def merge_piece(ids: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Merge adjacent ids, the leftmost pair of lowest rank first, until no pair can be merged."""
    n = len(ids)
    size = 1 << (n - 1).bit_length()
    # A leaf holds its pair's rank and place in one number, so the least is also the leftmost.
    tree = [_NO_MERGE] * (2 * size)
    for i in range(n - 1):
        if found := merges.get((ids[i], ids[i + 1])):
            tree[size + i] = found[0] * n + i
    for node in range(size - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def set_leaf(i: int, value: int) -> None:
        node = size + i
        tree[node] = value
        while node > 1:
            node >>= 1
            least = min(tree[2 * node], tree[2 * node + 1])
            if tree[node] == least:
                break
            tree[node] = least

    ids = list(ids)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    while tree[1] != _NO_MERGE:
        i = tree[1] % n
        gone = after[i]
        ids[i] = merges[ids[i], ids[gone]][1]
        ids[gone] = -1
        after[i] = after[gone]
        set_leaf(gone, _NO_MERGE)
        if after[i] < n:
            before[after[i]] = i
            found = merges.get((ids[i], ids[after[i]]))
            set_leaf(i, found[0] * n + i if found else _NO_MERGE)
        else:
            set_leaf(i, _NO_MERGE)
        if before[i] >= 0:
            found = merges.get((ids[before[i]], ids[i]))
            set_leaf(before[i], found[0] * n + before[i] if found else _NO_MERGE)
    return [i for i in ids if i >= 0]


class Remembered(dict):
    """A bounded memory of what ``make`` returns for a string."""

    def __init__(self, make: Callable[[str], bytes]):
        super().__init__()
        self.make = make

    def __missing__(self, key: str) -> bytes:
        value = self.make(key)
        if len(key) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = value
        return value


class Encoder:
    """Encodes texts to token ids, as 32-bit numbers in bytes."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        chunks, pieces = re.compile(CHUNKS).findall, regex.compile(PIECES).findall
        of_piece = Remembered(self._merge).__getitem__
        of_chunk = Remembered(lambda chunk: b"".join(map(of_piece, pieces(chunk)))).__getitem__
        self.plain = lambda text: b"".join(map(of_chunk, chunks(text)))
        added = sorted(vocabulary.added, key=len, reverse=True)
        self.split = re.compile("(" + "|".join(map(re.escape, added)) + ")").split if added else lambda text: [text]

    def _merge(self, piece: str) -> bytes:
        ids = [self.vocabulary.byte_ids[b] for b in piece.encode()]
        return np.array(merge_piece(ids, self.vocabulary.merges), np.int32).tobytes()

    def encode(self, text: str) -> bytes:
        return b"".join(np.int32(self.vocabulary.added[part]).tobytes() if i % 2 else self.plain(part)
                        for i, part in enumerate(self.split(text)))


def decode_lists(vocabulary: Vocabulary, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The texts of lists of ids that stand one after another, list k from ``offsets[k]`` to ``offsets[k + 1]``."""
    starts = vocabulary.token_starts
    lengths = starts[ids + 1] - starts[ids]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    # Where each byte of the texts stands among the tokens' bytes.
    places = np.repeat(starts[ids] - ends[:-1], lengths) + np.arange(ends[-1])
    data = pa.py_buffer(vocabulary.token_data[places])
    texts = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(ends[offsets].astype(np.int32)), data])
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())


class Tokenizer:
    """Column functions for one tokenizer file."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as file:
            self._vocabulary = spark.sparkContext.broadcast(Vocabulary(file.read()))

    def _per_task(self, make: Callable) -> Callable:
        """``make(vocabulary)``, made once per task when first needed."""
        vocabulary, made = self._vocabulary, []

        def get():
            if not made:
                made.append(make(vocabulary.value))
            return made[0]
        return get

    def encode(self, text: Column) -> Column:
        """Token ids of each text; no ids for a null text. Added tokens in a text count as such."""
        encoder = self._per_task(Encoder)

        def run(texts: pa.Array) -> pa.Array:
            ids, offsets = bytearray(), [0]
            for one in texts:
                ids += encoder().encode(one.as_py() or "")
                offsets.append(len(ids) // 4)
            return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))
        # Spark would otherwise encode each text anew for every expression that uses its ids.
        return F.arrow_udf(run, T.ArrayType(T.IntegerType())).asNondeterministic()(text)

    def decode(self, ids: Column) -> Column:
        """The text of each list of ids; bytes that are not UTF-8 become replacement characters."""
        def run(lists: pa.Array) -> pa.Array:
            values, offsets = lists.values.to_numpy(), lists.offsets.to_numpy()
            done, first = [], 0
            while first < len(lists):
                last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + DECODED_AT_ONCE, "right")) - 1)
                done.append(decode_lists(self._vocabulary.value, values[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]))
                first = last
            return pa.concat_arrays(done) if done else pa.array([], pa.string())
        return F.arrow_udf(run, T.StringType())(ids)


def encode_documents(docs: DataFrame, tokenizer: Tokenizer, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """The documents with their token ids in column ``ids``, which replaces one of that name."""
    return docs.withColumn(ids, tokenizer.encode(F.col(text)))


def tokenizer_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def token_digests(docs: DataFrame, tokenizer: Tokenizer, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: how many tokens it has, a digest of their ids, and one of the text they decode to."""
    encoded = encode_documents(docs.select(F.col(doc_id), F.col(text).alias("text")), tokenizer, "text").drop("text")
    decoded = encoded.withColumn("decoded", tokenizer.decode(F.col("token_ids")))
    return decoded.select(
        doc_id, F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_digests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token digests of the documents table."""
    return token_digests(read_table(spark, data_dir, "documents"), Tokenizer(spark, tokenizer_path()))
