"""Token ids in raw binary shards with a minimal perfect hash index per shard.

A shard is one file::

    header    64 digits: documents, ids, bytes of the index (20 each), bytes per id (4)
    payload   the ids of all documents in key order, little-endian, nothing between them
    index     the hash index (below)
    end mark  8 bytes

The payload can be memory-mapped as one array for training. The index finds a
document by its key in constant time: levels of bit maps give each key its own
slot, and the slot holds the key's 64-bit fingerprint, the start of the document
in the payload and its number of ids. The fingerprint is a one-to-one scrambling
of the key, so foreign keys are always recognised and a full scan can list the
keys.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcheck.llm.blobs import read_blobs, write_blobs
from gridcheck.llm.hashing import mix, unmix
from gridcheck.llm.workers import ship_library

END_MARK = "IDSHARD1"
HEADER = 64
SHARD_TEXT_BYTES = 24 << 20
_SLOT = np.dtype([("print", "<u8"), ("start", "<i8"), ("count", "<i8")])


def _place(prints: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(prints + np.uint64(level)) % np.uint64(size)).astype(np.int64)


def build_index(keys: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> bytes:
    """Index bytes: number of levels, their sizes, bit maps, then the slots.

    On each level a key that no other key collides with takes its bit; the rest
    go on to the next level. A key's slot is the number of set bits before its
    own. Of a repeated key the first document is indexed, and the others are
    listed after the slots, where a full scan finds them.
    """
    prints = mix(keys.astype(np.uint64))
    _, first = np.unique(prints, return_index=True)
    again = np.setdiff1d(np.arange(len(prints)), first)
    left, order, sizes, maps = np.sort(first), [], [], []
    while len(left):
        size = 2 * len(left) + 64
        place = _place(prints[left], len(sizes), size)
        alone = np.bincount(place, minlength=size) == 1
        own = alone[place]
        order.append(left[own][np.argsort(place[own])])
        sizes.append(size)
        maps.append(np.packbits(alone, bitorder="little").tobytes())
        left = left[~own]
    rows = np.concatenate([*order, again]).astype(np.int64)
    slots = np.empty(len(rows), _SLOT)
    slots["print"], slots["start"], slots["count"] = prints[rows], starts[rows], counts[rows]
    return np.array([len(sizes), *sizes], "<i8").tobytes() + b"".join(maps) + slots.tobytes()


def open_shard(content: bytes) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """A shard's ids, its slots, and the bit maps of its levels."""
    _, ids, index, width = (int(content[a:b]) for a, b in ((0, 20), (20, 40), (40, 60), (60, 64)))
    payload = np.frombuffer(content, f"<u{width}", ids, HEADER)
    at = HEADER + ids * width
    end = at + index
    levels = int(np.frombuffer(content, "<i8", 1, at)[0])
    sizes = np.frombuffer(content, "<i8", levels, at + 8)
    at += 8 + 8 * levels
    maps = []
    for size in sizes:
        raw = np.frombuffer(content, np.uint8, (size + 7) // 8, at)
        maps.append(np.unpackbits(raw, bitorder="little")[:size].astype(bool))
        at += len(raw)
    return payload, np.frombuffer(content, _SLOT, (end - at) // _SLOT.itemsize, at), maps


def find(keys: np.ndarray, slots: np.ndarray, maps: list[np.ndarray]) -> np.ndarray:
    """The slot of each key, or -1 for keys that the shard does not hold."""
    prints = mix(keys.astype(np.uint64))
    found, left, before = np.full(len(keys), -1), np.arange(len(keys)), 0
    for level, bits in enumerate(maps):
        place = _place(prints[left], level, len(bits))
        hit = bits[place]
        found[left[hit]] = before + np.cumsum(bits)[place[hit]] - 1
        before += int(bits.sum())
        left = left[~hit]
    wrong = slots["print"][found] != prints if len(slots) else np.ones(len(keys), bool)
    found[wrong] = -1
    return found


class WordEncoder:
    """Encodes texts with a lower-casing tokenizer that works word by word.

    The tokenizer must drop white space and split letters from punctuation. A
    text's ids are then those of its words in a row, so each distinct word is
    encoded once and then looked up. Texts are cut at spaces and line feeds only,
    and a mark after the letters of a word is cut off; the tokenizer itself deals
    with anything else in a word.
    """

    LIMIT = 1_000_000

    def __init__(self, file: str, width: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.kind = Tokenizer.from_file(file), f"<u{width}"
        self.known: dict[str, bytes] = {"": b""}

    @staticmethod
    def parts(word: str) -> tuple[str, ...]:
        word = word.lower() if word.isascii() else word
        if word[-1] in ".,;:!?|" and word[:-1].lower().isalpha() and max(word) < "\u0250":
            return word[:-1], word[-1]
        return (word,)

    def learn(self, new: set[str]) -> None:
        parts = {word: self.parts(word) for word in new}
        roots = list({part for own in parts.values() for part in own}.difference(self.known))
        for at in range(0, len(roots), 10_000):
            some = roots[at : at + 10_000]
            for root, got in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False), strict=True):
                self.known[root] = np.array(got.ids, self.kind).tobytes()
        self.known.update({word: b"".join([self.known[part] for part in own]) for word, own in parts.items()})

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        cut = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self.known) > self.LIMIT:
            self.known = {"": b""}
        self.learn(set().union(*cut).difference(self.known))
        known = self.known
        return [b"".join([known[word] for word in parts]) for parts in cut]


_ENCODERS: dict[tuple, WordEncoder] = {}


def _encoder(file: str, width: int) -> WordEncoder:
    """One encoder per Python worker, kept from task to task."""
    if (file, width) not in _ENCODERS:
        _ENCODERS[file, width] = WordEncoder(file, width)
    return _ENCODERS[file, width]


def write_token_shards(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
    id_bytes: int = 2,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> None:
    """Encodes every whole text and writes the ids as shards in ascending key order.

    ``end_id`` closes each document; a null or empty text has that id alone. Rows
    without a key are left out, as nothing could find them. Rows that repeat a key
    are all stored. ``id_bytes`` must be 4 for vocabularies beyond 65,536.
    """
    ship_library(documents.sparkSession)
    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).where("key is not null")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    end = end_id.to_bytes(id_bytes, "little")

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, payload = [], [], []
        encoder = _encoder(tokenizer_file, id_bytes)
        for batch in batches:
            keys.append(batch.column(0).to_numpy())
            for at in range(0, len(batch), 500):
                texts = batch.column(1).slice(at, 500).fill_null("").to_pylist()
                ids = [x + end for x in encoder.encode(texts)]
                counts += [len(x) // id_bytes for x in ids]
                payload.append(b"".join(ids))
        if not counts:
            return
        count = np.array(counts, np.int64)
        index = build_index(np.concatenate(keys), np.cumsum(count) - count, count)
        header = b"%020d%020d%020d%04d" % (len(count), count.sum(), len(index), id_bytes)
        yield pa.record_batch({"blob": pa.array([b"".join([header, *payload, index])], pa.binary())})

    ordered = rows.repartitionByRange(max(1, -(-size // shard_text_bytes)), "key").sortWithinPartitions("key")
    write_blobs(ordered.mapInArrow(shard, "blob binary"), path, END_MARK)


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document through the index of its shard.

    Returns ``doc_id``, ``start`` (ids of all documents before it, over all
    shards), ``n_tokens``, ``ids_crc32`` (of the ids as unsigned 32-bit integers)
    and ``shard``. Shards are numbered by the names Spark gives the files of a
    sorted write.
    """
    ship_library(spark)
    shard = F.regexp_extract("path", r"part-(\d+)", 1).cast("int").alias("shard")
    files = read_blobs(spark, path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    sizes = files.select(shard, F.expr("cast(cast(substring(content, 21, 20) as string) as bigint)").alias("ids"))
    sizes = sizes.select("shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                payload, slots, maps = open_shard(content.as_buffer())
                keys = unmix(slots["print"])
                known = np.unique(find(keys, slots, maps))
                extra = np.setdiff1d(np.arange(len(slots)), known)
                own = slots[np.concatenate([known, extra])]
                ids = payload.astype("<u4")
                yield pa.record_batch(
                    {
                        "doc_id": unmix(own["print"]).astype(np.int64),
                        "local": own["start"],
                        "n_tokens": own["count"],
                        "ids_crc32": np.array([zlib.crc32(ids[a : a + n]) for _, a, n in own.tolist()], np.int64),
                        "shard": np.full(len(own), number, np.int32),
                    }
                )

    kind = "doc_id long, local long, n_tokens long, ids_crc32 long, shard int"
    found = files.select(shard, "content").mapInArrow(documents, kind)
    start = (F.col("before") + F.col("local")).alias("start")
    return found.join(sizes, "shard").select("doc_id", start, "n_tokens", "ids_crc32", "shard")


def token_shards(spark: SparkSession, documents: DataFrame, path: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Writes the shards and returns what a reader gets back from them."""
    write_token_shards(documents, path, tokenizer_file, end_id)
    return read_token_shards(spark, path)


def read_payload(content: bytes, keys: np.ndarray) -> list[np.ndarray | None]:
    """The ids of single documents by key; None for keys that the shard does not hold."""
    payload, slots, maps = open_shard(content)
    rows = find(keys, slots, maps)
    return [payload[slots["start"][r] : slots["start"][r] + slots["count"][r]] if r >= 0 else None for r in rows]

