"""Byte-level BPE over a whole corpus, each distinct word encoded once.

Texts are dealt to blocks. Each block lists its distinct words; the lists meet in
a shuffle by word, where every word is encoded once for all blocks, and the ids go
back to the blocks. There each text's words are replaced by their ids in order.
Between tasks travel only the texts, once, and the distinct words of the blocks.

A word here is a run without white space and the space before it, or a piece of
white space; the tokenizer's own pattern splits it further and never crosses it.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcheck.llm.hashing import flat
from gridcheck.llm.workers import ship_library

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters with the Unicode property White_Space, as a character class.
_WHITE = "\t-\r \x85\xa0  -     　"
_WORD = re.compile(f" ?[^{_WHITE}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")
BLOCK_BYTES = 16 << 20
BLOCKS_PER_PART = 4  # text blocks for each part of the distinct words
_PORTION = 2 << 20  # bytes of text whose words a task holds as Python objects
_END = b"\xff"  # occurs in no UTF-8 text


def read_ranks(lines: list[str]) -> dict[bytes, int]:
    """Ranks from the lines of a rank file: a token in base 64, a space, its id."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def load_ranks(file: str) -> dict[bytes, int]:
    with open(file) as lines:
        return read_ranks(lines.readlines())


_ENCODINGS: dict[tuple[str, str], tiktoken.Encoding] = {}


def _encoding(file: str, pattern: str) -> tiktoken.Encoding:
    """One encoding per Python worker, kept from task to task."""
    if (file, pattern) not in _ENCODINGS:
        _ENCODINGS[file, pattern] = tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=load_ranks(file), special_tokens={}
        )
    return _ENCODINGS[file, pattern]


def _portions(texts: pa.ChunkedArray) -> Iterator[pa.Array]:
    """Some texts at a time, so that only their words become Python objects."""
    for chunk in texts.chunks:
        ends = np.cumsum(np.diff(flat(chunk)[1]))
        cuts = np.flatnonzero(np.diff(ends // _PORTION)) + 1
        for at, end in pairwise([0, *cuts.tolist(), len(chunk)]):
            yield chunk.slice(at, end - at)


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, and how many each text has."""
    found = [_WORD.findall(text.as_py()) for text in texts]
    return pa.array(list(chain.from_iterable(found)), pa.string()), np.array([len(x) for x in found], np.int64)


def _distinct(texts: pa.ChunkedArray) -> pa.Array:
    """The distinct words of a block in a fixed order."""
    found = [pc.unique(_words(some)[0]) for some in _portions(texts)]
    words = pc.unique(pa.concat_arrays([pa.array([], pa.string()), *found]))
    return words.take(pc.sort_indices(words))


def _deal(words: pa.Array, parts: int) -> list[np.ndarray]:
    """Deals words to parts by checksum: the places of each part's words, in ascending order."""
    data, offsets = flat(words)
    sums = (zlib.crc32(data[a:b]) % parts for a, b in pairwise(offsets.tolist()))
    part = np.fromiter(sums, np.int64, len(words))
    order = np.argsort(part, kind="stable")
    return np.split(order, np.searchsorted(part[order], np.arange(1, parts)))


def encode(
    documents: DataFrame, ranks_file: str, pattern: str = PATTERN, key: str = "doc_id", text: str = "text", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Returns ``key`` and ``ids``, the ids of each whole text as little-endian unsigned 32-bit integers.

    A null text counts as empty and has no ids. Every row gives one row, also where
    keys repeat or are null. ``ranks_file`` must be readable on every worker.
    """
    ship_library(documents.sparkSession)
    rows = documents.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    parts = -(-blocks // BLOCKS_PER_PART)
    block = F.pmod(F.xxhash64(F.coalesce(F.col(key).cast("string"), F.col("text"))), F.lit(blocks)).cast("int")
    dealt = rows.withColumn("block", block).repartition(blocks, "block")

    def list_words(table: pa.Table) -> pa.Table:
        words = _distinct(table["text"])
        lists = [words.take(pa.array(x)).cast(pa.binary()) for x in _deal(words, parts)]
        return pa.table(
            {
                "block": pa.array([table["block"][0].as_py()] * parts, pa.int32()),
                "part": pa.array(range(parts), pa.int32()),
                "words": pa.array([zlib.compress(_END.join(x.to_pylist()), 6) if len(x) else None for x in lists], pa.binary()),
            }
        )

    def encode_words(table: pa.Table) -> pa.Table:
        encoding, known, out = _encoding(ranks_file, pattern), {}, []
        for packed in table["words"]:
            words = zlib.decompress(packed.as_py()).split(_END)
            for word in words:
                if word not in known:
                    known[word] = np.array(encoding.encode_ordinary(word.decode()), "<u4").tobytes()
            ids = [known[word] for word in words]
            counts = np.array([len(x) // 4 for x in ids], "<u4")
            width = np.frombuffer(b"".join(ids), "<u4")
            out.append(zlib.compress(np.concatenate([counts, width]).view(np.uint8).reshape(-1, 4).T.tobytes(), 6))
        return pa.table({"block": table["block"], "part": table["part"], "ids": pa.array(out, pa.binary())})

    def replace(texts: pa.Table, lists: pa.Table) -> pa.Table:
        words = _distinct(texts["text"])
        places, held, size = _deal(words, parts), [np.zeros(0, "<u4")], 0
        count, start = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        for part, packed in zip(lists["part"].to_pylist(), lists["ids"], strict=True):
            numbers = np.frombuffer(zlib.decompress(packed.as_py()), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()
            own = numbers[: len(places[part])].astype(np.int64)
            count[places[part]], start[places[part]] = own, size + np.cumsum(own) - own
            held.append(numbers[len(own) :])
            size += len(held[-1])
        ids, out = np.concatenate(held), []
        for some in _portions(texts["text"]):
            found, each = _words(some)
            at = pc.index_in(found, words).to_numpy()
            ends = np.cumsum(count[at])
            own = ids[np.repeat(start[at] - ends + count[at], count[at]) + np.arange(ends[-1] if len(ends) else 0)]
            offsets = 4 * np.append(0, ends)[np.append(0, np.cumsum(each))]
            out.append(pa.Array.from_buffers(pa.binary(), len(some), [None, pa.py_buffer(offsets.astype("<i4")), pa.py_buffer(own)]))
        return pa.table({key: texts[key], "ids": pa.chunked_array(out, pa.binary())})

    kind = documents.schema[key].dataType.simpleString()
    lists = dealt.groupBy("block").applyInArrow(list_words, "block int, part int, words binary")
    ids = lists.where("words is not null").groupBy("part").applyInArrow(encode_words, "block int, part int, ids binary")
    return dealt.groupBy("block").cogroup(ids.groupBy("block")).applyInArrow(replace, f"{key} {kind}, ids binary")


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Adds ``decoded``, the bytes that ``ids`` stand for, from the table of token bytes.

    The table has one row per token of the vocabulary, so each task holds it whole.
    """

    def look_up(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = [token for token, _ in sorted(load_ranks(ranks_file).items(), key=lambda x: x[1])]
        for ids in columns:
            texts = [b"".join([table[x] for x in np.frombuffer(own.as_buffer(), "<u4").tolist()]) for own in ids]
            yield pa.array(texts, pa.binary())

    ship_library(encoded.sparkSession)
    look_up.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return encoded.withColumn("decoded", F.arrow_udf(look_up, "binary")("ids"))
