"""Alignment of the tokens that two tokenizers make of the same text.

The byte offsets at which a token of either tokenizer ends are two rising rows of
numbers per text. One state vector holds the current token pair of every text of a
batch. Each step moves all of them: where both tokens end together a link is noted
and the text is cut, otherwise the token that ends first is passed. Texts at their
end leave the vector. Long texts enter as several stretches that don't depend on
each other, so the number of steps is bounded.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcheck.llm.byte_bpe import PATTERN
from gridcheck.llm.workers import ship_library

BATCH_CHARACTERS = 2 << 20  # characters of text that are aligned together
STRETCH = 1024  # tokens that one place of the state vector passes at most
LINE = 50  # words that are encoded as one text
#: A space and the run up to the next space that follows a character other than
#: white space. Neither tokenizer has a token that crosses such a place.
_WORD = re.compile(r" \s*+(?:\S++[^\S ]*+(?:(?<=\s) \s*+)?+)*+")
_LOOSE = re.compile(r"\s(?: |\Z)")


class Vocabulary(NamedTuple):
    """A tokenizer that puts a space before a text, and the bytes of its tokens."""

    encode: Callable[[list[str]], list[int]]  # the ids of some texts in a row
    tokens: list[bytes]
    sizes: np.ndarray


def _vocabulary(encode: Callable[[list[str]], list[int]], tokens: list[bytes]) -> Vocabulary:
    return Vocabulary(encode, tokens, np.array([len(x) for x in tokens]))


def byte_level(file: str, pattern: str = PATTERN) -> Vocabulary:
    """A byte-level tokenizer file whose ids rise in the order of its merges; special strings are plain text."""
    with open(file, encoding="utf-8") as content:
        model = json.load(content)["model"]
    # Printable bytes stand for themselves, the others for the characters from 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [x for x in range(256) if x not in shown]
    byte = {chr(x): x for x in shown} | {chr(256 + k): x for k, x in enumerate(hidden)}
    ranks = {bytes(byte[x] for x in token): number for token, number in model["vocab"].items()}
    pairs = [x.split(" ") if isinstance(x, str) else x for x in model["merges"]]
    made = [model["vocab"][a + b] for a, b in pairs]
    if made != sorted(made) or len(made) + 256 != len(ranks):
        raise ValueError("the ids must rise in the order of the merges")
    encoding = tiktoken.Encoding("aligned", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    tokens = [token for token, _ in sorted(ranks.items(), key=lambda x: x[1])]
    return _vocabulary(lambda texts: encoding.encode_ordinary("".join([" " + x for x in texts])), tokens)


def pieces(file: str) -> Vocabulary:
    """A piece model of the sentencepiece library that itself puts a space before a text."""
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    names = [model.id_to_piece(x) for x in range(model.get_piece_size())]
    tokens = [
        bytes([int(name[3:5], 16)]) if model.is_byte(x) else name.replace("\u2581", " ").encode()
        for x, name in enumerate(names)
    ]
    # The library gives an empty text no tokens, though a space stands before it.
    space = [model.piece_to_id("\u2581")]

    def encode(texts: list[str]) -> list[int]:
        found = model.encode(texts, num_threads=1)
        return [x for text, ids in zip(texts, found, strict=True) for x in (ids if text else space)]

    return _vocabulary(encode, tokens)


def cut_words(text: str) -> list[str]:
    """The words that a text consists of, joined by spaces; other white space stays inside."""
    return [x[1:] for x in _WORD.findall(" " + text)] if _LOOSE.search(" " + text) else text.split(" ")


class Encoded(NamedTuple):
    """Ids of some words one after the other, and where each word begins and ends."""

    ids: np.ndarray
    starts: np.ndarray
    wrong: np.ndarray  # words whose tokens have other bytes than the word


def encode_words(words: list[str], vocabulary: Vocabulary) -> Encoded:
    """Encodes distinct words in one go; the bytes of the tokens tell where each word ends.

    Where the bytes differ, or white space at the end of a word would join the next
    space, the words are encoded one by one.
    """
    text = " ".join(words)
    lines = [" ".join(words[at : at + LINE]) for at in range(0, len(words), LINE)]
    ids = np.array(vocabulary.encode(lines), np.int32)
    if not re.search(r"\s(?: |\Z)", text) and b"".join([vocabulary.tokens[x] for x in ids]) == (" " + text).encode():
        ends = np.cumsum([len(word.encode()) + 1 for word in words])
        starts = np.append(0, np.searchsorted(np.cumsum(vocabulary.sizes[ids]), ends) + 1)
        return Encoded(ids, starts, np.zeros(len(words), bool))
    found = [vocabulary.encode([word]) for word in words]
    wrong = [b"".join([vocabulary.tokens[x] for x in own]) != (" " + w).encode() for w, own in zip(words, found, strict=True)]
    starts = np.append(0, np.cumsum([len(own) for own in found], dtype=np.int64))
    return Encoded(np.array([x for own in found for x in own], np.int32), starts, np.array(wrong, bool))


def _join(first: Encoded, second: Encoded) -> Encoded:
    starts = np.append(first.starts, second.starts[1:] + first.starts[-1])
    return Encoded(np.append(first.ids, second.ids), starts, np.append(first.wrong, second.wrong))


def _ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of runs that begin at ``starts`` and have ``sizes`` places."""
    before = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(starts - before, sizes)


def lockstep(a_ends: np.ndarray, b_ends: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions of tokens that end together, in order.

    Both inputs rise, and each text's last tokens end together. ``texts`` has the
    position in ``a_ends`` at which each text begins.
    """
    begin = np.union1d(texts, np.arange(0, len(a_ends), STRETCH))
    begin = begin[begin < len(a_ends)]
    a, a_stop = begin, np.append(begin[1:], len(a_ends))
    before = np.where(begin > 0, a_ends[begin - 1], 0)
    b = np.searchsorted(b_ends, before, side="right")
    links = []
    while len(a):
        a_end, b_end = a_ends[a], b_ends[b]
        together = a_end == b_end
        links.append(np.stack([a[together], b[together]]))
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        going = (a < a_stop) & (b < len(b_ends))
        if not going.all():
            a, b, a_stop = a[going], b[going], a_stop[going]
    left, right = np.concatenate(links, axis=1) if links else np.zeros((2, 0), np.int64)
    order = np.argsort(left, kind="stable")
    return left[order], right[order]


class Aligned(NamedTuple):
    """Tokens of some texts under two tokenizers (A first) and the groups that they form.

    All lists of the texts lie one after the other; ``token_starts`` and
    ``group_starts`` tell where each text begins, with one entry more for the end.
    """

    ids: list[np.ndarray]
    token_starts: list[np.ndarray]
    sizes: list[np.ndarray]  # tokens in each group
    group_starts: np.ndarray


def align_texts(texts: list[str], vocabularies: list[Vocabulary]) -> Aligned:
    """Encodes each distinct word of the texts once and aligns the texts' tokens."""
    cut = [cut_words(text) if text else [] for text in texts]
    words = set().union(*cut)
    # Words that a tokenizer may change, or that end in white space, are kept apart.
    rare = {word for word in words if not word or "\u2581" in word or word[-1].isspace()}
    words, rare = list(words - rare), list(rare)
    number = {word: k for k, word in enumerate(words + rare)}
    own = np.fromiter(map(number.__getitem__, chain.from_iterable(cut)), np.int64)
    first = np.append(0, np.cumsum([len(part) for part in cut], dtype=np.int64))
    known = []
    for vocabulary in vocabularies:
        found = encode_words(words, vocabulary) if words else Encoded(np.zeros(0, np.int32), np.zeros(1, int), np.zeros(0, bool))
        for at in range(len(rare)):
            found = _join(found, encode_words(rare[at : at + 1], vocabulary))
        known.append(found)
    stays = np.repeat(_same_bytes(texts, own, first, known, vocabularies), np.diff(first))
    ids, starts, ends = [], [], []
    for found, vocabulary in zip(known, vocabularies, strict=True):
        sizes = np.diff(found.starts)[own] * stays
        ids.append(found.ids[_ragged(found.starts[own], sizes)])
        starts.append(np.append(0, np.cumsum(sizes))[first])
        ends.append(np.cumsum(vocabulary.sizes[ids[-1]]))
    links = lockstep(*ends, starts[0][:-1])
    groups = np.searchsorted(links[0], starts[0])
    return Aligned(ids, starts, [np.diff(x, prepend=-1) for x in links], groups)


def _same_bytes(
    texts: list[str], own: np.ndarray, first: np.ndarray, known: list[Encoded], vocabularies: list[Vocabulary]
) -> np.ndarray:
    """Which texts both tokenizers give back byte for byte."""
    same = np.ones(len(texts), bool)
    for found, vocabulary in zip(known, vocabularies, strict=True):
        for row in np.unique(np.searchsorted(first, np.flatnonzero(found.wrong[own]), side="right") - 1):
            words = own[first[row] : first[row + 1]]
            ids = found.ids[_ragged(found.starts[words], np.diff(found.starts)[words])]
            same[row] &= b"".join([vocabulary.tokens[x] for x in ids]) == (" " + texts[row]).encode()
    return same


_VOCABULARIES: dict[tuple[str, str], list[Vocabulary]] = {}


def _vocabularies(a_file: str, b_file: str) -> list[Vocabulary]:
    """One pair per Python worker, kept from task to task."""
    if (a_file, b_file) not in _VOCABULARIES:
        _VOCABULARIES[a_file, b_file] = [byte_level(a_file), pieces(b_file)]
    return _VOCABULARIES[a_file, b_file]


def _parts(column: pa.Array) -> Iterator[list[str]]:
    """Whole texts of about ``BATCH_CHARACTERS`` characters together."""
    part, held = [], 0
    for text in column:
        part.append(text.as_py() or "")
        held += len(part[-1])
        if held > BATCH_CHARACTERS:
            yield part
            part, held = [], 0
    if part:
        yield part


def _map_aligned(
    documents: DataFrame, files: tuple[str, str], key: str, text: str, schema: str, shape: Callable[[Aligned], list[pa.Array]]
) -> DataFrame:
    """Aligns all texts and returns ``key`` and what ``shape`` makes of each batch."""
    ship_library(documents.sparkSession)
    kind = documents.schema[key].dataType.simpleString()
    names = [key, *(column.split(" ")[0] for column in schema.split(", "))]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = _vocabularies(*files)
        for batch in batches:
            at = 0
            for texts in _parts(batch.column(1)):
                columns = shape(align_texts(texts, vocabularies))
                yield pa.record_batch([batch.column(0).slice(at, len(texts)), *columns], names)
                at += len(texts)

    return documents.select(key, text).mapInArrow(align, f"`{key}` {kind}, {schema}")


def align_tokens(documents: DataFrame, a_file: str, b_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The tokens of every whole text under two tokenizers, and the groups that they form.

    ``a_file`` is a byte-level tokenizer, ``b_file`` a piece model; both see the text
    with a space before it. Returns ``key``, the ids ``a_ids`` and ``b_ids``, and
    ``a_sizes`` and ``b_sizes``: how many tokens of either kind each group has. A group
    ends wherever tokens of both kinds end, so the last tokens of a group are linked.
    Texts that are null or empty, or that the ids of one tokenizer don't give back
    byte for byte, have no tokens. Every row gives one row, also where keys repeat or
    are null.
    """

    def shape(found: Aligned) -> list[pa.Array]:
        starts = [*found.token_starts, found.group_starts, found.group_starts]
        values = [*found.ids, *found.sizes]
        return [pa.ListArray.from_arrays(x.astype(np.int32), y.astype(np.int32)) for x, y in zip(starts, values, strict=True)]

    schema = "a_ids array<int>, b_ids array<int>, a_sizes array<int>, b_sizes array<int>"
    return _map_aligned(documents, (a_file, b_file), key, text, schema, shape)


def summarise_alignment(documents: DataFrame, a_file: str, b_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The alignment of :func:`align_tokens` in short, for statistics over all texts.

    Returns ``key``, ``n_a``, ``n_b``, ``n_groups``, ``groups_sha256`` and ``links``. The
    digest is that of the groups written as ``7,8|5;9|1,2``, and empty for a text
    without tokens. ``links`` holds one 64-bit integer per link: A id * 2^32 + B id.
    """

    def shape(found: Aligned) -> list[pa.Array]:
        last = [ids[np.cumsum(sizes) - 1].astype(np.int64) for ids, sizes in zip(found.ids, found.sizes, strict=True)]
        links, starts = (last[0] << 32 | last[1]).tobytes(), (found.group_starts * 8).tolist()
        written, ends = group_texts(found)
        return [
            *(pa.array(np.diff(x)) for x in (*found.token_starts, found.group_starts)),
            pa.array([hashlib.sha256(written[a : b - 1]).hexdigest() if b > a else "" for a, b in zip(ends, ends[1:])]),
            pa.array([links[a:b] for a, b in zip(starts, starts[1:])], pa.binary()),
        ]

    schema = "n_a long, n_b long, n_groups long, groups_sha256 string, links binary"
    return _map_aligned(documents, (a_file, b_file), key, text, schema, shape)


def group_texts(found: Aligned) -> tuple[memoryview, list[int]]:
    """All groups as ``a,a|b;a|b,b;`` in ASCII, and where each text's groups begin."""
    total = sum(len(ids) for ids in found.ids)
    ids, marks = np.empty(total, np.int32), np.full(total, ord(","), np.uint8)
    done = [np.append(0, np.cumsum(sizes)) for sizes in found.sizes]
    for side, mark in enumerate("|;"):
        others = done[1][:-1] if side == 0 else done[0][1:]
        place = np.arange(len(found.ids[side])) + np.repeat(others, found.sizes[side])
        ids[place] = found.ids[side]
        marks[place[done[side][1:] - 1]] = ord(mark)
    width = len(str(int(ids.max(initial=0))))
    digits = np.empty((total, width + 1), np.uint8)
    for k in range(width):
        digits[:, width - 1 - k] = ids // 10**k % 10 + 48
    digits[:, width] = marks
    shown = np.ones((total, width + 1), bool)
    for k in range(1, width):
        shown[:, width - 1 - k] = ids >= 10**k
    ends = np.append(0, np.cumsum(shown.sum(1)))
    return memoryview(digits[shown].tobytes()), ends[(done[0] + done[1])[found.group_starts]].tolist()


def _links(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All links of a binary column, and where each text's links begin and end."""
    sizes = np.array([len(x.as_buffer()) for x in column], np.int64)
    return np.frombuffer(b"".join([x.as_buffer() for x in column]), np.int64), np.append(0, np.cumsum(sizes // 8))


def count_links(summary: DataFrame) -> DataFrame:
    """Counts how often each pair of ids is linked in all texts; returns ``pair``, ``n`` and ``best``.

    ``best`` marks the pairs with the highest count of their B id, ties included.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, n = np.unique(_links(batch.column(0))[0], return_counts=True)
            yield pa.record_batch({"pair": pairs, "n": n})

    counts = summary.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    second = F.col("pair").bitwiseAND(F.lit(2**32 - 1))
    highest = counts.groupBy(second.alias("b")).agg(F.max("n").alias("highest"))
    return counts.withColumn("b", second).join(highest, "b").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))


def link_statistics(summary: DataFrame, counts: DataFrame) -> DataFrame:
    """Adds to a summary how usual each text's links are, in place of ``links``.

    ``n_links``, ``n_best`` (links that are the best of their B id) and ``count_sum``
    (the counts of all links added up). ``counts`` comes from :func:`count_links` and is
    sent to every task. It can't grow beyond what the vocabularies allow: tokens that
    end together end alike, so one of the two is an ending of the other, and a token
    has no more endings than bytes.
    """
    rows = counts.orderBy("pair").toArrow()
    table = summary.sparkSession.sparkContext.broadcast(tuple(rows[x].to_numpy() for x in ("pair", "n", "best")))

    def measure(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs, n, best = table.value
        for column in columns:
            linked, starts = _links(column)
            place = np.searchsorted(pairs, linked)
            totals = [np.append(0, np.cumsum(x[place], dtype=np.int64)) for x in (best, n)]
            sums = [np.diff(starts), *(x[starts[1:]] - x[starts[:-1]] for x in totals)]
            yield pa.StructArray.from_arrays([pa.array(x) for x in sums], ["n_links", "n_best", "count_sum"])

    measure.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    found = F.arrow_udf(measure, "n_links long, n_best long, count_sum long")("links")
    return summary.withColumn("links", found).select(*[x for x in summary.columns if x != "links"], "links.*")
