"""Token alignment, token counts and hard negatives against plain versions. All rows are made up for the tests."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcheck.llm import hard_negatives, token_alignment, token_counts

FOLDER = os.environ.get("TOKENIZER_DIR", "")
WORD_FILE, BYTE_FILE, PIECE_FILE = (os.path.join(FOLDER, x) for x in ("word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"))
KIND = "doc_id long, text string, n_tokens string, links int"
ODD = [
    None, "", " ", "a ", "\n", "a \r\n b;\r", "x" * 3000, "aaaaaaa aaa", "don't STOP'S 12 ½", "İ. ΑΣ ΣΑΣ", "a▁b", "\x1c\x00 z",
    "<|endoftext|>x<|startoftext|> <|endoftext |>", "Same text", "Same text", "é é 　\xa0 ﬁ", "word " * 4000,
]


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(3)
    pool = "aeinrst'.,;İßσ́  \n\t\r<|>01é中\U0001f600▁}"
    return ODD + ["".join(pick.choices(pool, k=pick.randint(1, 60))) for _ in range(300)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(k if k else None, text, "clash", 1) for k, text in enumerate(texts)], KIND).repartition(3)


def test_token_counts_equal_the_library(documents, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(WORD_FILE)
    want = [len(library.encode(text or "", add_special_tokens=False).ids) for text in texts]
    found = token_counts.with_token_counts(documents, WORD_FILE, limit=100)
    assert found.columns == ["doc_id", "text", "n_tokens", "links", "n_bytes", "over_limit"]
    for row in found.collect():
        count = want[row.doc_id or 0]
        assert (row.n_tokens, row.n_bytes, row.over_limit) == (count, len((row.text or "").encode()), count > 100)


def test_pairs_must_be_ranked_after_their_parts():
    ids = {"a": 0, "b": 1, "ab": 2, "aba": 3}
    with pytest.raises(ValueError):
        token_counts.Merges(ids, [["ab", "a"], ["a", "b"]])
    merges = token_counts.Merges(ids, [["a", "b"], ["ab", "a"]])
    assert token_counts.surviving_symbols(np.array([0, 1, 0, 1, 0, 1]), np.array([5, 1]), merges).tolist() == [2, 1]


def _aligned(texts):
    """Each text's ids and group sizes from whole texts and sets of byte offsets."""
    import sentencepiece
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(BYTE_FILE)
    library.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=PIECE_FILE)
    tokens = [token_alignment.byte_level(BYTE_FILE).tokens, token_alignment.pieces(PIECE_FILE).tokens]
    for text in texts:
        ids = [library.encode(" " + text, add_special_tokens=False).ids, model.encode(text)] if text else [[], []]
        if not text or any(b"".join(own[x] for x in i) != (" " + text).encode() for own, i in zip(tokens, ids)):
            yield [[], [], [], []]
            continue
        ends = [np.cumsum([len(own[x]) for x in i]) for own, i in zip(tokens, ids)]
        both = np.intersect1d(*ends)
        yield [*ids, *(np.diff(np.searchsorted(x, both) + 1, prepend=0).tolist() for x in ends)]


def test_alignment_equals_shared_offsets(documents, texts):
    want = list(_aligned(texts))
    for row in token_alignment.align_tokens(documents, BYTE_FILE, PIECE_FILE).collect():
        assert list(row[1:]) == want[row.doc_id or 0], texts[row.doc_id or 0]


def test_link_statistics_count_over_all_texts(spark, documents, texts):
    import collections
    import hashlib

    want = list(_aligned(texts))
    links, groups = [], []
    for a, b, a_sizes, b_sizes in want:
        a_end, b_end = np.cumsum(a_sizes, dtype=int), np.cumsum(b_sizes, dtype=int)
        links.append([(a[i - 1], b[j - 1]) for i, j in zip(a_end, b_end)])
        show = lambda ids, end, size: ",".join(map(str, ids[end - size : end]))
        parts = [show(a, i, m) + "|" + show(b, j, n) for i, j, m, n in zip(a_end, b_end, a_sizes, b_sizes)]
        groups.append(hashlib.sha256(";".join(parts).encode()).hexdigest() if parts else "")
    counts = collections.Counter(x for own in links for x in own)
    highest = collections.Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    summary = token_alignment.summarise_alignment(documents, BYTE_FILE, PIECE_FILE)
    found = token_alignment.link_statistics(summary, token_alignment.count_links(summary))
    for row in found.collect():
        k = row.doc_id or 0
        best = sum(counts[x] == highest[x[1]] for x in links[k])
        assert (row.n_a, row.n_b, row.n_groups, row.groups_sha256) == (len(want[k][0]), len(want[k][1]), len(links[k]), groups[k])
        assert (row.n_links, row.n_best, row.count_sum) == (len(links[k]), best, sum(counts[x] for x in links[k]))


def test_token_jobs_on_an_empty_table(spark):
    empty = spark.createDataFrame([], KIND)
    assert token_counts.with_token_counts(empty, WORD_FILE).count() == 0
    summary = token_alignment.summarise_alignment(empty, BYTE_FILE, PIECE_FILE)
    assert token_alignment.link_statistics(summary, token_alignment.count_links(summary)).count() == 0


def test_lockstep_in_stretches():
    pick = np.random.default_rng(1)
    ends = [np.union1d(pick.choice(20_000, 6_000, replace=False) + 1, [5_000, 20_000]) for _ in range(2)]
    left, right = token_alignment.lockstep(*ends, np.array([0, np.searchsorted(ends[0], 5_000) + 1]))
    assert (ends[0][left] == np.intersect1d(*ends)).all() and (ends[1][right] == np.intersect1d(*ends)).all()


def _mined(rows, positives, negatives):
    """Every anchor against every row in plain Python."""
    width = max(len(v) for _, _, v in rows)
    rows = [(k, g, list(v) + [0.0] * (width - len(v))) for k, g, v in rows]
    for key, group, vector in rows:
        if key % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), k, g) for k, g, v in rows if k != key)
        for best, positive, _ in [x for x in scored if x[2] == group][:positives]:
            fits = [x for x in scored if x[2] != group and 30 * -best <= 100 * -x[0] <= 90 * -best]
            yield from ((key, positive, rank + 1, k, -best, -s) for rank, (s, k, _) in enumerate(fits[:negatives]))


def test_hard_negatives_equal_all_pairs(spark):
    pick = random.Random(8)
    rows = [(k, k % 3, [float(pick.randint(-9, 12)) for _ in range(11)]) for k in range(240)]
    rows += [(k, 1, rows[7][2]) for k in range(240, 275)]  # copies, so that scores tie
    rows += [(280, 2, [0.0] * 11), (290, 2, [1.0, 2.0]), (300, 5, [3.0] * 11)]
    odd = [(400, None, [1.0] * 11), (410, 1, None), (420, 1, [1.0, None]), (430, 2, [float("nan")] * 11), (None, 1, [1.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>").withColumn("score", F.lit("clash"))
    found = hard_negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0, positives=3, negatives=4)
    assert sorted(map(tuple, found.collect())) == sorted(_mined(rows, 3, 4))
    assert hard_negatives.hard_negatives(frame.limit(0), F.lit(True)).count() == 0
