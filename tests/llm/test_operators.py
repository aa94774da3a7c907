"""Each corpus operator against a plain Python version, on small tables with odd rows.

All texts are made up for the tests.
"""

import collections
import gzip
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridcheck.llm import (
    byte_bpe,

    embedding_dedup,
    hashing,
    kneser_ney,
    language_id,
    line_dedup,
    mixing,
    shingle_join,
    text_quality,
    token_shards,
    warc,
    workers,
)
from gridcheck.operators import components
from gridcheck.session import run_dir

KIND = "doc_id long, text string, lang string, source string, _key string, n_lines long, epoch int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
COMMON = "This line stands under every page."


def _texts():
    pick = random.Random(5)
    text = lambda n: " ".join("".join(pick.choices("aeinrst", k=pick.randint(2, 7))) for _ in range(n))
    base = text(120)
    long = "\n".join(text(9) for _ in range(900))
    near = base.split(" ")
    near[60] = "Other"
    return [
        None, "", " ", "\n\n", "a", "A b", "a  b\tc\x0b", base, base, " ".join(near), long, long + " end", "x" * 9000,
        "Été déjà-vu, it's 100% fine !  <|endoftext|> \x1c\U0001f600 é", *[f"{text(60)}\n  {COMMON.upper()} \n\n{text(3)}" for _ in range(12)],
    ]


@pytest.fixture(scope="module")
def rows():
    texts = _texts()
    return [(k, t, [None, "en", "de"][k % 3], "host" if k % 2 else None, "clash", 7, 9) for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, KIND).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], KIND)


def _key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))


def test_mix_is_undone():
    x = np.array([0, 1, 2**63, 2**64 - 1, 12345], np.uint64)
    assert (hashing.unmix(hashing.mix(x)) == x).all()


def test_token_shards_round_trip(spark, documents, empty, rows):
    from tokenizers import Tokenizer

    file = f"{TOKENIZERS}/word_bpe_49k.json"
    path = run_dir(spark, "shards")
    token_shards.write_token_shards(documents.union(documents.where("doc_id = 7")), path, file, 1, shard_text_bytes=20_000)
    got = token_shards.read_token_shards(spark, path).orderBy("start").collect()
    encode, at = Tokenizer.from_file(file), 0
    assert len({r.shard for r in got}) > 1
    for r, (key, text) in zip(got, [x[:2] for x in rows[:8] + rows[7:]], strict=True):
        ids = np.array([*encode.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32) == (key, at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    shard = bytes(spark.read.format("binaryFile").load(f"{path}/part-*").where("length > 0").first()["content"])
    assert token_shards.read_payload(shard, np.array([-5, 10**12])) == [None, None]
    assert token_shards.token_shards(spark, empty, run_dir(spark, "shards"), file, 1).count() == 0


def test_quality_measures(spark, documents, empty, rows):
    got = {r.doc_id: r for r in text_quality.quality_rules(documents, run_dir(spark, "q"), max_documents=3, min_left=0.99).collect()}
    for key, text, *_ in rows:
        words = WORD.findall(text or "")
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        seen = collections.Counter(zip(words, words[1:], words[2:]))
        inside = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if seen[w] > 1 for k in range(3)}
        want = len(words), sum(map(len, words)), sum(x in "#*$%&|<>" for x in text or ""), len(lines) - len(set(lines)), len(inside)
        r = got[key]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
    assert not got[14].kept and not got[14].base_failed and got[10].kept
    assert text_quality.quality_rules(empty, run_dir(spark, "q")).count() == 0


def test_shared_lines_go(documents, empty, rows):
    count = collections.Counter(k for _, t, *_ in rows for k in {_key(x) for x in (t or "").split("\n")} if k)
    got = line_dedup.shared_line_dedup(documents, 10)
    assert got.columns == [*documents.columns, "n_dropped"]
    for r in got.collect():
        lines = (rows[r.doc_id][1] or "").split("\n")
        kept = [x for x in lines if not (_key(x) and count[_key(x)] >= 10)]
        assert (r.text, r.n_lines, r.n_dropped, r._key) == ("\n".join(kept), len(lines), len(lines) - len(kept), "clash")
    assert line_dedup.shared_line_dedup(empty).count() == 0


def test_archives_and_merged_index(spark):
    body = "é" * 80
    pages = [(k, f"http://WWW.b{k % 3}.org/P?q={k}", [None, "", "short", body, "x" * k * 50][k % 5]) for k in range(40)]
    pages += [(40, None, "a\r\n\r\nWARC/1.1\r\n\r\nb"), (41, "http://[bad", "\x00")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(4)
    folder = run_dir(spark, "warc")
    warc.write_archives(frame, f"{folder}/a", archive_bytes=2000)
    warc.write_runs(spark, f"{folder}/a", f"{folder}/r")
    runs = spark.read.parquet(f"{folder}/r")
    got = warc.merge_index(runs).collect()
    assert runs.select("run").distinct().count() > 1
    assert [(r.url_key, r.captured, r.record_id) for r in got] == sorted((r.url_key, r.captured, r.record_id) for r in got)
    first = {}
    for key, _, html in pages:
        if len((html or "").encode()) >= 100:
            first.setdefault(html, key)
    by = {r.record_id: r for r in got}
    for key, url, html in pages:
        data, source = (html or "").encode(), first.get(html, key)
        r = by[key]
        assert (r.payload_bytes, r.payload_digest, r.url) == (len(data), hashlib.sha256(data).hexdigest(), url)
        assert (r.record_type, r.refers_to) == (("response", None) if source == key else ("revisit", source))
    r = by[3]
    archive = next(bytes(x.content) for x in spark.read.format("binaryFile").load(f"{folder}/a/part-*").collect() if r.archive in x.path)
    assert gzip.decompress(archive[r.offset : r.offset + r.length]).endswith(body.encode() + b"\r\n\r\n")
    assert warc.archive_pages(frame.limit(0), run_dir(spark, "warc")).count() == 0


def test_loser_tree_merges_any_runs():
    pick = random.Random(1)
    for count in range(9):
        runs = [sorted(pick.choices(range(20), k=pick.randint(0, 6))) for _ in range(count)]
        assert list(warc.merge_runs(runs)) == sorted(x for run in runs for x in run)


def test_languages_of_held_out_texts(spark, empty):
    words = {"en": "the of and with house thing", "de": "der und mit haus nicht schön", "fr": "le une avec maison être", "es": "el una con casa año"}
    pick = random.Random(2)
    rows = [(k, " ".join(pick.choices(words[x].split(), k=30)), x) for k, x in enumerate(sorted(words) * 30)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(frame.where("doc_id % 4 <> 1 or doc_id < 60"))
    odd = spark.createDataFrame([(-1, None, "en"), (-2, "12 ?", "en"), (-3, "", None)], frame.schema)
    got = language_id.identify(frame.where("doc_id >= 60").union(odd), model).collect()
    assert all(r.lang_pred == (r.lang if r.doc_id >= 0 else "und") and 0 <= r.lang_score <= 1 for r in got)
    assert language_id.identify(odd, language_id.train(empty)).where("lang_pred <> 'und'").count() == 0


def test_close_languages_are_told_apart_in_pairs(spark):
    """The words that tell the languages apart stand behind 5,000 characters that all of them share."""
    words = {"de": "ich nicht schon zwischen", "nl": "ik niet alleen tussen", "da": "jeg ikke allerede mellem", "sv": "jag inte redan mellan"}
    pick = random.Random(6)
    rows = [(None, "land " * 1000 + " ".join(pick.choices(words[x].split(), k=900)), x) for x in sorted(words) * 40]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(frame)
    assert model.families == ["germanic"] and len(model.pairs) == 6
    assert all(model.predict(text)[0] == lang for _, text, lang in rows[:40])
    assert 40 < language_id.label_sample(frame, "text", "lang", "doc_id", 20).count() < 120


def test_a_letter_that_grows_in_lower_case():
    encoder = token_shards.WordEncoder(os.path.join(TOKENIZERS, "word_bpe_49k.json"), 4)
    texts = ["İ.", "İstanbul, İ!", "É."]
    want = [encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)] == want


def test_mix_follows_weights_and_keeps_shortages_among_siblings(spark, documents, empty):
    leaves = [("a", "x", 400), ("a", "y", 40), ("b", "x", 900), ("b", "z", 900)]
    rows = [(k * 10_000 + i, top, low, "w w") for k, (top, low, n) in enumerate(leaves) for i in range(n // 2)]
    frame = spark.createDataFrame(rows, "doc_id long, top string, low string, text string")
    levels = {"top": F.col("top"), "low": F.col("low")}
    got = mixing.mix_sources(frame, levels, {("a",): 1, ("b",): 3}, extra_share=800 / 2240, max_epochs=1)
    total = {(r.mix_top, r.mix_low): r.n for r in got.groupBy("mix_top", "mix_low").agg(F.sum("n_tokens").alias("n")).collect()}
    assert total == {("a", "x"): 160, ("a", "y"): 40, ("b", "x"): 300, ("b", "z"): 300}
    again = mixing.mix_sources(frame.repartition(5), levels, {("a",): 1, ("b",): 3}, extra_share=800 / 2240, max_epochs=1)
    assert got.select("doc_id").exceptAll(again.select("doc_id")).count() == 0
    odd = mixing.mix_sources(documents, {"source": F.col("source")}, min_epochs=1, max_epochs=3, extra_share=0.5)
    assert odd.select("doc_id").distinct().count() == documents.count() and odd.columns[:6] == documents.columns[:6]
    assert mixing.mix_sources(empty, {"source": F.col("source")}).count() == 0


def test_near_vectors_match_all_cosines(spark):
    pick = np.random.default_rng(3)
    near = pick.normal(size=(6, 16)).repeat(50, 0) + pick.normal(size=(300, 16)) * 0.03
    vectors = np.vstack([near, pick.normal(size=(300, 16))]).astype(np.float32)
    rows = [(k, v.tolist(), k % 2) for k, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, rows[0][1], None), (904, [None] * 16, 0), (905, [1.0], 0)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: r for r in embedding_dedup.near_vectors(frame).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.arange(600)[:, None] % 2 == np.arange(600) % 2) & ~np.eye(600, dtype=bool)
    found = np.array([got[k].n_links for k in range(600)])
    assert (found <= linked.sum(1)).all() and found.sum() >= 0.9 * linked.sum() > 1000
    assert all(got[x[0]].n_links == 0 and got[x[0]].component_id == x[0] for x in odd)
    assert embedding_dedup.near_vectors(frame.limit(0)).count() == 0
    # Vectors of rarer lengths are compared with each other too.
    short = [(910, [1.0, 2.0], 0), (911, [2.0, 4.0], 0), (912, [2.0, -1.0], 0), (913, [1.0, 2.0], 1)]
    mixed = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.near_vectors(frame.union(spark.createDataFrame(short, frame.schema))).collect()}
    assert [mixed[k] for k in (910, 911, 912, 913)] == [(1, 910), (1, 910), (0, 912), (0, 913)]
    assert all(mixed[k] == (got[k].n_links, got[k].component_id) for k in got)
    twins = frame.where("vec_id = 0").union(frame.where("vec_id = 0").withColumn("vec_id", F.lit(7).cast("long")))
    assert [(r.n_links, r.component_id) for r in embedding_dedup.near_vectors(twins).collect()] == [(1, 0), (1, 0)]


def test_bpe_matches_the_library_and_decodes(documents, empty, rows):
    file = f"{TOKENIZERS}/byte_bpe_50k.tiktoken"
    encoding = byte_bpe._encoding(file, byte_bpe.PATTERN)
    got = byte_bpe.decode(byte_bpe.encode(documents, file, block_bytes=9000), file).collect()
    assert len(got) == len(rows)
    for r in got:
        text = rows[r.doc_id][1] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == encoding.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()
    assert byte_bpe.encode(empty, file).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.range(300).select(F.col("id").alias("x"), (F.col("id") + 1).alias("y"))
    got = components.connected_components(edges).collect()
    assert len(got) == 300 and {r.b for r in got} == {0}


def test_similar_texts_match_all_pairs(spark, documents, empty, rows):
    pick = random.Random(4)
    base = [str(pick.random()) for _ in range(90)]
    copies = []
    for k in range(40):
        words = list(base)
        for at in pick.sample(range(90), k % 6):
            words[at] = f"own{k}-{at}"
        copies.append((100 + k, " ".join(words), "en", "host", "clash", 7, 9))
    texts = {r[0]: WORD.findall(_key(r[1] or "")) for r in rows + copies}
    sets = {k: {tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set() for k, w in texts.items()}
    root = {k: k for k in sets}
    for _ in range(6):
        for a in sets:
            for b in sets:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    frame = documents.union(spark.createDataFrame(copies, KIND))
    got = shingle_join.similar_texts(frame, run_dir(spark, "join"), size=4, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {k: (len(sets[k]), root[k]) for k in sets}
    assert shingle_join.similar_texts(empty, run_dir(spark, "join")).count() == 0


def test_parity_maps_never_hide_similar_sets():
    pick = np.random.default_rng(5)
    for size in (3, 70, 500, 3000):
        own = pick.integers(0, 2**63, size, np.uint64)
        for change in (0, size // 10, size // 2):
            other = np.unique(np.concatenate([own[change:], pick.integers(0, 2**63, change // 2, np.uint64)]))
            maps = [shingle_join.parity_map(x)[None] for x in (own, other)]
            apart = shingle_join._differing(*maps)[0, 0]
            assert apart == round(apart) and apart <= len(np.setxor1d(own, other))
            assert apart > 0 or change == 0 or size == 3


def test_a_short_text_is_not_compared_with_a_much_longer_one():
    pick = np.random.default_rng(7)
    sets = [pick.integers(0, 2**63, n, np.uint64) for n in (500, 5000, 5000)]
    sets.append(np.concatenate([sets[2][:4900], pick.integers(0, 2**63, 100, np.uint64)]))
    table = pa.table({
        "size": [len(x) for x in sets],
        "group": [0, 1, 2, 3],
        "own": [0, 1, 0, 1],
        "first": [0] * 4,
        "second": [1] * 4,
        "parity": [shingle_join.parity_map(x).tolist() for x in sets],
    })
    assert shingle_join.able_to_link(table, 85).tolist() == [False, False, True, True]


def test_members_of_a_pivot_outside_its_largest_group_are_compared_with_all(spark, monkeypatch):
    # Two families of copies share most words, and single texts lie between them.
    monkeypatch.setattr(shingle_join, "BLOCK", 4)
    base = [f"w{k}" for k in range(120)]
    texts = {}
    for k in range(60):
        words = list(base)
        for at in range(k % 12):
            words[at * 9] = f"x{at}"
        texts[k] = " ".join([*words, f"own{k}"])
    sets = {k: {tuple(t.split()[i : i + 4]) for i in range(118)} for k, t in texts.items()}
    root = {k: k for k in sets}
    for _ in range(12):
        for a in sets:
            for b in sets:
                if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = shingle_join.similar_texts(frame, run_dir(spark, "join"), size=4, percent=85).collect()
    assert {r.doc_id: r.component_id for r in got} == root


def test_model_is_a_distribution_and_beats_word_counts(spark, documents, empty):
    pick = random.Random(6)
    sentence = lambda: " ".join(f"{a} {a}{a}" for a in pick.choices("abcdefgh", k=40))
    frame = spark.createDataFrame([(k, sentence()) for k in range(60)], "doc_id long, text string")
    store = kneser_ney.train(frame.where("doc_id < 50"), run_dir(spark, "lm"))
    got = kneser_ney.score(frame.where("doc_id >= 50"), store).collect()
    assert all(r.score > r.base_score and r.n_known == r.n_tokens == 81 for r in got)
    model = kneser_ney.Model(store.removeprefix("file://").removeprefix("file:"))
    known = np.sort(np.concatenate([x[0] for x in model.words]))
    count, kinds = model.look_up(known)
    lower = np.maximum(kinds - model.low[np.minimum(kinds, 3)], 0) / model.types + model.floor
    assert lower.sum() + model.floor == pytest.approx(1)
    for context in known[:5]:
        # All known words and one that stands for every unknown word.
        some, below = np.append(known, np.uint64(2**55 + 1)), np.append(lower, model.floor)
        assert model.probability(np.full(len(some), context), some, below).sum() == pytest.approx(1)
    assert kneser_ney.score(documents, store).where("score < 0").count() == documents.count()
    nothing = kneser_ney.train(empty, run_dir(spark, "lm"))
    assert kneser_ney.score(documents.limit(2), nothing).where("train_tokens = 0").count() == 2


def test_model_uses_two_words_of_context(spark):
    # The third word of each triple follows from the first two together, not from the second alone.
    pick = random.Random(7)
    sentence = lambda: " ".join(f"{a} {b} {a}{b}" for a, b in (pick.choices("abcdef", k=2) for _ in range(40)))
    frame = spark.createDataFrame([(k, sentence()) for k in range(80)], "doc_id long, text string")
    stores = [kneser_ney.train(frame.where("doc_id < 60"), run_dir(spark, "lm"), order=k) for k in (2, 3, 4)]
    default = kneser_ney.train(frame.where("doc_id < 60"), run_dir(spark, "lm"))
    pairs, triples, longer, usual = ([r.score for r in kneser_ney.score(frame.where("doc_id >= 60"), x).orderBy("doc_id").collect()] for x in [*stores, default])
    assert usual == triples and all(b > a + 20 for a, b in zip(pairs, triples, strict=True)) and max(longer) < 0
    model = kneser_ney.Model(default.removeprefix("file://").removeprefix("file:"))
    texts = [r.text.split() for r in frame.where("doc_id < 60").collect()]
    grams = {(*x,) for t in texts for x in zip(["<s>", "<s>", *t], ["<s>", *t], [*t, "</s>"])}
    assert sum(int(x.head[1]) for x in model.runs[3]) == len(grams)
    # A pair counts once for each distinct word before it.
    assert sum(int(x.head[2]) for x in model.runs[2]) == sum(n == 1 for n in collections.Counter(x[1:] for x in grams).values())
    known = np.sort(np.concatenate([x[0] for x in model.words]))
    kinds = model.look_up(known)[1]
    lower = np.append(np.maximum(kinds - model.low[np.minimum(kinds, 3)], 0) / model.types + model.floor, model.floor)
    some = np.append(known, np.uint64(2**55 + 1))
    a, b = (hashing.words(*hashing.flat(kneser_ney.pa.array([x]))).hashes & np.uint64(2**56 - 1) for x in "ab")
    pair = model.probability(np.full(len(some), b[0]), some, lower)
    triple = model.probability(np.full(len(some), kneser_ney.context([b, a])[0]), some, pair, 3)
    assert triple.sum() == pytest.approx(1) and abs(triple - pair).max() > 0.1


def test_repeated_lines_of_a_host_leave_its_texts(spark, documents, rows):
    key = lambda x: " ".join(WORD.findall(_key(x)))
    count = collections.Counter((h, k) for _, t, _, h, *_ in rows for k in {key(x) for x in (t or "").split("\n")} if k)
    got = text_quality.quality_rules(documents, run_dir(spark, "q"), max_documents=3).collect()
    for r in got:
        _, text, _, host, *_ = rows[r.doc_id]
        left = None if text is None else "\n".join(x for x in text.split("\n") if count[host, key(x)] <= 3)
        assert (r.text, r.n_left_words) == (left, len(WORD.findall(left or "")))
    assert len(got) == len(rows) and sum(COMMON.upper() in (x[1] or "") for x in rows) == 12
    assert not any(COMMON.upper() in (r.text or "") for r in got)


def test_rare_languages_are_learnt(spark):
    rows = spark.range(40_000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 10_000 == 7, "talo ja hyvä yö").otherwise("the house and a good night").alias("text"),
        F.when(F.col("id") % 10_000 == 7, "fi").otherwise("en").alias("lang"),
    )
    model = language_id.train(rows)
    assert model.predict("hyvä talo")[0] == "fi" and model.predict("good house")[0] == "en"
    sizes = language_id.label_sample(rows, "text", "lang", "doc_id", 750).groupBy("_lang").count().collect()
    assert {r._lang: r["count"] if r._lang == "fi" else 600 < r["count"] < 900 for r in sizes} == {"fi": 4, "en": True}


def test_only_sources_below_target_are_repeated(spark):
    sizes = {"a": 400, "b": 200, "c": 150, "d": 250}
    rows = [(1000 * k + i, x, "w") for k, (x, n) in enumerate(sizes.items()) for i in range(n)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, text string")
    levels = {"source": F.col("source")}
    shares = lambda x: {r.source: r["count"] for r in x.groupBy("source").count().collect()}
    fixed = mixing.mix_sources(frame, levels, extra_share=0.2, min_epochs=1)
    assert shares(fixed) == {"a": 400, "b": 267, "c": 267, "d": 267}
    fitted = shares(mixing.mix_sources(frame, levels, extra_share=None, min_epochs=1))
    assert fitted["a"] == 400 and all(399 <= n <= 401 for n in fitted.values())
    weighted = shares(mixing.mix_sources(frame, levels, {("a",): 2.0}, extra_share=None, min_epochs=1))
    assert weighted["d"] == 250 and abs(weighted["a"] - 500) <= 1 and abs(weighted["b"] - 250) <= 1


def test_long_texts_reach_the_workers_in_small_batches(spark):
    workers.ship_library(spark)
    texts = spark.range(0, 100, 1, 1).select(F.repeat(F.lit("made up "), 50_000).alias("text"))
    sizes = texts.mapInArrow(lambda found: (pa.record_batch({"n": [x.nbytes]}) for x in found), "n long").collect()
    assert sum(x.n for x in sizes) > 40_000_000
    assert max(x.n for x in sizes) < 2 * workers.BATCH_BYTES
