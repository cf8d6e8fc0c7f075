"""The corpus operators against brute force, exact round trips and held-out accuracy.

All texts are made up for the tests, odd rows included: nulls, empty and very long texts, ties,
repeated rows, empty tables, and extra columns with names that the operators use themselves.
"""

from __future__ import annotations

import os
import random
import re
import sys
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from paysight.llm import (
    byte_bpe, credentials, decontamination, near_duplicates, passages, quality, token_counts, token_files, toxicity, vector_search,
)
from paysight.llm.batches import BATCH_BYTES_CONF, SLICE_BYTES, by_bytes, filter_by_text
from paysight.llm.components import components

JSON = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, n int, score string, text_2 string"


def _texts() -> list[str | None]:
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeéß한", k=rng.randint(1, 7))) for _ in range(300)]
    say = lambda n: " ".join(rng.choices(vocabulary, k=n))
    base, passage = say(120).split(" "), say(30)
    near = []
    for k in range(12):
        words = list(base)
        for _ in range(k):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        near.append(" ".join(words))
    return [
        None, "", "   ", "one", "One", "a b c d", "a b c d e", say(4000), "x" * 3000, "  two  spaces\n\n and\ttabs ", "don't <|endoftext|> stop",
        " ".join(base), " ".join(base), *near, f"{say(10)} {passage} {say(10)}", f"{passage} {say(5)} {passage}", say(25), say(80),
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, 1, "s", "t") for i, text in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _text(row) -> str:
    return row.text or ""


def test_token_counts_and_files_match_the_library(spark, docs, empty, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(JSON)
    want = {r.doc_id: tokenizer.encode(_text(r), add_special_tokens=False).ids for r in docs.collect()}
    got = {r.doc_id: r for r in token_counts.count_tokens(docs.union(docs.where("doc_id = 7")), JSON).collect()}
    assert {i: r.n_tokens for i, r in got.items()} == {i: len(ids) for i, ids in want.items()}
    assert got[7].over_limit and not got[0].over_limit and got[0].n_bytes == 0
    assert token_counts.count_tokens(empty, JSON).count() == 0

    path, at = str(tmp_path / "ids"), 0
    token_files.write_token_files(docs, path, JSON, end_id=2)
    for row in token_files.token_offsets(spark, path).orderBy("doc_id").collect():
        ids = np.array([*want[row.doc_id], 2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    assert {r.doc_id: r.tokens for r in token_files.read_token_files(spark, path, [3, 7]).collect()} == {i: [*want[i], 2] for i in (3, 7)}
    token_files.write_token_files(empty, str(tmp_path / "none"), JSON, end_id=2)
    assert token_files.token_offsets(spark, str(tmp_path / "none")).count() == 0


def test_token_files_encode_a_few_megabytes_at_a_time():
    # Made-up texts of 1 MB each, in one batch.
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(12)), "text": ["word " * 200_000] * 12})
    coded = list(token_files.token_batches([batch], token_counts.PieceEncoder(JSON), 2, part=0))
    assert max(part.num_rows for part in coded) <= 5
    sizes = [n for part in coded for n in part.column("n_tokens").to_pylist()]
    assert [n for part in coded for n in part.column("skipped").to_pylist()] == [sum(sizes[:k]) for k in range(12)]


def test_long_texts_with_odd_spacing_reach_the_tokenizer_in_pieces(monkeypatch):
    # Made-up texts with white space of all kinds, where not every space is a safe cut.
    rng = random.Random(3)
    gaps = [" "] * 20 + ["  ", "\n ", " \n", "\t", "\u00a0 ", " \u3000", "   "]
    texts = ["".join(rng.choice(["don't", "x1", "한국어", "naïve", "...", "<|end", "42"]) + rng.choice(gaps) for _ in range(n)) for n in (3000, 40, 900)]
    texts += [" " * 700, "", "a" * 900 + "  b " * 300]
    monkeypatch.setattr(token_counts, "BATCH_BYTES", 256)
    encoder, calls = token_counts.PieceEncoder(JSON), []
    library = encoder.tokenizer

    class Watched:
        def encode_batch_fast(self, group, add_special_tokens):
            calls.extend(map(len, group))
            return library.encode_batch_fast(group, add_special_tokens=add_special_tokens)

    encoder.tokenizer = Watched()
    ids, starts = encoder.ids(pa.array(texts))
    for text, a, b in zip(texts, starts, starts[1:]):
        assert ids[a:b].tolist() == library.encode(text, add_special_tokens=False).ids
    assert max(calls) < 1300 and len(max(texts, key=len)) > 9000


def test_new_pieces_are_encoded_together():
    # Made-up words, each seen once: what is done in Python for a single piece must stay small.
    texts, encoder, calls = pa.array([" ".join(f"w{n}" for n in range(20_000))]), token_counts.PieceEncoder(JSON), []
    sys.setprofile(lambda _, event, __: calls.append(event))
    try:
        ids, _ = encoder.ids(texts)
    finally:
        sys.setprofile(None)
    assert ids.tolist() == encoder.tokenizer.encode(texts[0].as_py(), add_special_tokens=False).ids
    assert len(calls) < 5 * 20_000


def test_batches_hold_equal_bytes():
    groups = list(by_bytes(["한국어"] * 100 + ["abc"] * 300, 90))
    assert [len(group) for group in groups] == [10] * 10 + [30] * 10


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_other_tokenizers_encode_whole_texts(docs, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = lambda text: len(model.encode(text))
    else:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        size = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, path).collect()}
    assert got == {r.doc_id: size(_text(r)) for r in docs.collect()}


@pytest.mark.parametrize("chunk, overlap", [(1 << 16, 1 << 10), (200, 40), (60, 20)])
def test_byte_bpe_round_trip(docs, empty, chunk, overlap):
    encoding = byte_bpe._encoding(RANKS)
    texts = {r.doc_id: _text(r) for r in docs.collect()}
    coded = byte_bpe.decode(byte_bpe.encode(docs, RANKS, chunk, overlap), RANKS).collect()
    assert sorted(r.doc_id for r in coded) == sorted(texts)
    for row in coded:
        assert np.frombuffer(row.ids, "<u4").tolist() == encoding.encode_ordinary(texts[row.doc_id])
        assert row.decoded.decode() == texts[row.doc_id]
    assert byte_bpe.encode(empty, RANKS).count() == 0


def test_benchmark_passages_are_found_with_their_place(spark, docs, empty):
    texts = _texts()
    items = [(1, re.sub("[a-z]", lambda m: m[0].upper(), " ".join(texts[7].split(" ")[50:70]))), (2, "one"), (3, None), (None, texts[-2]), (4, "nowhere to be found"), (2, "one")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.find_benchmark_text(docs, benchmark).collect()}
    assert got[7].n_hit == 20 and got[7].item_ids == ["1"]
    (start, end), = got[7].spans
    assert texts[7][start:end] == " ".join(texts[7].split(" ")[50:70])
    assert got[3].item_ids == got[4].item_ids == ["2"] and got[0].n_words == 0
    assert got[len(texts) - 2].n_hit == 25 and got[len(texts) - 2].item_ids == []
    assert {i for i, r in got.items() if r.n_hit} == {3, 4, 7, len(texts) - 2}
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.schema == docs.schema and kept.count() == docs.count() - 4
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()
    assert decontamination.find_benchmark_text(empty, benchmark).count() == 0


@pytest.mark.parametrize("letters", [1, 300])
def test_several_automata_find_what_one_does(spark, docs, letters):
    words = _texts()[7].split(" ")
    items = [(i, " ".join(words[a:b])) for i, (a, b) in enumerate([(0, 30), (5, 17), (29, 40), (40, 52), (300, 304)])]
    benchmark = spark.createDataFrame([*items, (9, "one"), (9, None)], "item_id long, text string")
    find = lambda **limit: sorted(map(tuple, decontamination.find_benchmark_text(docs, benchmark, **limit).collect()))
    assert find(max_letters=letters) == find() and find()[7][2] == 56
    left = lambda **limit: sorted(r.doc_id for r in decontamination.drop_contaminated(docs, benchmark, **limit).collect())
    assert left(max_letters=letters) == left() == [i for i in range(len(_texts())) if i not in (3, 4, 7)]


def test_short_benchmark_items_alone_remove_nothing(spark, tmp_path):
    texts = ["yes it is", "yes and yes again", "so who wrote the first book of all", "nothing"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "Yes"), (2, "Who wrote the first book?")], "item_id long, text string")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.drop_benchmark_text(spark, docs, str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 3]


def test_spans_of_benchmark_text_with_capitals(spark):
    text = "Say: THE Quick_brown Fox, É2 twice! The quick BROWN fox é2"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    benchmark = spark.createDataFrame([("a", "the quick brown"), ("b", "Brown FOX")], "item_id string, text string")
    row = decontamination.find_benchmark_text(docs, benchmark).first()
    assert (row.n_words, row.n_hit, row.item_ids) == (12, 8, ["a", "b"])
    assert [text[a:b] for a, b in row.spans] == ["THE Quick_brown Fox", "The quick BROWN fox"]


def test_secrets_and_linked_candidates(spark):
    # Made-up credentials for the test.
    weak = "Ab3" + "dE5fG7hJ9k" * 4
    texts = [
        "é password = 'hunter2hunter2' end", "token: short", "secret=token: abcdefgh12", f"key {'0af9' * 8}! AKIA{'Q7' * 8}",
        f"login: bob {weak}", f"nothing {weak}", f"login: bob {'x ' * 300}{weak}", "see https://a.example/x", "https://a.example/x token=abcdefgh12",
        None, "", "api_key=\"" + "z" * 9 + "\" " * 2,
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    rows = {r.doc_id: r for r in credentials.find_secrets(docs).collect()}
    found = {i: {k: [texts[i][s.start : s.end] for s in r[k]] for k in credentials.KINDS if r[k]} for i, r in rows.items()}
    assert found[0] == {"assign": ["password = 'hunter2hunter2"]}
    assert found[1] == found[2] == found[5] == found[6] == found[7] == found[9] == found[10] == {}
    assert found[3] == {"hex": ["0af9" * 8], "access": ["AKIA" + "Q7" * 8]}
    assert found[4] == {"login": ["login: bob"], "random": [weak]}
    assert found[8] == {"assign": ["token=abcdefgh12"], "endpoint": ["https://a.example/x"]}
    masked = {r.doc_id: r for r in credentials.mask_secrets(docs).collect()}
    assert masked[0].text == "é [SECRET]' end" and masked[8].text == "[SECRET] [SECRET]" and masked[0].spans == "x"
    assert masked[9].text is None and masked[6].text == texts[6]


@pytest.mark.parametrize("blocks", [(7, 30), (4096, 8192)])
def test_nearest_vectors_match_brute_force(spark, tmp_path, blocks):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(200)]
    rows[7] = (7, rows[8][1])
    rows += [(None, [9.0] * 8), (200, None), (201, [1.0, None]), (202, [float("nan")] * 8), (203, [0.5, 0.25]), (204, [])]
    raw = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    vectors = raw.select("vec_id", vector_search.whole_numbers().alias("vector"))
    usable = {i: np.array((list(np.floor(256 * np.array(v))) + [0] * 8)[:8]) for i, v in rows if i not in (None, 200, 201, 202)}
    got = vector_search.top_k(vectors.where("vec_id % 10 = 0"), vectors, f"{tmp_path}/a", 4, *blocks).orderBy("query_id", "rank").collect()
    want = []
    for q in sorted(i for i in usable if i % 10 == 0):
        best = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:4]
        want += [(q, k + 1, i, -score) for k, (score, i) in enumerate(best)]
    assert [tuple(r) for r in got] == want
    assert vector_search.top_k(vectors.limit(0), vectors, f"{tmp_path}/b").count() == 0
    assert vector_search.top_k(vectors, vectors.limit(0), f"{tmp_path}/c").count() == 0
    assert vector_search.top_k(vectors.limit(0), vectors.limit(0), f"{tmp_path}/d").count() == 0


@pytest.mark.parametrize("block", [2, 100])
def test_vectors_that_share_an_id_are_one_item(spark, tmp_path, block):
    # Ids 0 and 10 are queries; 0, 3 and 4 are stored again as they are, 10 and 5 with other vectors.
    rows = [(i, [i + 1, 20 - i]) for i in range(12)]
    rows += [rows[0]] * 3 + [rows[3]] * 6 + [rows[4]] + [(10, [1, 30]), (5, [40, 2])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(3)
    got = vector_search.top_k(vectors.where("vec_id % 10 = 0"), vectors, str(tmp_path), k=5, query_block=block, vector_block=block)
    want = []
    for q in (0, 10):
        scores = {}
        for i, v in rows:
            if i != q:
                scores[i] = max([scores.get(i, 0), *(a * v[0] + b * v[1] for j, (a, b) in rows if j == q)])
        best = sorted((-score, i) for i, score in scores.items())[:5]
        want += [(q, k + 1, i, -score) for k, (score, i) in enumerate(best)]
    assert [tuple(r) for r in got.orderBy("query_id", "rank").collect()] == want


def test_repeated_passages_match_brute_force(docs, empty, tmp_path):
    seen, want = set(), {}
    for row in sorted(docs.collect()):
        words, gone = WORD.findall(_text(row)), set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            gone.update(range(k, k + 20) if window in seen else ())
            seen.add(window)
        want[row.doc_id] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    got = {r[0]: tuple(r[1:]) for r in passages.remove_repeats(docs, str(tmp_path / "a")).collect()}
    assert got == want and sum(n for _, n, _ in want.values()) > 500
    twice = passages.remove_repeats(docs.union(docs), str(tmp_path / "b")).collect()
    assert len(twice) == 2 * len(want) and all(tuple(r[1:]) == want[r[0]] for r in twice)
    assert passages.remove_repeats(empty, str(tmp_path / "c")).count() == 0


@pytest.mark.parametrize("common, extra", [(8, 2), (160, 40), (400, 100), (4000, 1000)])
@pytest.mark.parametrize("bits", [64, 40, 20])
def test_linked_sets_share_the_keys_they_must(common, extra, bits):
    # Codes made up so that the differences spread over all parts, or that all codes crowd into few.
    both = np.random.default_rng(common).integers(0, 2**bits, common, np.uint64)
    apart = np.array([k * 2**bits // extra + 1 for k in range(extra)], np.uint64)
    whole = np.union1d(both, apart)
    for one, other in ((whole, np.unique(both)), (np.union1d(both, apart[::2]), np.union1d(both, apart[1::2]))):
        assert len(np.intersect1d(one, other)) >= 0.8 * len(np.union1d(one, other))
        (keys, least), (others, least_other) = (near_duplicates.sketch_keys(codes, 80) for codes in (one, other))
        shared = np.bincount((np.intersect1d(keys, others) & np.uint64(3)).astype(int), minlength=3)
        assert (shared >= np.maximum(least, least_other)).any()


@pytest.mark.parametrize("block", [near_duplicates.BLOCK_SHINGLES, 300])
def test_near_duplicates_match_brute_force(docs, empty, tmp_path, block):
    sets = {}
    for row in docs.collect():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), _text(row)))
        sets[row.doc_id] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if i < j and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) > 0:
                a, b = sorted((group[i], group[j]))
                group = {k: a if g == b else g for k, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs, str(tmp_path / "a"), block_shingles=block).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}
    kept = near_duplicates.keep_one_of_each(docs, str(tmp_path / "b"))
    assert kept.schema == docs.schema and sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))
    assert near_duplicates.near_duplicates(empty, str(tmp_path / "c")).count() == 0


def test_components_of_chains_and_stars(spark, tmp_path):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 200), (129, 300)]
    got = dict(components(spark.createDataFrame(edges, "a long, b long"), str(tmp_path / "x")).collect())
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in (*range(100, 130), 300)}}


def _rated(n: int, seed: int) -> tuple[list[str], np.ndarray]:
    rng = random.Random(seed)
    grades = [rng.randrange(4) for _ in range(n)]
    texts = [" ".join(rng.choices(["%%", "!!"], k=12 - 4 * g) + rng.choices(["calm", "clear", "prose"], k=4 + 4 * g)) for g in grades]
    return texts, np.array(grades)


def test_quality_grades_on_held_out_texts(spark, docs):
    texts, grades = _rated(300, 1)
    model = quality.fit_ordinal(np.stack([quality.frequencies(t) for t in texts]), grades)
    assert (np.diff(model.thresholds) > 0).all()
    texts, grades = _rated(100, 2)
    expected = model.above(model.scores(pa.array(texts))).sum(1)
    assert np.abs(expected - grades).mean() < 0.3
    rated = quality.rate_quality(docs, model, min_grade=2)
    assert rated.count() == docs.count() and rated.where("p_good IS NULL OR p_good NOT BETWEEN 0 AND 1").count() == 0
    assert quality.select_good(docs, model, 0.0).schema == docs.schema
    nothing = quality.train_quality(docs, spark.createDataFrame([(1, None)], "doc_id long, grade int"))
    assert nothing is None and quality.select_good(docs, nothing, 0.5).count() == docs.count()


def test_toxic_spans_on_held_out_texts(spark, docs):
    # Made-up insults stand for toxic words; they share a beginning.
    rng, plain = random.Random(5), [f"word{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(200)]

    def made(n):
        labels = [k % 3 == 0 for k in range(n)]
        insult = lambda: "grumf" + "".join(rng.choices("abcde", k=3))
        return [" ".join(rng.choices(plain, k=30) + [insult() for _ in range(3 * y)] + rng.choices(plain, k=9)) for y in labels], labels

    model = toxicity.fit_toxicity(*made(240))
    texts, labels = made(60)
    rows = spark.createDataFrame([*enumerate(texts), (60, None), (61, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in toxicity.score_toxicity(rows, model).collect()}
    assert [got[i].score >= 0.7 for i in range(60)] == labels and max(got[60].score, got[61].score) < 0.5
    assert all(texts[0][a:b].startswith("grumf") for a, b in got[0].spans) and len(got[0].spans) == 3
    assert toxicity.score_toxicity(docs, None).where("score = 0").count() == docs.count()


def test_a_shared_text_is_toxic_if_any_of_its_documents_is(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "fit_toxicity", lambda texts, toxic: dict(zip(texts, toxic)))
    rows = spark.createDataFrame([(i, "same" if i % 2 else f"text {i}") for i in range(20)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i == 7)) for i in range(20)], "doc_id long, toxic int")
    got = toxicity.train_toxicity(rows, labels)
    assert got["same"] == 1 and sum(got.values()) == 1 and len(got) == 11


def test_marginals_match_all_labelings():
    odds, steps = np.array([0.5, 3.0, 0.2, 1.5]), np.array([[1.0, 0.4], [0.3, 2.0]])
    total, toxic = 0.0, np.zeros(4)
    for labels in np.ndindex(2, 2, 2, 2):
        weight = np.prod(odds ** np.array(labels)) * np.prod([steps[a, b] for a, b in zip(labels, labels[1:])])
        total, toxic = total + weight, toxic + weight * np.array(labels)
    got = toxicity.marginals(np.tile(odds, 2), np.array([0, 4, 4, 8]), steps)
    assert np.allclose(got, np.tile(toxic / total, 2))


def test_values_carried_over_many_blocks_match_a_plain_loop():
    a, b, c, d = np.random.default_rng(2).uniform(0.1, 3, (4, 1000))
    r, want = 0.0, []
    for k in range(len(a)):
        r = (a[k] * r + b[k]) / (c[k] * r + d[k])
        want.append(r)
    assert np.allclose(toxicity.carried(a, b, c, d), want)


def test_token_features_tell_words_apart_but_not_their_case():
    texts = pa.array([None, "", "Grün grün GRUMF1grumf", "123", "internationalisation internationalization a ab"])
    features, starts = toxicity.token_features(texts)
    assert starts.tolist() == [0, 0, 0, 4, 4, 8]
    assert (features[0] == features[1]).all() and (features[2] == features[3]).all()
    assert len(np.unique(features[:, 0])) == 6 and (features[4, 1:] == features[5, 1:]).all()


def test_whole_texts_reach_python_in_batches_of_bounded_bytes(spark):
    spark.conf.unset(BATCH_BYTES_CONF)
    docs = spark.range(0, 4000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 1000).alias("text"))
    kept = filter_by_text(docs, lambda texts: [True] * len(texts))

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"bytes": [batch.nbytes], "rows": [batch.num_rows]})

    found = kept.mapInArrow(sizes, "bytes long, rows long").collect()
    assert sum(r.rows for r in found) == 4000
    assert max(r.bytes for r in found) < 2 * SLICE_BYTES
    spark.conf.set(BATCH_BYTES_CONF, "1000000")
    filter_by_text(docs, lambda texts: [True] * len(texts))
    assert spark.conf.get(BATCH_BYTES_CONF) == "1000000"
    spark.conf.unset(BATCH_BYTES_CONF)
