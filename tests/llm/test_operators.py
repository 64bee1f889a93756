"""Corpus operators against plain-Python versions of their rules, on rows made up here."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidemark.llm import (context_mixing, hamming_search, language_id, line_quality, packing, repeated_text,
                          secret_scan, sentencepiece_codec, similar_sets, token_count)
from tidemark.llm.token_count import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score string, ids string"
RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choice("abdeinorst") for _ in range(RANDOM.randint(2, 9))) for _ in range(400)]
PARTS = ["a", "the", "Ing", " ", "  ", "\n", "é", "ß", "漢", "\x1c", "\xa0", "1", "²", "'s", "'r", "!!", ".", ",", "<|endoftext|>",
         "<|ENDOFTEXT|>", "<s>", "😀", "\t"]


def prose(words: int) -> str:
    return " ".join(RANDOM.choice(WORDS) for _ in range(words))


BASE, PASSAGE = prose(300), prose(40)
TEXTS = [None, "", " \n\t", "word", BASE, BASE, BASE.replace(" ", "  ", 3), BASE + " extra", prose(60) + PASSAGE + prose(30),
         PASSAGE + prose(50), "é" * 300, "é" * 150 + prose(20), "x" * 5000, prose(9000), "two words"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: null, empty, very long and repeated texts, columns named like results."""
    rows = [(i, t, "en" if i % 2 else None, None if i % 3 else "host", 0, "x", "y") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def strings(n: int) -> list[str]:
    return ["".join(RANDOM.choice(PARTS) for _ in range(RANDOM.randint(0, 12))) for _ in range(n)]


def test_token_counts_equal_the_tokenizer(docs, empty):
    path = tokenizer_file("byte_bpe_50k.json")
    tokenizer, counter = Tokenizer.from_file(path), token_count.load_counter(path)
    texts = strings(3000) + ["ab" * 9000, " " * 9001]
    assert [counter.count(t) for t in texts] == [len(e.ids) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    rows = {r["doc_id"]: r for r in token_count.count_tokens(docs, path).collect()}
    for i, text in enumerate(TEXTS):
        size = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert rows[i][1:] == (len((text or "").encode()), size, size > 512)
    assert token_count.count_tokens(empty, path).count() == 0


def test_sentencepiece_ids_equal_the_library_and_decode_to_the_text(docs):
    path = tokenizer_file("piece_bpe_32k.model")
    library, codec = SentencePieceProcessor(model_file=path), sentencepiece_codec.load_codec(path)
    for text in [*strings(3000), "ab" * 9000]:
        ids = codec.encode(text).tolist()
        assert ids == library.encode(text) and codec.decode(ids) == text
    ids = sentencepiece_codec.encode_pieces(F.col("text"), path)
    rows = docs.select("text", ids.alias("ids")).withColumn("back", sentencepiece_codec.decode_pieces(F.col("ids"), path))
    assert all(r["text"] == r["back"] for r in rows.collect())


def test_frequent_pieces_of_text_stay_known_when_the_memory_is_full(monkeypatch):
    monkeypatch.setattr(sentencepiece_codec, "MAX_WORDS", 400)
    path = tokenizer_file("piece_bpe_32k.model")
    library, codec = SentencePieceProcessor(model_file=path), sentencepiece_codec.PieceCodec(path)
    frequent = " ".join(WORDS[:15])
    codec.encode(frequent)
    first = set(codec)
    for text in strings(600):
        assert codec.encode(text).tolist() == library.encode(text)
    assert first <= set(codec) and len(codec) <= 402


def test_packing_places_every_id_once_without_gaps(docs, empty):
    path = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = strings(3000)
    ids = [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert packing.load_words(path).encode(texts) == ids
    rows = packing.pack_documents(docs, path).toPandas()
    for i, text in enumerate(TEXTS):
        own = rows[rows["doc_id"] == i].sort_values("start")
        want = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert b"".join(own["ids"]) == want and (own["doc_tokens"] == len(want) // 4).all()
    for _, pieces in rows.sort_values("offset").groupby("sequence_id"):
        assert pieces["length"].sum() <= 4096
        assert (pieces["offset"] == pieces["length"].cumsum() - pieces["length"]).all()
    assert packing.pack_documents(empty, path).count() == 0


def test_packing_merges_a_word_once_whatever_punctuation_follows():
    path = tokenizer_file("word_bpe_49k.json")
    words, library = packing.WordTokens(path), Tokenizer.from_file(path)
    texts = ["Été$$$ été!? été, ÉTÉ", "don't e\u0301te\u0301. <|endoftext|>. ...", "\ufb01n. \u0130x, \u03a3\u03c2; a\u0338<"]
    assert words.encode(texts) == [np.array(library.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    words.clear()
    words.encode(["weather$$$ weather!? weather"])
    assert set(words) == {b"weather", b"$$$", b"!?", b"weather$$$", b"weather!?"}


def test_differencing_balances_and_adds_sequences_only_when_needed():
    lengths = [RANDOM.randint(1, 500) for _ in range(2000)]
    found = packing.fill_sequences(lengths)
    assert sorted(i for members in found for i in members) == list(range(2000))
    assert len(found) <= -(-sum(lengths) // 4096) + 1
    assert len(packing.fill_sequences([3000, 3000, 3000])) == 3


def test_repeated_words_follow_the_definition():
    for _ in range(200):
        words = [RANDOM.choice([b"a", b"b"]) for _ in range(RANDOM.randint(0, 40))]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        assert line_quality.repeated_words(words) == len(covered)


def test_frequent_lines_go_and_only_depleted_documents_are_rejected(spark, empty):
    notice = " ".join(WORDS[:12])
    rows = [(i, f"{prose(40)}\n{notice}\n{prose(30)}", "en", "host") for i in range(12)]
    rows += [(20, "\n".join([notice] + [prose(3)]), "en", "host"), (21, f"{notice}\n{WORDS[5]} {prose(7)} {prose(6)}", "en", "other")]
    rows += [(30 + i, "\n".join([BASE, PASSAGE]), "en", "copies") for i in range(15)] + [(50, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    verdict = {r["doc_id"]: r for r in line_quality.judge_documents(docs, limit=10, least_left=0.5).collect()}
    assert all(verdict[i]["kept"] and verdict[i]["removed_words"] == 12 for i in range(12))
    assert not verdict[20]["kept"] and not verdict[50]["kept"] and verdict[21]["kept"]
    assert all(verdict[30 + i]["kept"] for i in range(15))  # copies of one text are not many documents
    left = {r["doc_id"]: r["text"] for r in line_quality.clean_documents(docs, 10, 0.5).collect()}
    assert left[3] == "\n".join(rows[3][1].split("\n")[::2]) and left[21] == rows[13][1] and 20 not in left
    assert line_quality.judge_documents(empty).count() == 0


def test_pages_of_mostly_menu_are_different_documents(spark):
    menu = [f"{prose(3)} {word}" for word in WORDS[:20]]
    rows = [(i, "\n".join([*menu, *(prose(8) for _ in range(1 + i % 3))]), "host") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = line_quality.judge_documents(docs, least_left=0.5).collect()
    assert all(r["removed_words"] == 80 and not r["base_failed"] and not r["kept"] for r in found)


def test_lines_are_judged_by_their_share_of_a_large_host(spark):
    short, menu = " ".join(WORDS[:3]), " ".join(WORDS[3:9])
    rows = [(i, "\n".join([prose(25), *[short] * (i % 33 == 0), *[menu] * (i % 20 == 0)]), "host") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r["doc_id"]: r["removed_words"] for r in line_quality.judge_documents(docs).collect()}
    assert found == {i: None if i % 20 else 6 for i in range(1000)}


def test_secrets_are_found_and_plain_long_words_are_not(spark, empty):
    # the keys are made up for this test
    keys = ["".join(RANDOM.choice("0123456789abcdef") for _ in range(40)) for _ in range(60)]
    rows = [(i, f'{prose(20)} token = "{k}" {prose(5)}', "h") for i, k in enumerate(keys)]
    rows += [(100 + i, f"{prose(9)} internationalisation{i} chapter2-section-overview {prose(4)}", "h") for i in range(60)]
    docs = spark.createDataFrame([*rows, (500, None, None), (501, "", "h")], "doc_id long, text string, source string")
    found = {(r["doc_id"], r["secret"]) for r in secret_scan.scan_documents(docs).collect()}
    assert found == set(enumerate(keys))
    assert docs.count() == secret_scan.redact_secrets(docs).where("text is null or not text rlike '[0-9a-f]{40}'").count()
    assert secret_scan.scan_documents(empty).count() == 0


def test_every_long_run_of_a_word_is_a_candidate(spark):
    # the keys are made up for this test
    key, token = "04dbebab91ab85687d33eeaaf9ac699e", "eyJhbGciOiJIUzI1NiJ9.eyJzdWIiOiIxMjM0In0.c2lnbmF0dXJlMTIz"
    texts = [f'{{"client_identifier":"x","api_token":"{key}","session_identifier":"{token}"}}',
             f'set aws_secret_access_key:"{key}"', f"https://host.example/path?api_key={key}&user=1", f"{key}==", f"say {token}."]
    docs = spark.createDataFrame([(i, t, "h") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    found = {(r["doc_id"], r["word_no"], r["candidate"]): r["before"] for r in secret_scan.find_candidates(docs).collect()}
    assert set(found) == {(0, 1, key), (0, 1, token), (1, 2, key), (2, 1, key), (3, 1, key + "=="), (4, 2, token)}
    assert found[0, 1, key].endswith('"api_token":"') and found[1, 2, key] == 'aws_secret_access_key:"'


def test_forest_learns_from_every_labelled_finding(spark):
    """30,000 copies of one key and 50 other words, all made up for this test."""
    copy = F.col("id") < 30_000
    rows = spark.range(30_050).select(
        F.when(copy, "made-up-key-0").otherwise(F.concat(F.lit("word-"), "id")).alias("candidate"), copy.cast("double").alias("label"),
        *[F.when(copy, 40.0).otherwise(16.0).alias(name) for name in secret_scan.FEATURES])
    forest = secret_scan.fit_forest(rows)
    assert [forest.predict(Vectors.dense([size] * len(secret_scan.FEATURES))) for size in (40.0, 16.0)] == [1.0, 0.0]


def test_secrets_are_found_without_a_name_and_near_harmless_words(spark):
    # the keys are made up for this test
    keys = ["".join(RANDOM.choice("0123456789abcdef") for _ in range(40)) for _ in range(63)]
    access = "AKIA" + "".join(RANDOM.choice("ABCDEFGH234567") for _ in range(16))
    rows = [(i, f"{prose(9)} api_key={k} {prose(5)}") for i, k in enumerate(keys[:60])]
    rows += [(60, f"latest token = {keys[60]}"), (61, f"jo@mail.example.com token = {keys[61]}"), (62, f"{prose(4)} {keys[62]}"), (63, access)]
    rows += [(100 + i, f"{prose(9)} chapter{i}-section-overview {10 ** 15 + i ** 9} {prose(4)}") for i in range(60)]
    rows += [(200, f"commit {keys[0]}"), (201, "id: 123e4567-e89b-12d3-a456-426614174000")]
    docs = spark.createDataFrame([(i, t, "h") for i, t in rows], "doc_id long, text string, source string")
    found = {(r["doc_id"], r["secret"]) for r in secret_scan.scan_documents(docs).collect()}
    assert found == {*enumerate(keys), (63, access)}


@pytest.mark.parametrize("group_segments", [repeated_text.GROUP_SEGMENTS, 2])
def test_repeated_passages_equal_brute_force(docs, empty, group_segments):
    seen: set[bytes] = set()
    want = {}
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = b"\1" * 100
            seen.add(data[k:k + 100])
        want[i] = (bytes(b for b, g in zip(data, gone) if not g), len(data), sum(gone))
    rows = repeated_text.remove_repeats(docs, group_segments).collect()
    assert {r["doc_id"]: (bytes(r["kept"]), r["n_bytes"], r["n_removed"]) for r in rows} == want
    short = repeated_text.without_repeats(docs, group_segments)
    assert short.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in short.collect()} == {
        i: kept.decode("utf-8", "ignore") if gone else TEXTS[i]
        for i, (kept, size, gone) in want.items() if not gone or gone < size}
    assert repeated_text.remove_repeats(empty).count() == 0


def test_passages_around_the_least_length_equal_brute_force(spark):
    shared = prose(60)[:300]
    pieces = [shared[a:a + RANDOM.randint(90, 115)] for a in range(0, 180, 3)]
    texts = [prose(3) + "".join(RANDOM.choice(pieces) + prose(RANDOM.randint(0, 12)) for _ in range(3)) for _ in range(150)]
    texts += texts[:5]
    seen: set[str] = set()
    want = {}
    for i, text in enumerate(texts):
        gone = set()
        for k in range(len(text) - 99):
            if text[k:k + 100] in seen:
                gone |= set(range(k, k + 100))
            seen.add(text[k:k + 100])
        want[(1 << 60) + i] = "".join(c for k, c in enumerate(text) if k not in gone).encode()
    rows = [((1 << 60) + i, t) for i, t in enumerate(texts)]
    # a repeated row is the same document, and rows without an id are left alone
    docs = spark.createDataFrame([*rows, rows[0], (None, texts[0])], "doc_id long, text string").repartition(3)
    found = [(r["doc_id"], bytes(r["kept"])) for r in repeated_text.remove_repeats(docs).collect()]
    assert len(found) == len(rows) + 2 and dict(found) == want | {None: texts[0].encode()}


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_equal_brute_force(spark, percent):
    texts = []
    for _ in range(12):
        words = prose(RANDOM.randint(3, 150)).split()
        for _ in range(6):
            texts.append(" ".join(w if RANDOM.random() > 0.01 else RANDOM.choice(WORDS) for w in words))
    texts += [None, "", "one", "One", " one\n", "one two"]
    sets = [{tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if (w := (t or "").lower().split()) else set() for t in texts]
    first = list(range(len(texts)))
    for _ in texts:  # carry the smallest id along the links until it rests
        for i, j in combinations(range(len(texts)), 2):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                first[i] = first[j] = min(first[i], first[j])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r[1:] for r in similar_sets.link_documents(docs, 3, percent).collect()}
    assert rows == {i: (len(s), first[i]) for i, s in enumerate(sets)}


def test_links_lead_through_the_parts_of_a_large_group(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "PART_SHINGLES", 1500)
    words = prose(700).split()
    texts = [" ".join(words[5 * i:5 * i + 300]) for i in range(60)]  # only neighbours are linked
    docs = spark.createDataFrame(list(enumerate(texts + [prose(300)])), "doc_id long, text string")
    rows = {r["doc_id"]: r["component_id"] for r in similar_sets.link_documents(docs).collect()}
    assert rows == dict.fromkeys(range(60), 0) | {60: 60}


def test_sets_that_share_only_a_passage_do_not_meet(spark):
    texts = [prose(150) + " " + PASSAGE for _ in range(30)]
    texts += [t + " more" for t in texts[:10]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = similar_sets.index_sets(docs, 5, 80).withColumnRenamed("doc_id", "first")
    assert {tuple(sorted(r)) for r in similar_sets.meet_alike(sets, 80).collect()} == {(i, i + 30) for i in range(10)}


def test_documents_without_an_id_are_kept(spark):
    rows = [(1, BASE), (2, BASE), (3, PASSAGE), (None, BASE), (None, BASE), (None, PASSAGE + " more"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [tuple(r) for r in similar_sets.keep_one_of_each(docs).collect()]
    assert sorted(found, key=str) == sorted([rows[0], *rows[2:]], key=str)


def test_nearest_codes_equal_brute_force(spark):
    codes = [RANDOM.getrandbits(64) - (1 << 63) for _ in range(150)]
    codes += [c ^ (1 << RANDOM.randrange(60)) for c in codes[:50]] + [codes[0]] * 30
    table = spark.createDataFrame([*enumerate(codes), (999, None)], "id long, code long")
    rows = hamming_search.nearest_codes(table.where("id % 50 = 0"), table, k=7).collect()
    found = {q: [(r["distance"], r["id"]) for r in sorted(rows, key=lambda r: r["rank"]) if r["query_id"] == q]
             for q in range(0, len(codes), 50)}
    for q, got in found.items():
        assert got == sorted((((codes[q] ^ c) & (1 << 64) - 1).bit_count(), i) for i, c in enumerate(codes))[:7]


def test_search_takes_only_codes_nearer_than_the_best_so_far(spark):
    # all share the first segment with the query and differ from it by 0 to 40 other bits
    index = spark.createDataFrame([(((1 << n) - 1) << 16, n, 0, 0) for n in range(41)],
                                  "code long, first long, part int, value long")
    queries = spark.createDataFrame([(0, (7, 7)), (0, (7, 8)), (0, None)], "query long, worst struct<distance:int,first:long>")
    found = [hamming_search.nearer_codes(queries.where(known), index, 0).count()
             for known in ("worst.first = 7", "worst.first = 8", "worst is null")]
    assert found == [7, 8, 41]


def test_context_mixing_is_a_distribution_and_learns_from_context(spark, docs, empty):
    triples = np.random.default_rng(1).integers(0, 3, (context_mixing.CLASSES,) * 3).astype("float32")
    scores = context_mixing.Mixer(context_mixing.bit_counts(triples)).class_scores()
    assert np.allclose((10 ** scores.astype("float64")).sum(axis=-1), 1, atol=1e-4)
    english, other = WORDS[:15], WORDS[15:30]
    rows = [(i, " ".join(RANDOM.choice((english, other)[i % 2]) for _ in range(200))) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = context_mixing.score_documents(table.where("doc_id >= 150"), table.where("doc_id < 150")).toPandas()
    assert (found["score"] > found["base_score"]).all() and (found["n_tokens"] == 201).all()
    odd = context_mixing.score_documents(docs.drop("score"), docs).toPandas().set_index("doc_id")
    assert odd["n_tokens"][0] == 1 and np.isfinite(odd["score"]).all() and len(odd) == len(TEXTS)
    assert context_mixing.score_documents(empty.drop("score"), empty).count() == 0


def test_scores_learn_which_word_follows_which(spark, monkeypatch):
    monkeypatch.setattr(context_mixing, "SHARE_TOKENS", 300)
    # four words of one class, always in the same order or in any
    same = [w for w in (f"{i}end" for i in range(4))]
    ordered = [(i, " ".join((same * 10)[i % 4:][:30])) for i in range(40)]
    mixed = [(i, " ".join(RANDOM.choice(same) for _ in range(30))) for i in range(40, 50)]
    docs = spark.createDataFrame(ordered + mixed, "doc_id long, text string")
    found = context_mixing.score_documents(docs, docs.where("doc_id < 40")).toPandas().set_index("doc_id")["score"]
    assert found[:40].min() > -5 and found[found.index >= 40].max() < -15

    texts = ["a b a b", "b a", ""]
    n = Counter(pair for t in texts for pair in zip(["", *t.split()], [*t.split(), ""]))
    keys = np.unique(context_mixing.keys_of_texts(texts, 3))
    learned = context_mixing.pair_counts(spark.createDataFrame([(t,) for t in texts], "text string"), 3).toArrow()
    total = []
    for share, _, steps in context_mixing.by_share(keys):
        asked = pa.table({"block": [0], "share": [share], "steps": [steps]})
        found = context_mixing.look_up(learned.filter(pc.equal(learned["share"], share)), asked)
        total += context_mixing.from_bytes(found["pairs"][0].as_py()).tolist()
    assert sorted(total) == sorted(n.values())


def test_scoring_shuffles_the_texts_once(spark):
    docs = spark.createDataFrame([(i, prose(30)) for i in range(20)], "doc_id long, text string")
    scored = context_mixing.score_documents(docs, docs)
    scored.collect()
    assert "ReusedExchange" in scored._jdf.queryExecution().executedPlan().toString()


def test_languages_are_told_apart(spark, docs, empty):
    say = {"en": "the weather in this town is often better than people think", "de": "das wetter in dieser stadt ist oft besser als man denkt",
           "fr": "le temps dans cette ville est souvent meilleur que les gens ne pensent"}
    rows = [(lang, " ".join(RANDOM.sample(text.split(), 8))) for lang, text in say.items() for _ in range(60)]
    labelled = spark.createDataFrame(rows, "lang string, text string")
    asked = spark.createDataFrame([*rows[::10], (None, None), (None, "12 !")], "want string, text string")
    path = tokenizer_file("piece_bpe_32k.model")
    found = language_id.identify_languages(asked, labelled, path).collect()
    assert all(r["lang_pred"] == (r["want"] or "und") and 0 <= r["score"] <= 1 for r in found)
    assert {r["lang_pred"] for r in language_id.identify_languages(docs, empty, path).collect()} == {"und"}


def test_rare_languages_are_learned_from_large_tables(spark):
    rows = [("en", prose(8)) for _ in range(5000)] + [("fr", prose(8)) for _ in range(90)]
    rows.append(("de", "das wetter in dieser stadt ist oft besser"))
    labelled = spark.createDataFrame(rows, "lang string, text string")
    chosen = {r["lang"]: r["count"] for r in language_id.choose_training(labelled, 600).groupBy("lang").count().collect()}
    assert chosen["de"] == 1 and chosen["fr"] == 90 and 130 < chosen["en"] < 270
    asked = spark.createDataFrame([("das wetter ist besser",)], "text string")
    found = language_id.identify_languages(asked, labelled, tokenizer_file("piece_bpe_32k.model"), 600).first()
    assert found["lang_pred"] == "de"


def test_ids_stay_exact_next_to_missing_ones(spark):
    large = [(1 << 60) + 1, (1 << 60) + 3, (1 << 60) + 5]
    text = prose(60)
    docs = spark.createDataFrame([(None, prose(50), "h"), (large[0], text, "h"), (large[1], text, "h"), (large[2], prose(70), "h")],
                                 "doc_id long, text string, source string").coalesce(1)
    path = tokenizer_file("word_bpe_49k.json")
    found = [packing.pack_documents(docs, path), line_quality.judge_documents(docs), similar_sets.link_documents(docs),
             context_mixing.score_documents(docs.withColumn("score", F.lit("x")), docs), token_count.count_tokens(docs, tokenizer_file("byte_bpe_50k.json"))]
    for result in found:
        assert {r["doc_id"] for r in result.select("doc_id").collect()} == {None, *large}
    groups = {r["doc_id"]: r["component_id"] for r in found[2].collect()}
    assert groups[large[1]] == large[0] and groups[large[2]] == large[2]
    left = {r["doc_id"]: r["n_removed"] for r in repeated_text.remove_repeats(docs.select("doc_id", "text")).collect()}
    assert left == {None: 0, large[0]: 0, large[1]: len(text), large[2]: 0}


def test_chances_of_words_are_summed_over_all_segmentations():
    pieces = {p: i for i, p in enumerate(["▁", "a", "b", "ab", "▁a", "ba", "aba", "bab"])}
    chances = np.random.default_rng(3).uniform(0.001, 0.2, (len(pieces), 2))
    model = language_id.LanguageModel(["x", "y"], pieces, chances)

    def listed(text: str) -> np.ndarray:
        """Sum over every way to cut the text, found one by one."""
        if not text:
            return np.ones(2)
        total = model.chances[-1] * listed(text[1:])
        for piece, i in pieces.items():
            if text.startswith(piece):
                total = total + chances[i] * listed(text[len(piece):])
        return total

    words = ["a", "ab", "abbab", "cab", "babab", "ccc"]
    assert np.allclose(model.score_words(words), [np.log(listed("▁" + w)) for w in words])
    # the chance of a word far too long for a plain number falls evenly with its length
    lengths = model.score_words(["ab" * n for n in (1000, 2000, 3000)])
    assert np.isfinite(lengths).all() and np.allclose(lengths[2] - lengths[1], lengths[1] - lengths[0])


def test_number_signs_are_no_letters(spark, docs):
    labelled = spark.createDataFrame([("en", "the cat and the dog"), ("de", "der Hund und die Katze")], "lang string, text string")
    asked = spark.createDataFrame([("½ ² ① 7",), ("the dog",)], "text string")
    found = language_id.identify_languages(asked, labelled, tokenizer_file("piece_bpe_32k.model")).collect()
    assert {r["text"]: r["lang_pred"] for r in found} == {"½ ² ① 7": "und", "the dog": "en"}
