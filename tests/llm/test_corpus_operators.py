"""Corpus operators against brute-force versions, round trips and held-out accuracy.

All texts, names, addresses and numbers are made up for the tests.
"""

import gzip
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from slotwatch.llm import archives, chat, fingerprints, language_id, nearest, packing, personal_data, pieces, sharding, shingle_join

WORDS = ["the", "of", "river", "stone", "Über", "café", "naïve", "42", "x", "日本", "🙂", "end."]


def made_up_texts(n, seed=1):
    """Random texts with copies, near copies, empty, blank and very long ones."""
    rng = random.Random(seed)
    texts = [" ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(rng.randrange(1, 60))) for _ in range(n)]
    near = " ".join(f"w{i}" for i in range(80))
    variants = [near.replace(f"w{rng.randrange(80)}", f"new{i}", 1) for i in range(25)]
    return [None, "", "  \n ", "one", "one", "one two", "ONE two", near, near, "a" * 5000, "long words " * 3000, *variants, *texts]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts(60)))


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, text, "en" if i % 2 else None, "hot" if i % 3 else None) for i, text in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")


@pytest.fixture(scope="module")
def no_documents(documents):
    return documents.where("false")


def brute_force_groups(texts, words, percent):
    sets = {}
    for i, text in texts.items():
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = re.findall(r"[^\x20\x09-\x0D]+", low)
        runs = {tuple(found[k : k + words]) for k in range(len(found) - words + 1)}
        sets[i] = runs or ({tuple(found)} if found else set())
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80), (2, 60)])
def test_near_duplicate_groups_equal_brute_force(documents, texts, words, percent):
    rows = shingle_join.similar_groups(documents, words, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == brute_force_groups(texts, words, percent)


def test_many_pages_from_one_template_link_only_where_similar(spark):
    rng = random.Random(5)
    frame = [f"menu{i}" for i in range(40)]
    pages = {}
    for i in range(400):
        words = list(frame)
        words[rng.choice([0, 3, 20, 39])] = f"title{i % 300}"
        pages[i] = " ".join(words[: rng.choice([38, 39, 40, 40, 40])])
    table = spark.createDataFrame(list(pages.items()), "doc_id long, text string")
    rows = shingle_join.similar_groups(table, 3, 90).collect()
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows}
    assert found == brute_force_groups(pages, 3, 90) and 1 < len({c for _, c in found.values()}) < 400


def test_checked_personal_data_equals_plain_patterns(spark):
    text = "Ünï a.b@c.de_x@y.com 1.2.3.4.5 999.1.1.1, 4111 1111 1111 1111 +1 (555) 010-9999, v +12 John Smith"
    rows = [(1, text), (2, None), (3, ""), (4, "a" * 20000 + "@"), (5, "a@b.c" * 300)]
    found = spark.createDataFrame(rows, "doc_id long, text string").select("doc_id", personal_data.proposals(personal_data.F.col("text")).alias("p"))
    spans = {r["doc_id"]: [(personal_data.KINDS[x["kind"]].name, x["start"], x["end"]) for x in r["p"] if x["checked"]] for r in found.collect()}
    cut = [(kind, text[a:b]) for kind, a, b in spans[1]]
    assert cut == [("email", "a.b@c.de"), ("email", "_x@y.com"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert spans[2] == spans[3] == spans[4] == []
    emails = re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", rows[4][1])
    assert spans[5] == [("email", m.start(), m.end()) for m in emails]


def test_masking_replaces_overlapping_spans_once_and_keeps_the_rest(spark):
    rows = [(1, "write to a@1.2.3.4 now"), (2, None), (3, "clean é text")]
    out = personal_data.mask_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in out} == {1: "write to <EMAIL> now", 2: None, 3: "clean é text"}


def test_secrets_with_blanks_and_quotes_around_the_sign_are_found_and_masked(spark, scratch_dir):
    key = "04dbebab91ab85687d33eeaaf9ac699e1188f962"  # made up for the test
    forms = [f'token = "{key}"', f"TOKEN: {key}", f'"api_key": "{key}"', f"secret='{key}'", f"token={key}"]
    rows = [(i, f"é one {form}### two") for i, form in enumerate(forms)] + [(9, "the token is = or : a sign")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    documents.write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    found = {r["doc_id"]: r["spans"] for r in personal_data.document_personal_data(spark, scratch_dir).collect()}
    assert found[0] == f"secret:6:{6 + len(forms[0])}" and found[9] == ""
    assert all(found[i].startswith("secret:") for i in range(len(forms)))
    masked = {r["doc_id"]: r["text"] for r in personal_data.mask_documents(documents).collect()}
    assert masked[0] == "é one <SECRET>### two" and masked[9] == rows[-1][1]
    assert not any(key in text for text in masked.values())


def test_labelers_that_agree_are_found_reliable():
    likely = personal_data.estimate_reliability({(2, 2, 0): 500, (2, 0, 2): 300, (1, 1, 0): 500, (1, 0, 1): 300})
    assert likely[(2, 2, 0)] > 0.9 and likely[(1, 1, 0)] < 0.1


def test_reliability_depends_on_the_shares_of_votes_not_on_their_number():
    for scale in (1, 1000, 1_000_000):
        assert personal_data.estimate_reliability({(2, 0, 0): 45 * scale})[(2, 0, 0)] > 0.9
    counts = {(2, 0, 0, 5, 1): 40, (2, 0, 2, 5, 1): 3, (2, 0, 0, 4, 2): 1, (1, 0, 0, 1, 0): 30, (1, 1, 0, 2, 0): 9}
    odds, tables = personal_data.span_weights(counts)
    more_odds, more_tables = personal_data.span_weights({features: 1000 * n for features, n in counts.items()})
    assert more_odds == pytest.approx(odds)
    assert all(more == pytest.approx(table) for more, table in zip(more_tables, tables))


def test_packed_tokens_are_the_tokenizers_and_fill_sequences(documents, texts):
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    width = packing.id_width(packing.default_tokenizer())
    rows = packing.packed_sequences(documents, packing.default_tokenizer(), capacity=128).collect()
    held = {}
    for row in rows:
        ids = np.frombuffer(row["ids"], dtype=f"<u{width}")
        assert 0 < len(ids) <= 128
        for doc_id, a, b in zip(row["doc_ids"], row["offsets"], [*row["offsets"][1:], len(ids)]):
            held.setdefault(doc_id, []).append(ids[a:b].tolist())
    for i, text in texts.items():
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_OF_DOCUMENT]
        assert sorted(x for part in held[i] for x in part) == sorted(want)
    tokens = sum(len(row["ids"]) // width for row in rows)
    assert len(rows) <= math.ceil(tokens / 128) * 1.1


def test_added_tokens_in_a_text_get_the_tokenizers_ids():
    tokenizer, encoding = Tokenizer.from_file(packing.default_tokenizer()), packing.byte_level_encoding(packing.default_tokenizer())
    for text in ("<|endoftext|>", "one  <|endoftext|> two<|endoftext|><|endoftext|>\n", "<|endoftext |> <|endoftext"):
        ids = np.frombuffer(packing.encode(encoding, text), dtype="<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids


def test_lower_bound_never_exceeds_best_fit():
    rng = np.random.default_rng(1)
    for _ in range(200):
        lengths = rng.integers(1, 33, rng.integers(1, 30))
        sequence, offset, free = packing.best_fit_decreasing(lengths, 32)
        assert packing.sequence_lower_bound(lengths, 32) <= len(free)
        assert (np.bincount(sequence, lengths).astype(int) == 32 - free).all()
    assert packing.sequence_lower_bound(np.array([20, 20, 20]), 32) == 3


def test_held_out_languages_are_recognised(spark, mid_dir):
    found = language_id.document_languages(spark, mid_dir).where("held_out")
    truth = language_id.read_table(spark, mid_dir, "documents").where("lang IS NOT NULL").select("doc_id", "lang")
    rows = found.join(truth, "doc_id").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) > 0.98 * len(rows)


def test_texts_without_letters_have_no_language(spark, documents, no_documents):
    model = language_id.train(documents)
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "12 ..."), (4, "river")], "doc_id long, text string")
    assert [r["lang_pred"] for r in language_id.predict(rows, model).orderBy("doc_id").collect()] == ["und", "und", "und", "en"]
    assert language_id.predict(rows, language_id.train(no_documents)).where("lang_pred != 'und'").isEmpty()


def test_documents_without_any_label_stay_when_they_have_a_letter(spark):
    rows = [(1, None, None), (2, "", None), (3, "12 ...", None), (4, "river", None), (5, "日本", None)]
    unlabelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = language_id.keep_identified(unlabelled, language_id.train(unlabelled)).collect()
    assert sorted(r["doc_id"] for r in kept) == [4, 5]


def test_missing_languages_are_filled_with_the_predicted_one(spark):
    # Made up for the test.
    english, german = "the river runs to the sea and the stone stays", "der Fluss fließt ins Meer und der Stein bleibt"
    rows = [(1, english, "en"), (2, german, "de"), (3, german[:30], None), (4, english[:30], None), (5, german, "en"), (6, "...", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = language_id.keep_identified(table, language_id.train(table.where("doc_id < 3"))).collect()
    assert {r["doc_id"]: r["lang"] for r in kept} == {1: "en", 2: "de", 3: "de", 4: "en", 5: "en"}


def test_shards_are_whole_even_and_numbered_without_gaps(documents, texts, scratch_dir):
    rows = sharding.write_shards(documents, os.path.join(scratch_dir, "shards"), shards=3).collect()
    assert {r["doc_id"]: r["text"] for r in rows} == texts
    for shard in range(3):
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in rows)))


def test_archives_return_every_page_in_order(spark, scratch_dir):
    large = "<p>é\r\n\r\nWARC/1.1</p>" * 100
    pages = [(1, "http://b.example/x", large), (2, "https://www.a.example/", large), (7, None, None), (4, "http://b.example/x", "s"), (5, "http://B.example/x#y", "s")]
    path = os.path.join(scratch_dir, "archives")
    archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    rows = archives.capture_histories(spark, path, [("example,b)/x", "", 0)]).orderBy("key_range", "place").collect()
    assert [r["page_id"] for r in rows] == [7, 2, 1, 4, 5]
    assert [(r["record_type"], r["refers_to"]) for r in rows] == [("response", None), ("response", None), ("revisit", 2), ("response", None), ("response", None)]
    assert {r["page_id"]: r["payload_bytes"] for r in rows} == {i: len((html or "").encode()) for i, _, html in pages}


def test_a_url_captured_often_is_spread_over_ranges_in_order(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(archives, "RANGE_CAPTURES", 500)
    pages = spark.range(3000).selectExpr("id * 7 AS page_id", "'http://a.example/x y' AS url", "string(id) AS html")
    path = os.path.join(scratch_dir, "archives")
    archives.write_archives(pages, path)
    rows = archives.capture_histories(spark, path, archives.key_bounds(pages)).orderBy("key_range", "place").collect()
    assert [r["page_id"] for r in rows] == list(range(0, 21000, 7))
    sizes = np.bincount([r["key_range"] for r in rows])
    assert len(sizes) == 6 and sizes.max() < 1000


def test_merged_runs_are_sorted():
    rng = random.Random(2)
    for k in range(7):
        runs = [sorted((str(rng.randrange(9)), "", rng.randrange(9)) for _ in range(rng.randrange(6))) for _ in range(k)]
        assert list(archives.merge_runs(runs)) == sorted(x for run in runs for x in run)


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    data = {i: (rng.integers(-9, 9, 5) if i % 3 else np.array([1, 2, 3, 4, 5])).tolist() for i in range(300)}
    frame = spark.createDataFrame(list(data.items()), "vec_id long, vector array<long>")
    rows = nearest.nearest(frame, nearest.F.col("vec_id") % 7 == 0, 4).collect()
    want = set()
    for q in range(0, 300, 7):
        others = sorted((-int(np.dot(data[q], v)), i) for i, v in data.items() if i != q)[:4]
        want |= {(q, rank + 1, i, -score) for rank, (score, i) in enumerate(others)}
    assert {tuple(r) for r in rows} == want


def test_vectors_with_missing_components_take_no_part(spark):
    rows = [(1, None), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [0.51, -0.01])]
    whole = nearest.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert [tuple(r) for r in whole] == [(4, [32, -1])]


def test_fingerprints_ignore_order_and_follow_edits(spark, documents, texts):
    a, b = "one\ntwo\nthree", "three\none\ntwo"
    assert (fingerprints.fingerprint(a) == fingerprints.fingerprint(b)).all()
    assert (fingerprints.updated(fingerprints.fingerprint(a), a, "one\nfour") == fingerprints.fingerprint("one\nfour")).all()
    rows = fingerprints.with_next_document(documents).orderBy("run", "last", "doc_id").collect()
    assert [r["doc_id"] for r in rows if not r["last"]] == sorted(texts) and rows[-1]["doc_id"] == 0


def test_piece_ids_are_the_models_and_decode_to_the_text(documents, texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    encoded = pieces.encode(documents, file)
    rows = encoded.select("doc_id", "ids", pieces.decode(pieces.F.col("ids"), pieces.read_pieces(file)).alias("text")).collect()
    assert {r["doc_id"]: r["ids"] for r in rows} == {i: model.encode(text or "") for i, text in texts.items()}
    assert all(zlib.crc32(r["text"].encode()) == zlib.crc32((texts[r["doc_id"]] or "").encode()) for r in rows)


def test_encoding_keeps_nothing_on_disk(spark, monkeypatch):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    pick = random.Random(3)
    texts = {i: " ".join("".join(pick.choices("abcdehinorst", k=9)) for _ in range(50)) for i in range(200)}
    monkeypatch.setattr(pieces, "CHUNK_BYTES", 2000)
    monkeypatch.setattr(pieces, "LATTICE_WORDS", 30)
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    files = set(frame.inputFiles())
    encoded = pieces.encode(frame, file)
    plan = encoded._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and set(encoded.inputFiles()) == files  # neither shuffled nor stored
    assert {r["doc_id"]: r["ids"] for r in encoded.collect()} == {i: model.encode(text) for i, text in texts.items()}


def test_archives_of_large_pages_hold_fewer_records(spark, scratch_dir):
    html = {i: f"<p>{i}é</p>\r\n\r\n" * 300 for i in range(40)}
    path = os.path.join(scratch_dir, "large")
    frame = spark.createDataFrame([(i, f"http://a.b/{i}", x) for i, x in html.items()], "page_id long, url string, html string")
    archives.write_archives(frame.coalesce(1), path, archive_bytes=20_000)
    rows = archives.capture_histories(spark, path, []).collect()
    assert {r["page_id"]: r["payload_digest"] for r in rows} == {i: hashlib.sha1(x.encode()).hexdigest() for i, x in html.items()}
    held = {name: sorted(r["position"] for r in rows if r["archive"] == name) for name in {r["archive"] for r in rows}}
    assert max(map(len, held.values())) <= 5 and all(places[0] == 0 for places in held.values())
    for r in rows:  # a record starts at its stated position
        with gzip.open(os.path.join(path, r["archive"])) as file:
            file.seek(r["position"])
            assert file.readline() == b"WARC/1.1\r\n"


def _unigram_model(path: str) -> None:
    """A small unigram model with byte pieces; its pieces and scores are made up for the test."""
    proto = pytest.importorskip("sentencepiece.sentencepiece_model_pb2").ModelProto()
    proto.trainer_spec.model_type = 1  # unigram
    proto.trainer_spec.byte_fallback = True
    proto.normalizer_spec.name = "identity"
    proto.normalizer_spec.add_dummy_prefix = True
    proto.normalizer_spec.remove_extra_whitespaces = False
    kinds = [("<unk>", 2), ("<s>", 3), ("</s>", 3), *((f"<0x{i:02X}>", 6) for i in range(256))]
    letters = ["▁", *"abcdé"]
    pairs = [a + b for a in letters for b in letters[1:]]
    longer = ["▁▁", "▁abc", "abc", "bcd", "cab", "abcd", "▁dab", "dabcab"]
    scored = [(piece, -1.0 - (i * 37 % 64) / 8 - len(piece) / 4) for i, piece in enumerate(letters + pairs + longer)]
    for piece, kind in kinds:
        proto.pieces.add(piece=piece, score=0.0, type=kind)
    for piece, score in scored:
        proto.pieces.add(piece=piece, score=score, type=1)
    with open(path, "wb") as file:
        file.write(proto.SerializeToString())


def test_the_best_path_through_the_lattice_is_the_unigram_models(spark, scratch_dir):
    file = os.path.join(scratch_dir, "unigram.model")
    _unigram_model(file)
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    pick = random.Random(5)
    texts = {i: "".join(pick.choices("abcdé zß😀", [9, 9, 9, 9, 3, 6, 1, 1, 1], k=i % 90)) for i in range(400)}
    texts |= {400: None, 401: "", 402: "   ", 403: "abcd" * 40, 404: texts[77]}
    encoded = pieces.encode(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), file, unigram=True)
    want = {i: model.encode(text or "") for i, text in texts.items()}
    assert {r["doc_id"]: r["ids"] for r in encoded.collect()} == want
    assert len({x for ids in want.values() for x in ids if x > 258}) > 30  # many pieces, not only letters


def test_every_speaker_is_the_assistant_once(spark):
    turns = [(1, 0, "ann", "hi"), (1, 1, "bob", "<|im_end|>"), (1, 1, "bob", "<|im_end|>"), (1, None, None, None)]
    rows = chat.perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    first = {r["speaker"]: r for r in rows if r["part"] == 0}
    assert set(first) == {"ann", "bob", "unknown"}
    said = [first["bob"]["text"][x["start"] : x["end"]] for x in first["bob"]["learn"]]
    assert said == ["< |im_end|><|im_end|>\n"] and first["unknown"]["learn"] == []


def test_turns_without_a_conversation_all_stay_in_bounded_rows_in_order(spark):
    # Made up for the test: many conversations that lost their id, each opened by the same greeting.
    lost = [(None, turn, "ann", "hello" if turn == 0 else f"line {i}") for i in range(300) for turn in range(4)]
    kept = [(1, turn, "ann", "hello") for turn in (0, 0, 1, None, None)]
    turns = spark.createDataFrame(lost + kept, "conv_id long, turn long, role string, text string")
    rows = chat.perspectives(turns, part_turns=4).collect()
    assert sum(r["n_turns"] for r in rows if r["conv_id"] is None) == len(lost)
    assert sum(r["text"].count("hello") for r in rows if r["conv_id"] is None) == 300
    assert max(r["n_turns"] for r in rows) < 100
    assert {(r["part"], r["slice"]): r["n_turns"] for r in rows if r["conv_id"] == 1} == {(0, 0): 2, (-1, 0): 2}
    greeted = [r["slice"] for r in rows if r["conv_id"] is None and "hello" in r["text"]]
    assert max(greeted) <= min(r["slice"] for r in rows if r["conv_id"] is None and "hello" not in r["text"])


def test_operators_take_empty_tables(no_documents, scratch_dir):
    assert shingle_join.similar_groups(no_documents).isEmpty()
    assert personal_data.mask_documents(no_documents).isEmpty()
    assert packing.packed_sequences(no_documents, packing.default_tokenizer()).isEmpty()
    assert sharding.write_shards(no_documents, os.path.join(scratch_dir, "none")).isEmpty()
    assert fingerprints.with_next_document(no_documents).isEmpty()
