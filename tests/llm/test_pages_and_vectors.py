"""Archives, languages, vectors, pieces, personal data and preferences, on small made-up rows."""

import hashlib
import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from sluice.llm import language, private_data, subwords, vector_dedup, warc
from sluice.llm.preferences import format_preferences

RECORD = "b\r\n\r\nWARC/1.0\r\nWARC-Type: x\r\n\r\n"


def test_archives_give_all_payloads_back(spark, tmp_dir):
    # Made-up pages, some of which look like archive records themselves.
    pages = [(1, "u\r\nX: y", "a" * 999), (2, None, None), (3, "u", RECORD * 40), (4, "u", RECORD * 40), (5, "u", "é日\r\n\r\n" * 3000), (6, "", "\r\n"), (7, "u", "\r\n\r\n"), (8, "u", "\r\n\r\nWARC/1.0\r\n"), (9, "u", "WARC/1.0\r\n")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_dir}/archives", segment_chars=100)
    rows = {r.page_id: tuple(r)[1:] for r in warc.read_archives(spark, f"{tmp_dir}/archives").collect()}
    for page, _, html in pages:
        data = (html or "").encode()
        assert rows[page] == (len(data), hashlib.sha1(data).hexdigest(), *(("revisit", 4) if page == 3 else ("response", None)))


def test_languages(spark):
    # Made-up texts in two languages that differ in their letters.
    docs = spark.createDataFrame([("the thing that they think", "en"), ("über schöne grüße für müde", "de")] * 5 + [(None, "en"), ("x", None)], "text string, lang string")
    model = language.train_text_model(docs)
    assert model.languages == ["de", "en", language.UNKNOWN]
    rows = [(1, "they think that thing", "en", "a.example.com"), (2, "schöne grüße für", None, None), (3, "", "de", "b.example.de"), (4, None, None, None)]
    found = {r.id: r.language for r in language.identify(spark.createDataFrame(rows, "id long, text string, declared string, host string"), model).collect()}
    # Numbers and addresses must not hide the language; invented ones here.
    numbers = spark.createDataFrame([(1, "20.118.157.107 they +1 (726) 555-7857 think 4325404893167225", None, None)], "doc_id long, text string, lang string, source string")
    assert language.known_language(numbers, model).count() == 1
    assert found[1] == "en" and found[2] == "de" and set(found) == {1, 2, 3, 4}


def brute_links(rows):
    units = {i: np.array(v, float) / np.linalg.norm(v) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    return {i: sum(j != i and len(units[j]) == len(units[i]) and units[j] @ units[i] >= 0.9 for j in units) if i in units else 0 for i, _ in rows}


@pytest.mark.parametrize("tile", [1024, 60])
def test_vector_links_reach_their_recall(spark, monkeypatch, tile):
    monkeypatch.setattr(vector_dedup, "TILE_ROWS", tile)
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(60, 16))
    rows = [(k, (centres[k % 60 if k % 3 else 0] + draw.normal(size=16) * draw.choice([0, 0.2, 0.35])).tolist()) for k in range(600)]
    rows += [(1000, None), (1001, []), (1002, [0.0] * 16), (1003, [None] * 16), (1004, [float("nan")] * 16), (1005, [1.0, 2.0]), (1006, [2.0, 4.0])]
    want = brute_links(rows)
    got = {r.vec_id: r for r in vector_dedup.vector_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert got.keys() == want.keys()
    assert all(got[i].n_links <= n for i, n in want.items())
    assert sum(r.n_links for r in got.values()) >= 0.95 * sum(want.values())
    assert got[1006].component_id == 1005 and got[1002].component_id == 1002


def test_rare_vector_links_are_found(spark, monkeypatch):
    # One vector in a hundred has a near copy, so the sample vectors have hardly any link.
    monkeypatch.setattr(vector_dedup, "QUERY_ROWS", 60)
    monkeypatch.setattr(vector_dedup, "CELL_ROWS", 4)
    draw = np.random.default_rng(3)
    units = draw.normal(size=(4000, 16))
    units /= np.linalg.norm(units, axis=1)[:, None]
    aside = draw.normal(size=(40, 16))
    aside -= (aside * units[:40]).sum(axis=1)[:, None] * units[:40]
    copies = units[:40] + 0.48 * aside / np.linalg.norm(aside, axis=1)[:, None]
    both = np.concatenate([units, copies])
    lengths = np.linalg.norm(both, axis=1)
    want = (both @ both.T >= 0.9 * np.outer(lengths, lengths)).sum(axis=1) - 1
    rows = [(k, v.tolist()) for k, v in enumerate(both)]
    got = {r.vec_id: r.n_links for r in vector_dedup.vector_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert all(got[i] <= n for i, n in enumerate(want))
    assert sum(got.values()) >= 0.95 * want.sum()


def test_repeated_long_pages_come_back_twice(spark, tmp_dir):
    html = "<p>é</p>" * 40
    pages = spark.createDataFrame([(1, "u", html, 0), (1, "u", html, 0), (2, "u", "short", 0), (2, "u", "short", 0), (3, None, None, 0), (4, "v", html[:-4] + "</q>", 0)], "page_id long, url string, html string, HTML int")
    warc.write_archives(pages, f"{tmp_dir}/archives", segment_chars=100)
    rows = sorted((r.page_id, r.payload_bytes, r.payload_digest) for r in warc.read_archives(spark, f"{tmp_dir}/archives").collect())
    assert len(rows) == 6
    told = {(i, len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest()) for i, h in ((1, html), (2, "short"), (3, None), (4, html[:-4] + "</q>"))}
    assert set(rows) == told


def test_pieces_equal_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    texts = ["Hello  world", "", None, " a", "日本語 \U0001f600", "a\nb\tc  ", " " * 40 + "def", "aaaaaaaaaaaaaaa 123456 unbelievably", "x▁y", "word " * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    coded = subwords.encode_texts(docs)
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], subwords.MODEL_FILE))
    for r in coded.collect():
        assert r.pieces == model.encode(texts[r.doc_id] or "")
        assert r.round_trip
    assert {r.doc_id: r.text for r in subwords.decode_pieces(coded).collect()} == {i: (t or "").replace("▁", " ") for i, t in enumerate(texts)}


def test_encoding_holds_few_words_at_once():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], subwords.MODEL_FILE), "rb") as f:
        encode = subwords._encoder(f.read(), subwords.BPE)
    batch = pa.record_batch([pa.array(range(40)), pa.array(["some plain words " * 6000] * 40)], ["id", "text"])
    list(encode(iter([batch.slice(0, 1)])))
    tracemalloc.start()
    rows = sum(part.num_rows for part in encode(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == 40
    assert peak < 8 * batch.nbytes


def test_unigram_pieces_have_the_best_total_score():
    pieces = {"▁": (1, -3.0), "a": (2, -2.0), "b": (3, -2.5), "ab": (4, -3.0), "▁a": (5, -3.5), "bab": (6, -4.0), "▁ab": (7, -6.5)}
    scores = {p: s for p, (_, s) in pieces.items()}

    def best(word):
        return max(((scores[word[:n]] + best(word[n:])) for n in range(1, len(word) + 1) if word[:n] in scores), default=0.0) if word else 0.0

    by_id = {i: s for i, s in pieces.values()}
    words = ["▁abab", "▁ab", "▁a", "▁babab", "▁aab"]
    for word, ids in subwords.WordEncoder(pieces, subwords.UNIGRAM).encode(words):
        assert sum(by_id[i] for i in np.frombuffer(ids, np.int32)) == pytest.approx(best(word))


def test_personal_data_is_replaced_consistently(spark):
    # Invented people, numbers and addresses.
    text = "Mrs Anna Smith (anna.smith7@mail.example.com, +1 (017) 555-7713) paid with 4845168114407329 from 97.51.17.173. Smith left."
    docs = spark.createDataFrame([(1, text), (2, "Write to anna.smith7@mail.example.com"), (3, None), (4, "version 1.2.3, order 9807915762804491"), (5, "")], "doc_id long, text string")
    rows = {r.doc_id: r for r in private_data.replace_private_data(docs, b"key").collect()}
    assert not any(x in rows[1].text for x in ("Anna", "Smith", "anna.smith7", "555-7713", "4845168114407329", "97.51.17.173"))
    new = {kind: (value, rows[1].text) for _, _, kind, value in private_data.find_entities(rows[1].text)}
    assert {private_data.MAIL, private_data.PHONE, private_data.CARD, private_data.ADDRESS} <= new.keys()
    assert new[private_data.MAIL][0] in rows[2].text
    assert rows[3].text is None and rows[4].text == "version 1.2.3, order 9807915762804491" and rows[5].text == ""


def test_one_person_and_one_number_keep_one_surrogate(spark):
    # Invented people and numbers.
    texts = ["Mrs Anna Smith, 555-123-4567", "Dr Anna Smith, +1 555-123-4567", "Ms Anna Jones, 555-123-9999", "Mr Anna Smith", "Mrs Anna Smith", None, "Dr Lee Wong", "Dr Lee Wong"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, TEXT string")
    new = {r.doc_id: r.text for r in private_data.replace_private_data(docs, b"key").collect()}
    first, last = new[0].split(",")[0].split(" ")[1:]
    assert [new[i].split(",")[0].split(" ")[1:] for i in (1, 3, 4)] == [[first, last]] * 3
    assert new[2].split(" ")[1] == first and new[2].split(",")[0].split(" ")[2] != last
    assert new[1].split(", ")[1] == "+1 " + new[0].split(", ")[1] != new[2].split(", ")[1]
    assert new[6] == new[7] != texts[6] and new[5] is None
    assert private_data.replace_private_data(docs.limit(0), b"key").count() == 0


@pytest.mark.parametrize(
    "text, kind, value",
    [
        # Invented card and phone numbers.
        ("4845168114407329 12/27", private_data.CARD, "4845168114407329"),
        ("4845 1681 1440 7329 123", private_data.CARD, "4845168114407329"),
        ("27 4845168114407329", private_data.CARD, "4845168114407329"),
        ("555-123-4567 2024", private_data.PHONE, "5551234567"),
        ("2024 555-123-4567", private_data.PHONE, "5551234567"),
        ("555.123.4567, later", private_data.PHONE, "5551234567"),
        ("020 7946 0958", private_data.PHONE, "02079460958"),
    ],
)
def test_numbers_beside_others_are_found(text, kind, value):
    assert [e[2:] for e in private_data.find_entities(text)] == [(kind, value)]


def test_clashing_surrogates_move_on(spark, monkeypatch):
    # With one digit for all first choices, every phone number clashes at first.
    real = private_data.surrogate
    values = [f"1017555{n:04d}" for n in range(30)]
    entities = spark.createDataFrame([(private_data.PHONE, v) for v in values], "kind string, value string")
    monkeypatch.setattr(private_data, "surrogate", lambda key, kind, value, attempt=0: real(key, kind, value if attempt else "10175550000", attempt))
    attempts = {r.value: r.attempt for r in private_data._distinct(entities, b"key").collect()}
    new = {private_data.surrogate(b"key", private_data.PHONE, v, a) for v, a in attempts.items()}
    assert len(new) == len(values) and not new & set(values)


def test_preferences(spark):
    # Made-up chats.
    kind = "conv_id long, turn long, role string, text string"
    chosen = [(1, 0, "user", "hi"), (1, 0, "user", "hi"), (1, 1, "assistant", "good"), (2, 0, None, None), (None, 0, "user", "lost"), (3, 0, "user", "q")]
    rejected = [(1, 0, "user", "hi"), (1, 1, "assistant", "bad"), (1, 2, "user", "why"), (2, 0, None, None)]
    rows = {r.conv_id: r for r in format_preferences(spark.createDataFrame(chosen, kind), spark.createDataFrame(rejected, kind)).collect()}
    assert rows.keys() == {1, 2, 3}
    assert rows[1].prompt == "<|user|>\nhi<|end|>\n" and rows[1].prompt_turns == 1
    assert [tuple(s) for s in rows[1].chosen] == [("<|assistant|>\n", False), ("good<|end|>\n", True)]
    assert [s.text for s in rows[1].rejected if s.learn] == ["bad<|end|>\n"]
    assert rows[2].chosen == rows[2].rejected == []
    assert rows[3].prompt == "" and rows[3].rejected == []
