"""Token counts, packing, personal data, languages, toxicity and quality on small rows."""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from textlens.llm import language_id, packing, personal_data, token_counts, toxicity, weak_quality, word_bpe
from textlens.llm.queries import word_tokenizer
from textlens.llm.tables import by_remainder, read

# Made up for these tests: odd spellings, invisible and combining characters, special tokens, long words.
ODD_TEXTS = [None, "", " \n\t ", "It's 20 o'clock, WE'LL go!!", "Σίσυφος ΟΔΟΣ É é ı İ ﬁ", "a\x1cb c d​e",
             "x<|endoftext|>Y<|startoftext|>", "<|ENDOFTEXT|> <|x|>", "word" * 3000, "日本語 текст 😀👍🏽 ١٢٣", "'s''t'''re",
             "same text", "same text"]
COLUMNS = "doc_id long, text string, lang string, size int, score string"


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, None, 1, "x") for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", "en", None, None)]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="module")
def encoded():
    tokenizer = Tokenizer.from_file(word_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_token_caches_hold_a_word_once(encoded):
    with open(word_tokenizer(), encoding="utf-8") as f:
        spec = f.read()
    text = "river river, (river) don't été été, \tĉ\t ĉ Ã©"
    counter, encoder = token_counts.TokenCounter(spec), packing.TokenEncoder(spec)
    assert counter.count(text) == len(encoded(text))
    assert encoder.encode(text) == np.array(encoded(text), "<u4").tobytes()
    for owner in (counter, encoder):
        caches = [c for c in vars(owner).values() if isinstance(c, word_bpe.ChunkCache)]
        assert sum("river" in c for c in caches) == 1


def test_token_counts_equal_the_tokenizer(odd_docs, encoded):
    rows = token_counts.count_tokens(odd_docs, word_tokenizer(), limit=5).collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    for r in rows:
        text = "no id" if r.doc_id is None else ODD_TEXTS[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(encoded(text))), text
        assert r.over_limit == (r.n_tokens > 5)


def check_packing(pieces, ids_by_doc, capacity):
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    for doc_id, ids in ids_by_doc.items():
        at = 0
        for p in sorted(by_doc.pop(doc_id), key=lambda p: p.start):
            data = np.array(ids[p.start:p.start + p.length], "<u4").tobytes()
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids), zlib.crc32(data))
            at += p.length
        assert at == len(ids)
    assert not by_doc
    padding = 0
    for ps in by_sequence.values():
        at = 0
        for p in sorted(ps, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= capacity
        padding += capacity - at if at & (at - 1) else 0
    return padding


def test_packing_is_exact_on_odd_texts(odd_docs, encoded):
    pieces = packing.pack_documents(odd_docs, word_tokenizer(), capacity=64, min_piece=4).collect()
    ids = {i: encoded(t) + [2] for i, t in enumerate(ODD_TEXTS)} | {None: encoded("no id") + [2]}
    check_packing(pieces, ids, 64)


def test_packing_wastes_little(spark, data_dir, encoded):
    docs = read(spark, data_dir, "documents")
    pieces = packing.pack_documents(docs, word_tokenizer()).collect()
    ids = {r.doc_id: encoded(r.text) + [2] for r in docs.select("doc_id", "text").collect()}
    assert check_packing(pieces, ids, 4096) < 0.01 * sum(map(len, ids.values()))


# The patterns in their plain form; the values below are invented.
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
         "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
PRIVATE_TEXTS = ["a@b.c_d@e.f x@y 1.2.3.4.5.6.7.8 1.2.3.400 😀 é q@w.ee.", "001.0255.03.4 a@b.c@d.e ..@-.- 1 2",
                 "4111 1111 1111 1111, 4111-1111-1111-1112, +1 (222) 333-4444", "x" * 3000 + "@a.b", "1 " * 30000,
                 "+1" + "2" * 30000, None, ""]


def plain_spans(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = [int(c) for c in re.sub("[^0-9]", "", m[0])][::-1]
            luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
            if {"email": True, "ip": kind != "ip" or all(int(p) < 256 for p in m[0].split(".")),
                    "card": 13 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]:
                out.append((kind, m.start(), m.end()))
    return out


def test_personal_data_equals_plain_patterns(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(PRIVATE_TEXTS)],
                                 "doc_id long, text string, spans string")
    for r in personal_data.sanitise(docs).collect():
        expected = plain_spans(PRIVATE_TEXTS[r.doc_id])
        assert [tuple(s) for s in r.base_spans] == expected
        if not expected:
            assert r.masked_text == r.text


def test_words_that_reveal_an_entity_are_masked(spark):
    # Invented: one name stands near one address in different contexts; the other words are everywhere.
    texts = [f"please write {w} to Zorgon at zz@mail.test soon {w}" for w in ("again", "today", "later", "maybe")]
    texts += ["please write again today later maybe soon to someone"] * 40 + [texts[0]] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = {r.doc_id: r.masked_text for r in personal_data.sanitise(docs).collect()}
    assert all("Zorgon" not in masked[i] and "[EMAIL]" in masked[i] and "please write" in masked[i] for i in range(4))
    assert masked[10] == texts[10]


def test_a_value_that_occurs_once_is_protected(spark):
    # Invented: a name beside an address, both seen once, among everyday words.
    texts = ["please write again to Zorgon at zz@mail.test soon"] + ["please write again to someone at work soon"] * 60
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = {r.doc_id: r.masked_text for r in personal_data.sanitise(docs).collect()}
    assert "Zorgon" not in masked[0] and masked[0].startswith("please write again to") and masked[0].endswith("soon")
    assert masked[1] == texts[1]


def test_revealing_words_are_masked_in_the_whole_text(spark):
    # Invented: a long letter that opens with the name standing beside the address at its end.
    everyday = "please write again to someone at work soon "
    texts = ["Zorgon Ugo says " + everyday * 20 + "to zorgon at zz@mail.test Ugo"] + ["says " + everyday] * 60
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = {r.doc_id: r.masked_text for r in personal_data.sanitise(docs).collect()}
    assert not re.search("zorgon|ugo", masked[0], re.IGNORECASE)
    assert "says " + everyday * 20 + "to " in masked[0] and "[EMAIL]" in masked[0]
    assert masked[1] == texts[1]


def test_languages_of_held_out_documents(spark, data_dir, odd_docs):
    docs = read(spark, data_dir, "documents")
    held_out = by_remainder("doc_id", 3) == 1
    model = language_id.fit_centroids(docs.filter(~held_out))
    found = language_id.identify_languages(docs.filter(held_out), model).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.filter("lang = lang_pred").count() > 0.97 * found.count()
    odd = {r.doc_id: r for r in language_id.identify_languages(odd_docs, model).collect()}
    assert len(odd) == len(ODD_TEXTS) + 1
    assert [odd[i].lang_pred for i in range(3)] == ["und"] * 3 and odd[11].lang_pred in ("en", "de", "fr", "es")


def test_toxicity_of_held_out_documents(spark, odd_docs):
    docs = read(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), "documents")
    labels = read(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), "labels")
    held_out = by_remainder("doc_id", 5) == 0
    lexicon = toxicity.fit_lexicon(docs, labels.filter(~held_out))
    found = toxicity.score_toxicity(docs, lexicon).join(labels.filter(held_out), "doc_id")
    right = found.groupBy("toxic").agg({"predicted": "avg"}).collect()
    shares = {r[0]: r[1] for r in right}
    assert shares[1] > 0.9 and shares[0] < 0.02
    assert toxicity.score_toxicity(odd_docs, lexicon).filter("score between 0 and 1").count() == len(ODD_TEXTS) + 1


def test_rare_insults_enter_the_lexicon(spark):
    # Invented: one insult in most toxic texts, another in 25 of 4,000, as in a rare language.
    rows = [(i, f"{'zorgel' if i < 50 else 'blarg'} says number {i}" if i % 2 else f"mister says number {i}", i % 2)
            for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    weights = toxicity.fit_lexicon(docs.select("doc_id", "text"), docs.select("doc_id", "toxic")).weights
    assert {"blarg", "zorgel"} <= {word for word in ("blarg", "zorgel", "mister") if any(map(word.startswith, weights))}
    assert not any(map("mister".startswith, weights))


def test_lexicon_sees_through_disguises():
    # Invented insults in disguise; the phrases are harmless uses of the same words.
    lexicon = toxicity.Lexicon({"idiot": 4.0, "trash": 4.0}, toxicity.EXCEPTIONS, (1.0, 1.0, -2.0))
    hits = [lexicon.features(t)[0] > 0 for t in ("1d10t", "іdіоt", "ＩＤＩＯＴs", "id­iot", "Tra$h!",
                                                 "the trash can", "nonidiotic", "", None)]
    assert hits == [True] * 5 + [False] * 4


def test_quality_keeps_clean_documents(spark, data_dir, odd_docs):
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    weights = weak_quality.fit_quality(docs)
    found = weak_quality.score_quality(docs, weights).join(labels, "doc_id")
    assert found.filter("quality = 1 and not keep").count() <= 0.01 * found.filter("quality = 1").count()
    assert found.filter("quality = 0 and not keep").count() > 0.5 * found.filter("quality = 0").count()
    assert weak_quality.score_quality(odd_docs, weights).filter("score between 0 and 1").count() == len(ODD_TEXTS) + 1


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, toxic int")
    assert token_counts.count_tokens(none, word_tokenizer()).isEmpty()
    assert packing.pack_documents(none, word_tokenizer()).isEmpty()
    assert personal_data.sanitise(none).isEmpty()
    assert language_id.identify_languages(none, language_id.fit_centroids(none)).isEmpty()
    assert toxicity.score_toxicity(none, toxicity.fit_lexicon(none, none)).isEmpty()
    assert weak_quality.score_quality(none, weak_quality.fit_quality(none)).isEmpty()


def test_a_long_list_of_addresses_is_masked(spark):
    # Made-up addresses.
    text = " ".join(f"Person writes from user{i}@mail{i}.org today." for i in range(400))
    docs = spark.createDataFrame([(1, text), (2, "Nothing here today."), (3, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in personal_data.sanitise(docs).collect()}
    assert len(got[1].base_spans) == 400 and "@" not in got[1].masked_text
    assert got[2].masked_text == "Nothing here today." and got[2].spans == [] and got[3].masked_text is None


def test_numbers_are_not_words_but_disguised_letters_are():
    lexicon = toxicity.Lexicon({"ass": 3.0, "idiot": 3.0})
    assert lexicon.features("455 people paid $455, 4.55 or 455.") == (0.0, 0.0)
    for text in ("what an 1d10t", "\u00efdi\u00f6t!", "\U0001d422\U0001d41d\U0001d422\U0001d428\U0001d42d"):
        assert lexicon.features(text)[0] > 0, text
