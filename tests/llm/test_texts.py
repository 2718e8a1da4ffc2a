"""Operations on single documents: quality, language, licences, secrets, tokens and benchmark questions."""

import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from ledgerlens.llm import decontamination, jobs, language_id, licenses, quality, secrets, sentencepieces

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, id string"
PLAIN = "A plain sentence about rivers and hills that nobody wrote before today, with a few more words at its end."


def documents(spark, texts):
    """Documents with extra columns whose names clash with those of results."""
    return spark.createDataFrame([(k, t, "en", "s", len(t or ""), "x", "y") for k, t in enumerate(texts)], DOCS)


def by_id(frame, *columns):
    return {r["id"]: tuple(r[c] for c in columns) for r in frame.collect()}


ODD_TEXTS = [None, "", " ", "...", "a", PLAIN, PLAIN, "word " * 60_000, "x" * 100_000, "日本語のテキスト 😀"]


def test_held_out_quality(spark, small_tables):
    scored = jobs.quality_scores(spark, small_tables).where("held_out")
    labels = spark.read.parquet(f"{small_tables}/labels.parquet")
    rows = scored.join(labels, "doc_id").select("predicted", "quality").collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.9 * len(rows)


def test_class_prior_and_risk_on_separate_groups():
    draw = np.random.default_rng(3)
    good, bad = draw.normal(2, 1, (4000, 3)), draw.normal(-2, 1, (1000, 3))
    model = quality.fit_features(good[:2000], np.vstack([good[2000:], bad]))
    assert abs(model.prior - 2 / 3) < 0.08
    value = (bad - model.mean) / model.scale @ model.weights + model.bias
    assert (value < 0).mean() > 0.95


def test_quality_of_odd_texts(spark):
    docs = documents(spark, ODD_TEXTS)
    model = quality.fit(docs, docs.select("doc_id").limit(0))
    scores = by_id(quality.score(docs, model), "score")
    assert len(scores) == len(ODD_TEXTS) and all(0 <= s <= 1 for s, in scores.values())
    assert scores[0] == scores[1] == (0.0,)
    assert quality.keep_good(docs, model).columns == docs.columns


def test_held_out_language(spark, small_tables):
    found = jobs.document_languages(spark, small_tables).where("held_out")
    given = spark.read.parquet(f"{small_tables}/documents.parquet").where("lang IS NOT NULL")
    rows = found.join(given, "doc_id").select("lang", "lang_pred").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows)


def test_code_lengths_are_those_of_a_distribution():
    counts = np.zeros((64, 64, 64))
    counts[1, 2, 3], counts[1, 2, 4], counts[5, 2, 3] = 6, 2, 4
    bits = language_id.code_lengths(counts)
    assert math.isclose(bits[1, 2, 3], -math.log2(6 / 10))
    assert math.isclose(bits[1, 2, 9], -math.log2(2 / 10) - math.log2(2 / 14) - math.log2(2 / 14) + 6)
    assert (np.exp2(-bits).sum(axis=-1) <= 1 + 1e-9).all()


def test_language_of_odd_texts(spark):
    docs = documents(spark, ODD_TEXTS)
    found = by_id(language_id.identify(docs, language_id.fit(docs)), "language", "score")
    assert [k for k, (name, _) in found.items() if name == "und"] == [0, 1, 2, 3]
    nothing = language_id.fit(docs.limit(0))
    assert set(by_id(language_id.identify(docs, nothing), "language").values()) == {("und",)}


def test_license_notices_equal_brute_force(spark):
    texts = ["Intro.\nLicensed under the Apache License, Version 2.0.\nEnd.", "released UNDER the mit license", PLAIN,
             "Some text. Licensed under CC BY-NC 4.0. More text.", "The licence of poets is general.", *ODD_TEXTS]
    found = {(r.id, r.license) for r in licenses.license_notices(documents(spark, texts)).collect()}
    assert found == {(0, "Apache-2.0"), (1, "MIT"), (3, "CC-BY-NC-4.0")}


def test_size_bounds_and_telling_words_lose_nothing():
    def dice(a, b):
        return 2 * len(a & b) / (len(a) + len(b))

    telling = set(licenses.telling_words(licenses.NOTICES, 0.8))
    for text in (t for texts in licenses.NOTICES.values() for t in texts):
        template = sorted(licenses._bigrams(text))
        sizes = licenses.size_bounds(len(template), 0.8)
        for kept in range(1, len(template) + 1):
            part = set(template[:kept])
            if dice(part, set(template)) >= 0.8:
                assert kept in sizes and telling & {w for b in part for w in b.split()}


# Made-up credentials.
SECRET_TEXTS = ["token = 'abc123def456' and password:short", "Secret=token:abcdefgh AKIA" + "Q7" * 10,
                "0123456789abcdef01234567 " + "é" * 5 + "deadbeefdeadbeefdeadbeef", "AKIAAKIA",
                "key kR8vQ2mX9bLw4TzN7pYc3HdF6s end", "empty file d41d8cd98f00b204e9800998ecf8427e"]


def test_known_secrets_equal_python_patterns(spark):
    texts = [*SECRET_TEXTS, *ODD_TEXTS]
    rows = secrets.with_secret_spans(documents(spark, texts), spans_col="found").select("doc_id", "found").collect()
    for row in rows:
        expected = sorted((m.start(), kind, m.end()) for kind, (pattern, group, least) in
                          enumerate(secrets.KNOWN_FORMS.values())
                          for m in re.finditer(pattern, texts[row.doc_id] or "") if len(m.group(group)) >= least)
        assert [tuple(s) for s in row.found if s.kind < 3] == expected
    kinds = {r.doc_id: {secrets.KINDS[s.kind] for s in r.found} for r in rows}
    assert kinds[4] == {"entropy_base64"} and kinds[5] == {"hex"}


def test_random_keys_in_one_case_are_secrets(spark):
    # Made-up keys, then strings of the same characters that are not random.
    texts = ["use k7q2zx9vw4mt8rj3nb6p now", "use JBSWY3DPEHPK3PXQ7R2M4ZTA now", "use aaaaaaaaaaaaaaaazzzz1111 now",
             "use ABABABABABABABABABXX22 now"]
    rows = secrets.with_secret_spans(documents(spark, texts), spans_col="found").collect()
    found = {r.doc_id: [(s.start, secrets.KINDS[s.kind], s.end) for s in r.found] for r in rows}
    assert found == {0: [(4, "entropy_lower", 24)], 1: [(4, "entropy_upper", 28)], 2: [], 3: []}


def test_window_entropy_equals_brute_force(spark):
    values = ["0011223344556677889900", "abcdefabcdefabcdefabcdef12", "0" * 25, "0123456789abcdef0123"]
    frame = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in frame.select(secrets.window_entropy(F.col("v"), "0123456789abcdef", 20)).collect()]
    for value, entropy in zip(values, got, strict=True):
        windows = [Counter(value[k:k + 20]) for k in range(len(value) - 19)]
        assert math.isclose(entropy, max(-sum(n / 20 * math.log2(n / 20) for n in w.values()) for w in windows), abs_tol=1e-9)


def test_redaction_keeps_rows_and_other_text(spark):
    docs = secrets.redact_documents(documents(spark, [*SECRET_TEXTS, *ODD_TEXTS]))
    rows = {r.doc_id: r for r in docs.collect()}
    assert docs.columns == DOCS.replace(" long", "").replace(" string", "").split(", ")
    assert rows[0].text == "[SECRET]' and password:short" and rows[0].n_chars == len(rows[0].text)
    assert rows[6].text is None and rows[11].text == PLAIN
    assert rows[5].text == SECRET_TEXTS[5]  # the digest of the empty text is allowed


def test_many_secrets_in_one_text(spark):
    # Made-up digests, more than are gathered at a time.
    digests = [hashlib.sha256(str(k).encode()).hexdigest() for k in range(2 * secrets.BLOCK + 1)]
    docs = documents(spark, ["é " + " é ".join(digests), digests[0]])
    spans = secrets.with_secret_spans(docs, spans_col="found").orderBy("doc_id").first().found
    assert [s.start for s in spans if secrets.KINDS[s.kind] == "hex"] == [2 + 67 * k for k in range(len(digests))]
    texts = {r.doc_id: r.text for r in secrets.redact_documents(docs).collect()}
    assert texts == {0: "é " + " é ".join(["[SECRET]"] * len(digests)), 1: "[SECRET]"}


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECES_FILE)


LOSSLESS = ["a  b   c ", "▁x ▁▁the", "tabs\tand\r\nlines\n\n", "<s> </s> <0x0A>", "\x00", "日本語 ﬁ 😀", " lead", "q" * 300]


def test_tokens_without_dropout_are_the_library_s(small_tables, model_file):
    import pandas as pd
    vocabulary, model = sentencepieces.load_vocabulary(model_file), sentencepiece.SentencePieceProcessor(model_file=model_file)
    texts = pd.read_parquet(f"{small_tables}/documents.parquet")["text"].head(100).tolist() + LOSSLESS[2:4]
    encoded = sentencepieces.Encoder(vocabulary).encode(texts)
    assert [x.tolist() for x in encoded] == [model.encode(text) for text in texts]


def test_dropout_varies_and_decodes_exactly(spark, model_file):
    vocabulary = sentencepieces.load_vocabulary(model_file)
    texts = [*LOSSLESS, *ODD_TEXTS]
    docs, seen = documents(spark, texts), set()
    for seed in range(2):
        encoded = sentencepieces.encode(docs, vocabulary, dropout=0.3, seed=seed)
        assert by_id(sentencepieces.decode(encoded, vocabulary), "text") == {k: (t,) for k, t in enumerate(texts)}
        seen.add(hashlib.sha1(repr(by_id(encoded, "tokens")).encode()).hexdigest())
    assert len(seen) == 2
    words = [" sentence", "rivers", "é日x▁", "\n"]
    assert [np.frombuffer(x, np.int32).tolist() for x in sentencepieces.encode_words(words, vocabulary, 0.3, 5)] == [
        sentencepieces.encode_word(w, vocabulary, 0.3, 5) for w in words]


def test_each_occurrence_of_a_word_draws_anew(spark, model_file):
    vocabulary = sentencepieces.load_vocabulary(model_file)
    docs = documents(spark, ["sentence " * 2000] * 2)
    first, second = (r.tokens for r in jobs.tokenised(docs).collect())
    cuts = [Counter(map(tuple, np.split(tokens, np.flatnonzero(np.isin(tokens, starts))[1:])))
            for tokens in (np.array(first), np.array(second))
            for starts in [[k for k, text in enumerate(vocabulary.texts) if text.startswith(b" ")]]]
    assert min(map(len, cuts)) > 10
    assert first != second


def test_remembered_words_are_cut_as_single_ones(model_file):
    vocabulary = sentencepieces.load_vocabulary(model_file)
    text = " ".join(["rivers and hills", "é日x▁ sentence", "\n", "q" * 60] * 30)
    words = sentencepieces._UNITS.findall(" " + text)
    keys = sentencepieces._draw(np.int64(7), np.arange(len(words)), 0).tolist()
    alone = [token for word, key in zip(words, keys) for token in sentencepieces.encode_word(word, vocabulary, 0.2, key)]
    assert sentencepieces.Encoder(vocabulary, 0.2).encode(["", text], np.array([1, 7]))[1].tolist() == alone


QUESTION = ("A train leaves Paris at 60 km per hour and reaches the coast after 3 hours of steady travel, so how far "
            "away is the coast from Paris in the end")


def test_benchmark_questions_with_changed_parameters(spark):
    changed = QUESTION.replace("60", "75").replace("3 hours", "4 hours").replace("Paris", "Rome")
    torn = QUESTION.replace("leaves Paris", "leaves Rome")
    texts = [f"Before it. {QUESTION}. After it.", f"Well:\n{changed}.", torn, PLAIN, QUESTION[:50], *ODD_TEXTS]
    docs = documents(spark, texts)
    benchmark = spark.createDataFrame([(7, QUESTION), (8, None), (9, "too short")], "item_id long, text string")
    found = by_id(decontamination.benchmark_matches(docs, benchmark), "item_id", "changed_slots")
    assert found == {0: (7, 0), 1: (7, 3)}
    kept = decontamination.without_benchmark(docs, benchmark)
    assert kept.count() == len(texts) - 2 and kept.columns == docs.columns
    assert decontamination.without_benchmark(docs, benchmark.limit(0)).count() == len(texts)
    assert decontamination.benchmark_matches(docs.limit(0), benchmark).count() == 0


def test_benchmark_questions_with_longer_parameters_and_short_ones(spark):
    longer = (QUESTION.replace("60", "1,250.5").replace("3 hours", "0.5 hours").replace("Paris", "New York City"))
    opening = "Maria buys some apples at the old market and sells them again at home"
    short, numbers = "Why is the sky blue at night", "Add 3 to 4 and 5 to 6 and 7 to 8"
    texts = [longer, opening.replace("Maria", "Anna Lee"), f"He asked: {short.lower()}?", short[:-6], numbers,
             numbers.replace("5", "9"), PLAIN, *ODD_TEXTS]
    items = [(1, QUESTION), (2, opening), (3, short), (4, numbers), (5, "The end"), (6, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.benchmark_matches(documents(spark, texts), benchmark)
    assert by_id(found, "item_id") == {0: (1,), 1: (2,), 2: (3,), 4: (4,)}


def test_features_of_no_texts():
    assert quality.text_features(pa.array([], pa.string())).shape[0] == 0
