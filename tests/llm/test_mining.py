"""Phrase mining, hard negatives and the toxicity classifier."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from ledgerlens.llm import hard_negatives, jobs, phrases, toxicity
from tests.support import assert_same, duck_frames

DOCS = "doc_id long, text string, lang string, phrase string, score string, id string"


def documents(spark, texts, lang="en"):
    """Documents with extra columns whose names clash with those of results."""
    return spark.createDataFrame([(k, t, lang, "p", "s", "i") for k, t in enumerate(texts)], DOCS)


def phrases_by_sql(docs, **limits):
    return duck_frames(documents=docs.toPandas()).sql(phrases.phrases_sql(**limits)).df()


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up texts in three languages with set phrases, odd separators, ties and repeated rows."""
    draw, rows = random.Random(8), []
    words = [f"w{k}" for k in range(40)] + ["Ünter", "日本", "x" * 200]
    sets = ["red hot chili pepper", "New\tYork  City", "a b", "of the", "one two three"]
    for k in range(600):
        text = "".join(draw.choice([*words[:draw.randint(2, 43)], *sets]) + draw.choice([" ", " ", " ", "  ", ", ", "\n", "\v", "."])
                       for _ in range(draw.randint(0, 60)))
        rows.append((k, text, draw.choice(["en", "en", "de", None, "und"]), "p", "s", "i"))
    rows += [(700, None, "en", "p", "s", "i"), (701, "", None, "p", "s", "i"), (702, " \t. ", "fr", "p", "s", "i"), *rows[:40],
             (703, "very long " * 1_500, "xx", "p", "s", "i")]
    return spark.createDataFrame(rows, DOCS)


@pytest.mark.parametrize("min_count, best", [(5, 2000), (30, 7)])
def test_phrases_equal_counting_every_phrase(corpus, min_count, best):
    found = phrases.mine_phrases(corpus, min_count=min_count, best=best)
    assert_same(found.toPandas(), phrases_by_sql(corpus, min_count=min_count, best=best))


def test_phrases_that_the_sample_missed_are_found(spark):
    texts = [f"alpha beta gamma delta {k}" for k in range(40)]
    docs = documents(spark, texts).select("text", "lang")
    nothing_proposed = phrases.frequent_phrases(docs, 30).collect()
    assert {(r.phrase, r["count"]) for r in nothing_proposed if r.words in (0, 4)} == {("", 200), ("alpha beta gamma delta", 40)}
    assert len(nothing_proposed) == len({r.phrase for r in nothing_proposed}) == 11


def test_phrases_of_no_documents(spark):
    assert phrases.mine_phrases(documents(spark, ["a"]).limit(0)).count() == 0
    assert phrases.mine_phrases(documents(spark, [None, "", "a b"])).count() == 0


def negatives_by_loops(rows):
    """Every window of every positive, from the plain definition."""
    rows, found = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows], []
    for anchor, own, vector in rows:
        if anchor % 10:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(vector, v)), i, label) for i, label, v in rows if i != anchor)
        for positive, positive_id, _ in [r for r in ranked if r[2] == own][:5]:
            inside = [(s, i) for s, i, label in ranked if label != own and -30 * positive <= -100 * s <= -90 * positive]
            found += [(anchor, positive_id, rank, i, -positive, -s) for rank, (s, i) in enumerate(inside[:10], 1)]
    return sorted(found)


def test_negatives_equal_loops(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "_ANCHORS_PER_PASS", 11)
    monkeypatch.setattr(hard_negatives, "_TILE_CELLS", 64)
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(400, 6))
    vectors[30:90] = vectors[30]
    vectors[100:130] = np.round(vectors[100:130])
    rows = [(k, int(draw.integers(0, 4)), v.tolist()) for k, v in enumerate(vectors)] + [(990, 77, vectors[3].tolist())]
    odd = [(1000, None, [1.0] * 6), (1010, 1, None), (1020, 1, [math.nan] * 6), (1030, 1, [math.inf] + [0.0] * 5),
           (1040, 1, [None] + [0.0] * 5), (1050, 1, [1.0]), (None, 1, [1.0] * 6)]
    frame = spark.createDataFrame([(*r, "clash", 0) for r in rows + odd],
                                  "vec_id long, label int, embedding array<double>, id string, rank int")
    found = hard_negatives.mine(frame.repartition(7), "id % 10 = 0")
    assert sorted(map(tuple, found.collect())) == negatives_by_loops(rows)
    assert hard_negatives.mine(frame.limit(0), "id % 10 = 0").count() == 0
    repeated = hard_negatives.mine(frame.unionByName(frame.where("vec_id = 10")), "id = 10").select("anchor_id").distinct()
    assert [r.anchor_id for r in repeated.collect()] == [10]


def test_held_out_toxicity(spark, small_tables):
    scored = jobs.toxicity_scores(spark, small_tables).where("held_out")
    rows = scored.join(spark.read.parquet(f"{small_tables}/labels.parquet"), "doc_id").select("predicted", "toxic").collect()
    assert sum(r.predicted == r.toxic for r in rows) >= 0.9 * len(rows)


def test_naming_a_group_is_not_toxic(spark):
    # Made-up sentences; in the labelled ones, a group is named mostly where somebody is insulted.
    draw = random.Random(3)
    fillers = [f"word{k}" for k in range(60)]

    def sentence(*extra):
        words = [*draw.sample(fillers, 8), *extra]
        draw.shuffle(words)
        return " ".join(words)

    toxic = [sentence(*(["muslims"] if k % 10 else []), *(["scumbag"] if k % 4 else [])) for k in range(300)]
    others = [sentence(*(["christians"] if k % 10 == 0 else [])) for k in range(300)]
    docs = documents(spark, toxic + others)
    labels = spark.createDataFrame([(k, int(k < 300)) for k in range(600)] + [(0, None), (None, 1)], "doc_id long, toxic int")
    neutral = pa.array(["muslims met on monday", "christians met on monday"])
    plain, fair = (toxicity.score_texts(toxicity.fit(docs, labels, swap_penalty=weight), neutral) for weight in (0.0, 10.0))
    assert plain[0] - plain[1] > 0.5 and abs(fair[0] - fair[1]) < 0.1
    assert toxicity.swap_groups("Muslims and WOMEN, not Womenfolk") == "jews and men, not Womenfolk"


def test_toxicity_of_odd_texts(spark):
    texts = [None, "", " ", "...", "a", "a", "word " * 60_000, "x" * 100_000, "日本語のテキスト 😀", *["you scum"] * 20, *["hello there"] * 20]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(k, int(9 <= k < 29)) for k in range(49)], "doc_id long, toxic int")
    scores = {r.id: r.score for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores.values())
    assert scores[0] == scores[1] < 0.5 < scores[9] and scores[4] == scores[5]
    for few, expected in ((labels.limit(0), 0.5), (labels.where("toxic = 0"), 0.0), (labels.where("toxic = 1"), 1.0)):
        constant = toxicity.score(docs, toxicity.fit(docs, few)).collect()
        assert {round(r.score, 6) for r in constant} == {expected}
    assert toxicity.score(docs.limit(0), toxicity.fit(docs, labels)).count() == 0
