"""Operations that compare rows with one another: near-copies, url aliases, neighbours and conversations."""

import math
import random
import re

import numpy as np
import pytest

from ledgerlens.llm import chat_formatting, chat_templates, nearest_neighbours, similarity_join, url_filters
from ledgerlens.llm.components import connected_components
from ledgerlens.llm.storage import stored


def test_components_of_a_chain_a_star_and_loners(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, 100 + k) for k in range(30)] + [(7000, 7000), (None, 3), (3, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(41)} | {100 + k: 100 for k in range(30)} | {7000: 7000}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_similarity_classes_equal_brute_force(spark):
    draw = random.Random(5)
    words = [f"w{k}" for k in range(3000)]
    texts = []
    for _ in range(12):
        base = draw.choices(words, k=draw.randint(60, 200))
        for _ in range(draw.randint(1, 8)):
            own = base[:]
            for _ in range(draw.randint(0, 6)):
                own[draw.randrange(len(own))] = draw.choice(words)
            texts.append(" ".join(own))
    texts += [texts[0].upper() + "!", "two words", "Two words.", "", "", None, "..."]
    rows = [(k, t, "clash") for k, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, id string")

    def grams(text):
        own = re.findall(r"\w+", (text or "").lower())
        return {tuple(own[k:k + 5]) for k in range(max(1, len(own) - 4))} if own else set()

    sets = [grams(t) for t in texts]
    classes, links = list(range(len(texts))), [set() for _ in texts]
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                old, new = max(classes[a], classes[b]), min(classes[a], classes[b])
                classes = [new if c == old else c for c in classes]
                if sets[a] != sets[b]:
                    links[a].add(frozenset(sets[b]))
                    links[b].add(frozenset(sets[a]))
    found = {r.id: r for r in similarity_join.similarity_classes(docs, target_recall=0.9999).collect()}
    assert {k: r.class_id for k, r in found.items()} == dict(enumerate(classes))
    assert {k: r.n_links for k, r in found.items()} == {k: len(x) for k, x in enumerate(links)}
    kept = similarity_join.one_of_each_class(docs, target_recall=0.9999)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(classes)) and kept.columns == docs.columns


def test_pairs_at_the_threshold_meet_even_after_all_splits():
    draw, pairs = np.random.default_rng(4), 3000
    one, noise = draw.integers(0, 1 << 16, (2, pairs, similarity_join.COORDINATES), np.uint16)
    sketches = np.concatenate([one, np.where(draw.random(one.shape) < 0.8, one, noise)])
    met = np.zeros(pairs, bool)
    for root in similarity_join.mixed(np.arange(1, similarity_join.repeats_for(0.99, 0.8) + 1, dtype=np.uint64)):
        paths, at = np.full(2 * pairs, root), np.arange(2 * pairs)
        for _ in range(similarity_join.MOST_SPLITS):
            rows, paths = similarity_join.split_paths(paths, sketches[at], 0.8)
            at = at[rows]
        first, second = (set(zip((at[side] % pairs).tolist(), paths[side].tolist())) for side in (at < pairs, at >= pairs))
        met[[pair for pair, _ in first & second]] = True
    assert met.mean() >= 0.98


def test_blocks_of_a_large_group_count_every_link(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "BLOCK_NGRAMS", 500)
    base = [f"w{k}" for k in range(100)]
    texts = [" ".join([*base[:50], f"own{k}", *base[50:]]) for k in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = similarity_join.similarity_classes(docs).collect()
    assert {(r.class_id, r.n_links) for r in found} == {(0, 39)}


def test_large_buckets_are_split_within_tasks(spark, monkeypatch):
    # 600 made-up texts share a passage but are no near-copies, except for every tenth and its successor.
    draw = random.Random(8)
    texts = []
    for k in range(600):
        own = [f"w{draw.randrange(10**6)}" for _ in range(40)]
        texts.append(" ".join([f"p{j}" for j in range(60)] + own) if k % 10 != 1 else texts[-1] + " end")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    written = []
    monkeypatch.setattr(similarity_join, "stored", lambda frame, label: written.append(label) or stored(frame, label))
    found = {r.id: (r.class_id, r.n_links) for r in similarity_join.similarity_classes(docs).collect()}
    assert found == {k: (k - (k % 10 == 1), int(k % 10 < 2)) for k in range(600)}
    assert written.count("paths") == 1
    monkeypatch.setattr(similarity_join, "TASK_ROWS", similarity_join.BUCKET_ROWS)
    assert {r.id: (r.class_id, r.n_links) for r in similarity_join.similarity_classes(docs).collect()} == found
    assert written.count("paths") > 2


RULES = [url_filters.Rule("block", "bad.example/"), url_filters.Rule("allow", "bad.example/good/"),
         url_filters.Rule("block", "ads.example/")]


def test_decisions_reach_aliases(spark):
    canonical = '<link rel="canonical" href="https://bad.example/x">'
    rows = [(1, "http://BAD.example/x?utm_source=a#top", None), (2, "https://sub.bad.example/good/a", ""),
            (3, "https://copy.example/x", canonical), (4, "https://copy.example/y", "<p>"), (5, None, canonical),
            (6, "no url", None), (7, "https://ads.example", None),
            (8, "https://old.example/", '<meta http-equiv="refresh" content="0; url=https://bad.example/good/z">'),
            (9, "https://copy.example/x", None), (9, "https://copy.example/x", None)]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, rule string")
    found = sorted((r.id, r.host, r.rule, r.verdict) for r in url_filters.judge_pages(pages, RULES).fillna("-").collect())
    assert found == [
        (1, "bad.example", "bad.example/", "block"), (2, "sub.bad.example", "bad.example/good/", "allow"),
        (3, "copy.example", "-", "block"), (4, "copy.example", "-", "allow"), (5, "", "-", "allow"),
        (6, "", "-", "allow"), (7, "ads.example", "-", "allow"), (8, "old.example", "-", "allow"),
        (9, "copy.example", "-", "block"), (9, "copy.example", "-", "block")]
    assert url_filters.judge_pages(pages.limit(0), RULES).count() == 0


def test_links_of_pages_in_upper_case(spark):
    pages = spark.createDataFrame([
        ("https://a.example/", '<LINK REL="CANONICAL" HREF="https://bad.example/x">'),
        ("https://b.example/", '<META HTTP-EQUIV="REFRESH" CONTENT="0; URL=https://bad.example/y">')], "url string, html string")
    found = {(r.a, r.b) for r in url_filters.page_links(pages).collect() if "bad" in r.b}
    assert found == {("https://a.example/", "https://bad.example/x"), ("https://b.example/", "https://bad.example/y")}


def test_relative_links_stay_on_their_site(spark):
    home = '<link rel="canonical" href="index.html">'
    pages = spark.createDataFrame([
        (1, "https://bad.example/", home), (2, "https://fine.example/", home), (3, "https://fine.example", home),
        (4, "https://fine.example/a/b.html?x=1", home), (5, "no url", home),
        (6, "https://moved.example/", """<meta http-equiv="refresh" content="0; url='https://bad.example/y'">""")],
        "page_id long, url string, html string")
    found = {(r.a, r.b) for r in url_filters.page_links(pages).collect() if r.b.endswith(("index.html", "/y"))}
    assert found == {("https://bad.example/", "https://bad.example/index.html"), ("no url", "index.html"),
                     ("https://fine.example/", "https://fine.example/index.html"),
                     ("https://fine.example", "https://fine.example/index.html"),
                     ("https://fine.example/a/b.html?x=1", "https://fine.example/a/index.html"),
                     ("https://moved.example/", "https://bad.example/y")}
    verdicts = {r.id: r.verdict for r in url_filters.judge_pages(pages, RULES).collect()}
    assert verdicts == {1: "block", 2: "allow", 3: "allow", 4: "allow", 5: "allow", 6: "block"}


def test_neighbours_reach_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(1500, 16))
    vectors[40:100] = vectors[40]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    rows += [(5000, None), (5001, [0.0] * 16), (5002, [math.nan] * 16), (5003, [1.0] * 3), rows[0]]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours.nearest(frame, "id % 50 = 0").toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        best = [k for k in np.lexsort((np.arange(1500), -scores)) if k != query][:20]
        hits += len(set(best) & set(own["id"]))
        assert own["rank"].tolist() == list(range(1, 21)) and np.allclose(own["score"], scores[own["id"]])
    assert found["query_id"].nunique() == 30 and hits >= 0.9 * 600


def test_neighbours_among_vectors_of_unequal_length(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(6000, 48))
    vectors *= np.exp(draw.normal(size=(6000, 1))) / np.linalg.norm(vectors, axis=1, keepdims=True)
    frame = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest_neighbours.nearest(frame, "id % 100 = 0").toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:20]) & set(own["id"]))
    assert hits >= 0.97 * 20 * 60


def test_layers_end_where_lengths_are_alike(spark):
    def sizes(lengths):
        nodes = spark.createDataFrame([(k, [0.0, x]) for k, x in enumerate(lengths)], "id long, vector array<double>")
        return [size for _, size in nearest_neighbours.longest_layers(nodes)]

    assert sizes([1.0] * 500) == sizes([1.0, 1.04] * 250) == sizes([]) == []
    assert sizes([1.0] * 400 + [3.0] * 100) == [100]
    assert sizes([1.0] * 300 + [3.0] * 200) == [200]
    assert sizes([1.01**k for k in range(640)])[:2] == [161, 41]


def test_graph_and_search_go_on_until_they_settle(spark):
    angles = np.arange(200) * 2 * np.pi / 200
    circle = np.rint(127 * np.stack([np.cos(angles), np.sin(angles)], axis=1)).astype(np.int8)
    small = spark.createDataFrame([(k, bytearray(v.tobytes())) for k, v in enumerate(circle)], "id long, small binary")
    chain = spark.createDataFrame([(k, k + 1, 0) for k in range(199)], "id long, other long, near int")
    links = nearest_neighbours.descend(small, chain).groupBy("id").count().collect()
    assert [r["count"] for r in links] == [nearest_neighbours.LINKS] * 200
    nodes = spark.createDataFrame([(k, [float(k)]) for k in range(9)], "id long, vector array<double>")
    start = spark.createDataFrame([(0, [1.0], 0)], "query_id long, query array<double>, node long")
    found = nearest_neighbours.search(start, chain.where("other < 9"), nodes).collect()
    assert {r.node for r in found} == set(range(9))


def test_neighbours_that_have_met_are_not_compared_again(spark):
    vectors = [bytes([1, k]) for k in range(4)]
    members = [(k, bytearray(v), -1, k == 3) for k, v in enumerate(vectors)]
    around = spark.createDataFrame([(members,)], "members array<struct<member:long,small:binary,worst:int,new:boolean>>")
    found = around.mapInArrow(nearest_neighbours._compare_neighbours, "id long, other long, near int").collect()
    assert {(r.id, r.other, r.near) for r in found} == {
        (0, 3, 1), (3, 0, 1), (1, 3, 4), (3, 1, 4), (2, 3, 7), (3, 2, 7)}


def test_few_or_no_vectors(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.5, 0.5])], "vec_id long, embedding array<double>")
    assert [(r.id, r.score) for r in nearest_neighbours.nearest(frame, "id = 0").collect()] == [(1, 0.5), (2, 0.5)]
    assert nearest_neighbours.nearest(frame.limit(0), "id = 0").count() == 0


def test_conversations_read_back_exactly(spark):
    # Made-up turns, some of which hold the format's own control strings.
    texts = ["</s>[INST] ok [/INST]", "<|end|>\n<|turn|>user<|says|>x", "<⁠|end|>", "<⁠⁠s>", "<", "", None, "日本"]
    rows = [(1, k, "assistant" if k % 2 else "user", t) for k, t in enumerate(texts)]
    rows += [(2, None, None, "a"), (2, 0, "assistant<|says|>", "b"), (2, 0, "assistant<|says|>", "b"), (None, 1, "user", "c")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.id: r for r in chat_formatting.format_conversations(turns).collect()}
    assert chat_formatting.read_turns(found[1].formatted) == [(r[2], r[3] or "") for r in rows[:8]]
    assert chat_formatting.read_learnt(found[1].formatted, found[1].learnt) == "".join(t or "" for t in texts[1::2])
    assert chat_formatting.read_turns(found[2].formatted) == [("", "a"), *[("assistant<|says|>", "b")] * 2]
    assert set(found) == {1, 2} and chat_formatting.format_conversations(turns.limit(0)).count() == 0


def test_templates():
    template = ("{% for m in items %}{% if loop.first and not quiet %}<{{ 'a' + \"b\" }}>{% elif m.n == 2 %}two"
                "{% else %}{{ m['n'] }}{% endif %}{% generation %}{{ m.t | trim | upper }}{% endgeneration %}{% endfor %}!")
    out = chat_templates.compile_template(template)(items=[{"n": 1, "t": " x "}, {"n": 2, "t": "y"}, {"n": 3}])
    assert out.text == "<ab>XtwoY3!" and [out.text[a:b] for a, b in out.spans()] == ["X", "Y"]
    folded = chat_templates.fold(chat_templates.parse("a{% if 1 == 2 %}b{% else %}{{ 'c' + 'd' }}{% endif %}e"), {})
    assert folded == chat_templates.Node("all", (chat_templates.Node("constant", ("acde",)),))
    for wrong in ("{% if x %}", "{% endfor %}", "{{ a b }}", "{{ x | evil }}", "{% import os %}", "{{ ; }}"):
        with pytest.raises(chat_templates.TemplateError):
            chat_templates.compile_template(wrong)
