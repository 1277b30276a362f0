"""Vector searches, the URL filter and the pipeline against brute force, on made-up rows."""

import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bankflow.llm import near_vectors, scratch, top_k, url_filter
from bankflow.llm.components import connected_components
from bankflow.llm.vectors import is_finite
from bankflow.sources import publish

NAN, INF = float("nan"), float("inf")
ODD_VECTORS = [None, [], [0.0] * 8, [NAN] + [1.0] * 7, [INF] + [1.0] * 7, [None] + [1.0] * 7, [1.0, 2.0], [1.0, 2.0], [1e-30] * 8]


def made_vectors():
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(6, 8))
    near = [c + rng.normal(scale=0.12, size=8) for c in centres for _ in range(25)]
    return [*ODD_VECTORS, *([float(np.float32(x)) for x in v] for v in [*near, *near[:20], *rng.normal(size=(80, 8))])]


def usable(vector):
    return bool(vector) and all(x is not None and np.isfinite(x) for x in vector)


@pytest.mark.parametrize("cell_rows", [4_096, 20])
def test_near_vectors_equal_all_pairs(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(near_vectors, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", cell_rows // 2)
    vectors = made_vectors()
    labels = [None if i % 17 == 0 else i % 2 for i in range(len(vectors))]
    rows = [(i, v, label) for i, (v, label) in enumerate(zip(vectors, labels, strict=True))]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    group, links = list(range(len(vectors))), [0] * len(vectors)

    def linked(a, b):
        u, v = vectors[a], vectors[b]
        if labels[a] is None or labels[a] != labels[b] or not (usable(u) and usable(v)) or len(u) != len(v):
            return False
        u, v = np.float32(u).astype(float), np.float32(v).astype(float)
        return u.any() and v.any() and u @ v / np.linalg.norm(u) / np.linalg.norm(v) >= 0.93

    pairs = [(a, b) for a in range(len(vectors)) for b in range(a) if linked(a, b)]
    for a, b in pairs:
        links[a] += 1
        links[b] += 1
    for _ in range(20):
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.near_duplicates(table).collect()}
    assert found == {i: (links[i], group[i]) for i in range(len(vectors))}
    assert near_vectors.near_duplicates(table.limit(0)).count() == 0


@pytest.mark.parametrize("shard_rows", [8_192, 30])
def test_top_k_equals_full_scan(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(top_k, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(top_k, "BLOCK_QUERIES", 7)
    monkeypatch.setattr(top_k, "LEAF_ROWS", 8)
    vectors = [[int(np.floor(256 * x)) for x in v] for v in made_vectors() if usable(v)]
    vectors += [vectors[40]] * 12  # ties
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, vector array<bigint>")
    found = top_k.top_k(table, F.col("vec_id") % 5 == 0).orderBy("query_id", "rank").collect()
    expected = []
    for q in range(0, len(vectors), 5):
        others = [(-int(np.dot(vectors[q], v)), i) for i, v in enumerate(vectors) if i != q and len(v) == len(vectors[q])]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(sorted(others)[:5], 1)]
    assert [tuple(r) for r in found] == expected
    assert top_k.top_k(table.limit(0), F.lit(True)).count() == 0


def test_only_finite_vectors_are_usable(spark):
    table = spark.createDataFrame([(v,) for v in ODD_VECTORS], "v array<double>")
    assert [r[0] for r in table.select(is_finite("v")).collect()] == [usable(v) for v in ODD_VECTORS]


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 60)] + [(3, 3), (None, 5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "x bigint, y bigint")).collect()}
    assert found == {**{i: 100 for i in range(101, 141)}, **{i: 7 for i in range(8, 60)}}


URLS = [
    None, "", "no scheme", "http://", "http://ORG", "http://org/", "https://a.ORG/x", "http://example.org/es/1", "http://m.Example.org/en/12?x",
    "http://myexample.org/es/", "ftp://x.com/de/#y", "http://x.com/de", "http://com/fr/a?b=://c", "http://É.com/fr/", "a://b://c/d", "http://u.net/\n/e",
]


def test_urls_are_split_and_longest_rules_win(spark):
    rows = [(u, i, "theirs") for i, u in enumerate(URLS)]
    table = spark.createDataFrame(rows, "url string, page_id int, HOST string")
    found = {r.page_id: r for r in url_filter.filter_urls(table).collect()}
    assert len(found) == len(URLS)
    for i, url in enumerate(URLS):
        match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
        host = re.sub("[A-Z]", lambda m: m[0].lower(), match[1]) if match else ""
        path = match[2] if match else ""
        fitting = [r for r in url_filter.RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
        best = max(fitting, key=lambda r: len(r.host + r.path), default=None)
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, best and best.host + best.path)
        assert found[i].verdict == best.verdict if best else found[i].verdict in ("allow", "block")
    assert url_filter.filter_urls(table.limit(0)).count() == 0


def test_very_long_urls(spark):
    url = F.concat(F.lit("http://a.net/"), F.expr("repeat('xy%20', 40000)"))
    judged = url_filter.filter_urls(spark.range(3).select(url.alias("url")).union(spark.createDataFrame([("http://b.fr/",)], "url string")))
    assert judged.where("verdict is null or length(path) > 0").count() == 4


def test_url_classifier_on_urls_not_learnt_from(spark):
    rng = np.random.default_rng(8)
    rows = [(f"http://site{rng.integers(99)}.net/{'casino' if i % 3 == 0 else 'news'}-{rng.integers(9_999)}", int(i % 3 == 0)) for i in range(600)]
    learnt = spark.createDataFrame(rows[:400], "url string, blocked int")
    judged = url_filter.filter_urls(spark.createDataFrame(rows[400:], "url string, truth int"), [], learnt).collect()
    assert sum((r.verdict == "block") == bool(r.truth) for r in judged) > 0.97 * len(judged)


def test_stages_delete_what_written_stages_left(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs, (_, first), (_, second) = spark.read.parquet(f"{folder}/documents.parquet"), *corpus_pipeline.STAGES[1:3]
    first(spark, docs, folder).write.parquet(f"{tmp_path}/kept")
    left = list(scratch._left)
    assert left and all(publish.path_exists(spark, path) for path in left)
    second(spark, spark.read.parquet(f"{tmp_path}/kept"), folder)
    assert not any(publish.path_exists(spark, path) for path in left)


def test_pipeline_keeps_the_documents_columns(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    odd = spark.createDataFrame([(10**9, None, None, None, None), (10**9 + 1, "", "xx", "é", -1)], docs.schema)
    for some in (docs.union(odd), docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            some = stage(spark, some, folder)
            assert some.columns == docs.columns
        packed = corpus_pipeline.STAGES[-1][1](spark, some, folder)
        assert packed.select("doc_id").distinct().count() == some.select("doc_id").distinct().count()
