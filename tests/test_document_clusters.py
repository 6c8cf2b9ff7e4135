"""Clusters of documents by their words, checked against plain NumPy."""

import math
import os
from collections import Counter

import numpy as np
import pytest

from quarry.operators import document_clusters as clusters
from quarry.plans import words


def plain_vectors(docs: dict[int, str]) -> tuple[list[int], np.ndarray, list[str]]:
    """Ids, scaled vectors and words of the documents that have a value above 0."""
    counts = {i: Counter(w for w in text.split(" ") if w) for i, text in docs.items()}
    held = Counter(w for c in counts.values() for w in c)
    dictionary = sorted(held)
    place = {w: j for j, w in enumerate(dictionary)}
    matrix = np.zeros((len(docs), len(dictionary)))
    for row, c in enumerate(counts.values()):
        for w, n in c.items():
            matrix[row, place[w]] = n * math.log(len(docs) / held[w])
    length = np.linalg.norm(matrix, axis=1)
    used = length > 0
    return [i for i, u in zip(docs, used) if u], matrix[used] / length[used, None], dictionary


def check(rows, docs, k):
    """At most 1% of documents lie nearer to another center; distances are those to the mean."""
    ids, x, dictionary = plain_vectors(docs)
    got = {r["line_id"]: r for r in rows}
    assert len(rows) == len(got) and sorted(got) == sorted(ids)
    labels = np.array([got[i]["cluster_id"] for i in ids])
    assert len(set(labels)) == min(k, len(np.unique(np.round(x, 9), axis=0))) and set(labels) <= set(range(k))
    means = {c: x[labels == c].mean(0) for c in set(labels)}
    to = {c: np.linalg.norm(x - m, axis=1) for c, m in means.items()}
    own = np.array([to[c][j] for j, c in enumerate(labels)])
    assert np.allclose(own, [got[i]["dist"] for i in ids], atol=1e-6)
    assert (np.min(list(to.values()), axis=0) < own - 1e-7).mean() <= 0.01
    return own.mean(), np.linalg.norm(x - x.mean(0), axis=1).mean(), means, dictionary


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_corpus_clusters(spark, tmp_path, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = {r["line_id"]: r["text"] for r in words.corpus(spark, root).collect()}
    rows = words.write_document_clusters(spark, root, str(tmp_path)).collect()
    mean, single, means, dictionary = check(rows, docs, 8)
    assert mean < single
    marks = spark.read.parquet(f"{tmp_path}/cluster_words").collect()
    for c, center in means.items():
        best = np.sort(center)[::-1][:10]
        found = sorted((r for r in marks if r["cluster_id"] == c), key=lambda r: r["rank"])
        assert np.allclose([r["value"] for r in found], best[best > 0])
        assert np.allclose([center[dictionary.index(r["word"])] for r in found], best[best > 0])


def cluster(spark, texts, k, common=clusters.COMMON):
    docs = spark.createDataFrame(list(enumerate(texts)), "line_id long, text string")
    vectors, dictionary = clusters.word_vectors(docs, "line_id", "text", common)
    return clusters.cluster_documents(vectors, dictionary, k, "line_id", common=common)[0].collect()


def test_topics_are_told_apart(spark):
    """Three made-up topics without shared words, one far larger than the others."""
    rng = np.random.default_rng(3)
    texts = [" ".join(f"{topic}{w}" for w in rng.integers(0, 6, 20)) for topic, n in (("a", 60), ("b", 8), ("c", 8)) for _ in range(n)]
    rows = cluster(spark, texts, 3)
    mean, single, *_ = check(rows, dict(enumerate(texts)), 3)
    assert mean < single


def test_few_different_documents(spark):
    """Fewer vectors than clusters, a word in every document, blank and empty texts."""
    texts = ["x a", "x a", "x b", "x a", "  ", "", "x b"]
    check(cluster(spark, texts, 8), dict(enumerate(texts)), 8)
    assert cluster(spark, ["same words", "words same"], 8) == []
    assert cluster(spark, [], 8) == []


def test_steps_leave_documents_in_place(spark, monkeypatch):
    """Made-up texts without clear groups take several steps, yet their words are written only once."""
    tables = []
    monkeypatch.setattr(clusters, "written", lambda df, write=clusters.written: tables.append(df.columns) or write(df))
    rng = np.random.default_rng(5)
    texts = [" ".join(f"w{w}" for w in rng.zipf(1.4, 12) % 90) for _ in range(150)]
    check(cluster(spark, texts, 4), dict(enumerate(texts)), 4)
    assert sum("vector" in columns for columns in tables) == 1


def test_words_beyond_the_common_ones_count(spark):
    """The made-up topics differ only in words that are too rare to be common."""
    rng = np.random.default_rng(3)
    texts = [" ".join([f"all{i % 7}"] + [f"{topic}{w}" for w in rng.integers(0, 12, 9)]) for topic in "abc" for i in range(20)]
    for common in (0, 5):
        mean, single, *_ = check(cluster(spark, texts, 3, common), dict(enumerate(texts)), 3)
        assert mean < single
