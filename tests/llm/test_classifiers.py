import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from remitflow.llm import language_id, toxicity


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(0)
    network = language_id.Network(["a", "b", "c"])
    network.weights = [w.astype(float) for w in network.weights]
    pieces, label = rng.integers(0, 256, (4, 6)).astype(np.uint8), np.array([0, 1, 2, 1])
    _, grads = network.gradients(pieces, label)
    for w, g in zip(network.weights, grads):
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        w[at] += 1e-3
        high, _ = network.gradients(pieces, label)
        w[at] -= 2e-3
        low, _ = network.gradients(pieces, label)
        w[at] += 1e-3
        assert g[at] == pytest.approx((high - low) / 2e-3, rel=2e-2)


def test_languages_of_documents_that_it_did_not_learn_from(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = language_id.document_languages(spark, folder).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    right, n = found.where("lang IS NOT NULL").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score")).first()
    print("accuracy", right)
    assert right > 0.97 and 0 <= n <= 1


def test_languages_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "12 -- 3", "x"), (None, "ab", None), (5, "ab " * 30000, "y")], "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in language_id.identify(docs, language_id.Network(["x", "y"])).collect()}
    assert {k for k, v in got.items() if v == "und"} == {1, 2, 3} and len(got) == 5
    assert language_id.train(docs.where("lang IS NULL AND text IS NULL")) is None
    assert {r.lang_pred for r in language_id.identify(docs, None).collect()} == {"und"}


def test_toxicity_of_documents_that_it_did_not_learn_from(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = toxicity.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").collect()
    toxic, clean = ([r.predicted for r in rows if r.toxic == t] for t in (1, 0))
    print("recall", np.mean(toxic), "false alarms", np.mean(clean))
    assert np.mean(toxic) > 0.85 and np.mean(clean) < 0.05


def test_toxicity_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a"), (2, "a")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, None)], "doc_id long, toxic int")
    rows = toxicity.score_toxicity(docs, toxicity.train(docs, labels)).collect()
    assert len(rows) == 4 and all(0 <= r.score <= 1 for r in rows)
    none = toxicity.train(docs.where("false"), labels.where("false"))
    assert toxicity.score_toxicity(docs.where("false"), none).count() == 0
