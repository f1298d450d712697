import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_clean_rows_with_null_and_repeated_ids(spark, tmp_path):
    """Made-up texts; some have no letters or hold a made-up benchmark passage."""
    rng = random.Random(5)
    text = lambda letters: " ".join("".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(60))
    passage = text("abcdefgh")
    rows = [(i, text(letters), lang, "web") for i in range(60) for letters, lang in (("abcdefgh", "en"), ("stuvwxyz", "de"))]
    clean = [(None, text("abcdefgh"), "en", "web"), (None, text("stuvwxyz"), "de", None), (7, text("abcdefgh"), "en", "books")]
    bad = [(None, "12 34 56", None, "web"), (7, "12 34 57", None, "web")]
    leaked = [(None, f"{text('abcdefgh')} {passage}", "en", "web"), (7, f"{passage} {text('abcdefgh')}", "en", "web")]
    docs = spark.createDataFrame(rows + clean + bad + leaked, "doc_id long, text string, lang string, source string")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = {t for _, t, *_ in rows + clean + bad + leaked}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, str(tmp_path)), "stage")
        left -= {t for _, t, *_ in {"language": bad, "benchmark leaks": leaked}.get(name, [])}
        assert sorted(r.text for r in docs.collect()) == sorted(left), name
    # With few rows, the mix uses some leaves whole; none of their rows may be lost or doubled.
    chosen = corpus_pipeline.mixing.standard_mix(docs).collect()
    same = lambda r, c: (r.doc_id, r.lang or "", r.source or "") == (c.doc_id, c.lang, c.source)
    want = sorted((r.text, c.epoch) for r in docs.collect() for c in chosen if same(r, c))
    assert any(c.doc_id is None for c in chosen)
    assert sorted((r.text, r.epoch) for r in corpus_pipeline.mixed(spark, docs, str(tmp_path)).collect()) == want


def test_odd_tables(spark, tmp_path):
    """Made-up documents without labels, with columns named like those of the mix, very long ones, and none at all."""
    spark.createDataFrame([(1, "some words that no document holds")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(i, f"text number {i} of a few " * (20_000 if i == 3 else 5), None, "web", "mine", i) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, domain string, epoch int")
    assert sorted(corpus_pipeline.known_language(spark, docs, str(tmp_path)).collect()) == sorted(docs.collect())
    mix = corpus_pipeline.mixed(spark, docs, str(tmp_path))
    assert mix.columns == [*docs.columns, "mix_domain", "n_tokens", "mix_epoch"]
    kept = mix.collect()
    assert kept and all(r.domain == "mine" and r.epoch == r.doc_id and r.mix_domain == "prose" for r in kept)
    for name, stage in corpus_pipeline.STAGES:
        none = stage(spark, docs.where("false"), str(tmp_path))
        assert none.count() == 0 and none.columns[: len(docs.columns)] == docs.columns, name


def test_languages_that_were_not_taught_are_rejected(spark, monkeypatch):
    """Made-up languages of different letters: two are labelled, the third is a mixture of both."""
    rng = random.Random(6)
    monkeypatch.setattr(corpus_pipeline, "LOST", 0.02)
    text = lambda letters: " ".join("".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(30))
    rows = [(i, text("abcdefgh" if i % 2 else "stuvwxyz"), "ab" if i % 2 else "st", "web") for i in range(600)]
    rows += [(1000 + i, text("abcdstuv"), None, "web") for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    left = {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert len([i for i in left if i < 600]) >= 570 and len([i for i in left if i >= 1000]) <= 5


def test_least_score_comes_from_all_held_out_documents(spark, monkeypatch):
    """Made-up texts; a stand-in for the network gives one in ten of them a higher score than the others."""
    place = F.pmod(F.xxhash64(F.lit("held out"), "text"), F.lit(1_000_000))
    score = F.when(place < 100_000, 0.9).otherwise(0.5)
    monkeypatch.setattr(corpus_pipeline.language_id, "train", lambda labelled: "network")
    monkeypatch.setattr(corpus_pipeline.language_id, "identify", lambda docs, network: docs.select("doc_id", F.lit("en").alias("lang_pred"), score.alias("score")))
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"), F.lit("en").alias("lang"))
    assert corpus_pipeline.known_language(spark, docs, "").count() == 40_000
