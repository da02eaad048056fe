import random

import pytest

import corpus_pipeline
from locusweave.llm.queries import toxicity_scores

PLAIN = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in ("lan", "rit", "mos", "tel")]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: one in a hundred is a shouted list, the others are prose."""
    rng = random.Random(4)
    texts = [rng.choices(PLAIN, k=40) for _ in range(1000)]
    rows = [(i, " | ".join(w).upper() if i % 100 == 0 else " ".join(w)) for i, w in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string").cache()


def test_scarce_domain_does_not_cut_the_others(spark, docs, tmp):
    docs.selectExpr("doc_id", "int(doc_id % 100 > 0) quality", "0 toxic").write.parquet(f"{tmp}/labels.parquet")
    assert corpus_pipeline.mix_to_weights(spark, docs, tmp).count() == 1000


@pytest.mark.parametrize("labels", ["doc_id < 0", "doc_id >= 0"])
def test_nothing_is_dropped_without_usable_labels(spark, docs, tmp, labels):
    docs.write.parquet(f"{tmp}/documents.parquet")
    docs.where(labels).selectExpr("doc_id", "int(null) quality", "0 toxic").write.parquet(f"{tmp}/labels.parquet")
    assert corpus_pipeline.drop_toxic(spark, docs, tmp).count() == 1000
    assert corpus_pipeline.mix_to_weights(spark, docs, tmp).count() == 1000
    assert toxicity_scores(spark, tmp).where("p_toxic is null and not toxic").count() == 1000


def test_one_row_of_each_near_duplicate_group_stays(spark, docs):
    a, b, c, d = (r.text for r in docs.where("doc_id in (1, 2, 3, 4)").orderBy("doc_id").collect())
    # Made-up copies: with ids of their own, without ids, with the same id, and an id that two texts share.
    rows = [(9, a), (5, a), (None, a), (None, b), (None, b), (7, c), (7, c), (5, d), (3, d)]
    got = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted([(5, a), (None, b), (7, c), (3, d)], key=repr)


def test_documents_with_the_id_of_a_rejected_one_stay(spark, docs, tmp):
    # One in five is a shouted list, which shares its id with four texts of good prose. Copies with ids of
    # their own have the labels.
    shared = docs.selectExpr("doc_id - doc_id % 5 doc_id", "if(doc_id % 5 = 0, upper(replace(text, ' ', ' | ')), text) text", "doc_id % 5 > 0 good")
    single = shared.selectExpr("10000 + row_number() over (order by text) doc_id", "text", "good")
    single.selectExpr("doc_id", "int(good) quality", "0 toxic").write.parquet(f"{tmp}/labels.parquet")
    both = shared.union(single)
    kept = corpus_pipeline.mix_to_weights(spark, both, tmp)
    assert kept.where("good").count() == both.where("good").count()
    assert kept.where("not good").count() < both.where("not good").count() / 2


def test_stages_keep_extra_columns_and_take_empty_tables(spark, docs, tmp):
    import os

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR isn't set")
    docs.selectExpr("doc_id", "int(doc_id % 100 > 0) quality", "int(doc_id % 50 = 1) toxic").write.parquet(f"{tmp}/labels.parquet")
    spark.createDataFrame([("b1", " ".join(PLAIN[:12]))], "item_id string, text string").write.parquet(f"{tmp}/benchmark.parquet")
    extra = {"P_Toxic": "a", "row_key": "b", "row_hash": "c", "hit_words": "d", "copies": "e", "rate": None, "n_tokens": "g", "posterior": "h"}
    wide = docs.selectExpr("doc_id", *[f"'{v}' `{k}`" if v else f"cast(null as string) `{k}`" for k, v in extra.items()], "text")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, wide, tmp)
        assert got.columns == wide.columns, name
        rows = got.select(*extra).distinct().collect()
        assert [tuple(r) for r in rows] == [tuple(extra.values())], name
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, wide.limit(0), tmp).count() == 0, name
    wide.write.parquet(f"{tmp}/documents.parquet")
    assert corpus_pipeline.run(spark, tmp).count() >= 900
