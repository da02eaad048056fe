"""Loads on text the tests stage from the sf0.001 tables, the locus contract, and plan shape."""

import glob
import os

from pyspark.sql import functions as F

from locusweave.operators.checks import locus_audit
from locusweave.plans import predictors as pr
from locusweave.plans import variants
from locusweave.streaming.loads import stream_release_files


def _stage_tsv(df, path, null):
    (df.write.mode("overwrite").option("sep", "\t").option("header", "true").option("nullValue", null)
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))
    return path


def _stage_release(spark, data_dir, path):
    n = spark.read.parquet(f"{data_dir}/sf0.001/nsfp_variant.parquet")
    key = F.regexp_replace("chr", "^chr", "")
    (n.withColumn("k", key).repartition("k").write.mode("overwrite").partitionBy("k")
     .option("sep", "\t").option("header", "true").option("nullValue", ".").option("compression", "gzip").csv(path))
    return f"{path}/k=*/*.csv.gz"


def test_clinvar_load_contract(spark, data_dir, tmp):
    src = spark.read.parquet(f"{data_dir}/sf0.001/clinvar_variant.parquet")
    out = variants.clinvar_load(spark, _stage_tsv(src, f"{tmp}/src", ""), f"{tmp}/out")
    assert len([f for f in os.listdir(f"{tmp}/out") if f.endswith(".parquet")]) == 1
    prim = src.where(F.regexp_replace("chromosome", "^chr", "").isin(*[str(i) for i in range(1, 23)], "X", "Y"))
    assert out.count() == prim.count()
    audit = locus_audit("clinvar", out).collect()[0]
    assert (audit["bad_chromosome"], audit["bad_start"], audit["bad_columns"]) == (0, 0, "")
    assert dict(out.dtypes) == {
        "chromosome": "string", "start": "bigint", "reference": "string", "alternate": "string",
        "VariationID": "bigint", "clin_sig": "array<string>", "conditions": "string", "geneinfo": "string",
    }


def test_gnomad_keeps_contigs_and_alleles(spark, data_dir, tmp):
    src = spark.read.parquet(f"{data_dir}/sf0.001/gnomad_site.parquet")
    out = variants.gnomad_load(spark, _stage_tsv(src, f"{tmp}/src", "."), f"{tmp}/out")
    assert out.count() == src.count()
    assert out.where(F.col("chromosome").startswith("chr")).count() == 0
    assert out.columns[:5] == ["chromosome", "start", "end", "Ref", "Alt"] and out.columns[-2:] == ["reference", "alternate"]


def test_consensus_plan_is_native_and_shuffle_free(spark, data_dir, tmp):
    release = _stage_release(spark, data_dir, f"{tmp}/rel")
    df = pr.predictor_consensus(pr.read_predictor_release(spark, release))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Exchange" not in plan
    assert "PushedFilters: [IsNotNull(VEP_canonical), StringContains(VEP_canonical,YES)]" in plan


def test_release_stream_resumes_exactly_once(spark, data_dir, tmp):
    import shutil

    release = _stage_release(spark, data_dir, f"{tmp}/rel")
    files = sorted(glob.glob(release))
    os.makedirs(f"{tmp}/in")
    batch = pr.read_predictor_release(spark, release)
    for wave in (files[: len(files) // 2], files[len(files) // 2:]):
        for f in wave:
            shutil.copy(f, f"{tmp}/in/{f.split('/')[-2]}.tsv.gz")
        out = stream_release_files(spark, f"{tmp}/in", f"{tmp}/table", f"{tmp}/ckpt", header_from=files[0])
    out = stream_release_files(spark, f"{tmp}/in", f"{tmp}/table", f"{tmp}/ckpt", header_from=files[0])
    cols = ["chromosome", "start", "reference", "alternate", "genename", "CADD_phred"]
    assert sorted(map(tuple, out.select(cols).collect()), key=str) == sorted(map(tuple, batch.select(cols).collect()), key=str)


def test_rebalanced_consensus_load_is_one_shuffle_and_equal(spark, data_dir, tmp):
    release = _stage_release(spark, data_dir, f"{tmp}/rel")
    plain = pr.predictor_consensus_load(spark, release, f"{tmp}/a")
    balanced = pr.predictor_consensus_load(spark, release, f"{tmp}/b", rebalance=True)
    assert sorted(map(tuple, plain.collect()), key=str) == sorted(map(tuple, balanced.collect()), key=str)
    from locusweave.operators.consensus import damage_consensus, filter_canonical

    rows = filter_canonical(pr.read_predictor_release(spark, release)).hint("rebalance", "chromosome")
    plan = damage_consensus(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_one_large_file_is_spread_over_tasks_before_the_votes(spark, tmp):
    # All rows are made up, and one gzipped file holds them all, so one task reads them.
    rows = spark.range(200_000).selectExpr(
        "'2' AS chr", "id * 7 AS `pos_1_based`", "'A' AS ref", "'G' AS alt", "'YES' AS VEP_canonical",
        "substr(sha2(string(id), 256), 1, 40) AS genename", "'D' AS SIFT_pred", "'Tolerant' AS Aloft_pred",
    )
    rows.coalesce(1).write.options(sep="\t", header="true", compression="gzip").csv(f"{tmp}/rel")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        loaded = pr.predictor_consensus_load(spark, f"{tmp}/rel/*.gz", f"{tmp}/t")
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    sizes = [r["n"] for r in loaded.groupBy(F.input_file_name()).agg(F.count("*").alias("n")).collect()]
    assert sum(sizes) == 200_000 and max(sizes) < 60_000
    assert loaded.where("DamagePredCount = '1_2'").count() == 200_000


def _one_large_file(spark, path):
    """A release whose rows are all made up, in one gzipped file."""
    rows = spark.range(200_000).selectExpr("'2' AS chr", "id * 7 AS `pos_1_based`", "'A' AS ref", "'G' AS alt", "sha2(string(id), 256) AS genename")
    rows.coalesce(1).write.options(sep="\t", header="true", compression="gzip").csv(path)


def _rows_per_file(table):
    return [r["n"] for r in table.groupBy(F.input_file_name()).agg(F.count("*").alias("n")).collect()]


def test_typed_load_spreads_a_large_file_over_tasks(spark, tmp):
    _one_large_file(spark, f"{tmp}/in")
    pr.predictor_typed_load(spark, f"{tmp}/in/*.gz", f"{tmp}/t")
    loaded = spark.read.parquet(f"{tmp}/t")
    sizes = _rows_per_file(loaded)
    assert sum(sizes) == 200_000 and max(sizes) < 60_000
    assert dict(loaded.dtypes)["start"] == "bigint"


def test_streamed_large_file_is_spread_over_tasks(spark, tmp):
    _one_large_file(spark, f"{tmp}/in")
    loaded = stream_release_files(spark, f"{tmp}/in", f"{tmp}/t", f"{tmp}/ckpt", glob="*.gz")
    sizes = _rows_per_file(loaded)
    assert sum(sizes) == 200_000 and max(sizes) < 60_000
    assert loaded.select("start").distinct().count() == 200_000
