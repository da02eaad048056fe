"""A pathogenicity classifier: clinical labels, predictor scores and population frequency.

Features are built per locus with joins and aggregations (one row per locus), the model is a
Spark ML logistic regression trained on the executors, and every unlabelled locus is scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusweave.operators.consensus import consensus_damage_count, consensus_voted_count
from locusweave.plans.analytics import BENIGN_TERMS, LOCUS, PATHOGENIC_TERMS
from locusweave.session import stored

FEATURES = ["cadd", "fathmm", "af_predictor", "damage_share", "af_population", "log_af"]


def variant_features(consensus: DataFrame, population: DataFrame) -> DataFrame:
    """One row per predictor locus: mean scores, damage share and the largest population frequency."""
    d, t = consensus_damage_count(), consensus_voted_count()
    pred = consensus.groupBy(*LOCUS).agg(
        F.avg("CADD_phred").alias("cadd"),
        F.avg("fathmm_XF_coding_score").alias("fathmm"),
        F.max("gnomAD4_1_AF").alias("af_predictor"),
        F.avg(F.when(t > 0, d / t)).alias("damage_share"),
    )
    pop = population.groupBy(*LOCUS).agg(F.max("gnomad41_genome_AF").alias("af_population"))
    feats = pred.join(pop, LOCUS, "left")
    af = F.coalesce("af_population", "af_predictor", F.lit(0.0))
    return feats.withColumn("log_af", F.log10(af + F.lit(1e-6)))


def clinical_labels(clinical: DataFrame) -> DataFrame:
    """Per locus: 1 when only pathogenic-group terms are asserted, 0 when only benign-group terms;
    loci with conflicting or other assertions get no label."""
    per_row = clinical.select(
        *LOCUS,
        F.explode("clin_sig").alias("term"),
    )
    agg = per_row.groupBy(*LOCUS).agg(
        F.min(F.col("term").isin(*PATHOGENIC_TERMS).cast("int")).alias("p"),
        F.min(F.col("term").isin(*BENIGN_TERMS).cast("int")).alias("b"),
    )
    return agg.where((F.col("p") + F.col("b")) == 1).select(*LOCUS, F.col("p").cast("double").alias("label"))


def pathogenicity_classifier(
    clinical: DataFrame, consensus: DataFrame, population: DataFrame, holdout: float = 0.2, seed: int = 7
) -> tuple[DataFrame, dict]:
    """Train on labelled loci (a hold-out chosen by a hash of the locus, so retried tasks agree) and
    score every locus.

    Returns (scores, metrics): scores has the locus, ``label`` (NULL when unlabelled), ``split``
    (train, test or unlabelled), ``p_pathogenic`` and ``prediction``.
    """
    feats = variant_features(consensus, population)
    data = feats.join(clinical_labels(clinical), LOCUS, "left")
    data = data.withColumn(
        "split",
        F.when(F.col("label").isNull(), F.lit("unlabelled"))
        .when(F.pmod(F.xxhash64(*LOCUS, F.lit(seed)), F.lit(1000)) < F.lit(int(holdout * 1000)), F.lit("test"))
        .otherwise(F.lit("train")),
    )
    data = stored(data, "variant-features")  # read by every fitting step, the metrics and the result
    imputed = [f + "_i" for f in FEATURES]
    pipeline = Pipeline(
        stages=[
            Imputer(inputCols=FEATURES, outputCols=imputed, strategy="median"),
            VectorAssembler(inputCols=imputed, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    train = data.where(F.col("split") == "train")
    model = pipeline.fit(train)
    scored = model.transform(data).select(
        *LOCUS, "label", "split",
        vector_to_array("probability")[1].alias("p_pathogenic"),
        F.col("prediction"),
    )
    test = scored.where(F.col("split") == "test")
    m = test.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg(F.col("label")).alias("positive_rate"),
    ).head()
    metrics = {"n_test": m["n"], "accuracy": m["accuracy"], "positive_rate": m["positive_rate"]}
    return scored, metrics
