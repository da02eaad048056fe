"""Plan shapes the operators promise at scale, checked on small built frames."""

from pyspark.sql import functions as F

from locusweave.operators.intervals import points_in_intervals
from locusweave.operators.joins import counted_left_join
from locusweave.plans import analytics as an

LOC = "chromosome string, start long, reference string, alternate string"


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_interval_join_is_an_equi_join_on_bins(spark):
    pts = spark.range(1000).select(F.lit("1").alias("chromosome"), (F.col("id") * 13).alias("start"))
    ivs = spark.range(200).select(F.lit("1").alias("chromosome"), (F.col("id") * 60).alias("start"),
                                  (F.col("id") * 60 + 90).alias("end"), F.col("id").alias("g"))
    plan = _plan(points_in_intervals(pts, ivs, payload=("g",)))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "HashJoin" in plan or "SortMergeJoin" in plan


def test_presence_flags_use_one_shuffle(spark):
    a = spark.createDataFrame([("1", 1, "A", "G")], LOC)
    b = spark.createDataFrame([("1", 2, "C", "T")], LOC)
    plan = _plan(an.cross_source_presence({"in_a": a, "in_b": b}))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Join" not in plan


def test_repeated_right_rows_are_counted_before_one_join(spark):
    left = spark.createDataFrame([("1", 1, "A", "G", "x")], LOC + ", l string")
    right = spark.createDataFrame([("1", 1, "A", "G", "y")], LOC + ", r string")
    plan = _plan(counted_left_join(left, right, ["chromosome", "start", "reference", "alternate"]))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert plan.count("Join") == 1 and plan.find("HashAggregate", plan.find("Join")) > 0


def test_rare_damaging_aggregates_before_joining(spark):
    cons = spark.createDataFrame([("1", 1, "A", "G", "3_4")], LOC + ", DamagePredCount string")
    pop = spark.createDataFrame([("1", 1, "A", "G", 0.0001)], LOC + ", gnomad41_genome_AF double")
    plan = _plan(an.rare_damaging_variants(cons, pop))
    join_at = plan.find("Join")
    assert join_at > 0 and plan.find("HashAggregate", join_at) > 0
