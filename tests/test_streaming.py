"""The latest-per-key upsert stream: late rows, exact repeats, and a restart from the checkpoint."""

import datetime as dt

from locusweave.sinks.writers import write_partitioned
from locusweave.sources.delimited import read_partitioned
from locusweave.streaming.loads import read_latest, snapshot_latest, stream_latest_per_key

KEY = ["gene_curie", "disease_curie", "submitter_title"]
SCHEMA = (
    "uuid string, gene_curie string, disease_curie string, submitter_title string, "
    "classification_title string, moi_title string, submitted_run_date timestamp"
)


def _t(day):
    return dt.datetime(2021, 1, day)


def test_latest_per_key_with_late_rows_and_restart(spark, tmp):
    waves = [
        [("u1", "G", "D", "S", "Limited", "AD", _t(5)), ("u2", "G", "D", "S", "Strong", "AD", _t(9)),
         ("u3", "G", "E", "S", "Moderate", "AR", _t(3))],
        [("u1", "G", "D", "S", "Limited", "AD", _t(5)),      # exact repeat
         ("u0", "G", "D", "S", "Definitive", "AD", _t(1)),   # late and older: does not win
         ("u4", "G", "E", "S", "Definitive", "AR", _t(3)),   # late, same date, greater uuid: wins
         ("u5", "H", "D", "T", "Limited", "XL", _t(2))],
    ]
    for i, rows in enumerate(waves):
        spark.createDataFrame(rows, SCHEMA).repartition(1).write.mode("overwrite").parquet(f"{tmp}/in/w{i}")
        stream = spark.readStream.schema(SCHEMA).option("recursiveFileLookup", "true").parquet(f"{tmp}/in")
        stream_latest_per_key(stream, f"{tmp}/t", f"{tmp}/ck", KEY, ["submitted_run_date", "uuid"],
                              ["classification_title", "moi_title"], "uuid")
        keys = spark.read.parquet(f"{tmp}/t/snapshots").groupBy("upto", *KEY).count()
        assert keys.where("count > 1").count() == 0  # the stored state has one row per key
        if i == 0:
            before = sorted(map(tuple, read_latest(spark, f"{tmp}/t", KEY).collect()), key=str)
            assert snapshot_latest(spark, f"{tmp}/t", KEY) is not None
            assert sorted(map(tuple, read_latest(spark, f"{tmp}/t", KEY).collect()), key=str) == before
    got = {tuple(r[k] for k in KEY): (r["best"]["uuid"], r["best"]["classification_title"], r["n_uuids"])
           for r in read_latest(spark, f"{tmp}/t", KEY).collect()}
    assert got == {
        ("G", "D", "S"): ("u2", "Strong", 3),
        ("G", "E", "S"): ("u4", "Definitive", 2),
        ("H", "D", "T"): ("u5", "Limited", 1),
    }


def test_rebalanced_partitioned_write(spark, tmp):
    from pyspark.sql import functions as F

    df = spark.range(1000).select("id", F.when(F.col("id") % 3 == 0, "1").otherwise("X").alias("chromosome"))
    write_partitioned(df.repartition(10), f"{tmp}/t", rebalance=True)
    back = read_partitioned(spark, f"{tmp}/t")
    assert back.count() == 1000 and back.where("chromosome = '1'").count() == 334
