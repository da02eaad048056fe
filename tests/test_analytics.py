"""Joins, interval overlaps and graph algorithms against brute-force versions on small built rows."""

import itertools
import random

from pyspark.sql import functions as F

from locusweave.operators.graph import ancestor_closure, connected_components
from locusweave.operators.intervals import points_in_intervals
from locusweave.plans import analytics as an


def test_points_in_intervals_matches_brute_force(spark):
    rng = random.Random(3)
    pts = [("1", rng.randint(1, 5000)) for _ in range(300)] + [("2", 10), ("1", None)]
    ivs = [("1", s, s + rng.randint(0, 800), f"g{i}") for i, s in enumerate(rng.randint(1, 5000) for _ in range(60))]
    ivs += [("1", 50, 40, "backwards"), ("2", None, 20, "open"), ("2", 10, 10, "single")]
    p = spark.createDataFrame(pts, "chromosome string, start long")
    i = spark.createDataFrame(ivs, "chromosome string, start long, end long, g string")
    got = sorted(tuple(r) for r in points_in_intervals(p, i, payload=("g",)).collect())
    want = sorted(
        (c, s, g) for (c, s), (ic, a, b, g) in itertools.product(pts, ivs)
        if s is not None and a is not None and b is not None and c == ic and a <= s <= b
    )
    assert got == want


def _bfs(edges):
    parents = {}
    for c, p in edges:
        parents.setdefault(c, set()).add(p)
    out = {}
    for node in parents:
        seen, frontier, d = {}, {node}, 0
        while frontier:
            d += 1
            nxt = set()
            for n in frontier:
                for p in parents.get(n, ()):
                    if p not in seen and p != node:
                        seen[p] = d
                        nxt.add(p)
            frontier = nxt
        for a, dist in seen.items():
            out[(node, a)] = dist
    return out


def test_ancestor_closure_is_shortest_bfs(spark):
    edges = [("b", "a"), ("c", "b"), ("c", "a"), ("d", "c"), ("e", "d"), ("x", "y"), ("y", "x"), ("f", "zz")]
    df = spark.createDataFrame(edges, "child string, parent string")
    got = {(r["node"], r["ancestor"]): r["distance"] for r in ancestor_closure(df).collect()}
    assert got == _bfs(edges)


def test_connected_components_match_union_find(spark):
    combos = [("A;B",), ("B;C;C",), ("D",), ("E;F",), ("F;G;E",), (None,)]
    df = spark.createDataFrame(combos, "Genes string")
    got = {r["gene"]: (r["component"], r["component_size"]) for r in an.oligogenic_gene_components(df).collect()}
    assert got == {
        "A": ("A", 3), "B": ("A", 3), "C": ("A", 3), "D": ("D", 1),
        "E": ("E", 3), "F": ("E", 3), "G": ("E", 3),
    }
    edges = spark.createDataFrame([("1", "2"), ("3", "3")], "src string, dst string")
    assert {r["node"]: r["label"] for r in connected_components(edges).collect()} == {"1": "1", "2": "1", "3": "3"}


def test_gene_burden_and_top_k(spark):
    rows = [
        ("1", 1, "A", "G", "G1;G1;G2", "3_4"), ("1", 1, "A", "G", "G1", "1_4"), ("1", 2, "A", "G", "G2", "2_3"),
        ("1", 3, "A", "G", None, "4_4"), ("2", 5, "C", "T", "G3", "2_4"),
    ]
    cons = spark.createDataFrame(rows, "chromosome string, start long, reference string, alternate string, genename string, DamagePredCount string")
    burden = {r["gene"]: (r["n_records"], r["n_loci"], r["n_majority"]) for r in an.gene_damage_burden(cons).collect()}
    assert burden == {"G1": (2, 1, 1), "G2": (2, 2, 2), "G3": (1, 1, 0)}
    top = [tuple(r) for r in an.top_damaging_genes(an.gene_damage_burden(cons), 2).collect()]
    assert top == [(1, "G2", 2, 2), (2, "G1", 1, 2)]


def test_validity_summary_latest_and_strongest(spark):
    import datetime as dt

    def t(d):
        return dt.datetime(2020, 1, d)
    rows = [
        ("u1", "G", "D", "S1", "Limited", "AD", t(1)),
        ("u2", "G", "D", "S1", "Definitive", "AD", t(2)),
        ("u3", "G", "D", "S2", "Moderate", "AR", t(5)),
        ("u9", "G", "D", "S2", "Zeta claim", "AR", t(5)),
        ("u4", "G", "D2", "S1", "Refuted Evidence", "AD", t(1)),
    ]
    df = spark.createDataFrame(rows, "uuid string, gene_curie string, disease_curie string, submitter_title string, classification_title string, moi_title string, submitted_run_date timestamp")
    got = {(r["gene_curie"], r["disease_curie"]): (r["n_submitters"], r["strongest"], r["n_strong"]) for r in an.validity_gene_summary(df).collect()}
    assert got == {("G", "D"): (2, "Definitive", 1), ("G", "D2"): (1, "Refuted Evidence", 0)}


def test_cross_source_presence_and_rare_damaging(spark):
    loc = "chromosome string, start long, reference string, alternate string"
    a = spark.createDataFrame([("1", 1, "A", "G"), ("1", 1, "A", "G")], loc)
    b = spark.createDataFrame([("1", 1, "A", "G"), ("1", 2, "C", "T")], loc)
    got = {tuple(r)[:4]: tuple(r)[4:] for r in an.cross_source_presence({"in_a": a, "in_b": b}).collect()}
    assert got == {("1", 1, "A", "G"): (True, True), ("1", 2, "C", "T"): (False, True)}
    cons = spark.createDataFrame([("1", 1, "A", "G", "3_5"), ("1", 2, "C", "T", "4_4"), ("1", 3, "C", "T", "1_1")], loc + ", DamagePredCount string")
    pop = spark.createDataFrame([("1", 1, "A", "G", 0.01), ("1", 2, "C", "T", None)], loc + ", gnomad41_genome_AF double")
    rare = [tuple(r) for r in an.rare_damaging_variants(cons, pop).collect()]
    assert rare == [("1", 2, "C", "T", 4, None)]


def test_approximate_summaries_within_bounds(spark, data_dir):
    n = spark.read.parquet(f"{data_dir}/sf0.01/nsfp_variant.parquet").select(
        F.regexp_replace("chr", "^chr", "").alias("chromosome"), F.col("pos_1_based").alias("start"),
        F.col("ref").alias("reference"), F.col("alt").alias("alternate"), "CADD_phred",
    )
    exact = {r["chromosome"]: r["n"] for r in n.groupBy("chromosome").agg(F.count_distinct("start", "reference", "alternate").alias("n")).collect()}
    for r in an.approx_distinct_loci(n).collect():
        assert abs(r["n_distinct_approx"] - exact[r["chromosome"]]) <= 0.05 * exact[r["chromosome"]]
    values = {}
    for r in n.where(F.col("CADD_phred").isNotNull()).select("chromosome", "CADD_phred").collect():
        values.setdefault(r["chromosome"], []).append(r["CADD_phred"])
    for r in an.approx_score_quantiles(n).collect():
        v = sorted(values[r["chromosome"]])
        for q, name in ((0.5, "q50"), (0.9, "q90"), (0.99, "q99")):
            k = next(i for i, x in enumerate(v) if (i + 1) >= q * len(v))
            got = v.index(r[name])
            assert abs(got - k) <= max(1, 0.01 * len(v)) or r[name] == v[k]


def test_counted_left_join_equals_plain_join(spark):
    from collections import Counter

    from locusweave.operators.joins import counted_left_join

    left = spark.createDataFrame(
        [("1", 1, "a"), ("1", 1, "b"), ("1", 2, "c"), ("2", 9, "d"), (None, 1, "e"), ("1", 1, "a")],
        "chromosome string, start long, l string",
    )
    right_rows = [("1", 1, f"r{i % 7}") for i in range(50)] + [("1", 2, "x"), ("1", 2, "x"), (None, 1, "n")]
    right = spark.createDataFrame(right_rows, "chromosome string, start long, r string")
    plain = Counter(map(tuple, left.join(right, ["chromosome", "start"], "left").select("chromosome", "start", "l", "r").collect()))
    got = counted_left_join(left, right, ["chromosome", "start"])
    assert got.columns == ["chromosome", "start", "l", "r"]
    assert Counter(map(tuple, got.collect())) == plain


def test_long_intervals_are_copied_as_rarely_as_short_ones(spark):
    from locusweave.operators.intervals import interval_bins

    ivs = spark.createDataFrame([(1, 900), (5_000, 69_000), (1, 1_000_000), (1, 250_000_000)], "start long, end long")
    copies = [r[0] for r in ivs.select(F.size(interval_bins(F.col("start"), F.col("end")))).collect()]
    assert max(copies) <= 17

    points = spark.createDataFrame([("1", p) for p in (1, 899, 901, 69_000, 69_001, 249_999_999)], "chromosome string, start long")
    named = ivs.select(F.lit("1").alias("chromosome"), "start", "end", F.col("end").alias("name"))
    got = sorted((r["start"], r["name"]) for r in points_in_intervals(points, named, payload=("name",)).collect())
    assert got == [
        (1, 900), (1, 1_000_000), (1, 250_000_000), (899, 900), (899, 1_000_000), (899, 250_000_000),
        (901, 1_000_000), (901, 250_000_000), (69_000, 69_000), (69_000, 1_000_000), (69_000, 250_000_000),
        (69_001, 1_000_000), (69_001, 250_000_000), (249_999_999, 250_000_000),
    ]
