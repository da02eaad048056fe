"""Names, locus clean-up and packed fields."""

import pytest
from locusweave.functions.fields import key_from_file_name, parse_gene_key, parse_tagged_lists, split_multivalue
from locusweave.functions.locus import parse_variant_id, strip_chr_prefix
from locusweave.functions.names import sanitize_name, sanitize_names, strip_version_prefix
from locusweave.sources.dialect import separator


@pytest.mark.parametrize(
    "name,style,want",
    [
        ("Tumour Types(Somatic)", "collapse", "Tumour_Types_Somatic_"),
        ("a (b)", "collapse", "a_b_"),
        ("a, b(c)", "each", "a__b(c)"),
        ("a (b)", "each", "a_(b)"),
        ("P(HI)", "brackets", "P[HI]"),
        (" pos(1-based) ", "brackets_trim", "pos[1-based]"),
        ("gnomAD4.1_AF", "brackets_dots_trim", "gnomAD4_1_AF"),
        ("RNA_accession.version", "dots", "RNA_accession_version"),
    ],
)
def test_name_styles(name, style, want):
    assert sanitize_name(name, style) == want


def test_name_collision_is_an_error():
    with pytest.raises(ValueError):
        sanitize_names(["a b", "a_b"], "each")


def test_version_prefix():
    got = strip_version_prefix(["Chr", "V1_END", "V1_GENE", "V1_CLASS", "V1_PHEN"], "V1")
    assert got == ["Chr", "variant_end", "symbol", "variant_class", "phen"]
    with pytest.raises(ValueError):
        strip_version_prefix(["V1_END", "V1_ENDX"], "V1")


def test_separator_names():
    assert [separator(s) for s in ("comma", "TAB", "Semicolon", "pipe", "#")] == [",", "\t", ";", "|", "#"]


def test_locus_and_fields(spark):
    df = spark.createDataFrame(
        [("chr7", "Y-2787-A-G", "672_BRCA1", "a|b||", "file:/x/variants_TP53.csv"),
         ("chrchr7", "Y-2787", "9_A_B", None, "file:/x/other.csv"),
         ("chrM", "1-x-A-G-extra", "9", "", "file:/x/variants_A%20B+C.csv"),
         (None, None, None, None, None)],
        "c string, v string, k string, m string, p string",
    )
    v = parse_variant_id("v")
    k = parse_gene_key("k")
    rows = df.select(
        strip_chr_prefix("c").alias("c"), v["chromosome"].alias("vc"), v["start"].alias("vs"),
        v["reference"].alias("vr"), v["alternate"].alias("va"), k["entrez_gene_id"].alias("ke"),
        k["symbol"].alias("ks"), split_multivalue("m", "|").alias("m"),
        key_from_file_name("p", r"^variants_(.*)\.csv$").alias("g"),
    ).collect()
    assert [r["c"] for r in rows] == ["7", "chr7", "M", None]
    assert (rows[0]["vc"], rows[0]["vs"], rows[0]["vr"], rows[0]["va"]) == ("Y", 2787, "A", "G")
    assert (rows[1]["vr"], rows[1]["va"]) == (None, None)
    assert rows[2]["vs"] is None and rows[2]["va"] == "G"
    assert [(r["ke"], r["ks"]) for r in rows[:3]] == [("672", "BRCA1"), ("9", "A"), ("9", None)]
    assert rows[0]["m"] == ["a", "b", "", ""] and rows[1]["m"] is None and rows[2]["m"] == [""]
    assert [r["g"] for r in rows[:3]] == ["TP53", "", "A B+C"]


def test_tagged_lists(spark):
    df = spark.createDataFrame([("DM[a,b]~DM?[]~DP[c]",), ("DM[a",), ("DP[c]~DM[a]",), (None,)], "p string")
    t = parse_tagged_lists("p")
    rows = df.select(t["DM"].alias("dm"), t["DM?"].alias("dmq"), t["DP"].alias("dp")).collect()
    assert [tuple(r) for r in rows] == [
        (["a", "b"], [""], ["c"]),
        (["a"], None, None),
        ([""], [""], None),
        (None, None, None),
    ]
