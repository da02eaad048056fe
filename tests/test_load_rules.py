"""Each load on a few typed-out lines, with the rows it has to write. The input lines are made up for these tests."""

import io
import tarfile

import pytest

from locusweave.operators.columns import cast_columns, filter_not_null, filter_taxon, project_columns
from locusweave.operators.locus import bed_to_one_based
from locusweave.plans import genes, predictors, proteins, tracks, variants
from locusweave.sources.dialect import CSV

from tests.conftest import write_text


def lines(*rows, sep="\t"):
    return "".join(sep.join(row) + "\n" for row in rows)


def found(df):
    return sorted(map(tuple, df.collect()), key=repr)


def loaded(df, tmp):
    """Column names and rows of a load, whose table must hold the same when read again."""
    assert found(df.sparkSession.read.parquet(f"{tmp}/out").select(*[f"`{c}`" for c in df.columns])) == found(df)
    return df.columns, found(df)


# --- variant and score releases ------------------------------------------------------------------

def test_somatic_mutations_keep_source_columns(spark, tmp):
    text = lines(
        ("GENOMIC_WT_ALLELE", "CHROMOSOME", "GENOME_START", "GENOME_STOP", "GENOMIC_MUT_ALLELE", "SAMPLE_ID"),
        ("A", "chr7", "10", "12", "T", "5"), ("", "MT", "3", "3", "G", "6"),
    )
    df = variants.cosmic_noncoding_load(spark, write_text(f"{tmp}/in.tsv", text), f"{tmp}/out")
    columns, rows = loaded(df, tmp)
    assert columns == ["GENOMIC_WT_ALLELE", "chromosome", "GENOME_START", "GENOME_STOP", "GENOMIC_MUT_ALLELE", "SAMPLE_ID", "start", "end", "reference", "alternate"]
    assert rows == [("A", "7", 10, 12, "T", 5, 10, 12, "A", "T"), (None, "MT", 3, 3, "G", 6, 3, 3, None, "G")]


def test_scores_with_renamed_locus_columns(spark, tmp):
    text = lines(("chr", "pos", "non_flipped_ref", "non_flipped_alt", "gene_name", "score_PAI3D"), ("chr1", "9", "A", "C", "ENST1", "0.25"), ("X", "8", "G", "T", ".", "."), sep=",")
    df = variants.primateai_load(spark, write_text(f"{tmp}/in.csv", text), f"{tmp}/out")
    assert loaded(df, tmp) == (
        ["chromosome", "start", "reference", "alternate", "ensembl_transcript_ID", "score_PAI3D"],
        [("1", 9, "A", "C", "ENST1", 0.25), ("X", 8, "G", "T", None, None)],
    )


def test_promoter_scores_are_32_bit(spark, tmp):
    text = lines(("chrom", "pos", "ref", "alt", "gene", "promoterAI"), ("chrY", "4", "A", "C", "G1", "-0.5"), ("2", "5", "A", "C", ".", "."))
    df = variants.promoterai_load(spark, write_text(f"{tmp}/in.tsv", text), f"{tmp}/out")
    assert dict(df.dtypes)["promoterAI"] == "float" and dict(df.dtypes)["start"] == "bigint"
    assert loaded(df, tmp) == (
        ["chromosome", "start", "reference", "alternate", "gene", "promoterAI"], [("2", 5, "A", "C", None, None), ("Y", 4, "A", "C", "G1", -0.5)]
    )


def test_curated_variants_lose_the_version_and_junk_numbers(spark, tmp):
    head = ("Chr", "Start", "End", "Ref", "Alt", "V1_CLASS", "V1_GENE", "V1_END", "V1_RANKSCORE", "V1_SVLEN")
    text = lines(head, ("chr3", "5", "9", "A", "<DEL>", "DM?", "G1", "90", "0.5", "~1200"), ("chrX", "6", "6", "-", "T", "R", "G2", ".", ".", "12"))
    df = variants.curated_variant_load(spark, write_text(f"{tmp}/in.tsv", text), f"{tmp}/out", "V1")
    columns, rows = loaded(df, tmp)
    assert columns == ["chromosome", "start", "end", "reference", "alternate", "variant_class", "symbol", "variant_end", "rankscore", "svlen"]
    assert rows == [("3", 5, 9, "A", "<DEL>", "DM?", "G1", 90, 0.5, None), ("X", 6, 6, "-", "T", "R", "G2", None, None, 12)]


def test_splice_scores_replace_only_loaded_chromosomes(spark, tmp):
    first = write_text(f"{tmp}/a.tsv", lines(("chr1", "5", "5", "A", "C", "1.5"), ("2", "6", "6", "A", "G", ".")))
    second = write_text(f"{tmp}/b.tsv", lines(("2", "7", "7", "T", "G", "3")))
    variants.splice_score_load(spark, first, f"{tmp}/out")
    df = variants.splice_score_load(spark, second, f"{tmp}/out")
    assert (df.columns, found(df)) == (
        ["chromosome", "start", "end", "reference", "alternate", "CADD_splice"], [("1", 5, 5, "A", "C", 1.5), ("2", 7, 7, "T", "G", 3.0)]
    )


def test_headerless_score_tracks(spark, tmp):
    model = write_text(f"{tmp}/m.tsv", lines(("chrM", "5", "5", "A", "C", "0.5"), ("chr9", "6", "6", "A", "C", ".")))
    df = variants.language_model_score_load(spark, model, f"{tmp}/out")
    assert loaded(df, tmp) == (
        ["chromosome", "start", "end", "reference", "alternate", "MutFormer_score"], [("9", 6, 6, "A", "C", None), ("M", 5, 5, "A", "C", 0.5)]
    )
    track = write_text(f"{tmp}/r.tsv.gz", "# made\n#chrom\tpos\tp\n" + lines(("chr1", "7", "0.125"), ("1", "8", "")), gz=True)
    df = variants.regulatory_score_load(spark, track, f"{tmp}/out")
    assert loaded(df, tmp) == (["chromosome", "start", "probability"], [("1", 7, 0.125), ("1", 8, None)])


@pytest.mark.parametrize("isoform", [False, True])
def test_missense_scores_by_position(spark, tmp, isoform):
    row = ["chr1", "7", "A", "C", "hg38", "P1", "ENST1.2", "M1V", "0.75", "likely_benign"]
    columns = list(variants.MISSENSE_NAMES)
    if isoform:
        del row[5], columns[5]
    path = write_text(f"{tmp}/in.tsv.gz", "# licence\n#CHROM\tPOS\n" + lines(row), gz=True)
    df = variants.missense_score_load(spark, path, f"{tmp}/out", isoform=isoform)
    row[0], row[1], row[-2] = "1", 7, 0.75
    assert loaded(df, tmp) == (columns, [tuple(row)])


def test_loss_of_function_shards(spark, tmp):
    head = ("vcf_id", "SYMBOL", "criterion")
    write_text(f"{tmp}/in/a.tsv.gz", lines(head, ("1-5-A-G", "G1", "NF1"), ("1-5-A-G", "G1", "NF1")), gz=True)
    write_text(f"{tmp}/in/b.tsv.gz", lines(head, ("chrY-7-AC-G", ".", "SS1"), ("X-no-A-G", "G2", ".")), gz=True)
    df = variants.lof_shards_load(spark, f"{tmp}/in/*.tsv.gz", f"{tmp}/out")
    assert loaded(df, tmp) == (
        ["vcf_id", "symbol", "criterion", "chromosome", "start", "reference", "alternate"],
        [
            ("1-5-A-G", "G1", "NF1", "1", 5, "A", "G"), ("1-5-A-G", "G1", "NF1", "1", 5, "A", "G"),
            ("X-no-A-G", "G2", None, "X", None, "A", "G"), ("chrY-7-AC-G", None, "SS1", "Y", 7, "AC", "G"),
        ],
    )


def test_predictor_release_by_chromosome(spark, tmp):
    head = ("#chr", "pos(1-based)", "ref", "alt", "genename", "SIFT_pred", "CADD_phred", " note ")
    write_text(f"{tmp}/in/1.gz", lines(head, ("chr1", "5", "A", "G", "G1;G2", ".;D", "21.5", "x"), ("1", "4", "A", "T", ".", ".", ".", ".")), gz=True)
    write_text(f"{tmp}/in/M.gz", lines(head, ("M", "9", "C", "T", "G3", "T", "1", "y")), gz=True)
    df = predictors.predictor_variant_load(spark, f"{tmp}/in/*.gz", f"{tmp}/out")
    assert loaded(df, tmp) == (
        ["chromosome", "start", "reference", "alternate", "genename", "SIFT_pred", "CADD_phred", "note"],
        [("1", 4, "A", "T", None, None, None, None), ("1", 5, "A", "G", "G1;G2", ".;D", 21.5, "x"), ("M", 9, "C", "T", "G3", "T", 1.0, "y")],
    )


def test_preview_is_ordered_with_nulls_first(spark, capsys):
    rows = spark.createDataFrame([(3,), (None,), (1,), (2,)], "v int")
    assert [r.v for r in variants.preview(rows, 3, ["v"]).collect()] == [None, 1, 2]
    assert "v: integer" in capsys.readouterr().out
    assert variants.preview(rows, 9).count() == 4


# --- tracks --------------------------------------------------------------------------------------

def test_accessibility_track_starts_at_one(spark, tmp):
    text = lines(("585", "chr1", "0", "10", "n", "7", "2", "a,b", "1,2"), ("586", "chrX", "10", "20", "", "", "1", "c", "3"))
    df = tracks.dnase_cluster_load(spark, write_text(f"{tmp}/in.bed", text), f"{tmp}/out")
    assert loaded(df, tmp) == (
        ["bin", "chromosome", "start", "end", "name", "score", "sourceCount", "sourceIds", "sourceScores"],
        [(585, "1", 1, 10, "n", 7, 2, "a,b", "1,2"), (586, "X", 11, 20, None, None, 1, "c", "3")],
    )


@pytest.mark.parametrize("zero_based, start", [(False, 5), (True, 6)])
def test_regulatory_regions_shift_only_when_told(spark, tmp, zero_based, start):
    path = write_text(f"{tmp}/in.tsv.gz", lines(("#Chromosome", "Start", "End", "region_type"), ("chr2", "5", "9", "NA")), gz=True)
    df = tracks.regulatory_region_load(spark, path, f"{tmp}/out", zero_based=zero_based)
    assert loaded(df, tmp) == (["chromosome", "start", "end", "region_type"], [("2", start, 9, None)])


# --- gene catalogues -----------------------------------------------------------------------------

def test_curated_gene_files(spark, tmp):
    head = ("#EntrezGeneID_GeneSymbol", "Chr", "Start", "End", "Phenotypes")
    lite = write_text(f"{tmp}/lite.tsv", lines(head, ("9_A_B", "chr4", "5", "8", "DM,DP"), ("7_C", "chrX", "6", "6", ".")))
    assert loaded(genes.curated_gene_lite_load(spark, lite, f"{tmp}/out"), tmp) == (
        ["start", "end", "chromosome", "entrez_gene_id", "symbol", "variant_class"],
        [(5, 8, "4", "9", "A", ["DM", "DP"]), (6, 6, "X", "7", "C", None)],
    )
    full = write_text(f"{tmp}/full.tsv", lines(head, ("7_C", "chrX", "6", "6", "DM[a,b]~DM?[]~DFP[x]~DFP[y"),))
    assert loaded(genes.curated_gene_sorted_load(spark, full, f"{tmp}/out"), tmp) == (
        ["start", "end", "chromosome", "entrez_gene_id", "symbol", "DM", "DM?", "DP", "DFP", "FP", "R"],
        [(6, 6, "X", "7", "C", ["a", "b"], [""], [""], ["y"], None, None)],
    )


def test_gene_level_predictors_get_bracket_names(spark, tmp):
    path = write_text(f"{tmp}/in.tsv", lines(("Gene_name", "chr", "Gene full name", "P(HI)"), ("G1", "chr7", "a \"b\" c", "0.5"), ("G2", "8", ".", ".")))
    df = genes.predictor_gene_load(spark, path, f"{tmp}/out")
    assert loaded(df, tmp) == (["Gene_name", "chromosome", "Gene_full_name", "P[HI]"], [("G1", "7", 'a "b" c', 0.5), ("G2", "8", None, None)])


def test_gene_catalogue_of_one_organism(spark, tmp):
    head = ("#tax_id", "GeneID", "Symbol", "Synonyms", "Modification_date")
    path = write_text(f"{tmp}/in.tsv", lines(head, ("9606", "1", "A", "x|y", "20240102"), ("9606", "2", "B", "-", "20240103"), ("10090", "3", "C", "z", "20240104")))
    assert loaded(genes.gene_info_load(spark, path, f"{tmp}/out"), tmp) == (
        ["#tax_id", "GeneID", "Symbol", "Modification_date", "alias"], [(9606, 1, "A", 20240102, ["x", "y"]), (9606, 2, "B", 20240103, None)]
    )


def test_accession_links_keep_the_minus_strand(spark, tmp):
    s, e = "start_position_on_the_genomic_accession", "end_position_on_the_genomic_accession"
    path = write_text(f"{tmp}/in.tsv", lines(("tax_id", "GeneID", "RNA.version", s, e, "orientation"), ("9606", "1", "-", "0", "8", "-"), ("10090", "2", "NM_1.1", "-", "-", "?")))
    df = genes.gene2refseq_load(spark, path, f"{tmp}/out")
    assert loaded(df, tmp) == (
        ["tax_id", "GeneID", "RNA_version", "orientation", "start", "end"], [(10090, 2, "NM_1.1", "?", None, None), (9606, 1, None, "-", 0, 8)]
    )
    assert sorted(r.start or 0 for r in genes.gene2refseq_load(spark, path, f"{tmp}/out2", zero_based=True).collect()) == [0, 1]


def test_cancer_census_fills_known_ids_only(spark, tmp):
    path = write_text(f"{tmp}/in.csv", 'Gene Symbol,Entrez GeneId,Tier,"Tumour Types(Somatic)"\nMALAT1,,1,"a, b"\nMDS2,5,2,\nOTHER,,1,c\n')
    assert loaded(genes.cancer_census_load(spark, path, f"{tmp}/out"), tmp) == (
        ["Gene_Symbol", "Entrez_GeneId", "Tier", "Tumour_Types_Somatic_"], [("MALAT1", 378938, 1, "a, b"), ("MDS2", 5, 2, None), ("OTHER", None, 1, "c")]
    )


def test_gene_panels_from_an_archive(spark, tmp):
    head = ("Gene Symbol", "Sources(; separated)", "GEL_Status", "Position Chromosome", "Position GRCh38 Start", "Position GRCh38 End")
    with tarfile.open(f"{tmp}/in.tar", "w") as tar:
        for name, row in (("panel_1.tsv", (" G1 ", "a;b", "3", "chr1", "5", "9")), ("panel_2.tsv", ("G2", "", " 1", "X", "", "")), ("notes.txt", ("no", "panel"))):
            data = lines(head, row).encode()
            info = tarfile.TarInfo(name)
            info.size = len(data)
            tar.addfile(info, io.BytesIO(data))
    df = genes.gene_panel_load(spark, f"{tmp}/in.tar", f"{tmp}/out")
    names = ["Gene_Symbol", "Sources_semicolon_separated", "GEL_Status", "file_name", "chromosome", "start", "end"]
    assert sorted(df.columns) == sorted(names)
    assert found(df.select(names)) == [("G1", "a;b", 3, "panel_1.tsv", "1", 5, 9), ("G2", None, 1, "panel_2.tsv", "X", None, None)]


def test_plain_copies_by_dialect(spark, tmp):
    path = write_text(f"{tmp}/in.csv", "Gene Name;x,A=B,v\nG1,.,NA\n")

    def copy(**options):
        return loaded(genes.copy_table(spark, path, f"{tmp}/out", **options), tmp)

    assert copy(dialect=CSV.but(null=""), name_style="each") == (["Gene_Name_x", "A_B", "v"], [("G1", ".", "NA")])
    assert copy(dialect=CSV.but(null=".")) == (["Gene Name;x", "A=B", "v"], [("G1", None, "NA")])
    assert copy(dialect=CSV.but(null="NA"), types={"v": "double"}, keep=["v", "A=B"]) == (["v", "A=B"], [(None, ".")])


@pytest.mark.parametrize("name, sep", [("TAB", "\t"), ("semicolon", ";"), ("pipe", "|"), ("~", "~")])
def test_any_delimited_file(spark, tmp, name, sep):
    path = write_text(f"{tmp}/in.txt", lines(("a b", "n", "x"), ("t", "1", "0.5"), ("", "20", "2"), sep=sep))
    df = genes.generic_convert(spark, path, f"{tmp}/out", sep=name)
    assert dict(df.dtypes) == {"a b": "string", "n": "bigint", "x": "double"}
    assert loaded(df, tmp) == (["a b", "n", "x"], [("t", 1, 0.5), (None, 20, 2.0)])


def test_protein_scores_align_by_name(spark, tmp):
    write_text(f"{tmp}/in/P 1+a_LLR.csv", "pos,wt,C,A\n1,M,0.5,.\n")
    write_text(f"{tmp}/in/P2_LLR.csv", "A,wt,pos\n-1,K,2\n")
    write_text(f"{tmp}/in/readme.csv", "nothing\n")
    df = proteins.protein_llr_union_load(spark, f"{tmp}/in", f"{tmp}/out")
    assert df.columns[:4] == ["pos", "wt", "A", "C"]
    assert found(df.select("uniprot_id", "pos", "wt", "A", "C")) == [("P 1+a", 1, "M", None, 0.5), ("P2", 2, "K", -1.0, None)]


# --- single steps --------------------------------------------------------------------------------

def test_column_and_row_steps(spark):
    df = spark.createDataFrame([("9606", "5", None), ("10090", "x", "v"), (None, "7", "w")], "tax_id string, start string, `a.b` string")
    assert project_columns(df, rename={"start": "s", "gone": "g"}, drop=("gone", "tax_id")).columns == ["s", "a.b"]
    assert project_columns(df, keep=["a.b", "tax_id"]).columns == ["a.b", "tax_id"]
    assert [r.start for r in cast_columns(df, {"start": "bigint", "gone": "int"}).collect()] == [5, None, 7]
    assert found(filter_taxon(df)) == [("9606", "5", None)] and filter_taxon(df, 10090).count() == 1
    assert found(filter_not_null(df, "a.b").select("start")) == [("7",), ("x",)]
    bed = spark.createDataFrame([(0, 5, 2)], "start int, end int, thickStart int")
    assert found(bed_to_one_based(bed, ("start", "thickStart"))) == [(1, 5, 3)]
