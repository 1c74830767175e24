import os

import pytest

from tests.compare import assert_same, sql_file
from varloom.operators import consequence, intervals
from varloom.plans import annotation_jobs
from varloom.schemas import GENOME, TRANSCRIPTS


def _genome(spark, seq):
    return spark.createDataFrame([("chr1", 0, 1, seq)], GENOME)


def _tx(spark, strand, exons, cds):
    start, end = exons[0][0], exons[-1][1]
    return spark.createDataFrame(
        [("T1", "G1", "GENE", "protein_coding", "chr1", start, end, strand, True, cds[0], cds[1], [dict(start=s, end=e) for s, e in exons])],
        TRANSCRIPTS,
    )


def _predict(spark, genome_seq, tx, variants):
    sites = spark.createDataFrame(variants, "chr string, pos bigint, ref string, alt string")
    pairs = intervals.overlap_transcripts(sites, tx, 5000)
    return {(r.pos, r.alt): r for r in consequence.predict(pairs, consequence.coding_sequences(tx, _genome(spark, genome_seq))).collect()}


def test_codons_on_plus_strand(spark):
    # Made-up gene: CDS ATG TGG | intron | GAA GAA TAA, split by an intron of 10 bases.
    seq = "CC" + "ATGTGG" + "GTAAGTTTAG" + "GAAGAATAA" + "C" * 983
    tx = _tx(spark, "+", [(1, 8), (19, 30)], (3, 27))
    got = _predict(spark, seq, tx, [("chr1", 8, "G", "A"), ("chr1", 21, "A", "G"), ("chr1", 23, "A", "T"), ("chr1", 10, "A", "C"), ("chr1", 17, "A", "G"), ("chr1", 3, "A", "G"), ("chr1", 20, "A", "AT")])
    assert got[(8, "A")].consequence == "stop_gained" and got[(8, "A")].codons == "tgG/tgA"
    assert got[(21, "G")].consequence == "synonymous_variant" and got[(21, "G")].amino_acids == "E"
    assert got[(23, "T")].consequence == "missense_variant" and got[(23, "T")].amino_acids == "E/V"
    assert got[(23, "T")].hgvsp == "T1:p.E4V" and got[(23, "T")].cds_position == "11"
    assert got[(10, "C")].consequence == "splice_donor_variant"
    assert got[(17, "G")].consequence == "splice_acceptor_variant"
    assert got[(3, "G")].consequence == "start_lost"
    assert got[(20, "AT")].consequence == "frameshift_variant"


def test_codons_on_minus_strand(spark):
    # Made-up gene on the minus strand: the transcript reads the reverse complement, ATG GAA TGG TAA.
    cds = "ATGGAATGGTAA"
    rc = cds[::-1].translate(str.maketrans("ACGT", "TGCA"))
    seq = "GG" + rc + "G" * 986
    tx = _tx(spark, "-", [(1, 20)], (3, 14))
    # Genome position 3 is the last base of the stop codon; position 6 is the third base of TGG.
    got = _predict(spark, seq, tx, [("chr1", 6, "C", "T"), ("chr1", 14, "T", "C"), ("chr1", 1, "G", "A")])
    assert got[(6, "T")].consequence == "stop_gained" and got[(6, "T")].amino_acids == "W/*"
    assert got[(14, "C")].consequence == "start_lost"
    assert got[(1, "A")].consequence == "3_prime_UTR_variant"


def test_clinical_export_matches_sql(spark, sf001, tmp_path):
    df = annotation_jobs.clinical_export_job(spark, sf001, out_dir=str(tmp_path))
    assert_same(df, sf001, sql_file("clinical_export_job"))


def test_indels_at_splice_sites(spark):
    """Made-up two-exon transcripts, exons 101-110 and 121-130: what is deleted or inserted decides, not the anchor base."""
    exons = [(101, 110), (121, 130)]
    rows = [("chr1", s, "g", s, "protein_coding", 101, 130, s, exons, 101, 130, True) for s in "+-"]
    tx = spark.createDataFrame(
        rows, "chr string, transcript_id string, gene_id string, symbol string, biotype string, start long, end long, strand string, "
        "exons array<struct<start:long,end:long>>, cds_start long, cds_end long, canonical boolean",
    )
    variants = [
        (110, "ACCC", "A"),  # the first three intron bases
        (117, "ACCC", "A"),  # the last three intron bases
        (111, "A", "AT"),  # between the first two intron bases
        (110, "A", "AT"),  # right after the exon's last base
        (106, "ACCC", "A"),  # inside the exon
        (112, "ACC", "A"),  # in the intron, near its start
        (109, "A" * 13, "A"),  # the whole intron
    ]
    sites = spark.createDataFrame([("chr1", *v) for v in variants], "chr string, pos long, ref string, alt string")
    cds = spark.createDataFrame([(s, "ATG" * 6 + "AT") for s in "+-"], "transcript_id string, seq string")
    pairs = intervals.overlap_transcripts(sites, tx)
    got = {(r.pos, r.ref, r.alt, r.strand): r.consequence for r in consequence.predict(pairs, cds=cds).collect()}
    donor, acceptor = "splice_donor_variant", "splice_acceptor_variant"
    assert [got[(*v, "+")] for v in variants] == [
        donor, acceptor, donor, "frameshift_variant", "inframe_deletion", "splice_region_variant&intron_variant", f"{donor}&{acceptor}",
    ]
    assert [got[(*v, "-")] for v in variants[:3]] == [acceptor, donor, acceptor]


def test_site_annotation_covers_every_site(spark, sf001, tmp_path):
    rows = annotation_jobs.site_annotation_job(spark, sf001, out_dir=str(tmp_path)).collect()
    sites = {tuple(r) for r in spark.read.parquet(f"{sf001}/calls.parquet").select("chr", "pos", "ref", "alt").distinct().collect()}
    assert {(r.chr, r.pos, r.ref, r.alt) for r in rows} == sites
    assert all((r.transcript_id is None) == (r.consequence == "intergenic_variant") for r in rows)
    assert sum(r.transcript_id is not None for r in rows) == annotation_jobs.consequence_prediction(spark, sf001).count()
    # Single-base changes in coding sequence all find their codon.
    coding = [r for r in rows if r.cds_position and len(r.ref) == 1 and len(r.alt) == 1]
    missing = [r for r in coding if r.codons is None]
    assert not missing


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_changed_significance_matches_sql(spark, data_root, tmp_path, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same(annotation_jobs.clinical_reanalysis_job(spark, data_dir, out_dir=str(tmp_path)), data_dir, sql_file("clinical_reanalysis"))


def test_annotated_vcf_names_its_field_order(spark, tmp_path):
    # Made-up annotated VCF text with encoded separators and a '+' that stays.
    lines = [
        "##fileformat=VCFv4.2", '##INFO=<ID=CSQ,Number=.,Type=String,Description="Consequences. Format: HGVSc|SYMBOL|Consequence|REVEL">',
        "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO", "chr1\t5\trs1\tA\tC\t.\t.\tDP=3;CSQ=T1:c.5+1A>C|G%2C1|intron_variant&x|0.5,|G2||.", "chr1\t6\t.\tA\tC\t.\t.\tDP=3",
    ]
    (tmp_path / "a.vcf").write_text("\n".join(lines) + "\n")
    found, entries = annotation_jobs.read_annotated_vcf(spark, str(tmp_path))
    assert found.count() == 2
    got = [(r.id, r.hgvsc, r.symbol, r.consequence, r.revel) for r in entries.orderBy("symbol").collect()]
    assert got == [("rs1", "T1:c.5+1A>C", "G,1", "intron_variant&x", 0.5), ("rs1", None, "G2", None, None)]
