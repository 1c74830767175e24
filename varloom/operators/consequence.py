"""Consequence prediction for variant-transcript pairs.

Positions are mapped through the transcript's exons with array functions
per pair; the only data movement is one join with the coding sequences of
the transcripts, which hold the codons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varloom.functions.codons import complement, reverse_complement, translate
from varloom.operators.alleles import common_prefix_length
from varloom.operators.genome import TILE, tile_of

PAIR = ["chr", "pos", "ref", "alt", "transcript_id"]


def _exon_len(e: Column) -> Column:
    return e["end"] - e["start"] + 1


def transcript_offset(exons: Column, minus: Column, p: Column) -> Column:
    """1-based offset of genome position ``p`` along the spliced exons in transcript direction; NULL if not exonic."""
    inside = F.exists(exons, lambda e: (e["start"] <= p) & (e["end"] >= p))
    before = F.aggregate(
        exons, F.lit(0).cast("long"),
        lambda acc, e: acc + F.when(minus, F.when(e["start"] > p, _exon_len(e)).otherwise(0)).otherwise(F.when(e["end"] < p, _exon_len(e)).otherwise(0)),
    )
    within = F.aggregate(
        exons, F.lit(0).cast("long"),
        lambda acc, e: acc + F.when((e["start"] <= p) & (e["end"] >= p), F.when(minus, e["end"] - p + 1).otherwise(p - e["start"] + 1)).otherwise(0),
    )
    return F.when(inside, before + within)


def coding_segments(exons: Column, cds_start: Column, cds_end: Column) -> Column:
    """Exon parts inside [cds_start, cds_end], in genome order."""
    clipped = F.transform(exons, lambda e: F.struct(F.greatest(e["start"], cds_start).alias("start"), F.least(e["end"], cds_end).alias("end")))
    return F.filter(clipped, lambda e: e["start"] <= e["end"])


def coding_sequences(transcripts: DataFrame, genome: DataFrame) -> DataFrame:
    """Spliced coding sequence of every coding transcript (transcript_id, seq), in transcript direction, from genome tiles.

    Bases that no tile holds are '.'. Sequences are built once per transcript,
    however many variants read them.
    """
    coding = transcripts.where(F.col("cds_start").isNotNull()).dropDuplicates(["transcript_id"])
    parts = coding.select("transcript_id", "chr", "strand", F.inline(coding_segments(F.col("exons"), F.col("cds_start"), F.col("cds_end"))).alias("s", "e"))
    first, last = tile_of(F.col("s"), TILE), tile_of(F.col("e"), TILE)
    cut = parts.select("*", F.explode(F.sequence(first, last)).alias("tile")).select(
        "transcript_id", "chr", "strand", "tile",
        F.greatest("s", F.col("tile") * TILE + 1).alias("s"), F.least("e", (F.col("tile") + 1) * TILE).alias("e"),
    )
    tiles = genome.select("chr", "tile", "start", "seq").dropDuplicates(["chr", "tile"])
    before = F.greatest(F.col("start") - F.col("s"), F.lit(0)).cast("int")
    length = (F.col("e") - F.col("s") + 1).cast("int")
    held = F.substr("seq", F.greatest(F.col("s") - F.col("start") + 1, F.lit(1)).cast("int"), F.greatest(length - before, F.lit(0)))
    bases = F.rpad(F.concat(F.repeat(F.lit("."), before), F.coalesce(held, F.lit(""))), length, F.lit("."))
    pieces = cut.join(tiles, ["chr", "tile"], "left").select("transcript_id", "strand", "s", F.coalesce(bases, F.repeat(F.lit("."), length)).alias("b"))
    whole = pieces.groupBy("transcript_id", "strand").agg(F.array_join(F.array_sort(F.collect_list(F.struct("s", "b")))["b"], "").alias("seq"))
    return whole.select("transcript_id", F.when(F.col("strand") == "-", reverse_complement(F.col("seq"))).otherwise(F.col("seq")).alias("seq"))


def _splice_terms(exons: Column, minus: Column, start: Column, end: Column) -> tuple[Column, Column]:
    """Splice terms of a changed span: donor and acceptor hits joined by '&', else NULL; and whether it lies near a splice site.

    A donor is the first two bases of an intron in transcript direction, an
    acceptor its last two. An insertion has ``end`` before ``start`` and hits
    a site only between those two bases.
    """
    introns = F.zip_with(
        F.slice(exons, 1, F.greatest(F.size(exons) - 1, F.lit(0))), F.slice(exons, 2, F.greatest(F.size(exons) - 1, F.lit(0))),
        lambda e1, e2: F.struct((e1["end"] + 1).alias("start"), (e2["start"] - 1).alias("end")),
    )

    def hit(lo, hi):
        return (start <= hi) & (end >= lo)

    left = F.exists(introns, lambda i: hit(i["start"], i["start"] + 1))
    right = F.exists(introns, lambda i: hit(i["end"] - 1, i["end"]))
    donor, acceptor = F.when(minus, right).otherwise(left), F.when(minus, left).otherwise(right)
    terms = F.concat_ws("&", F.when(donor, "splice_donor_variant"), F.when(acceptor, "splice_acceptor_variant"))
    near = F.exists(introns, lambda i: hit(i["start"] + 2, i["start"] + 7) | hit(i["end"] - 7, i["end"] - 2))
    return F.nullif(terms, F.lit("")), near


def _changed_span(pairs: DataFrame) -> DataFrame:
    """Add what the variant changes once leading bases shared by REF and ALT are set aside.

    _r and _a are the differing alleles, _from and _to their span (_to before
    _from for an insertion). _lo and _hi are the bases that place the change
    in the transcript; an insertion is placed by the base before it.
    """
    shared = F.when(F.col("ref") == F.col("alt"), F.lit(0).cast("long")).otherwise(common_prefix_length(F.col("ref"), F.col("alt")))
    cut = pairs.withColumn("_shared", shared.cast("int"))
    spans = cut.select(
        "*", F.substr("ref", F.col("_shared") + 1).alias("_r"), F.substr("alt", F.col("_shared") + 1).alias("_a"),
        (F.col("pos") + F.col("_shared")).alias("_from"), F.col("_vend").alias("_to"),
    ).drop("_shared")
    insertion = F.col("_to") < F.col("_from")
    return spans.withColumn("_lo", F.when(insertion, F.col("_to")).otherwise(F.col("_from"))).withColumn("_hi", F.col("_to"))


def _codons_from_cds(p: DataFrame, cds: DataFrame) -> DataFrame:
    """Add _codon from the transcripts' coding sequences, given in transcript direction."""
    sequences = cds.select("transcript_id", F.col("seq").alias("_seq"))
    codon = F.upper(F.substr("_seq", (F.col("_codon_idx") * 3 + 1).cast("int"), F.lit(3)))
    return p.join(sequences, "transcript_id", "left").withColumn("_codon", F.when(~codon.contains("."), codon)).drop("_seq")


def predict(pairs: DataFrame, cds: DataFrame) -> DataFrame:
    """Consequence, cDNA/CDS/protein positions, codons, amino acids and basic HGVS per pair.

    ``pairs`` come from the transcript overlap and carry exons, strand,
    cds_start, cds_end and the variant span. Codons come from ``cds``
    (transcript_id, seq), see :func:`coding_sequences`. Bases that
    REF and ALT share at their start count as unchanged, so a deletion
    anchored in an exon can still be a pure splice-site change.
    """
    minus = F.col("strand") == "-"
    start, end = F.col("_lo"), F.col("_hi")
    coding = F.col("cds_start").isNotNull()
    snp = (F.length("_r") == 1) & (F.length("_a") == 1)
    in_cds = coding & (start >= F.col("cds_start")) & (end <= F.col("cds_end"))
    outside_cds = coding & ((end < F.col("cds_start")) | (start > F.col("cds_end")))
    segs = coding_segments(F.col("exons"), F.col("cds_start"), F.col("cds_end"))
    splice, near_splice = _splice_terms(F.col("exons"), minus, F.col("_from"), F.col("_to"))
    p = _changed_span(pairs).select(
        "*",
        transcript_offset(F.col("exons"), minus, start).alias("_cdna"),
        F.when(in_cds, transcript_offset(segs, minus, start)).alias("_cds"),
        splice.alias("_splice"), near_splice.alias("_near"),
        F.exists("exons", lambda e: (e["start"] <= end) & (e["end"] >= start)).alias("_exonic"),
    )
    codon_idx = F.floor((F.col("_cds") - 1) / 3)
    p = p.withColumn("_codon_idx", F.when(snp & F.col("_cds").isNotNull(), codon_idx))
    p = _codons_from_cds(p, cds)
    ref_codon = F.col("_codon")
    within = (F.col("_cds") - 1) % 3
    alt_base = F.when(minus, complement(F.col("_a"))).otherwise(F.col("_a"))
    ref_base = F.when(minus, complement(F.col("_r"))).otherwise(F.col("_r"))
    ok_codon = (F.length(ref_codon) == 3) & (F.substring(ref_codon, (within + 1).cast("int"), 1) == ref_base)
    alt_codon = F.concat(
        F.substring(ref_codon, 1, within.cast("int")), alt_base, F.substring(ref_codon, (within + 2).cast("int"), 3)
    )
    p = p.withColumn("_rc", F.when(ok_codon, ref_codon)).withColumn("_ac", F.when(ok_codon, alt_codon))
    ra, aa = translate(F.col("_rc")), translate(F.col("_ac"))
    first_codon = F.col("_codon_idx") == 0
    snp_term = (
        F.when(F.col("_rc").isNull(), F.lit("coding_sequence_variant"))
        .when((ra != "*") & (aa == "*"), "stop_gained")
        .when((ra == "*") & (aa != "*"), "stop_lost")
        .when(first_codon & (ra == "M") & (aa != "M"), "start_lost")
        .when(ra == aa, "synonymous_variant")
        .otherwise("missense_variant")
    )
    diff = F.length("alt") - F.length("ref")
    indel_term = (
        F.when(diff % 3 != 0, "frameshift_variant")
        .when(diff > 0, "inframe_insertion")
        .when(diff < 0, "inframe_deletion")
        .otherwise("coding_sequence_variant")
    )
    utr5 = (minus & (start > F.col("cds_end"))) | (~minus & (end < F.col("cds_start")))
    exonic_term = (
        F.when(~coding, "non_coding_transcript_exon_variant")
        .when(outside_cds, F.when(utr5, "5_prime_UTR_variant").otherwise("3_prime_UTR_variant"))
        .when(snp & F.col("_cds").isNotNull(), snp_term)
        .otherwise(indel_term)
    )
    consequence = (
        F.when(F.col("_splice").isNotNull(), F.col("_splice"))
        .when(F.col("_exonic"), exonic_term)
        .when((start <= F.col("_te")) & (end >= F.col("_ts")), F.when(F.col("_near"), "splice_region_variant&intron_variant").otherwise("intron_variant"))
        .when((end < F.col("_ts")) != minus, "upstream_gene_variant")
        .otherwise("downstream_gene_variant")
    )
    protein_pos = (F.col("_codon_idx") + 1).cast("string")
    p = p.withColumn("consequence", consequence)
    coding_snp = F.col("_rc").isNotNull()
    out = p.select(
        "*",
        F.col("_cdna").cast("string").alias("cdna_position"),
        F.col("_cds").cast("string").alias("cds_position"),
        F.when(coding_snp, protein_pos).alias("protein_position"),
        F.when(coding_snp, F.when(ra == aa, ra).otherwise(F.concat(ra, F.lit("/"), aa))).alias("amino_acids"),
        F.when(coding_snp, F.concat(
            F.concat_ws("", F.transform(F.sequence(F.lit(1), F.lit(3)), lambda i: F.when(i - 1 == within, F.upper(F.substring("_rc", i, 1))).otherwise(F.lower(F.substring("_rc", i, 1))))),
            F.lit("/"),
            F.concat_ws("", F.transform(F.sequence(F.lit(1), F.lit(3)), lambda i: F.when(i - 1 == within, F.upper(F.substring("_ac", i, 1))).otherwise(F.lower(F.substring("_ac", i, 1))))),
        )).alias("codons"),
        F.when(coding_snp, F.concat(F.col("transcript_id"), F.lit(":c."), F.col("_cds").cast("string"), ref_base, F.lit(">"), alt_base)).alias("hgvsc"),
        F.when(coding_snp & (ra != aa), F.concat(F.col("transcript_id"), F.lit(":p."), ra, protein_pos, aa)).alias("hgvsp"),
    )
    return out.drop("_cdna", "_cds", "_splice", "_near", "_exonic", "_codon_idx", "_codon", "_rc", "_ac", "_r", "_a", "_from", "_to", "_lo", "_hi")
