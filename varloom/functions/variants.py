"""Variant keys, genotype classes, allele classes and contig order as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Genotype spellings counted as homozygous-alternate and heterozygous carriers.
HOM_GTS = ["1/1", "1|1"]
HET_GTS = ["0/1", "1/0", "0|1", "1|0"]
# One ALT allele and one missing allele, as splitting a multi-allelic record leaves them.
PARTIAL_GTS = ["1/.", "./1", "1|.", ".|1"]
CARRIER_GTS = HET_GTS + HOM_GTS

# ALT entries that stand for no real allele: the gVCF reference-block placeholders and a missing ALT.
SYMBOLIC_NON_ALTS = [".", "<NON_REF>", "<*>"]

# Analysed contigs by default: the autosomes and chrX.
DEFAULT_CONTIGS = [f"chr{i}" for i in range(1, 23)] + ["chrX"]


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def variant_id(chr_: str | Column = "chr", pos: str | Column = "pos", ref: str | Column = "ref", alt: str | Column = "alt") -> Column:
    """``chr-pos-ref-alt``; NULL when any part is NULL (``concat``, unlike ``concat_ws``)."""
    return F.concat(_c(chr_), F.lit("-"), _c(pos).cast("string"), F.lit("-"), _c(ref), F.lit("-"), _c(alt))


def is_hom(gt: str | Column = "gt") -> Column:
    return _c(gt).isin(HOM_GTS)


def is_het(gt: str | Column = "gt", count_partial: bool = False) -> Column:
    return _c(gt).isin(HET_GTS + (PARTIAL_GTS if count_partial else []))


def is_carrier(gt: str | Column = "gt") -> Column:
    return _c(gt).isin(CARRIER_GTS)


def is_real_alt(alt: Column) -> Column:
    """True for an ALT that is an actual allele rather than a placeholder."""
    return ~alt.isin(SYMBOLIC_NON_ALTS)


def has_real_alt(alts: str | Column = "alts") -> Column:
    """At least one real ALT in an ALT list; NULL or empty lists give false."""
    return F.coalesce(F.exists(_c(alts), lambda a: is_real_alt(a)), F.lit(False))


def _acgt(x: Column) -> Column:
    return F.upper(x).rlike("^[ACGT]+$")


def variant_class(ref: str | Column = "ref", alt: str | Column = "alt") -> Column:
    """'SNP', 'MNP', 'INDEL' or 'OTHER' (symbolic, N bases, ref equal to alt)."""
    r, a = _c(ref), _c(alt)
    both = _acgt(r) & _acgt(a)
    same = F.upper(r) == F.upper(a)
    return (
        F.when(both & (F.length(r) == 1) & (F.length(a) == 1) & ~same, "SNP")
        .when(both & (F.length(r) == F.length(a)) & (F.length(r) > 1) & ~same, "MNP")
        .when(both & (F.length(r) != F.length(a)), "INDEL")
        .otherwise("OTHER")
    )


def is_transition(ref: str | Column = "ref", alt: str | Column = "alt") -> Column:
    """A<->G or C<->T, compared upper-case."""
    pair = F.concat(F.upper(_c(ref)), F.upper(_c(alt)))
    return pair.isin("AG", "GA", "CT", "TC")


def substitution(ref: str | Column = "ref", alt: str | Column = "alt") -> Column:
    """'transition' or 'transversion' for SNPs, NULL for every other class."""
    return F.when(variant_class(ref, alt) == "SNP", F.when(is_transition(ref, alt), "transition").otherwise("transversion"))


def is_snp_alleles(ref: str | Column, alts: str | Column) -> Column:
    """A site is a SNP site when REF and every ALT are single bases."""
    return (F.length(_c(ref)) == 1) & F.forall(_c(alts), lambda a: F.length(a) == 1)


def contig_rank(chr_: str | Column = "chr") -> Column:
    """Genome order of a contig: chr1..chr22 as 1..22, chrX 23, chrY 24, chrM 25, else NULL."""
    c = _c(chr_)
    return (
        F.when(c.rlike("^chr([1-9]|1[0-9]|2[0-2])$"), F.substring(c, 4, 2).cast("int"))
        .when(c == "chrX", F.lit(23))
        .when(c == "chrY", F.lit(24))
        .when(c == "chrM", F.lit(25))
    )


def locus_order(chr_: str = "chr", pos: str = "pos", ref: str = "ref", alt: str = "alt") -> list[Column]:
    """Sort keys for genome order; unknown contigs sort after the known ones, by name."""
    return [contig_rank(chr_).asc_nulls_last(), F.col(chr_).asc(), F.col(pos).asc(), F.col(ref).asc(), F.col(alt).asc()]


def unphased_genotype(gt: str | Column = "gt") -> Column:
    """Genotype with phase dropped and alleles sorted, so '1|0' equals '0/1'."""
    return F.array_join(F.array_sort(F.split(F.regexp_replace(_c(gt), "[|]", "/"), "/")), "/")


def genotype_has_alt(gt: str | Column = "gt") -> Column:
    """True when any allele of the genotype is allele 1."""
    return F.array_contains(F.split(_c(gt), "[/|]"), "1")
