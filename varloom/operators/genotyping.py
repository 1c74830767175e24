"""Joint genotyping from per-sample gVCFs: combine, call, and compute site features.

combine: variant sites are the union of every sample's variant records,
keyed by (chr, pos) with the longest REF; each sample's covering record or
reference block is found by an equi-join on bins that grow with the length of
blocks, so a block of any length has few rows, plus a containment test, and its likelihoods are re-indexed onto the site's alleles.
genotype: per (site, sample) call from the re-indexed likelihoods, then one
aggregation per site for AC, AN, AF, DP and QUAL.
features: QD, MQ, FS, SOR and the rank-sum medians per site.
Nothing gathers more than one site's calls into a row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varloom.functions.columns import once
from varloom.functions.variants import has_real_alt, is_real_alt
from varloom.operators.alleles import call_genotype
from varloom.operators.intervals import interval_bins, lookup_bins

HETEROZYGOSITY = 0.001
SITE = ["chr", "pos", "ref", "alts"]


def _with_site_ref(records: DataFrame) -> DataFrame:
    """Variant records with ``site_ref``, the longest REF at their position (ties to the smallest text)."""
    v = records.where(has_real_alt("alts"))
    longest = F.min(F.struct((-F.length("ref")).alias("n"), F.col("ref").alias("r")))["r"]
    return v.join(v.groupBy("chr", "pos").agg(longest.alias("site_ref")), ["chr", "pos"])


def conflicting_records(records: DataFrame) -> DataFrame:
    """Variant records that can't share a site because their REF isn't the beginning of the longest REF there."""
    return _with_site_ref(records).where(~F.col("site_ref").startswith(F.col("ref"))).drop("site_ref")


def _padded(alt: Column, site_ref: Column, ref: Column) -> Column:
    """A real ALT with the bases of the site's REF that its own, shorter REF lacks."""
    return F.concat(alt, F.substr(site_ref, F.length(ref) + 1))


def variant_sites(records: DataFrame) -> DataFrame:
    """Sites (chr, pos, ref, alts, end) from variant records: longest REF, ALTs padded to it and united."""
    j = _with_site_ref(records).where(F.col("site_ref").startswith(F.col("ref")))
    alleles = j.select(
        "chr", "pos", "site_ref",
        F.explode(F.transform(F.filter("alts", is_real_alt), lambda a: _padded(a, F.col("site_ref"), F.col("ref")))).alias("alt"),
    ).distinct()
    return alleles.groupBy("chr", "pos", F.col("site_ref").alias("ref")).agg(F.array_sort(F.collect_list("alt")).alias("alts")).withColumn(
        "end", F.col("pos") + F.length("ref") - 1
    )


def combine_gvcfs(gvcf: DataFrame) -> DataFrame:
    """One row per variant site and sample with a covering record: the record's likelihoods on the site's alleles.

    Columns: chr, pos, ref, alts (site), sample_id, kind ('variant',
    'block' or 'spanned'), pl and ad over the site's alleles, dp, sb, info.
    A sample whose covering record is another variant starting earlier (a
    deletion over the site) is 'spanned' and gets no likelihoods, so it is
    called './.'. A sample with no covering record has no row. Several variant
    records of one sample at a site are merged: each takes alleles that it
    doesn't list as the reference, and their likelihoods add up.
    """
    sites = variant_sites(gvcf)
    s = sites.select(*SITE, F.inline(lookup_bins(F.col("pos"))))
    g = gvcf.select(
        "sample_id", F.col("chr").alias("_gchr"), F.col("pos").alias("_gpos"), F.col("end").alias("_gend"),
        F.col("ref").alias("_gref"), F.col("alts").alias("_galts"), "pl", "ad", "dp", "sb", "info", "gt",
    ).select("*", F.inline(interval_bins(F.col("_gpos"), F.col("_gend"))).alias("_gwidth", "_gbin"))
    cond = (s["chr"] == g["_gchr"]) & (s["width"] == g["_gwidth"]) & (s["bin"] == g["_gbin"]) & (g["_gpos"] <= s["pos"]) & (g["_gend"] >= s["pos"])
    pairs = s.join(g, cond, "inner")
    is_variant = F.exists("_galts", lambda a: is_real_alt(a))
    kind = F.when(F.col("_gpos") == F.col("pos"), F.when(is_variant, "variant").otherwise("block")).otherwise(
        F.when(is_variant, "spanned").otherwise("block")
    )
    fitting = pairs.withColumn("kind", kind).where((F.col("kind") != "variant") | F.col("ref").startswith(F.col("_gref")))
    record = F.struct(
        F.col("kind"), F.col("_gref").alias("gref"), F.col("_galts").alias("galts"), "pl", "ad", "dp", "sb", "info",
    )
    nearest = F.struct(
        (F.col("kind") == "variant").alias("own"), (F.col("_gpos") == F.col("pos")).alias("exact"), F.col("_gpos").alias("gpos"),
        F.col("_gend").alias("gend"), F.col("_galts").alias("galts"), F.col("pl").alias("pl"),
    )
    ranked = fitting.groupBy(*SITE, "sample_id").agg(
        F.max_by(record, nearest).alias("best"), F.collect_list(F.when(F.col("kind") == "variant", record)).alias("own")
    )
    several = F.size("own") > 1
    r = ranked.select(
        *SITE, "sample_id", several.alias("_several"), F.explode(F.when(several, F.col("own")).otherwise(F.array("best"))).alias("r")
    ).select(*SITE, "sample_id", "_several", "r.*")
    site_alleles = F.concat(F.array(F.col("ref")), F.col("alts"))
    tail = F.expr("substring(ref, length(gref) + 1)")
    own = F.when(
        F.col("kind") == "variant",
        F.concat(F.array(F.col("ref")), F.transform("galts", lambda a: F.when(is_real_alt(a), F.concat(a, tail)).otherwise(a))),
    ).otherwise(F.array(F.col("ref"), F.lit("<NON_REF>")))
    r = r.withColumn("_own", own)
    nonref = F.array_position("_own", "<NON_REF>") - 1
    n_site = F.size(site_alleles)
    mapping = F.transform(
        F.sequence(F.lit(0), n_site - 1),
        lambda i: F.when(i == 0, F.lit(0).cast("long")).otherwise(
            F.when(F.array_position("_own", F.get(site_alleles, i)) > 0, F.array_position("_own", F.get(site_alleles, i)) - 1).otherwise(
                F.when(F.col("_several"), F.lit(0).cast("long")).when(nonref >= 0, nonref)
            )
        ),
    )
    r = r.withColumn("_map", mapping)
    k = F.size("_own")
    g_count = (n_site * (n_site + 1) / 2).cast("int")

    def diploid_pl(gi):
        b = F.floor((F.sqrt(8 * gi + 1) - 1) / 2).cast("int")
        a = (gi - b * (b + 1) / 2).cast("int")
        x, y = F.get("_map", a), F.get("_map", b)
        lo, hi = F.least(x, y), F.greatest(x, y)
        return F.get("pl", (hi * (hi + 1) / 2 + lo).cast("int"))

    new_pl = (
        F.when(F.col("kind") == "spanned", F.lit(None))
        .when(F.size("pl") == k * (k + 1) / 2, F.transform(F.sequence(F.lit(0), g_count - 1), diploid_pl))
        .when(F.size("pl") == k, F.transform(F.sequence(F.lit(0), n_site - 1), lambda i: F.get("pl", F.get("_map", i).cast("int"))))
    )
    new_pl = F.when(F.exists(new_pl, lambda x: x.isNull()), F.lit(None)).otherwise(new_pl)
    new_ad = F.when(
        (F.col("kind") == "variant") & F.col("ad").isNotNull(),
        F.transform(
            F.sequence(F.lit(0), n_site - 1),
            lambda i: F.when(F.array_position("_own", F.get(site_alleles, i)) > 0, F.get("ad", (F.array_position("_own", F.get(site_alleles, i)) - 1).cast("int"))).otherwise(F.lit(0)),
        ),
    )
    fitted = r.select(*SITE, "sample_id", "kind", "galts", new_pl.alias("pl"), new_ad.alias("ad"), "dp", "sb", "info")
    return _merge_records(fitted)


def _merge_records(fitted: DataFrame) -> DataFrame:
    """One row per site and sample: likelihoods add up, the best at 0 again; each allele keeps its largest depth."""

    def fold(arrays: str, merge) -> Column:
        rest = F.slice(F.col(arrays), 2, F.greatest(F.size(arrays) - 1, F.lit(0)))
        return F.reduce(rest, F.get(arrays, 0), lambda acc, x: F.zip_with(acc, x, merge))

    merged = fitted.groupBy(*SITE, "sample_id").agg(
        F.collect_list("pl").alias("_pls"), F.collect_list("ad").alias("_ads"),
        F.max_by(F.struct("kind", "dp", "sb", "info"), F.struct("dp", "galts", "pl")).alias("_r"),
    )
    summed = merged.select(*SITE, "sample_id", "_r", "_ads", F.size("_pls").alias("_n"), fold("_pls", lambda a, b: a + b).alias("_pl"))
    low = F.array_min("_pl")
    return summed.select(
        *SITE, "sample_id", "_r.kind", F.when(F.col("_n") > 1, F.transform("_pl", lambda x: x - low)).otherwise(F.col("_pl")).alias("pl"),
        fold("_ads", lambda a, b: F.greatest(a, b)).alias("ad"), "_r.dp", "_r.sb", "_r.info",
    )


def allele_counts_from_calls(gvcf: DataFrame, min_qual: float = 30.0) -> DataFrame:
    """Sites with ac, an, af and qual from each record's own most likely genotype.

    A sample's evidence at a site is its variant records there, else its
    reference blocks over it. Each called record gives its copies of every
    ALT, its number of alleles and the Phred-scaled chance of the reference
    genotype; the largest of each counts per sample, and samples add up.
    Sites below ``min_qual`` or without an ALT copy are dropped, and
    :func:`conflicting_records` take no part.
    """
    usable = (F.size("pl") > 0) & F.forall("pl", lambda x: x.isNotNull())
    gt, _ = call_genotype(F.col("pl"), F.size("alts") + 1)
    # Relative to the likeliest genotype, so that large likelihoods don't underflow together.
    low = F.array_min("pl")
    total = F.aggregate("pl", F.lit(0.0), lambda acc, x: acc + F.pow(F.lit(10.0), (low - x) / 10.0))
    quality = (F.get("pl", 0) - low) + 10.0 * F.log10(total)

    def called(df: DataFrame) -> DataFrame:
        with_gt = df.withColumn("_gt", F.when(usable, gt)).withColumn("_called", ~F.col("_gt").contains("."))
        return with_gt.withColumn("_an", F.when(F.col("_called"), F.size(F.split("_gt", "/")))).withColumn("_q", F.when(F.col("_called"), quality))

    own = called(_with_site_ref(gvcf).where(F.col("site_ref").startswith(F.col("ref"))))
    texts = F.transform("alts", lambda a: F.when(is_real_alt(a), _padded(a, F.col("site_ref"), F.col("ref"))))
    carried = F.transform(F.split("_gt", "/"), lambda i: F.get("_texts", i.cast("int") - 1))
    own = own.withColumn("_texts", texts).withColumn("_carried", F.when(F.col("_called"), carried))
    copies = own.select("chr", "pos", "site_ref", "sample_id", "_carried", F.explode(F.array_distinct(F.array_compact("_texts"))).alias("alt"))
    n = F.coalesce(F.size(F.filter("_carried", lambda a: a == F.col("alt"))), F.lit(0))
    n = F.when(F.col("_carried").isNull(), 0).otherwise(n)
    per_alt = (
        copies.groupBy("chr", "pos", "site_ref", "alt", "sample_id").agg(F.max(n).alias("n"))
        .groupBy("chr", "pos", "site_ref", "alt").agg(F.sum("n").alias("n"))
    )
    sites = per_alt.groupBy("chr", "pos", F.col("site_ref").alias("ref")).agg(F.array_sort(F.collect_list(F.struct("alt", "n"))).alias("_a"))

    blocks = called(gvcf.where(~has_real_alt("alts"))).where("_called").select(
        "chr", F.col("pos").alias("_start"), F.col("end").alias("_end"), "sample_id", "_an", "_q", F.inline(interval_bins(F.col("pos"), F.col("end")))
    )
    places = own.select("chr", "pos").distinct().select("*", F.inline(lookup_bins(F.col("pos"))))
    over = blocks.join(places, ["chr", "width", "bin"]).where(F.col("pos").between(F.col("_start"), F.col("_end")))
    evidence = own.select("chr", "pos", "sample_id", F.lit(True).alias("_own"), "_an", "_q").unionByName(
        over.select("chr", "pos", "sample_id", F.lit(False).alias("_own"), "_an", "_q")
    )

    def largest(c: str) -> Column:
        return F.when(F.bool_or("_own"), F.max(F.when(F.col("_own"), F.col(c)))).otherwise(F.max(c))

    per_sample = evidence.groupBy("chr", "pos", "sample_id").agg(largest("_an").alias("an"), largest("_q").alias("q"))
    sums = per_sample.groupBy("chr", "pos").agg(F.sum("an").alias("an"), F.sum("q").alias("qual"))
    found = sites.join(sums, ["chr", "pos"]).where((F.col("qual") >= min_qual) & F.exists("_a", lambda a: a["n"] > 0))
    return found.select(
        "chr", "pos", "ref", F.col("_a.alt").alias("alts"), F.col("_a.n").alias("ac"), "an",
        F.transform("_a", lambda a: a["n"] / F.col("an")).alias("af"), "qual",
    )


def _log10_prior(gi: Column, n_alt: Column, haploid: Column) -> Column:
    theta = HETEROZYGOSITY
    b = F.floor((F.sqrt(8 * gi + 1) - 1) / 2)
    a = gi - b * (b + 1) / 2
    dip = (
        F.when((a == 0) & (b == 0), F.lit(math.log10(1 - 1.5 * theta)))
        .when(a == 0, F.log10(F.lit(theta) / n_alt))
        .when(a == b, F.log10(F.lit(theta / 2) / n_alt))
        .otherwise(F.log10(F.lit(theta * theta) / (n_alt * n_alt)))
    )
    hap = F.when(gi == 0, F.lit(math.log10(1 - theta))).otherwise(F.log10(F.lit(theta) / n_alt))
    return F.when(haploid, hap).otherwise(dip)


def genotype_calls(combined: DataFrame) -> DataFrame:
    """Per (site, sample): gt, gq and the log10 posterior of the reference genotype."""
    n = F.size("alts") + 1
    gt, gq = call_genotype(F.col("pl"), n)
    haploid = F.size("pl") == n
    terms = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("pl") - 1, F.lit(0))),
        lambda gi: -F.get("pl", gi.cast("int")) / 10.0 + _log10_prior(gi, F.size("alts").cast("double"), haploid),
    )

    def reference_share(terms: Column, top: Column) -> Column:
        return F.get(terms, 0) - (top + F.log10(F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + F.pow(F.lit(10.0), t - top))))

    log_p_ref = once(terms, lambda x: once(F.array_max(x), lambda top: reference_share(x, top)))
    return combined.select(
        "*",
        F.coalesce(gt, F.lit("./.")).alias("gt"),
        gq.alias("gq"),
        F.when(F.col("pl").isNotNull() & (F.size("pl") > 0), log_p_ref).alias("_log_p_ref"),
    )


def _alleles(gt: Column) -> Column:
    return F.transform(F.filter(F.split(gt, "[/|]"), lambda a: a != "."), lambda a: a.cast("int"))


def joint_genotype(combined: DataFrame, min_qual: float = 30.0) -> tuple[DataFrame, DataFrame]:
    """Call every (site, sample) and summarise sites; keep sites with QUAL >= ``min_qual`` and a carrier.

    Returns (sites, calls). Sites: chr, pos, ref, alts, qual, ac (per ALT),
    an, af (per ALT), dp. Calls: the site key, sample_id, gt, gq, dp, ad, pl.
    """
    return called_sites(genotype_calls(combined), min_qual)


def called_sites(calls: DataFrame, min_qual: float = 30.0) -> tuple[DataFrame, DataFrame]:
    """The (sites, calls) of :func:`joint_genotype` from the rows of :func:`genotype_calls`, which are read several times."""
    # A site has few different genotypes, however many samples: they are counted first, then folded into allele counts.
    per_genotype = calls.groupBy(*SITE, "gt").agg(F.count(F.lit(1)).alias("n"), F.sum("_log_p_ref").alias("log_p_ref"), F.sum("dp").alias("dp"))
    summary = per_genotype.withColumn("_al", _alleles(F.col("gt"))).groupBy(*SITE).agg(
        (F.lit(-10.0) * F.sum("log_p_ref")).alias("qual"),
        F.sum(F.size("_al") * F.col("n")).alias("an"),
        F.sum("dp").alias("dp"),
        F.collect_list(F.struct("_al", "n")).alias("_genotypes"),
    )

    def copies(allele: Column) -> Column:
        return F.aggregate(
            "_genotypes", F.lit(0).cast("long"), lambda total, g: total + F.size(F.filter(g["_al"], lambda a: a == allele)) * g["n"]
        )

    sites = summary.withColumn("ac", F.transform(F.sequence(F.lit(1), F.size("alts")), copies)).drop("_genotypes")
    sites = sites.withColumn("af", F.transform("ac", lambda x: F.try_divide(x, F.col("an"))))
    sites = sites.withColumn("qual", F.when(F.col("qual") == 0, F.lit(0.0)).otherwise(F.col("qual")))
    kept = sites.where((F.col("qual") >= min_qual) & F.exists("ac", lambda x: x > 0))
    out_calls = calls.join(kept.select(*SITE), SITE, "left_semi").select(*SITE, "sample_id", "gt", "gq", "dp", "ad", "pl", "sb", "info", "kind")
    return kept, out_calls


def _fisher_phred(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Phred-scaled two-sided Fisher exact p-value of the 2x2 table [[a, b], [c, d]], at any depth.

    Hypergeometric weights over the table's support come from the ratio
    p(x+1)/p(x), so no factorials are needed; the p-value sums the weights
    not above the observed one. Weights stay logarithms relative to the
    observed and the largest one, so deep tables don't underflow. Of the
    support, only as much is walked as counts: around the likeliest table, as
    far as the observed one and twelve standard deviations more.
    """
    a2, b2, c2, d2 = [F.round(x).cast("long") for x in (a, b, c, d)]
    r1, r2, c1 = a2 + b2, c2 + d2, a2 + c2
    total = F.greatest((r1 + r2).cast("double"), F.lit(1.0))
    peak = F.floor((r1 + 1.0) * (c1 + 1.0) / (total + 2))
    deviation = F.sqrt(r1 / total * r2 / total * c1 * (total - c1) / F.greatest(total - 1, F.lit(1.0)))
    half = (F.abs(a2 - peak) + F.ceil(12 * deviation) + 40).cast("long")
    lo, hi = F.greatest(F.lit(0).cast("long"), c1 - r2, peak - half), F.least(r1, c1, peak + half)

    # Table margins travel in the accumulators so each is computed once per row, not per step.
    def next_weight(log_weight, t, x):
        ratio = F.log((t["r1"] - x) * (t["c1"] - x)) - F.log((x + 1) * (t["r2"] - t["c1"] + x + 1))
        return log_weight + F.when(x < t["hi"], ratio).otherwise(F.lit(0.0))

    margins = F.struct(r1.alias("r1"), r2.alias("r2"), c1.alias("c1"), lo.alias("lo"), hi.alias("hi"), a2.alias("a"))
    support = F.sequence(F.lit(0).cast("long"), F.greatest(hi - lo, F.lit(0).cast("long")))
    peaks = F.aggregate(
        support,
        F.struct(F.lit(0.0).alias("lw"), F.lit(0.0).alias("obs"), F.lit(0.0).alias("top"), margins.alias("t")),
        lambda acc, i: F.struct(
            next_weight(acc["lw"], acc["t"], acc["t"]["lo"] + i).alias("lw"),
            F.when(acc["t"]["lo"] + i == acc["t"]["a"], acc["lw"]).otherwise(acc["obs"]).alias("obs"),
            F.greatest(acc["top"], acc["lw"]).alias("top"),
            acc["t"].alias("t"),
        ),
    )

    def step(acc, i):
        lw, peak = acc["lw"], acc["peak"]
        kept = F.when(lw <= peak["obs"] + 1e-7, F.exp(lw - peak["obs"])).otherwise(F.lit(0.0))
        return F.struct(
            next_weight(lw, peak["t"], peak["t"]["lo"] + i).alias("lw"),
            (acc["kept"] + kept).alias("kept"),
            (acc["whole"] + F.exp(lw - peak["top"])).alias("whole"),
            peak.alias("peak"),
        )

    zero = F.struct(F.lit(0.0).alias("lw"), F.lit(0.0).alias("kept"), F.lit(0.0).alias("whole"), peaks.alias("peak"))
    log_p = F.aggregate(support, zero, step, lambda acc: acc["peak"]["obs"] - acc["peak"]["top"] + F.log(acc["kept"]) - F.log(acc["whole"]))
    return F.when(r1 + r2 == 0, F.lit(0.0)).otherwise(F.greatest(F.lit(0.0), -10 * log_p / math.log(10)))


def _sor(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Symmetric strand odds ratio with a pseudocount of one per cell."""
    a, b, c, d = [x + 1.0 for x in (a, b, c, d)]
    r = (a * d) / (b * c)
    return F.log(r + 1 / r) + F.log(F.least(a, b) / F.greatest(a, b)) - F.log(F.least(c, d) / F.greatest(c, d))


def site_features(sites: DataFrame, calls: DataFrame) -> DataFrame:
    """QD, MQ, FS, SOR, MQRankSum and ReadPosRankSum per site from the genotyped calls.

    QD is QUAL over the carriers' depth; MQ the root mean square pooled from
    each sample's RAW_MQandDP; FS and SOR use the summed strand table of
    the samples' variant records; the rank sums are medians of per-sample values.
    """
    carrier = F.exists(_alleles(F.col("gt")), lambda x: x > 0)
    raw = F.split(F.element_at("info", F.lit("RAW_MQandDP")), ",")
    sb = F.col("sb")
    feats = calls.groupBy(*SITE).agg(
        F.sum(F.when(carrier, F.col("dp"))).alias("_carrier_dp"),
        F.sum(F.get(raw, 0).try_cast("double")).alias("_mq_sq"),
        F.sum(F.get(raw, 1).try_cast("double")).alias("_mq_dp"),
        F.sum(F.get(sb, 0)).alias("_a"), F.sum(F.get(sb, 1)).alias("_b"),
        F.sum(F.get(sb, 2)).alias("_c"), F.sum(F.get(sb, 3)).alias("_d"),
        F.median(F.element_at("info", F.lit("MQRankSum")).try_cast("double")).alias("mq_rank_sum"),
        F.median(F.element_at("info", F.lit("ReadPosRankSum")).try_cast("double")).alias("read_pos_rank_sum"),
    )
    j = sites.join(feats, SITE, "left")
    has_sb = F.col("_a").isNotNull()
    a, b, c, d = [F.coalesce(F.col(x), F.lit(0)).cast("double") for x in ("_a", "_b", "_c", "_d")]
    return j.select(
        *sites.columns,
        F.try_divide(F.col("qual"), F.col("_carrier_dp")).alias("qd"),
        F.when(F.col("_mq_dp") > 0, F.sqrt(F.col("_mq_sq") / F.col("_mq_dp"))).alias("mq"),
        F.when(has_sb, _fisher_phred(a, b, c, d)).alias("fs"),
        F.when(has_sb, _sor(a, b, c, d)).alias("sor"),
        "mq_rank_sum", "read_pos_rank_sum",
    )
