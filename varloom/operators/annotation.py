"""Annotation tables: transcript picking, report tabulations, packed consequence strings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varloom.functions.annotation import consequence_impact, impact_rank
from varloom.functions.variants import variant_id
from varloom.schemas import ANNOTATIONS

SITE_FIELDS = ["chrom", "pos", "id", "ref", "alt"]
CSQ_FIELDS = [f.name for f in ANNOTATIONS.fields[5:]]


def pick_transcript(annotations: DataFrame, transcripts: DataFrame | None = None) -> DataFrame:
    """One row per variant: the most severe consequence, ties to the smallest transcript id (NULL last).

    With ``transcripts``, a canonical transcript wins first and severity
    decides among canonical (or among non-canonical) ones. A ``min`` over an
    ordered struct is a plain aggregate, so it combines map-side and a
    variant annotated on many transcripts never needs its rows gathered
    into one window partition.
    """
    scored = annotations.select(
        variant_id("chrom", "pos", "ref", "alt").alias("variant_id"),
        F.col("feature"), F.col("consequence"),
        consequence_impact("consequence").alias("consequence_impact"),
    )
    if transcripts is not None:
        flags = transcripts.select(F.col("transcript_id").alias("feature"), F.col("canonical").alias("_canonical"))
        scored = scored.join(flags, "feature", "left")
    else:
        scored = scored.withColumn("_canonical", F.lit(False))
    best = scored.groupBy("variant_id").agg(
        F.min(
            F.struct(
                (~F.coalesce(F.col("_canonical"), F.lit(False))).alias("not_canonical"),
                (-impact_rank("consequence_impact")).alias("r"),
                F.col("feature").isNull().alias("no_feature"),
                F.col("feature").alias("feature"),
                F.col("consequence").alias("consequence"),
                F.col("consequence_impact").alias("consequence_impact"),
            )
        ).alias("b")
    )
    return best.select(
        "variant_id", F.col("b.feature").alias("transcript_id"), F.col("b.consequence").alias("consequence"),
        F.col("b.consequence_impact").alias("consequence_impact"),
    )


def annotation_summary(annotations: DataFrame) -> DataFrame:
    """Row and distinct-variant counts by consequence term, by contig and by biotype, in one table.

    Every row is expanded once into its (dimension, value) entries; counts
    are reduced per (dimension, value, variant) first and then per
    (dimension, value), so the distinct-variant count needs no expand.
    """
    vkey = F.concat_ws("\u0001", "chrom", F.col("pos").cast("string"), "ref", "alt")
    terms = F.coalesce(F.array_distinct(F.split("consequence", "&")), F.array(F.lit(None).cast("string")))
    entries = F.array_union(
        F.transform(terms, lambda t: F.struct(F.lit("consequence").alias("dimension"), t.alias("value"))),
        F.array(
            F.struct(F.lit("chrom").alias("dimension"), F.col("chrom").alias("value")),
            F.struct(F.lit("biotype").alias("dimension"), F.col("biotype").alias("value")),
        ),
    )
    expanded = annotations.select(vkey.alias("v"), F.explode(entries).alias("e")).select("v", "e.dimension", "e.value")
    per_variant = expanded.groupBy("dimension", "value", "v").agg(F.count(F.lit(1)).alias("n"))
    return per_variant.groupBy("dimension", "value").agg(
        F.sum("n").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_variants")
    )


def _missing(c: Column) -> Column:
    return F.nullif(F.nullif(c, F.lit("")), F.lit("."))


def _percent_decoded(text: Column) -> Column:
    """Text with '%XX' decoded; '+' is an ordinary character, and text that isn't validly encoded stays."""
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def split_csq(records: DataFrame, csq_col: str = "csq", fields: list[str] | None = None, encoded: bool = False) -> DataFrame:
    """Unpack a packed consequence column into one typed row per transcript entry.

    Entries are separated by ',' and fields by '|', in ``fields`` order
    (the 26 annotation fields by default); empty text and '.' are NULL and
    numeric fields are parsed. With ``encoded``, as in VCF text, '%2C' and the
    like stand for characters that separate something there.
    """
    names = fields or CSQ_FIELDS
    types = {f.name: f.dataType for f in ANNOTATIONS.fields}
    entries = records.select(*SITE_FIELDS, F.explode(F.split(F.col(csq_col), ",")).alias("_e"))
    parts = entries.select(*SITE_FIELDS, F.split("_e", "[|]", -1).alias("_f"))
    out = []
    for i, name in enumerate(names):
        text = F.get(F.col("_f"), i)
        raw = _missing(_percent_decoded(text) if encoded else text)
        t = types.get(name)
        out.append((raw.try_cast(t) if t is not None and t.typeName() != "string" else raw).alias(name))
    return parts.select(*SITE_FIELDS, *out)
