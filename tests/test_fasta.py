from varloom.sources.fasta import read_fasta


def test_sequences_spread_over_splits(spark, tmp_path):
    """Sequences that go on over several file splits keep their positions, whatever the line width."""
    a, b, c = "ACGTTGCAAC" * 700, "GGATCCTTAG" * 33, "TTTTCCCCAA" * 90
    def lines(seq, width):
        return "\n".join(seq[i:i + width].lower() if i // width % 2 else seq[i:i + width] for i in range(0, len(seq), width))

    (tmp_path / "genome.fa").write_text(
        f">chr1 first sequence\n{lines(a, 60)}\n>chr2:1990\n{lines(b, 7)}\n\n>chr3:1\n{lines(c, 900)}\n"
    )
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "500b")
    spark.conf.set("spark.sql.files.openCostInBytes", "1b")
    try:
        got = {(r.chr, r.tile): (r.start, r.seq) for r in read_fasta(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.set(key, before)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    expected = {("chr1", t): (t * 1000 + 1, a[t * 1000:(t + 1) * 1000]) for t in range(7)}
    expected |= {("chr2", 1): (1990, b[:11]), ("chr2", 2): (2001, b[11:]), ("chr3", 0): (1, c)}
    assert got == expected
