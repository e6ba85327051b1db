"""The pipeline's stages on odd rows made up here."""

import corpus_pipeline


def test_stages(spark):
    long = [" ".join(f"the w{i}x{j}" for j in range(60)) for i in range(20)]
    rows = [(i, t, "en", f"s{i % 3}", 1) for i, t in enumerate(long)]
    rows += [rows[0], (50, long[0], None, None, None), (None, long[1], "en", None, 3), (51, None, "en", "s1", 0), (52, "", "", "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(2)
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES, 1):
        empty = stage(spark, docs.limit(0), "")
        assert empty.count() == 0
        result = stage(spark, docs, "")
        if number < len(corpus_pipeline.STAGES):
            assert result.columns == docs.columns
        assert result.count() > 0


def test_near_duplicates_with_equal_or_no_ids(spark):
    a, b, c, d = (" ".join(f"{name}{j}" for j in range(60)) for name in "abcd")
    rows = [(1, a), (2, b), (2, a), (2, c), (2, c), (None, b), (None, d), (None, d), (None, d + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text[:2]) for r in kept) == [(0, "d0"), (1, "a0"), (2, "b0"), (2, "c0")]
