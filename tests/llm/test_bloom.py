from tunemart.llm.bloom import split_by_bloom_filter


def test_has_no_false_negatives_and_few_false_positives(session):
    df = session.range(50_000).toDF("key")
    candidates_df, unmatched_df = split_by_bloom_filter(df, df.filter("key % 10 = 0"))
    assert candidates_df.filter("key % 10 = 0").count() == 5000
    assert 50_000 - unmatched_df.count() == candidates_df.count() < 5500
