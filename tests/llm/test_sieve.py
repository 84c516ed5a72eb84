from pyspark.sql.functions import xxhash64

from tallyworks.llm import sieve


def test_bloom_prefilter_has_no_false_negatives_even_when_overloaded(
    spark, monkeypatch
):
    df = spark.range(20_000).withColumn("key", xxhash64("id"))
    keys_df = df.filter("id < 2000").select("key")
    assert 2000 <= sieve.bloom_prefilter(df, keys_df, "key").count() < 2010

    monkeypatch.setattr(sieve, "SIEVE_WORDS", 64)
    matched_df, unmatched_df = (
        sieve.bloom_prefilter(df, keys_df, "key", keep_matches)
        for keep_matches in (True, False)
    )
    assert matched_df.filter("id < 2000").count() == 2000
    assert 2010 < matched_df.count() == 20_000 - unmatched_df.count() < 20_000
