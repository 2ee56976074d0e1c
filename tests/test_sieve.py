import pytest

from guildbook.distributed.sieve import prefilter_by_bitmap


@pytest.mark.parametrize(
    "n_words, most_passing", [(1, 10_000), (64, 400), (1 << 21, 101)]
)
def test_no_false_negatives_or_duplicates_at_any_bitmap_size(
    spark, n_words, most_passing
):
    keys_df = spark.range(300).selectExpr("nullif(id % 101, 100) * 100 AS id")
    candidate_ids = [
        row.id
        for row in prefilter_by_bitmap(
            spark.range(10_000), keys_df, "id", n_words
        ).collect()
    ]
    assert set(range(0, 10_000, 100)) <= set(candidate_ids)
    assert len(set(candidate_ids)) == len(candidate_ids) <= most_passing


def test_empty_key_set_returns_no_rows(spark):
    assert prefilter_by_bitmap(spark.range(10), spark.range(0), "id").collect() == []
