import pytest

from tidepool.plans import keyed, words
from tests.compare import assert_same_rows

CASES = [
    (keyed, "ingest_pairs", keyed.INGEST_PAIRS_SQL),
    (keyed, "pair_line_rejects", keyed.PAIR_LINE_REJECTS_SQL),
    (keyed, "grouped_sum", keyed.GROUPED_SUM_SQL),
    (keyed, "running_reduce", keyed.RUNNING_REDUCE_SQL),
    (keyed, "running_stock", keyed.RUNNING_STOCK_SQL),
    (keyed, "running_concat", keyed.RUNNING_CONCAT_SQL),
    (keyed, "block_average", keyed.BLOCK_AVERAGE_SQL),
    (keyed, "first_n_average", keyed.FIRST_N_AVERAGE_SQL),
    (keyed, "pair_average", keyed.PAIR_AVERAGE_SQL),
    (keyed, "count_window_sum", keyed.COUNT_WINDOW_SUM_SQL),
    (keyed, "count_window_max", keyed.COUNT_WINDOW_MAX_SQL),
    (keyed, "latest_per_key", keyed.LATEST_PER_KEY_SQL),
    (keyed, "pending_blocks", keyed.PENDING_BLOCKS_SQL),
    (keyed, "pair_average_peak", keyed.PAIR_AVERAGE_PEAK_SQL),
    (keyed, "pair_state_snapshot", keyed.PAIR_STATE_SNAPSHOT_SQL),
    (keyed, "running_sum_ttl", keyed.RUNNING_SUM_TTL_SQL),
    (words, "tokenize_space", words.TOKENIZE_SPACE_SQL),
    (words, "tokenize_words", words.TOKENIZE_WORDS_SQL),
    (words, "tokenize_lower", words.TOKENIZE_LOWER_SQL),
    (words, "word_count", words.WORD_COUNT_SQL),
    (words, "word_count_lower", words.WORD_COUNT_LOWER_SQL),
    (words, "word_count_space", words.WORD_COUNT_SPACE_SQL),
    (words, "rolling_word_count", words.ROLLING_WORD_COUNT_SQL),
    (words, "windowed_word_count", words.WINDOWED_WORD_COUNT_SQL),
    (words, "hourly_top_words", words.HOURLY_TOP_WORDS_SQL),
]


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, sf_small, module, name, sql):
    assert_same_rows(getattr(module, name)(spark, sf_small), sql, sf_small)


CHUNKED = [(keyed, "running_reduce"), (keyed, "running_concat"), (keyed, "block_average"),
           (keyed, "pair_average"), (keyed, "running_sum_ttl"), (keyed, "pair_average_peak"),
           (words, "rolling_word_count")]


@pytest.mark.parametrize("module,name", CHUNKED, ids=[c[1] for c in CHUNKED])
def test_small_chunks_give_the_same_rows(spark, sf_small, module, name):
    # A tiny chunk width splits every key across many chunks, as a hot key would be.
    fn = getattr(module, name)
    whole = fn(spark, sf_small).toPandas()
    split = fn(spark, sf_small, chunk_width=5).toPandas()
    cols = list(whole.columns)
    assert len(whole) > 0
    assert whole.sort_values(cols).reset_index(drop=True).equals(
        split.sort_values(cols).reset_index(drop=True)
    )
