"""Each job that can be stated in SQL matches DuckDB over the same tables."""

import pytest

from quarry.plans import loads, numbers, points, words
from tests.compare import assert_same_rows, duck_rows, duckdb_over, spark_rows

CASES = [
    (numbers.sum_of_squares, numbers.SUM_OF_SQUARES_SQL),
    (numbers.value_counts, numbers.VALUE_COUNTS_SQL),
    (numbers.value_probabilities, numbers.VALUE_PROBABILITIES_SQL),
    (numbers.normalize_by_max, numbers.NORMALIZE_BY_MAX_SQL),
    (numbers.column_max, numbers.COLUMN_MAX_SQL),
    (numbers.row_count, numbers.ROW_COUNT_SQL),
    (numbers.series_profile, numbers.SERIES_PROFILE_SQL),
    (numbers.series_value_probabilities, numbers.SERIES_VALUE_PROBABILITIES_SQL),
    (numbers.measurement_daily_profile, numbers.MEASUREMENT_DAILY_PROFILE_SQL),
    (numbers.series_distribution_shift, numbers.SERIES_DISTRIBUTION_SHIFT_SQL),
    (words.tokenize, words.TOKENIZE_SQL),
    (words.doc_term_counts, words.DOC_TERM_COUNTS_SQL),
    (words.corpus_word_counts, words.WORD_COUNT_SQL),
    (words.word_count_salted, words.WORD_COUNT_SQL),
    (words.word_count_partitioned, words.WORD_COUNT_SQL),
    (words.vocabulary, words.VOCABULARY_SQL),
    (words.avg_distinct_word_length, words.AVG_DISTINCT_WORD_LENGTH_SQL),
    (words.documents_word_count, words.DOCUMENTS_WORD_COUNT_SQL),
    (words.word_count_by_file, words.WORD_COUNT_BY_FILE_SQL),
    (words.top_words, words.TOP_WORDS_SQL),
    (words.word_length_histogram, words.WORD_LENGTH_HISTOGRAM_SQL),
    (words.word_document_frequency, words.WORD_DOCUMENT_FREQUENCY_SQL),
    (words.document_length_stats, words.DOCUMENT_LENGTH_STATS_SQL),
    (words.corpus_file_vocabulary, words.CORPUS_FILE_VOCABULARY_SQL),
    (words.corpus_vocabulary_report, words.CORPUS_VOCABULARY_REPORT_SQL),
    (words.document_keywords, words.DOCUMENT_KEYWORDS_SQL),
    (words.word_collocations, words.WORD_COLLOCATIONS_SQL),
    (numbers.unusual_readings, numbers.UNUSUAL_READINGS_SQL),
    (points.center_distances, points.CENTER_DISTANCES_SQL),
    (points.assign_nearest, points.ASSIGN_NEAREST_SQL),
    (points.cluster_weights, points.CLUSTER_WEIGHTS_SQL),
    (points.weighted_cluster_mass, points.WEIGHTED_CLUSTER_MASS_SQL),
    (points.cluster_summary, points.CLUSTER_SUMMARY_SQL),
    (points.kmedian_objective, points.KMEDIAN_OBJECTIVE_SQL),
    (points.objective_by_source, points.OBJECTIVE_BY_SOURCE_SQL),
    (points.embeddings_objective, points.EMBEDDINGS_OBJECTIVE_SQL),
    (points.point_validation, points.POINT_VALIDATION_SQL),
    (points.update_centroids, points.UPDATE_CENTROIDS_SQL),
    (points.lloyd, points.LLOYD_SQL),
    (points.lloyd_carry_previous, points.LLOYD_CARRY_PREVIOUS_SQL),
    (points.lloyd_objective_trace, points.LLOYD_OBJECTIVE_TRACE_SQL),
    (loads.read_points, loads.READ_POINTS_SQL),
    (loads.point_file_audit, loads.POINT_FILE_AUDIT_SQL),
    (loads.point_file_load, loads.POINT_FILE_LOAD_SQL),
    (loads.number_file_load, loads.NUMBER_FILE_LOAD_SQL),
    (numbers.number_file_sum_of_squares, loads.NUMBER_FILE_SUM_OF_SQUARES_SQL),
    (numbers.number_file_profile, loads.NUMBER_FILE_PROFILE_SQL),
    (numbers.number_file_profile_by_kind, loads.NUMBER_FILE_PROFILE_BY_KIND_SQL),
    (numbers.read_numbers, loads.READ_NUMBERS_SQL),
    (loads.measurement_load, loads.MEASUREMENT_LOAD_SQL),
    (loads.corpus_load, loads.CORPUS_LOAD_SQL),
    (loads.corpus_word_count, words.WORD_COUNT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, job, sql, scale):
    import os

    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    df = job(spark, root)
    con = duckdb_over(root)
    assert_same_rows(spark_rows(df), duck_rows(con, sql, df.columns))


def test_embeddings_objective_value(spark, sf001):
    row = points.embeddings_objective(spark, sf001).first()
    assert row["n"] == 500
    assert round(row["objective"], 6) == 1.261628
