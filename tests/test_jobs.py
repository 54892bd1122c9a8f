"""Jobs on the sf0.01 tables, checked against the SQL that states their results,
and model jobs checked by held-out quality and their stated laws."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from heliofeat.operators import models
from heliofeat.plans import exports, impressions, notes, profiles, readings
from heliofeat.sources import curated
from tests.helpers import assert_same_rows

EXACT = [
    (readings.linear_fit_penalties, readings.OLS_AND_RIDGE_FIT_SQL),
    (readings.regression_series, readings.REGRESSION_SERIES_SQL),
    (readings.readings_drop_missing, readings.COMPLETE_READINGS_SQL),
    (readings.readings_sql_sum_product, readings.SUM_AND_PRODUCT_SQL),
    (readings.solar_binarize, readings.DAYLIGHT_FLAG_SQL),
    (readings.solar_bucketize, readings.IRRADIANCE_BUCKET_SQL),
    (readings.readings_impute_mean, readings.MEAN_FILL_SQL),
    (readings.readings_impute_scale_assemble, readings.FILLED_SCALED_SQL),
    (readings.reading_polynomial_terms, readings.POLYNOMIAL_TERMS_SQL),
    (readings.reading_pearson_matrix, readings.PEARSON_MATRIX_SQL),
    (readings.reading_spearman_matrix, readings.SPEARMAN_MATRIX_SQL),
    (impressions.country_string_index, impressions.COUNTRY_INDEX_SQL),
    (impressions.country_index_restore, impressions.COUNTRY_RESTORE_SQL),
    (impressions.device_one_hot, impressions.DEVICE_ONE_HOT_SQL),
    (impressions.click_formula_design, impressions.CLICK_FORMULA_SQL),
    (impressions.impression_features_prepare, impressions.PREPARED_FEATURES_SQL),
    (impressions.impression_key_split, impressions.KEY_SPLIT_SQL),
    (impressions.impression_vector_assemble, impressions.ASSEMBLED_VECTOR_SQL),
    (impressions.user_features_width_filter, impressions.WIDTH_FILTER_SQL),
    (impressions.user_features_slice, impressions.SLICE_SQL),
    (impressions.user_features_max_abs_scale, impressions.MAX_ABS_SQL),
    (impressions.user_features_weight, impressions.WEIGHT_SQL),
    (impressions.click_score_auc, impressions.BID_AUC_SQL),
    (profiles.profile_min_max_scale, profiles.MIN_MAX_SQL),
    (profiles.profile_normalize, profiles.NORMALIZE_SQL),
    (profiles.profile_dct, profiles.DCT_SQL),
    (profiles.profile_vector_entries, profiles.VECTOR_ENTRIES_SQL),
    (profiles.profile_similarity_join, profiles.SIMILAR_DAYS_SQL),
    (profiles.profile_nearest_clear_sky, profiles.CLEAR_SKY_SQL),
    (profiles.profile_alarm_vocabulary, profiles.ALARM_VOCABULARY_SQL),
    (notes.note_whitespace_tokens, notes.WHITESPACE_TOKENS_SQL),
    (notes.note_regex_tokens, notes.REGEX_TOKENS_SQL),
    (notes.note_token_counts, notes.TOKEN_COUNTS_SQL),
    (notes.note_stop_words_removed, notes.STOP_WORDS_REMOVED_SQL),
    (notes.note_bigrams, notes.BIGRAMS_SQL),
    (notes.note_count_vectors, notes.COUNT_VECTORS_SQL),
    (notes.note_near_duplicates, notes.NEAR_DUPLICATES_SQL),
    (notes.note_nearest_phrase, notes.NEAREST_PHRASE_SQL),
    (exports.export_line_quarantine, exports.LINE_STATUS_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
def test_job_matches_sql(spark, duck, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck, sql)


def test_curated_merge_matches_sql_in_any_batching(spark, duck, sf001, workdir):
    deliveries = spark.read.parquet(f"{sf001}/readings.parquet")
    halves = deliveries.randomSplit([0.5, 0.5], seed=3)
    root = f"{workdir}/curated"
    curated.merge_deliveries(spark, root, halves[1])
    curated.merge_deliveries(spark, root, halves[0])
    curated.merge_deliveries(spark, root, halves[1])
    assert_same_rows(curated.read_curated(spark, root), duck, curated.LATEST_DELIVERY_SQL)


def test_readings_with_odd_rows(spark, data_root):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables next to the scale folders")
    fits = readings.linear_fit_penalties(spark, odd).collect()
    assert len(fits) == 2 and all(r.n_rows > 0 for r in fits)
    assert readings.readings_drop_missing(spark, odd).filter(F.isnan("temperature")).count() == 0


def test_click_models_beat_chance(spark, sf001):
    res = impressions.click_classifier_compare(spark, sf001).collect()
    assert {r.model for r in res} == {"logistic", "decision_tree", "random_forest"}
    assert len({(r.n_train, r.n_test) for r in res}) == 1
    by = {r.model: r.auc for r in res}
    assert by["logistic"] > 0.6 and by["random_forest"] > 0.6 and by["decision_tree"] > 0.55


def test_logistic_bands_reproduce_click_rate(spark, sf001):
    bands = impressions.logistic_fit_diagnostics(spark, sf001).collect()
    n = sum(b.n_rows for b in bands)
    prepared = impressions.impression_features_prepare(spark, sf001)
    assert n == prepared.count()
    rate = prepared.agg(F.avg("label")).first()[0]
    assert abs(sum(b.n_rows * b.mean_probability for b in bands) / n - rate) < 1e-3


def test_key_split_is_stable_across_layouts(spark, sf001):
    a = impressions.impression_key_split(spark, sf001)
    df = spark.read.parquet(f"{sf001}/ad_impressions.parquet").repartition(7)
    train, test = impressions.split_by_key(df, "impression_id")
    assert train.join(test, "impression_id").count() == 0
    assert train.count() + test.count() == df.count()
    n_train = a.filter(F.col("split") == "train").count()
    assert n_train == train.select("impression_id").distinct().count()


def test_random_split_is_disjoint_and_exhaustive(spark, sf001):
    out = impressions.impression_random_split(spark, sf001)
    total = spark.read.parquet(f"{sf001}/ad_impressions.parquet").count()
    assert out.count() == total
    share = out.filter(F.col("split") == "train").count() / total
    assert abs(share - 0.7) < 0.05


def test_fault_classifier_scores(spark, sf001):
    scored = notes.note_fault_classifier(spark, sf001)
    rows = scored.collect()
    assert rows and all(0.0 <= r.probability <= 1.0 for r in rows)
    assert all(r.prediction == (1.0 if r.probability > 0.5 else 0.0) for r in rows)
    unreviewed = spark.read.parquet(f"{sf001}/station_notes.parquet").filter(F.col("fault").isNull()).count()
    assert len(rows) == unreviewed
    auc = notes.note_fault_auc(spark, sf001).first()
    assert auc.auc > 0.7 and auc.n_train > auc.n_test > 0


def test_chi_square_select_picks_smallest_p_value(spark, sf001):
    chi = {r.feature: r.p_value for r in impressions.click_chi_square(spark, sf001).collect()}
    picked = "hour" if chi["hour"] <= chi["mobile"] else "mobile"
    sel = impressions.click_chi_square_select(spark, sf001)
    src = spark.read.parquet(f"{sf001}/ad_impressions.parquet").filter(F.col("mobile").isNotNull())
    joined = sel.join(src.select("impression_id", F.col(picked).cast("double").alias("v")).dropDuplicates(), "impression_id")
    assert joined.filter(F.col("selected")[0] != F.col("v")).count() == 0


def test_quantile_bins_ranks_within_error(spark, sf001):
    out = readings.temperature_quantile_bins(spark, sf001)
    n = out.count()
    first_in_bin = out.groupBy("bin").agg(F.min("temperature").alias("lo")).collect()
    values = sorted(r.temperature for r in out.select("temperature").collect())
    edges = sorted(r.lo for r in first_in_bin)[1:]
    for edge, q in zip(edges, (1 / 3, 2 / 3)):
        # A tied edge value holds every rank from its first to its last copy.
        first = sum(1 for v in values if v < edge) + 1
        last = sum(1 for v in values if v <= edge)
        assert first - 0.001 * n <= q * n <= last + 0.001 * n


def test_alarm_codes_of_three_digits_stay_apart(spark):
    rows = spark.createDataFrame([(1, [101, 102, 101]), (2, [101, 102, None]), (3, None), (4, [7])], "profile_id long, alarm_codes array<int>")
    got = {tuple(r) for r in profiles.count_alarm_codes(rows).collect()}
    assert got == {(1, 101, 2.0), (1, 102, 1.0), (2, 101, 1.0), (2, 102, 1.0)}


def test_half_day_model_has_two_classes(spark):
    # Made-up readings: afternoons are warmer.
    rows = [(1, i, 10.0 + (i % 2) * 8 + i % 7, 100.0 + i, 1.0, " pm" if i % 2 else "AM", float(i)) for i in range(200)]
    df = spark.createDataFrame(rows, "file_id long, line_no int, temperature double, solarpower double, rawdata double, time string, pk double")
    train, test = exports.split_half_day(df)
    again, _ = exports.split_half_day(df.repartition(7))
    assert {r.line_no for r in train.collect()} == {r.line_no for r in again.collect()}
    assert train.count() + test.count() == 200
    model = models.logistic(max_iter=10).fit(train)
    assert model.numClasses == 2
    scored = model.transform(test).select(models.positive_probability().alias("p"), "prediction").collect()
    assert all((r.p > 0.5) == (r.prediction == 1.0) for r in scored)
