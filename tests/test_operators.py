"""Operators on small inputs built here, with expected values derived by hand."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from heliofeat.functions.arrays import to_array, to_vector, vector_entries
from heliofeat.functions.keys import key_hash32
from heliofeat.functions.text import shingles, words
from heliofeat.operators import encoders, numeric, stats, text, vectors
from tests.helpers import bucket


def approx(a, b, tol=1e-6):
    return abs(a - b) <= tol


# ---------------------------------------------------------------- statistics

def test_correlation_matrices_with_constant_column(spark):
    rows = [(12.5, 310.0, 7.0, 3.1), (18.0, 640.0, 7.0, 2.2), (21.5, 590.0, 7.0, 6.4), (27.0, 905.0, 7.0, 5.0), (30.5, 870.0, 7.0, 9.3)]
    df = spark.createDataFrame(rows, "temp double, solar double, fixed double, wind double")
    names, varying = df.columns, [0, 1, 3]
    values = np.array(rows)
    ranks = values.argsort(0).argsort(0)
    for method, data in (("pearson", values), ("spearman", ranks)):
        got = {(r.col_a, r.col_b): r.value for r in stats.correlation_matrix(df, names, method).collect()}
        expected = np.corrcoef(data[:, varying], rowvar=False)
        for i, a in enumerate(varying):
            for j, b in enumerate(varying):
                if a != b:
                    assert approx(got.get((names[a], names[b]), got.get((names[b], names[a]))), expected[i, j])
        assert math.isnan(got[("temp", "fixed")]) and got[("fixed", "fixed")] == 1.0


def test_chi_square_statistics_and_p_values(spark):
    # Faults by rain (two values) and by panel (three values), five readings a cell or fewer.
    rows = [(1.0, 1.0, 0.0)] * 5 + [(1.0, 0.0, 1.0)] * 2 + [(0.0, 1.0, 2.0)] * 3 + [(0.0, 0.0, 0.0)] * 4 + [(0.0, 0.0, 1.0)] * 2
    df = spark.createDataFrame(rows, "fault double, rain double, panel double")
    res = {r.feature: r for r in stats.chi_square(df, ["rain", "panel"], "fault").collect()}
    for name, place, dof in (("rain", 1, 1), ("panel", 2, 2)):
        values, labels = sorted({r[place] for r in rows}), (0.0, 1.0)
        table = np.array([[sum(r[0] == y and r[place] == v for r in rows) for v in values] for y in labels], float)
        expected = table.sum(1, keepdims=True) * table.sum(0) / table.sum()
        chi = ((table - expected) ** 2 / expected).sum()
        p = math.erfc(math.sqrt(chi / 2)) if dof == 1 else math.exp(-chi / 2)
        assert approx(res[name].statistic, chi) and res[name].dof == dof and approx(res[name].p_value, p)


def test_chi_square_selector_keeps_the_dependent_position(spark):
    rows = [(Vectors.dense([float(i % 3), float(i % 2), 4.0]), float(i % 2)) for i in range(24)]
    df = spark.createDataFrame(rows, ["features", "fault"])
    out = stats.select_by_chi_square(df, "features", "fault", "sel", 1)
    assert all(to_list(r.sel) == [r.fault] for r in out.collect())


def to_list(v):
    return list(v.toArray())


# ---------------------------------------------------------------- text

def test_tokenizers_and_counts(spark):
    notes = [(10, "Dome cleaned before noon"), (11, "Cable,plug,fuse replaced"), (12, "Offset-drift;checked;again")]
    df = spark.createDataFrame(notes, "id long, sentence string")
    rx = text.regex_tokens(text.whitespace_tokens(df, "sentence", "ws"), "sentence", "rx")
    assert {r.id: (len(r.ws), len(r.rx)) for r in rx.collect()} == {10: (4, 4), 11: (2, 4), 12: (1, 4)}


def test_whitespace_tokens_keep_inner_and_leading_empties(spark):
    # Made-up note text with tabs, double spaces and trailing white space.
    df = spark.createDataFrame([(1, " A  b\tC \r\n")], "id long, text string")
    tokens = text.whitespace_tokens(df, "text", "t").first().t
    assert tokens == ["", "a", "", "b", "c"]


def test_regex_tokens_split_accents_and_symbols(spark):
    df = spark.createDataFrame([(1, "Température 31.5 °C, W/m² OK_1")], "id long, text string")
    assert text.regex_tokens(df, "text", "t").first().t == ["temp", "rature", "31", "5", "c", "w", "m", "ok_1"]


def test_stop_words_removed_case_insensitively(spark):
    df = spark.createDataFrame([(5, ["The", "logger", "was", "OFFLINE"]), (6, ["Replaced", "both", "O-rings", "and", "a", "seal"])],
                               "id long, raw array<string>")
    out = {r.id: r.f for r in text.remove_stop_words(df, "raw", "f").collect()}
    assert out == {5: ["logger", "OFFLINE"], 6: ["Replaced", "O-rings", "seal"]}
    assert len(text.english_stop_words()) == 181


def test_bigrams_lengths(spark):
    df = spark.createDataFrame([(0, ["a", "b", "c"]), (1, ["x"]), (2, [])], "id long, w array<string>")
    out = {r.id: r.g for r in text.ngrams(df, "w", "g", 2).collect()}
    assert out == {0: ["a b", "b c"], 1: [], 2: []}


def test_hashed_counts_match_murmur3_buckets(spark):
    assert bucket("hello", 1000) == 889 and bucket("élan", 1000) == 468
    tokens = ["dome", "wet", "", "logger", "wet", "10:40"]
    df = spark.createDataFrame([(0, tokens)], "id long, t array<string>")
    counted = text.hashed_counts(df, "t", "c", num_features=20)
    entries = {r.position: r.value for r in vector_entries(counted, "c", ["id"]).collect()}
    expected: dict[int, float] = {}
    for t in tokens:
        expected[bucket(t, 20)] = expected.get(bucket(t, 20), 0.0) + 1.0
    assert entries == expected and sum(entries.values()) == len(tokens)


def test_idf_weights(spark):
    df = spark.createDataFrame([(0, ["a", "b"]), (1, ["a"]), (2, ["c"])], "id long, t array<string>")
    counted = text.hashed_counts(df, "t", "c", num_features=1 << 18)
    weighted = text.fit_idf(counted, "c", "w").transform(counted)
    vals = {(r.id, r.position): r.value for r in vector_entries(weighted, "w", ["id"], drop_zeros=False).collect()}
    a, b = bucket("a", 1 << 18), bucket("b", 1 << 18)
    assert approx(vals[(0, a)], math.log(4 / 3)) and approx(vals[(0, b)], math.log(4 / 2))


def test_vocabulary_ties_by_term(spark):
    df = spark.createDataFrame([(0, ["wet", "dome", "wet"]), (1, ["dome", "wet", "fuse", "dome"]), (2, ["rust"])], "id long, w array<string>")
    assert text.top_terms(df, "id", "w", 3, 2) == ["dome", "wet"]
    assert text.top_terms(df, "id", "w", 1, 1) == ["dome"]


def test_word_shingles(spark):
    df = spark.createDataFrame([(1, "Dome wet, dome WET, dome wet!")], "id long, text string")
    row = df.select(words(F.col("text")).alias("w")).select(shingles(F.col("w"), 3).alias("s")).first()
    assert sorted(row.s) == ["dome wet dome", "wet dome wet"]


# ---------------------------------------------------------------- categories

def test_string_index_frequency_then_code_point(spark):
    panels = ["mono", "poly", "mono", "Mono", "thin-film", "poly", "mono", "Poly"]
    df = spark.createDataFrame(list(enumerate(panels)), "id long, category string")
    model = encoders.fit_indexer(df, "category", "idx")
    assert model.labels == ["mono", "poly", "Mono", "Poly", "thin-film"]
    restored = encoders.restore_categories(model.transform(df), "idx", "back")
    assert all(r.category == r.back for r in restored.collect())


def test_one_hot_drops_last_category(spark):
    df = spark.createDataFrame([(c,) for c in ["x", "y", "z", "x", "x", "y"]], "c string")
    out = encoders.fit_one_hot(df, ["c"]).transform(df)
    got = {r.c: list(r.c_vec.toArray()) for r in out.collect()}
    assert got == {"x": [1.0, 0.0], "y": [0.0, 1.0], "z": [0.0, 0.0]}


def test_feature_hashing_width_and_totals(spark):
    df = spark.createDataFrame([(31.5, True, "1017", "ios"), (12.25, False, "1020", "android"), (None, None, "1033", None)],
                               "dwell double, returning boolean, station string, device string")
    rows = encoders.hash_features(df, ["dwell", "returning", "station", "device"], "f").collect()
    assert rows[0].f.size == 262144
    assert [float(r.f.toArray().sum()) for r in rows] == [34.5, 15.25, 1.0]


def test_formula_design(spark):
    df = spark.createDataFrame([(1, "DE", 6, 0.0), (2, "DE", 9, 1.0), (3, "AT", 21, 1.0), (4, "AT", 4, 0.0), (5, "DE", 13, 0.0)],
                               "id long, country string, hour long, clicked double")
    out = {r.id: (r.label, r.features) for r in encoders.formula_design(df, "clicked ~ country + hour", ["id"]).collect()}
    assert out == {1: (0.0, [1.0, 6.0]), 2: (1.0, [1.0, 9.0]), 3: (1.0, [0.0, 21.0]), 4: (0.0, [0.0, 4.0]), 5: (0.0, [1.0, 13.0])}


# ---------------------------------------------------------------- numbers

def test_binarize_and_bucketize(spark):
    df = spark.createDataFrame([(119.9,), (120.0,), (120.1,), (None,), (float("nan"),)], "x double")
    assert [r.b for r in numeric.binarize(df, "x", "b", 120.0).collect()] == [0.0, 0.0, 1.0, 0.0, 0.0]
    df2 = spark.createDataFrame([(v,) for v in [-4.0, 0.0, 199.5, 200.0, 1350.0]], "x double")
    assert [r.b for r in numeric.bucketize(df2, "x", "b", [float("-inf"), 0.0, 200.0, float("inf")]).collect()] == [0.0, 1.0, 1.0, 2.0, 2.0]


def test_quantile_bins(spark):
    df = spark.createDataFrame([(float(v),) for v in [31, 7, 22, 15, 11, 27]], "temp double")
    assert [r.b for r in numeric.quantile_bins(df, "temp", "b", 2).collect()] == [1.0, 0.0, 1.0, 1.0, 0.0, 1.0]


def test_impute_mean_and_median(spark):
    nan = float("nan")
    df = spark.createDataFrame([(10.0, 600.0), (nan, 640.0), (14.0, nan), (30.0, None)], "temp double, solar double")
    mean = numeric.impute(df, ["temp", "solar"], "mean").collect()
    assert mean[1].temp == 18.0 and mean[2].solar == mean[3].solar == 620.0
    assert numeric.impute(df, ["temp", "solar"], "median").collect()[1].temp == 14.0


def test_min_max_and_max_abs_scaling(spark):
    data = np.array([[20.0, -5.0, 300.0], [25.0, 0.0, 900.0], [40.0, 15.0, 0.0]])
    df = spark.createDataFrame([(row.tolist(),) for row in data], "x array<double>")
    scaled = {how: [r.s for r in numeric.scale_array(df, "x", "s", how).collect()] for how in ("min_max", "max_abs")}
    assert np.allclose(scaled["min_max"], (data - data.min(0)) / np.ptp(data, axis=0))
    assert np.allclose(scaled["max_abs"], data / np.abs(data).max(0))


def test_constant_position_scales_to_half(spark):
    df = spark.createDataFrame([([0.0, 1.0],), ([0.0, 3.0],)], "x array<double>")
    assert [r.s[0] for r in numeric.scale_array(df, "x", "s", "min_max").collect()] == [0.5, 0.5]


# ---------------------------------------------------------------- vectors

def test_assemble_width_filter_and_slice(spark):
    df = spark.createDataFrame([(7, 0.0, [3.0, 1.5, 0.25]), (22, 1.0, [9.0, 4.5]), (15, 0.0, None)],
                               "hour long, mobile double, uf array<double>")
    vec = df.withColumn("v", to_vector(F.col("uf")))
    assembled = vectors.assemble(vec.filter(F.col("v").isNotNull()), ["hour", "mobile", "v"], "f")
    assert [to_list(r.f) for r in assembled.collect()] == [[7.0, 0.0, 3.0, 1.5, 0.25], [22.0, 1.0, 9.0, 4.5]]
    assert [r.hour for r in vectors.keep_width(vec, "v", 3).collect()] == [7]
    assert [r.s for r in df.select(vectors.slice_array(F.col("uf"), [1]).alias("s")).collect()] == [[1.5], [4.5], [None]]


def test_vector_slicer_on_dense_and_sparse(spark):
    df = spark.createDataFrame([(Vectors.sparse(4, {2: 6.5}),), (Vectors.dense([1.0, 8.0, 0.5, 2.0]),)], ["v"])
    assert [to_list(r.s) for r in vectors.slice_vector(df, "v", "s", [2]).collect()] == [[6.5], [0.5]]


def test_normalize_weight_polynomial(spark):
    x, y = 3.0, 0.5
    df = spark.createDataFrame([(Vectors.dense([x, y]),), (Vectors.dense([0.0, 0.0]),)], ["v"])
    l1 = [to_list(r.n) for r in vectors.normalize(df, "v", "n", 1.0).collect()]
    assert np.allclose(l1[0], [x / 3.5, y / 3.5]) and l1[1] == [0.0, 0.0]
    assert np.allclose(to_list(vectors.normalize(df, "v", "n", float("inf")).first().n), [1.0, y / x])
    assert to_list(vectors.weight(df, "v", "w", [10.0, 4.0]).first().w) == [30.0, 2.0]
    terms = to_list(vectors.polynomial_terms(df, "v", "t", 3).first().t)
    assert terms == [x, x**2, x**3, y, x * y, x**2 * y, y**2, x * y**2, y**3]


def test_dct_matches_formula_and_keeps_length(spark):
    x = [0.0, 210.0, 780.0, 655.0, 90.0]
    got = to_list(vectors.cosine_transform(spark.createDataFrame([(Vectors.dense(x),)], ["v"]), "v", "d").first().d)
    n = len(x)
    waves = [sum(v * math.cos(math.pi * (2 * i + 1) * k / (2 * n)) for i, v in enumerate(x)) for k in range(n)]
    assert np.allclose(got, [w * math.sqrt((1 if k == 0 else 2) / n) for k, w in enumerate(waves)])
    assert approx(float(np.linalg.norm(got)), float(np.linalg.norm(x)))


def test_principal_components_against_numpy(spark):
    rng = np.random.default_rng(3)
    data = rng.normal(size=(200, 5)) @ rng.normal(size=(5, 5))
    df = spark.createDataFrame([(i, Vectors.dense(r.tolist())) for i, r in enumerate(data)], ["id", "v"])
    out = vectors.principal_components(df, "v", 2, "pc").orderBy("id").collect()
    cov = np.cov(data, rowvar=False)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    for j in range(2):
        v = vecs[:, order[j]]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        assert np.allclose([r[f"pc{j + 1}"] for r in out], data @ v, atol=1e-6)


def test_vector_entries_sparse_and_dense(spark):
    df = spark.createDataFrame([(1, Vectors.sparse(5, {1: 2.0, 4: 0.0})), (2, Vectors.dense([0.0, float("nan"), 3.0]))],
                               ["id", "v"])
    got = sorted((r.id, r.position, str(r.value)) for r in vector_entries(df, "v", ["id"]).collect())
    assert got == [(1, 1, "2.0"), (2, 1, "nan"), (2, 2, "3.0")]


# ---------------------------------------------------------------- similarity

def _brute_pairs(points, dist, threshold):
    ids = sorted(points)
    return {
        (a, b) for i, a in enumerate(ids) for b in ids[i + 1:] if dist(points[a], points[b]) < threshold
    }


def test_key_hash_is_md5_prefix(spark):
    import hashlib

    df = spark.createDataFrame([(123,), (900000000000000004,)], "k long")
    got = [r.h for r in df.select(key_hash32(F.col("k"), 100).alias("h")).collect()]
    exp = [int(hashlib.md5(f"100:{k}".encode()).hexdigest()[:8], 16) for k in (123, 900000000000000004)]
    assert got == exp


@pytest.mark.parametrize("p", [1, 7])
def test_indexing_does_not_depend_on_partitioning(spark, p):
    df = spark.createDataFrame([(i, c) for i, c in enumerate("abcabcaadde")], "id long, c string").repartition(p)
    assert encoders.fit_indexer(df, "c", "i").labels == ["a", "b", "c", "d", "e"]


def test_array_vector_roundtrip(spark):
    df = spark.createDataFrame([([1.0, float("nan"), -0.0],), (None,), ([1.0, None],)], "x array<double>")
    back = df.select(to_array(to_vector(F.col("x"))).alias("y")).collect()
    assert str(back[0].y) == str([1.0, float("nan"), -0.0]) and back[1].y is None and back[2].y is None


def test_rare_class_tree_keeps_its_splits(spark):
    from heliofeat.operators import models

    # Made-up rows: class 1 is rare, and likelier where x is large.
    rows = [(float(i % 10 == 0 and i > 50), Vectors.dense([float(i)])) for i in range(100)]
    df = spark.createDataFrame(rows, ["label", "features"])
    weights = models.balancing_weights(df)
    tree = models.decision_tree(2, weight_col="_w").fit(df.withColumn("_w", weights))
    assert tree.depth >= 1
