"""Jobs over the logger CSV exports: ingestion through registered tables, line
validation with quarantine, the irradiance regression and the half-day (AM/PM)
classifiers.

Jobs that read files take the folder the exports land in, plus an optional
``file_ids`` table (``file_name, file_id``) that names each file's id.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliofeat.functions.arrays import is_present
from heliofeat.functions.keys import key_in_train
from heliofeat.operators import models, vectors
from heliofeat.plans.impressions import compare_classifiers
from heliofeat.plans.readings import fit_summary
from heliofeat.sources import exports
from heliofeat.tables import fresh_dir, read_table, shared_dir

FIVE_FIELD_TABLE = "pyranometer_exports"
SIX_FIELD_TABLE = "pyranometer_monthly_exports"
HALF_DAY_FEATURES = ["temperature", "solarpower", "rawdata", "pk"]
SPLIT_SEED = 100
TRAIN_SHARE = 0.7


# ---------------------------------------------------------------- ingestion

def declared_rows(spark: SparkSession, folder: str, file_ids: DataFrame | None = None) -> DataFrame:
    """Typed rows of the five-field exports in ``folder`` through the registered table."""
    rows = exports.register_declared_exports(spark, FIVE_FIELD_TABLE, folder)
    ids = rows.withColumn("file_id", F.lit(None).cast("bigint")) if file_ids is None else rows.join(file_ids.select("file_name", "file_id"), "file_name", "left")
    return ids.select("file_id", "line_no", "temperature", "solarpower", "rawdata", "time", "pk")


def inferred_rows(spark: SparkSession, folder: str, file_ids: DataFrame | None = None) -> DataFrame:
    """Typed rows of the six-field exports in ``folder``, named by their headers."""
    exports.register_export_table(spark, SIX_FIELD_TABLE, folder, exports.SIX_FIELD_GLOB)
    files = exports.file_texts(spark.table(SIX_FIELD_TABLE))
    return exports.six_field_rows(exports.file_lines(files, file_ids))


def export_declared_ingest(spark: SparkSession, folder: str, file_ids: DataFrame | None = None) -> DataFrame:
    """Five-field exports read with their declared schema, line 1 skipped where it is a header."""
    return declared_rows(spark, folder, file_ids)


def export_inferred_ingest(spark: SparkSession, folder: str, file_ids: DataFrame | None = None) -> DataFrame:
    """Six-field exports read by their headers, cached for the fits that follow."""
    return inferred_rows(spark, folder, file_ids).persist(StorageLevel.MEMORY_AND_DISK)


# ---------------------------------------------------------------- validation

def validate_lines(lines: DataFrame, stations: DataFrame, out_dir: str) -> DataFrame:
    """Route ok lines to ``<out_dir>/clean`` as typed readings and every other line,
    with its text and status, to ``<out_dir>/quarantine``; return every line's status.

    The validated lines are checkpointed once, so both tables come from the same
    evaluation and the status read back covers each line exactly once.
    """
    validated = exports.line_status(lines, stations).checkpoint(eager=True)
    clean, quarantine = f"{out_dir}/clean", f"{out_dir}/quarantine"
    exports.write_validated(validated, clean, quarantine, mode="overwrite")
    return exports.read_validated_status(lines.sparkSession, clean, quarantine)


def export_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every export line, after routing lines to clean and quarantine tables."""
    lines = exports.lines_of_table(read_table(spark, tables_dir, "export_lines"))
    stations = read_table(spark, tables_dir, "stations")
    return validate_lines(lines, stations, fresh_dir(spark, "export-validation"))


# ---------------------------------------------------------------- regression

def solar_power_regression(spark: SparkSession, folder: str, file_ids: DataFrame | None = None) -> DataFrame:
    """Irradiance against temperature from the six-field exports, penalties 0 and 100.

    Rows with a null or NaN in any of the six fields are dropped; the cleaned
    rows are cached for both fits and the error pass.
    """
    rows = export_inferred_ingest(spark, folder, file_ids)
    try:
        cleaned = rows.select(*exports.SIX_FIELD_NAMES).na.drop(how="any")
        xy = cleaned.selectExpr("temp AS temperature", "solarpower AS label")
        return fit_summary(spark, xy, "temperature", "label")
    finally:
        rows.unpersist()


# ---------------------------------------------------------------- half-day classifiers

def half_day_rows(rows: DataFrame) -> DataFrame:
    """Readings with a clear AM/PM flag and every feature present."""
    flag = F.upper(F.trim(F.col("time")))
    ok = flag.isin("AM", "PM")
    for c in HALF_DAY_FEATURES:
        ok = ok & is_present(F.col(c))
    return rows.filter(ok).withColumn("half_day", flag)


def split_half_day(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A 70/30 split by a hash of each line's place, with the label AM 0 and PM 1.

    The split does not depend on how the rows are partitioned. The assembled rows
    are checkpointed to the shared folder, so the export files are parsed once.
    """
    assembled = vectors.assemble(half_day_rows(rows), HALF_DAY_FEATURES, "features")
    shared_dir(rows.sparkSession)
    assembled = assembled.checkpoint(eager=True)
    in_train = key_in_train(F.concat_ws(":", "file_id", "line_no"), SPLIT_SEED, TRAIN_SHARE)
    train, test = assembled.filter(in_train), assembled.filter(~in_train)
    indexer = StringIndexer(
        inputCol="half_day", outputCol="label", stringOrderType="alphabetAsc", handleInvalid="error"
    ).fit(train)
    return indexer.transform(train), indexer.transform(test)


def reading_classifier_compare(spark: SparkSession, folder: str, file_ids: DataFrame | None = None) -> DataFrame:
    """Logistic, tree and forest models of the AM/PM flag compared by held-out ROC AUC."""
    train, test = split_half_day(declared_rows(spark, folder, file_ids))
    return compare_classifiers(spark, train.select("label", "features"), test.select("label", "features"))


def tree_leaf_profile(spark: SparkSession, folder: str, file_ids: DataFrame | None = None) -> DataFrame:
    """Training rows, class and accuracy of each leaf of the depth-3 half-day tree."""
    train, _ = split_half_day(declared_rows(spark, folder, file_ids))
    train = train.select("label", "features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tree = models.decision_tree(max_depth=3).fit(train)
        rows = models.leaf_profile(tree, train).collect()
    finally:
        train.unpersist()
    return spark.createDataFrame(
        [tuple(r) for r in rows], "leaf_id int, n_rows bigint, predicted_class double, accuracy double"
    )


def readings_halfday_scoring(spark: SparkSession, folder: str, tables_dir: str, file_ids: DataFrame | None = None) -> DataFrame:
    """Chance of PM for every gateway reading, from the logistic model fitted on the
    export training rows; scoring is a per-row transform over all readings."""
    train, _ = split_half_day(declared_rows(spark, folder, file_ids))
    train = train.select("label", "features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = models.logistic(max_iter=10).fit(train)
    finally:
        train.unpersist()
    readings = read_table(spark, tables_dir, "readings")
    ok = is_present(F.col("temperature")) & is_present(F.col("solarpower")) & is_present(F.col("rawdata"))
    ok = ok & is_present(F.col("pk"))
    scored = model.transform(vectors.assemble(readings.filter(ok), HALF_DAY_FEATURES, "features"))
    return scored.select(
        "reading_id",
        models.positive_probability().alias("probability"),
        F.col("prediction").cast("double").alias("prediction"),
    )


# ---------------------------------------------------------------- SQL statements of the same results

# Lines with one final carriage return removed (and a byte-order mark on line 1),
# with per-file layout, header flag, header text and station check.
_EXPORT_LINES_SQL = r"""
l0 AS (
  SELECT file_id, file_name, line_no, regexp_replace(line, '\r$', '') AS t0 FROM export_lines
), l AS (
  SELECT file_id, file_name, line_no,
         CASE WHEN line_no = 1 AND starts_with(t0, chr(65279)) THEN substr(t0, 2) ELSE t0 END AS t
  FROM l0
), f AS (
  SELECT DISTINCT file_id, file_name,
    CASE WHEN starts_with(file_name, 'pyranometer_') THEN 'six'
         WHEN starts_with(file_name, 'pyr_') THEN 'five' ELSE 'unknown' END AS layout,
    upper(regexp_extract(file_name, '^(?:pyranometer|pyr)_([^_]+)_', 1)) AS code
  FROM export_lines
), h AS (
  SELECT file_id, t AS header FROM l WHERE line_no = 1
), x AS (
  SELECT l.file_id, l.file_name, l.line_no, l.t, f.layout, h.header,
    (f.layout = 'six' OR (f.layout = 'five' AND NOT ends_with(l.file_name, '_noheader.csv'))) AS has_header,
    f.code IN (SELECT upper(station_code) FROM stations) AS known,
    list_transform(regexp_extract_all(l.t || ',', '((?:[^,"]|"[^"]*")*),', 1), lambda v: replace(v, '"', ''))
      AS fields
  FROM l JOIN f USING (file_id) LEFT JOIN h USING (file_id)
), d AS (
  SELECT *, t <> '' AND NOT starts_with(t, '#') AND NOT (has_header AND (line_no = 1 OR t = header)) AS is_data
  FROM x
)"""

_DECIMAL_SQL = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _num_sql(field: str) -> str:
    t = f"trim({field}, ' ')"
    return (
        f"CASE WHEN regexp_full_match({t}, {_DECIMAL_SQL}) THEN CAST({t} AS DOUBLE) "
        f"WHEN {t} = 'NaN' THEN 'NaN'::DOUBLE END"
    )


def _text_sql(field: str) -> str:
    return f"CASE WHEN {field} = '' THEN NULL ELSE {field} END"


def _bad(field: str) -> str:
    t = f"trim({field}, ' ')"
    return f"({t} NOT IN ('', 'NaN', 'n/a', '-') AND NOT regexp_full_match({t}, {_DECIMAL_SQL}))"


def _missing(field: str) -> str:
    return f"trim({field}, ' ') IN ('', 'NaN', 'n/a', '-')"


def _any(pred, positions: list[int]) -> str:
    return "(" + " OR ".join(pred(f"fields[{p}]") for p in positions) + ")"


DECLARED_ROWS_SQL = (
    "WITH " + _EXPORT_LINES_SQL + "\nSELECT file_id, line_no, "
    + f"{_num_sql('fields[1]')} AS temperature, {_num_sql('fields[2]')} AS solarpower, "
    + f"{_num_sql('fields[3]')} AS rawdata, {_text_sql('fields[4]')} AS time, {_num_sql('fields[5]')} AS pk "
    + "FROM d WHERE layout = 'five' AND is_data"
)

_SIX_BY_HEADER = (
    ", n AS (SELECT *, list_transform(regexp_extract_all(header || ',', '((?:[^,\"]|\"[^\"]*\")*),', 1), "
    "lambda v: replace(replace(v, '\"', ''), ' ', '_')) AS names FROM d WHERE layout = 'six' AND is_data)"
)


def _by_name(name: str) -> str:
    return f"fields[list_position(names, '{name}')]"


INFERRED_ROWS_SQL = (
    "WITH " + _EXPORT_LINES_SQL + _SIX_BY_HEADER + "\nSELECT file_id, line_no, "
    + f"{_text_sql(_by_name('station_code'))} AS station_code, {_num_sql(_by_name('temp'))} AS temp, "
    + f"{_num_sql(_by_name('solarpower'))} AS solarpower, {_num_sql(_by_name('raw_data'))} AS raw_data, "
    + f"{_text_sql(_by_name('time'))} AS time, {_num_sql(_by_name('pk'))} AS pk FROM n"
)

SOLAR_REGRESSION_SQL = (
    "WITH i AS (" + INFERRED_ROWS_SQL + "),\n"
    "r AS (SELECT temp AS x, solarpower AS y FROM i WHERE station_code IS NOT NULL AND time IS NOT NULL "
    "AND temp IS NOT NULL AND NOT isnan(temp) AND solarpower IS NOT NULL AND NOT isnan(solarpower) "
    "AND raw_data IS NOT NULL AND NOT isnan(raw_data) AND pk IS NOT NULL AND NOT isnan(pk)),\n"
    "s AS (SELECT count(*) AS n, regr_slope(y, x) AS b, avg(x) AS mx, avg(y) AS my, stddev_pop(y) AS sy FROM r),\n"
    "f AS (SELECT 0.0::DOUBLE AS reg_param, b AS slope FROM s "
    "UNION ALL SELECT 100.0::DOUBLE AS reg_param, b / (1 + 100.0 / sy) AS slope FROM s)\n"
    "SELECT f.reg_param, s.n AS n_rows, f.slope, s.my - f.slope * s.mx AS intercept, "
    "sqrt(avg(pow(r.y - (s.my - f.slope * s.mx) - f.slope * r.x, 2))) AS rmse "
    "FROM f CROSS JOIN s CROSS JOIN r GROUP BY f.reg_param, s.n, f.slope, s.my, s.mx"
)

LINE_STATUS_SQL = (
    "WITH " + _EXPORT_LINES_SQL + ",\n"
    "s AS (SELECT file_id, line_no, t, CASE\n"
    "  WHEN t = '' THEN 'empty'\n"
    "  WHEN layout = 'unknown' THEN 'unknown_layout'\n"
    "  WHEN starts_with(t, '#') THEN 'junk'\n"
    "  WHEN has_header AND (line_no = 1 OR t = header) THEN 'header'\n"
    "  WHEN NOT coalesce(known, false) THEN 'unknown_station'\n"
    "  WHEN len(fields) <> CASE WHEN layout = 'five' THEN 5 ELSE 6 END THEN 'field_count'\n"
    f"  WHEN layout = 'five' AND {_any(_bad, [1, 2, 3, 5])} THEN 'bad_number'\n"
    f"  WHEN layout = 'six' AND {_any(_bad, [2, 3, 4, 6])} THEN 'bad_number'\n"
    f"  WHEN layout = 'five' AND {_any(_missing, [1, 2, 3, 5])} THEN 'missing_value'\n"
    f"  WHEN layout = 'six' AND {_any(_missing, [2, 3, 4, 6])} THEN 'missing_value'\n"
    "  WHEN upper(trim(CASE WHEN layout = 'five' THEN fields[4] ELSE fields[5] END, ' ')) NOT IN ('AM', 'PM')\n"
    "    THEN 'bad_time'\n"
    "  ELSE 'ok' END AS status FROM d)\n"
    "SELECT file_id, line_no, CASE WHEN status = 'ok' AND\n"
    "  row_number() OVER (PARTITION BY file_id, t, status ORDER BY line_no) > 1 THEN 'duplicate' ELSE status END\n"
    "  AS status FROM s"
)
