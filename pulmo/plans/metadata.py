"""Metadata queries: loading, cleaning and profiling the study exports.

Each public function takes a Spark session and the folder holding the tables
and returns a DataFrame.  ``*_SQL`` constants state the same results in DuckDB
SQL over the raw tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulmo.functions import ages, labels
from pulmo.operators import profiling, studies as st
from pulmo.plans.common import SQL_STUDIES, sample_entries, sql_tokens, studies, study_entries
from pulmo.session import cut_lineage, job_dir
from pulmo.sources import metadata as meta_src
from pulmo.sources import metadata_files as deliveries
from pulmo.sources.tables import load

TOK = sql_tokens()


# ---------------------------------------------------------------- flagship
def adult_target_label_combinations(spark: SparkSession, data_dir: str, top: int = 30) -> DataFrame:
    """The most frequent whole label sets among adult studies with the target finding.

    Adults are ages 18 to 119 or unknown.  The label set is the sorted distinct
    tokens joined by '|'.  The top-k is a per-task partial top-k followed by a
    final merge of ``top`` rows per task (TakeOrderedAndProject).
    """
    s = st.filter_age_range(studies(spark, data_dir))
    s = s.where(F.array_contains(labels.label_tokens(), F.lit(labels.TARGET)))
    counts = (s.select(F.array_join(labels.label_set(), "|").alias("labels"))
              .groupBy("labels").agg(F.count(F.lit(1)).alias("n")))
    topn = counts.orderBy(F.desc("n"), F.asc("labels")).limit(top)
    w = Window.orderBy(F.desc("n"), F.asc("labels"))
    return topn.select(F.row_number().over(w).alias("rank"), "labels", "n")


ADULT_TARGET_LABEL_COMBINATIONS_SQL = SQL_STUDIES + f"""
, t AS (
  SELECT array_to_string(list_sort(list_distinct({TOK})), '|') AS labels FROM studies
  WHERE (patient_age IS NULL OR (patient_age >= 18 AND patient_age <= 119))
    AND list_contains({TOK}, 'Pneumonia')
), c AS (SELECT labels, count(*)::BIGINT AS n FROM t GROUP BY labels)
SELECT CAST(row_number() OVER (ORDER BY n DESC, labels) AS INTEGER) AS rank, labels, n
FROM c ORDER BY n DESC, labels LIMIT 30
"""


# ---------------------------------------------------------------- loading
def scan_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both export dialects in one canonical schema, one row per input row."""
    return meta_src.canonical_metadata(study_entries(spark, data_dir), sample_entries(spark, data_dir))


def scan_metadata_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """All records of the delivered CSV files of both dialects, as written.

    Rejected files and records are written with their reason under the job's
    folder in ``spark.checkpoint.dir``.
    """
    parsed = cut_lineage(deliveries.parse_metadata_files(load(spark, data_dir, "metadata_files")))
    deliveries.rejected_records(parsed).write.parquet(f"{job_dir(spark, 'scan_metadata_csv')}/rejected")
    return deliveries.accepted_records(parsed)


_SQL_PARSE_AGE = """TRY_CAST(CASE WHEN regexp_matches({0}, '^[0-9]+[YMD]$') THEN
  CASE regexp_extract({0}, '([YMD])$', 1)
    WHEN 'Y' THEN TRY_CAST(regexp_extract({0}, '^([0-9]+)', 1) AS BIGINT)
    WHEN 'M' THEN TRY_CAST(regexp_extract({0}, '^([0-9]+)', 1) AS BIGINT) // 12
    WHEN 'D' THEN TRY_CAST(regexp_extract({0}, '^([0-9]+)', 1) AS BIGINT) // 365 END END AS INTEGER)"""
SQL_PARSE_AGE = _SQL_PARSE_AGE.format("patient_age")

SCAN_METADATA_SQL = f"""
SELECT 'full' AS source, image_index, finding_labels, follow_up, patient_id, patient_age,
       patient_gender, view_position, width, height, spacing_x, spacing_y FROM study_entries
UNION ALL
SELECT 'sample', image_index, finding_labels, follow_up, patient_id, {SQL_PARSE_AGE},
       patient_gender, view_position, width, height, spacing_x, spacing_y FROM sample_entries
"""


def parse_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole years from the sample export's text ages; repeats kept."""
    return sample_entries(spark, data_dir).select(
        "image_index", F.col("patient_age").alias("age_text"),
        ages.parse_age_text("patient_age").alias("patient_age"))


PARSE_AGE_SQL = f"SELECT image_index, patient_age AS age_text, {SQL_PARSE_AGE} AS patient_age FROM sample_entries"


def null_outlier_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ages above 100 become null; rows and other columns stay."""
    e = study_entries(spark, data_dir).select("image_index", "patient_id",
                                              F.col("patient_age").alias("raw_age"), "patient_age")
    return st.null_outlier_ages(e)


NULL_OUTLIER_AGES_SQL = """
SELECT image_index, patient_id, patient_age AS raw_age,
       CASE WHEN patient_age <= 100 THEN patient_age END AS patient_age FROM study_entries
"""


def filter_age_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with age in [18, 120) or unknown; repeats kept."""
    return st.filter_age_range(study_entries(spark, data_dir)).select(
        "image_index", "patient_id", "patient_age")


FILTER_AGE_RANGE_SQL = """
SELECT image_index, patient_id, patient_age FROM study_entries
WHERE patient_age IS NULL OR (patient_age >= 18 AND patient_age < 120)
"""


# ---------------------------------------------------------------- validation
def metadata_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts and age range before and after each cleaning step, as measure rows.

    One shuffle resolves repeats and conflicts; all measures then come from a
    single aggregation over the distinct rows (raw rows are the sum of copies).
    """
    v = st.with_copy_counts(study_entries(spark, data_dir))
    is_study = F.col("_versions") == 1
    age = F.col("patient_age")
    tok_target = F.array_contains(labels.label_tokens(), F.lit(labels.TARGET))
    agg = v.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct(F.when(~is_study, F.col("image_index"))).alias("conflicting_keys"),
        F.count_if(is_study).alias("studies"),
        F.count_distinct(F.when(is_study, F.col("patient_id"))).alias("patients"),
        F.count_if(is_study & age.isNull()).alias("ages_null"),
        F.count_if(is_study & (age > 100)).alias("ages_over_100"),
        F.count_if(is_study & ages.adult_or_missing("patient_age")).alias("adults"),
        F.min(F.when(is_study & (age <= 100), age)).alias("age_min"),
        F.max(F.when(is_study & (age <= 100), age)).alias("age_max"),
        F.count_if(is_study & F.coalesce(tok_target, F.lit(False))).alias("target_studies"),
        F.count_if(is_study & F.col("finding_labels").isNull()).alias("no_label_text"))
    names = ["raw_rows", "distinct_rows", "conflicting_keys", "studies", "patients", "ages_null",
             "ages_over_100", "adults", "age_min", "age_max", "target_studies", "no_label_text"]
    rows = F.array(*[F.struct(F.lit(n).alias("measure"), F.col(n).cast("bigint").alias("value"))
                     for n in names])
    return agg.select(F.inline(rows))


METADATA_PROFILE_REPORT_SQL = SQL_STUDIES + f"""
SELECT 'raw_rows' AS measure, (SELECT count(*) FROM study_entries)::BIGINT AS value
UNION ALL SELECT 'distinct_rows', (SELECT count(*) FROM d)::BIGINT
UNION ALL SELECT 'conflicting_keys', (SELECT count(*) FROM (SELECT image_index FROM d GROUP BY 1 HAVING count(*) > 1))::BIGINT
UNION ALL SELECT 'studies', (SELECT count(*) FROM studies)::BIGINT
UNION ALL SELECT 'patients', (SELECT count(DISTINCT patient_id) FROM studies)::BIGINT
UNION ALL SELECT 'ages_null', (SELECT count(*) FROM studies WHERE patient_age IS NULL)::BIGINT
UNION ALL SELECT 'ages_over_100', (SELECT count(*) FROM studies WHERE patient_age > 100)::BIGINT
UNION ALL SELECT 'adults', (SELECT count(*) FROM studies WHERE patient_age IS NULL OR (patient_age >= 18 AND patient_age < 120))::BIGINT
UNION ALL SELECT 'age_min', (SELECT min(patient_age) FROM studies WHERE patient_age <= 100)::BIGINT
UNION ALL SELECT 'age_max', (SELECT max(patient_age) FROM studies WHERE patient_age <= 100)::BIGINT
UNION ALL SELECT 'target_studies', (SELECT count(*) FROM studies WHERE list_contains({TOK}, 'Pneumonia'))::BIGINT
UNION ALL SELECT 'no_label_text', (SELECT count(*) FROM studies WHERE finding_labels IS NULL)::BIGINT
"""


def study_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """image_index values on two or more rows: exact repeats or conflicting rows."""
    v = st.with_copy_counts(study_entries(spark, data_dir))
    g = v.groupBy("image_index").agg(F.sum("_copies").cast("bigint").alias("rows"),
                                     F.count(F.lit(1)).alias("distinct_rows"))
    return (g.where(F.col("rows") >= 2)
            .withColumn("kind", F.when(F.col("distinct_rows") == 1, "exact").otherwise("conflict")))


STUDY_DUPLICATES_SQL = """
WITH g AS (SELECT *, count(*) AS c FROM study_entries GROUP BY ALL)
SELECT image_index, sum(c)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows,
       CASE WHEN count(*) = 1 THEN 'exact' ELSE 'conflict' END AS kind
FROM g GROUP BY image_index HAVING sum(c) >= 2
"""


def export_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sample rows whose study is missing from, or disagrees with, the full export.

    Agreement is an equi-join on the key plus the compared fields (null equal to
    null, labels as a sorted set), so no pairs are enumerated.
    """
    cmp = ["patient_id", "follow_up", "patient_gender", "view_position", "lset"]
    s = sample_entries(spark, data_dir).distinct().withColumn("lset", labels.label_set())
    full = study_entries(spark, data_dir)
    f_keys = full.select("image_index").distinct()
    f_rows = full.select("image_index", *cmp[:-1], labels.label_set().alias("lset")).distinct()
    out_cols = ["image_index", "issue", F.col("finding_labels").alias("sample_labels"), "patient_id"]
    missing = s.join(f_keys, "image_index", "left_anti").withColumn("issue", F.lit("missing"))
    cond = [s["image_index"] == f_rows["image_index"]] + [s[c].eqNullSafe(f_rows[c]) for c in cmp]
    differs = (s.join(f_keys, "image_index", "left_semi").join(f_rows, cond, "left_anti")
               .withColumn("issue", F.lit("differs")))
    return missing.select(*out_cols).unionByName(differs.select(*out_cols))


EXPORT_CONSISTENCY_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM sample_entries),
s2 AS (SELECT *, list_sort(list_distinct({TOK})) AS lset FROM s),
f2 AS (SELECT DISTINCT image_index, patient_id, follow_up, patient_gender, view_position,
              list_sort(list_distinct({TOK})) AS lset FROM study_entries)
SELECT image_index, 'missing' AS issue, finding_labels AS sample_labels, patient_id FROM s2
WHERE image_index NOT IN (SELECT image_index FROM study_entries)
UNION ALL
SELECT image_index, 'differs', finding_labels, patient_id FROM s2
WHERE image_index IN (SELECT image_index FROM study_entries) AND NOT EXISTS (
  SELECT 1 FROM f2 WHERE f2.image_index = s2.image_index
    AND f2.patient_id IS NOT DISTINCT FROM s2.patient_id
    AND f2.follow_up IS NOT DISTINCT FROM s2.follow_up
    AND f2.patient_gender IS NOT DISTINCT FROM s2.patient_gender
    AND f2.view_position IS NOT DISTINCT FROM s2.view_position
    AND f2.lset IS NOT DISTINCT FROM s2.lset)
"""


def age_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and maximum numeric age of each export, and its count of missing ages."""
    def summary(df, source, age):
        return df.select(age.alias("a")).agg(
            F.min("a").alias("min_age"), F.max("a").alias("max_age"),
            F.count_if(F.col("a").isNull()).alias("null_ages")).select(
            F.lit(source).alias("source"), "min_age", "max_age", "null_ages")
    full = summary(study_entries(spark, data_dir), "full", F.col("patient_age"))
    sample = summary(sample_entries(spark, data_dir), "sample", ages.parse_age_text("patient_age"))
    return full.unionByName(sample)


AGE_RANGE_SQL = f"""
SELECT 'full' AS source, min(patient_age)::INTEGER AS min_age, max(patient_age)::INTEGER AS max_age,
       count(*) FILTER (WHERE patient_age IS NULL)::BIGINT AS null_ages FROM study_entries
UNION ALL
SELECT 'sample', min(a)::INTEGER, max(a)::INTEGER, count(*) FILTER (WHERE a IS NULL)::BIGINT
FROM (SELECT {SQL_PARSE_AGE} AS a FROM sample_entries)
"""


# ---------------------------------------------------------------- labels
def label_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct labels of the full export with code-point position and study count."""
    return profiling.label_vocabulary(studies(spark, data_dir))


LABEL_VOCABULARY_SQL = SQL_STUDIES + f"""
, c AS (SELECT label, count(*)::BIGINT AS studies
        FROM (SELECT unnest(list_distinct({TOK})) AS label FROM studies) GROUP BY label)
SELECT label, CAST(row_number() OVER (ORDER BY label) AS INTEGER) AS position, studies FROM c
"""


def label_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Studies carrying each label of the fixed vocabulary, zero where none."""
    return profiling.label_totals(studies(spark, data_dir))


_VOCAB_VALUES = ", ".join(f"('{v}')" for v in labels.VOCABULARY)
LABEL_TOTALS_SQL = SQL_STUDIES + f"""
, v(label) AS (VALUES {_VOCAB_VALUES}),
c AS (SELECT label, count(*) AS n FROM (SELECT unnest(list_distinct({TOK})) AS label FROM studies) GROUP BY label)
SELECT v.label, coalesce(c.n, 0)::BIGINT AS studies FROM v LEFT JOIN c USING (label)
"""


def multi_hot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 0/1 column per vocabulary label for each study, original text kept."""
    return st.multi_hot_labels(studies(spark, data_dir))


_FLAG_SQL = ",\n  ".join(
    f"CASE WHEN finding_labels IS NULL THEN NULL ELSE list_contains({TOK}, '{v}')::INTEGER END AS "
    f"{st.flag_column_name(v)}" for v in sorted(labels.VOCABULARY, key=st.flag_column_name))
MULTI_HOT_LABELS_SQL = SQL_STUDIES + f"""
SELECT image_index, finding_labels,
  {_FLAG_SQL}
FROM studies
"""


def class_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class name (Positive/Negative) and class index (1/0) of each study."""
    return st.class_label(studies(spark, data_dir))


CLASS_LABEL_SQL = SQL_STUDIES + f"""
, t AS (SELECT image_index, CASE WHEN finding_labels IS NULL THEN NULL
                                 ELSE list_contains({TOK}, 'Pneumonia')::INTEGER END AS target FROM studies)
SELECT image_index, target,
       CASE WHEN target = 1 THEN 'Positive' WHEN target = 0 THEN 'Negative' END AS pneumonia_class,
       target AS class_index FROM t
"""


def label_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Studies in which each unordered pair of labels occurs together."""
    return profiling.label_cooccurrence(studies(spark, data_dir))


LABEL_COOCCURRENCE_SQL = SQL_STUDIES + f"""
, t AS (SELECT image_index, unnest(list_distinct({TOK})) AS l FROM studies)
SELECT a.l AS label_a, b.l AS label_b, count(*)::BIGINT AS studies
FROM t a JOIN t b ON a.image_index = b.image_index AND a.l < b.l GROUP BY 1, 2
"""


def label_prevalence_by_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Studies and share of studies carrying each label, per view position."""
    s = studies(spark, data_dir)
    per_view = s.groupBy("view_position").agg(F.count(F.lit(1)).alias("view_studies"))
    per_label = (s.select("view_position", F.explode(F.array_distinct(labels.label_tokens())).alias("label"))
                 .groupBy("view_position", "label").agg(F.count(F.lit(1)).alias("studies")))
    j = per_label.join(per_view, per_label["view_position"].eqNullSafe(per_view["view_position"]))
    return j.select(per_label["view_position"], "label", "studies", "view_studies",
                    (F.col("studies") / F.col("view_studies")).alias("share"))


LABEL_PREVALENCE_BY_VIEW_SQL = SQL_STUDIES + f"""
, pv AS (SELECT view_position, count(*) AS view_studies FROM studies GROUP BY 1),
pl AS (SELECT view_position, label, count(*) AS studies
       FROM (SELECT view_position, unnest(list_distinct({TOK})) AS label FROM studies) GROUP BY 1, 2)
SELECT pl.view_position, label, studies::BIGINT AS studies, view_studies::BIGINT AS view_studies,
       studies / view_studies AS share
FROM pl JOIN pv ON pl.view_position IS NOT DISTINCT FROM pv.view_position
"""


# ---------------------------------------------------------------- demographics
def demographic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each gender and view position among studies, ranked."""
    return profiling.value_counts(studies(spark, data_dir), ["patient_gender", "view_position"])


DEMOGRAPHIC_COUNTS_SQL = SQL_STUDIES + """
, c AS (
  SELECT 'patient_gender' AS attribute, patient_gender AS value, count(*)::BIGINT AS n FROM studies
  WHERE patient_gender IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'view_position', view_position, count(*)::BIGINT FROM studies
  WHERE view_position IS NOT NULL GROUP BY 2)
SELECT attribute, value, n,
       CAST(row_number() OVER (PARTITION BY attribute ORDER BY n DESC, value) AS INTEGER) AS rank FROM c
"""


def _clean_ages(spark, data_dir):
    return studies(spark, data_dir).withColumn("patient_age", ages.null_above("patient_age"))


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins of cleaned ages over their own range, empty bins included."""
    return profiling.numeric_histogram(_clean_ages(spark, data_dir), "patient_age", 10)


AGE_HISTOGRAM_SQL = SQL_STUDIES + """
, v AS (SELECT patient_age::DOUBLE AS x FROM studies WHERE patient_age <= 100),
r AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
      FROM v HAVING count(x) > 0),
c AS (SELECT least(floor((x - lo) * 10 / (hi - lo)) + 1, 10)::INTEGER AS bin, count(*) AS n
      FROM v, r GROUP BY 1),
grid AS (SELECT lo, hi, unnest(range(1, 11))::INTEGER AS bin FROM r)
SELECT grid.bin AS bin, lo + (grid.bin - 1) * (hi - lo) / 10 AS lower, lo + grid.bin * (hi - lo) / 10 AS upper,
       coalesce(c.n, 0)::BIGINT AS n
FROM grid LEFT JOIN c ON grid.bin = c.bin
"""


def age_histogram_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin age histogram for each target class, each over its own range."""
    s = (_clean_ages(spark, data_dir).where(F.col("finding_labels").isNotNull())
         .withColumn("pneumonia_class", st.class_name(labels.target_flag())))
    return profiling.numeric_histogram(s, "patient_age", 10, ["pneumonia_class"])


AGE_HISTOGRAM_BY_CLASS_SQL = SQL_STUDIES + f"""
, v AS (SELECT CASE WHEN list_contains({TOK}, 'Pneumonia') THEN 'Positive' ELSE 'Negative' END AS k,
               patient_age::DOUBLE AS x
        FROM studies WHERE patient_age <= 100 AND finding_labels IS NOT NULL),
r AS (SELECT k, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
                CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
      FROM v GROUP BY k),
c AS (SELECT k, least(floor((x - lo) * 10 / (hi - lo)) + 1, 10)::INTEGER AS bin, count(*) AS n
      FROM v JOIN r USING (k) GROUP BY 1, 2),
grid AS (SELECT k, lo, hi, unnest(range(1, 11))::INTEGER AS bin FROM r)
SELECT grid.k AS pneumonia_class, grid.bin AS bin, lo + (grid.bin - 1) * (hi - lo) / 10 AS lower,
       lo + grid.bin * (hi - lo) / 10 AS upper, coalesce(c.n, 0)::BIGINT AS n
FROM grid LEFT JOIN c ON grid.k = c.k AND grid.bin = c.bin
"""


def findings_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patient: studies, follow-up span, distinct findings, and whether the target was seen.

    Both aggregations are partial (map-side) first, so a patient holding a large
    share of all studies is reduced in every task before the shuffle.
    """
    s = studies(spark, data_dir)
    toks = labels.label_tokens()
    base = s.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("studies"),
        F.min("follow_up").alias("first_follow_up"),
        F.max("follow_up").alias("last_follow_up"),
        F.coalesce(F.bool_or(F.array_contains(toks, F.lit(labels.TARGET))), F.lit(False)).alias("ever_target"))
    found = (s.select("patient_id", F.explode(F.array_remove(toks, labels.NO_FINDING)).alias("t"))
             .distinct().groupBy("patient_id").agg(F.count(F.lit(1)).alias("findings")))
    return (base.join(found, "patient_id", "left")
            .select("patient_id", "studies", "first_follow_up", "last_follow_up",
                    F.coalesce("findings", F.lit(0)).cast("bigint").alias("findings"), "ever_target"))


FINDINGS_PER_PATIENT_SQL = SQL_STUDIES + f"""
, b AS (SELECT patient_id, count(*)::BIGINT AS studies, min(follow_up) AS first_follow_up,
               max(follow_up) AS last_follow_up,
               coalesce(bool_or(list_contains({TOK}, 'Pneumonia')), false) AS ever_target
        FROM studies GROUP BY patient_id),
f AS (SELECT patient_id, count(DISTINCT t) AS findings
      FROM (SELECT patient_id, unnest({TOK}) AS t FROM studies) WHERE t <> 'No Finding' GROUP BY 1)
SELECT b.patient_id, studies, first_follow_up, last_follow_up, coalesce(f.findings, 0)::BIGINT AS findings,
       ever_target FROM b LEFT JOIN f USING (patient_id)
"""


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate age deciles and quartiles by gender and overall, with exact counts."""
    s = studies(spark, data_dir).where(F.col("patient_age") <= 100)
    return profiling.approx_quantiles(s, "patient_age", "patient_gender",
                                      [0.1, 0.25, 0.5, 0.75, 0.9]).withColumnRenamed("patient_age", "age")


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct patients per label (exact for small labels) and exact row counts."""
    return profiling.approx_distinct_by_label(study_entries(spark, data_dir))


def label_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Studies by their number of distinct findings ('No Finding' not counted), with shares.

    Studies with null label text are left out; a study whose only label is
    'No Finding' has 0 findings.
    """
    s = studies(spark, data_dir).where(F.col("finding_labels").isNotNull())
    n = F.size(F.array_remove(F.array_distinct(labels.label_tokens()), labels.NO_FINDING)).cast("int")
    counts = s.groupBy(n.alias("findings")).agg(F.count(F.lit(1)).alias("studies"))
    return counts.select("findings", "studies",
                         (F.col("studies") / F.sum("studies").over(Window.partitionBy())).alias("share"))


LABEL_COUNT_DISTRIBUTION_SQL = SQL_STUDIES + f"""
, c AS (SELECT len(list_filter(list_distinct({TOK}), lambda t: t <> 'No Finding'))::INTEGER AS findings,
               count(*) AS studies FROM studies WHERE finding_labels IS NOT NULL GROUP BY 1)
SELECT findings, studies::BIGINT AS studies, studies / sum(studies) OVER () AS share FROM c
"""


def finding_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each finding appears, persists or resolves between a patient's consecutive visits.

    A visit is one follow-up number of a patient; 'No Finding' makes a visit
    without findings.  Visits are numbered per patient, so a finding persists
    when its next visit is also the patient's next.
    """
    found = F.array_except(labels.label_tokens(), F.array(F.lit("No Finding")))
    rows = (studies(spark, data_dir).where("finding_labels is not null")
            .select("patient_id", "follow_up", F.explode_outer(found).alias("finding")).distinct())
    patient = Window.partitionBy("patient_id")
    numbered = rows.select("patient_id", "finding", F.dense_rank().over(patient.orderBy("follow_up")).alias("visit"),
                           (F.col("follow_up") < F.max("follow_up").over(patient)).alias("has_next"))
    again = F.lead("visit").over(Window.partitionBy("patient_id", "finding").orderBy("visit")) == F.col("visit") + 1
    counts = numbered.where("finding is not null").withColumn("again", F.coalesce(again, F.lit(False))).groupBy(
        "finding").agg(F.count(F.lit(1)).alias("visits"), F.count_if("again").alias("persisted"),
                       F.count_if("has_next").alias("earlier"), F.count_if(F.col("visit") > 1).alias("later"))
    return counts.select("finding", "visits", (F.col("later") - F.col("persisted")).alias("appeared"), "persisted",
                         (F.col("earlier") - F.col("persisted")).alias("resolved"),
                         F.when(F.col("earlier") > 0, F.col("persisted") / F.col("earlier")).alias("persistence"))


FINDING_PROGRESSION_SQL = SQL_STUDIES + f"""
, s AS (SELECT patient_id, follow_up, {TOK} AS tokens FROM studies WHERE finding_labels IS NOT NULL),
v AS (SELECT patient_id, follow_up, lead(follow_up) OVER (PARTITION BY patient_id ORDER BY follow_up) AS next
      FROM (SELECT DISTINCT patient_id, follow_up FROM s)),
f AS (SELECT DISTINCT patient_id, follow_up, finding
      FROM (SELECT patient_id, follow_up, unnest(tokens) AS finding FROM s) WHERE finding <> 'No Finding'),
pairs AS (
  SELECT coalesce(a.finding, b.finding) AS finding, a.finding IS NOT NULL AS early, b.finding IS NOT NULL AS late
  FROM (SELECT f.*, v.next FROM f JOIN v USING (patient_id, follow_up) WHERE v.next IS NOT NULL) a
  FULL JOIN (SELECT f.*, v.follow_up AS before FROM f JOIN v ON v.patient_id = f.patient_id AND v.next = f.follow_up) b
  ON a.patient_id = b.patient_id AND a.follow_up = b.before AND a.finding = b.finding),
p AS (SELECT finding, count(*) FILTER (WHERE late AND NOT early) AS appeared,
             count(*) FILTER (WHERE late AND early) AS persisted,
             count(*) FILTER (WHERE early AND NOT late) AS resolved FROM pairs GROUP BY finding)
SELECT n.finding, n.visits, coalesce(appeared, 0) AS appeared, coalesce(persisted, 0) AS persisted,
       coalesce(resolved, 0) AS resolved,
       CASE WHEN persisted + resolved > 0 THEN persisted / (persisted + resolved) END AS persistence
FROM (SELECT finding, count(*) AS visits FROM f GROUP BY finding) n LEFT JOIN p USING (finding)
"""
