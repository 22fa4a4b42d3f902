"""Training-set queries: seeded splits, class balancing, batches and profiles.

The seed is an argument (default 42); the same seed gives the same rows.
``*_SQL`` constants restate the results in DuckDB SQL for seed 42, with the
same portable hash: the first eight hex digits of md5('<seed>/<stage>:<key>').
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulmo.functions import labels
from pulmo.operators import linking, profiling, sampling as sa
from pulmo.operators import studies as st
from pulmo.plans.common import SQL_STUDIES, sql_tokens, studies, studies_with_target
from pulmo.plans.files import SQL_PNG, png_files
from pulmo.plans.metadata import AGE_HISTOGRAM_SQL
from pulmo.session import cut_lineage, job_dir

SEED = 42
TOK = sql_tokens()


def _h(stage: str, key: str) -> str:
    return f"('0x' || substr(md5('{SEED}/{stage}:' || {key}), 1, 8))::BIGINT"


# Reference SQL: studies with target, class quotas and the stratified split.
SQL_SPLIT = SQL_STUDIES + f"""
, t AS (SELECT *, list_contains({TOK}, 'Pneumonia')::INTEGER AS target FROM studies WHERE finding_labels IS NOT NULL),
cls AS (SELECT target, count(*) AS n_c FROM t GROUP BY target),
q0 AS (SELECT target, n_c, n_c // 5 AS base, n_c % 5 AS rem,
              (sum(n_c) OVER () + 4) // 5 - sum(n_c // 5) OVER () AS left_over FROM cls),
q AS (SELECT target, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, n_c DESC, target) <= left_over
                                 THEN 1 ELSE 0 END AS quota FROM q0),
r AS (SELECT t.*, row_number() OVER (PARTITION BY target ORDER BY {_h('split', 'image_index')}, image_index) AS rk
      FROM t),
split AS (SELECT r.*, CASE WHEN rk <= quota THEN 'val' ELSE 'train' END AS split FROM r JOIN q USING (target)),
pos AS (SELECT split, count(*) FILTER (WHERE target = 1) AS p FROM split GROUP BY split),
neg AS (SELECT split.*, row_number() OVER (PARTITION BY split.split
                                           ORDER BY {_h('balance', 'image_index')}, image_index) AS nk
        FROM split WHERE target = 0),
balanced AS (SELECT * EXCLUDE (rk, nk) FROM neg JOIN pos USING (split)
             WHERE nk <= CASE split WHEN 'train' THEN 1 ELSE 4 END * p
             UNION ALL BY NAME SELECT * EXCLUDE (rk), NULL AS p FROM split WHERE target = 1)
"""


def stratified_split(spark: SparkSession, data_dir: str, seed=SEED) -> DataFrame:
    """Seeded 80/20 split of studies keeping class proportions exactly."""
    s = studies_with_target(spark, data_dir)
    return sa.stratified_split(s, "target", "image_index", seed).select("image_index", "target", "split")


STRATIFIED_SPLIT_SQL = SQL_SPLIT + "SELECT image_index, target, split FROM split"


def _balanced(spark, data_dir, seed):
    s = studies_with_target(spark, data_dir)
    return sa.balance_classes(cut_lineage(sa.stratified_split(s, "target", "image_index", seed)), seed)


def balance_classes(spark: SparkSession, data_dir: str, seed=SEED) -> DataFrame:
    """All positives and k times as many seeded negatives per split (k 1 train, 4 val)."""
    return _balanced(spark, data_dir, seed).select("image_index", "target", "split")


BALANCE_CLASSES_SQL = SQL_SPLIT + "SELECT image_index, target, split FROM balanced"


def training_sets(studies_df: DataFrame, files: DataFrame, seed=SEED) -> DataFrame:
    """Split, balanced studies with class name and chosen file path (null without file)."""
    s = studies_df.where(F.col("finding_labels").isNotNull()).withColumn("target", labels.target_flag())
    b = sa.balance_classes(cut_lineage(sa.stratified_split(s, "target", "image_index", seed)), seed)
    chosen = linking.chosen_paths(files).select("image_index", "path")
    return (b.join(chosen, "image_index", "left")
            .select("image_index", "patient_id", "target", st.class_name(F.col("target")).alias("pneumonia_class"),
                    "split", "path"))


def run_build_training_sets(studies_df: DataFrame, files: DataFrame, out_dir: str, seed=SEED) -> DataFrame:
    """Writes train/ and val/ tables under ``out_dir``; returns both, read back."""
    spark = studies_df.sparkSession
    sets = training_sets(studies_df, files, seed)
    sets.write.mode("errorifexists").partitionBy("split").parquet(f"{out_dir}/sets")
    both = spark.read.parquet(f"{out_dir}/sets")
    for name in ("train", "val"):
        both.where(F.col("split") == name).write.mode("errorifexists").parquet(f"{out_dir}/{name}")
    return both.select("image_index", "patient_id", "target", "pneumonia_class", "split", "path")


def build_training_sets(spark: SparkSession, data_dir: str, seed=SEED) -> DataFrame:
    """Whole split job: stratified split, balancing, paths attached, both tables written."""
    return run_build_training_sets(studies(spark, data_dir), png_files(spark, data_dir),
                                   job_dir(spark, "build_training_sets"), seed)


BUILD_TRAINING_SETS_SQL = SQL_SPLIT + SQL_PNG.replace("WITH png", ", png") + """
SELECT b.image_index, b.patient_id, b.target, CASE WHEN b.target = 1 THEN 'Positive' ELSE 'Negative' END
       AS pneumonia_class, b.split, c.path
FROM balanced b LEFT JOIN chosen c USING (image_index)
"""


def patient_level_split(spark: SparkSession, data_dir: str, seed=SEED) -> DataFrame:
    """Seeded 80/20 split by patient, stratified by whether the patient ever had the target."""
    s = studies(spark, data_dir)
    flag = F.coalesce(F.array_contains(labels.label_tokens(), F.lit(labels.TARGET)), F.lit(False))
    patients = s.groupBy("patient_id").agg(F.bool_or(flag).alias("patient_positive"))
    split = sa.stratified_split(patients, "patient_positive", "patient_id", seed)
    return (s.select("image_index", "patient_id").join(split, "patient_id")
            .select("image_index", "patient_id", "patient_positive", "split"))


PATIENT_LEVEL_SPLIT_SQL = SQL_STUDIES + f"""
, p AS (SELECT patient_id, coalesce(bool_or(list_contains({TOK}, 'Pneumonia')), false) AS patient_positive
        FROM studies GROUP BY patient_id),
cls AS (SELECT patient_positive, count(*) AS n_c FROM p GROUP BY 1),
q0 AS (SELECT patient_positive, n_c, n_c // 5 AS base, n_c % 5 AS rem,
              (sum(n_c) OVER () + 4) // 5 - sum(n_c // 5) OVER () AS left_over FROM cls),
q AS (SELECT patient_positive, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, n_c DESC, patient_positive)
                                           <= left_over THEN 1 ELSE 0 END AS quota FROM q0),
r AS (SELECT p.*, row_number() OVER (PARTITION BY patient_positive
                                     ORDER BY {_h('split', 'CAST(patient_id AS VARCHAR)')}, patient_id) AS rk FROM p),
ps AS (SELECT patient_id, patient_positive, CASE WHEN rk <= quota THEN 'val' ELSE 'train' END AS split
       FROM r JOIN q USING (patient_positive))
SELECT s.image_index, s.patient_id, ps.patient_positive, ps.split FROM studies s JOIN ps USING (patient_id)
"""


def random_rows(spark: SparkSession, data_dir: str, n: int = 1000, seed=SEED) -> DataFrame:
    """Exactly min(n, studies) seeded random studies without replacement."""
    s = studies(spark, data_dir)
    return sa.random_rows(s, n, seed, "image_index").select(
        "image_index", "finding_labels", "patient_id", "patient_age", "patient_gender", "view_position")


RANDOM_ROWS_SQL = SQL_STUDIES + f"""
SELECT image_index, finding_labels, patient_id, patient_age, patient_gender, view_position FROM studies
ORDER BY {_h('rows', 'image_index')}, image_index LIMIT 1000
"""


# Batch sizes of the two sets.
BATCH_SIZES = {"train": 32, "val": 256}


def assign_batches(spark: SparkSession, data_dir: str, seed=SEED, batch_size: int | None = None,
                   epochs: int = 10, split: str = "train") -> DataFrame:
    """Studies of one set with a file, shuffled per epoch into batches.

    The batch size defaults to 32 for the training set and 256 for validation.
    """
    size = batch_size or BATCH_SIZES[split]
    sets = training_sets(studies(spark, data_dir), png_files(spark, data_dir), seed)
    rows = sets.where((F.col("split") == split) & F.col("path").isNotNull()).select("image_index", "path")
    return sa.assign_batches(rows, seed, "image_index", epochs, size).select(
        "epoch", "image_index", "batch_id", "path")


ASSIGN_BATCHES_SQL = SQL_SPLIT + SQL_PNG.replace("WITH png", ", png") + f"""
, tr AS (SELECT b.image_index, c.path FROM balanced b JOIN chosen c USING (image_index) WHERE b.split = 'train'),
e AS (SELECT tr.*, unnest(range(1, 11))::INTEGER AS epoch FROM tr),
rk AS (SELECT *, row_number() OVER (PARTITION BY epoch ORDER BY
        ('0x' || substr(md5('{SEED}/batch:' || epoch || ':' || image_index), 1, 8))::BIGINT, epoch || ':' || image_index)
        AS k FROM e)
SELECT epoch, image_index, ((k - 1) // 32)::INTEGER AS batch_id, path FROM rk
"""


def split_profile(spark: SparkSession, data_dir: str, seed=SEED) -> DataFrame:
    """Age histogram (each split on its own range) and gender counts of both sets.

    Long table: split, measure ('age' or 'gender'), bin, lower, upper, value, n.
    Ages above 100 count as missing, as in the cleaned study table.
    """
    sets = training_sets(studies(spark, data_dir), png_files(spark, data_dir), seed)
    s = sets.join(studies(spark, data_dir).select("image_index", "patient_age", "patient_gender"), "image_index")
    s = s.withColumn("patient_age", F.when(F.col("patient_age") <= 100, F.col("patient_age")))
    hist = profiling.numeric_histogram(s, "patient_age", 10, ["split"]).select(
        "split", F.lit("age").alias("measure"), "bin", "lower", "upper", F.lit(None).cast("string").alias("value"), "n")
    gender = (s.where(F.col("patient_gender").isNotNull()).groupBy("split", "patient_gender")
              .agg(F.count(F.lit(1)).alias("n"))
              .select("split", F.lit("gender").alias("measure"), F.lit(None).cast("int").alias("bin"),
                      F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"),
                      F.col("patient_gender").alias("value"), "n"))
    return hist.unionByName(gender)


def patient_leakage_report(spark: SparkSession, data_dir: str, seed=SEED) -> DataFrame:
    """Patients whose studies fall on both sides of the study-level stratified split.

    The study-level split draws images, not patients, so one patient's studies
    can land in training and validation; this lists those patients with their
    study count on each side (the reason for ``patient_level_split``).
    """
    s = studies_with_target(spark, data_dir)
    split = sa.stratified_split(s, "target", "image_index", seed)
    per = split.groupBy("patient_id").agg(F.count_if(F.col("split") == "train").alias("train_studies"),
                                          F.count_if(F.col("split") == "val").alias("val_studies"))
    return per.where((F.col("train_studies") > 0) & (F.col("val_studies") > 0))


PATIENT_LEAKAGE_REPORT_SQL = SQL_SPLIT + """
SELECT patient_id, count(*) FILTER (WHERE split = 'train')::BIGINT AS train_studies,
       count(*) FILTER (WHERE split = 'val')::BIGINT AS val_studies
FROM split GROUP BY patient_id
HAVING count(*) FILTER (WHERE split = 'train') > 0 AND count(*) FILTER (WHERE split = 'val') > 0
"""


def patient_split_profile(spark: SparkSession, data_dir: str, seed=SEED) -> DataFrame:
    """Ages and genders on both sides of the patient-level split, on the same ten age bins.

    Shows whether splitting by patient keeps the sides comparable.
    """
    sides = patient_level_split(spark, data_dir, seed).select("image_index", "split")
    age = F.when(F.col("patient_age") <= 100, F.col("patient_age")).alias("patient_age")
    rows = cut_lineage(studies(spark, data_dir).select("image_index", age, "patient_gender").join(sides, "image_index")
                       .groupBy("split", "patient_age", "patient_gender").agg(F.count(F.lit(1)).alias("n")))
    per_side = [F.coalesce(F.sum(F.when(F.col("split") == side, F.col("n"))), F.lit(0)).alias(side)
                for side in ("train", "val")]
    bins = profiling.numeric_histogram(rows, "patient_age", 10).select("bin", "lower", "upper")
    whole = F.broadcast(bins.agg(F.min("lower").alias("lo"), F.max("upper").alias("hi")).withColumn("_all", F.lit(0)))
    place = F.floor((F.col("patient_age") - F.col("lo")) * 10 / (F.col("hi") - F.col("lo"))) + 1
    by_bin = (rows.where("patient_age is not null").withColumn("_all", F.lit(0)).join(whole, "_all")
              .groupBy(F.least(place, F.lit(10)).cast("int").alias("bin")).agg(*per_side))
    ages = bins.join(by_bin, "bin", "left").select(
        F.lit("patient_age").alias("attribute"), F.col("bin").cast("string").alias("value"), "lower", "upper", "train", "val")
    nothing = F.lit(None).cast("double")
    genders = rows.where("patient_gender is not null").groupBy("patient_gender").agg(*per_side).select(
        F.lit("patient_gender").alias("attribute"), F.col("patient_gender").alias("value"),
        nothing.alias("lower"), nothing.alias("upper"), "train", "val")
    sides = F.inline(F.array(*[F.struct(F.lit(side).alias("split"), F.coalesce(side, F.lit(0)).alias("n"))
                               for side in ("train", "val")]))
    counts = ages.unionByName(genders).select("attribute", "value", "lower", "upper", sides)
    total = F.sum("n").over(Window.partitionBy("split", "attribute"))
    return counts.select("split", "attribute", "value", "lower", "upper", "n",
                         F.when(total > 0, F.col("n") / total).alias("share"))


PATIENT_SPLIT_PROFILE_SQL = f"""
WITH sides AS ({PATIENT_LEVEL_SPLIT_SQL}), h AS ({AGE_HISTOGRAM_SQL}),
s AS (SELECT DISTINCT e.image_index, e.patient_age, e.patient_gender, sides.split
      FROM study_entries e JOIN sides USING (image_index)),
r AS (SELECT min(lower) AS lo, max(upper) AS hi FROM h),
a AS (SELECT split, least(floor((patient_age - lo) * 10 / (hi - lo)) + 1, 10)::INTEGER AS bin, count(*) AS n
      FROM s, r WHERE patient_age <= 100 GROUP BY ALL),
both_sides AS (SELECT unnest(['train', 'val']) AS split),
c AS (SELECT b.split, 'patient_age' AS attribute, h.bin::VARCHAR AS value, h.lower, h.upper, coalesce(a.n, 0) AS n
      FROM both_sides b CROSS JOIN h LEFT JOIN a ON a.split = b.split AND a.bin = h.bin
      UNION ALL
      SELECT b.split, 'patient_gender', g.patient_gender, NULL, NULL,
             (SELECT count(*) FROM s WHERE s.split = b.split AND s.patient_gender = g.patient_gender)
      FROM both_sides b CROSS JOIN (SELECT DISTINCT patient_gender FROM s WHERE patient_gender IS NOT NULL) g)
SELECT split, attribute, value, lower, upper, n,
       CASE WHEN sum(n) OVER w > 0 THEN n / sum(n) OVER w END AS share
FROM c WINDOW w AS (PARTITION BY split, attribute)
"""
