"""Model queries: features, training, scoring, export, DICOM screening, intensity head.

Training builds the seeded training and validation sets, decodes their images
once, extracts backbone features into a written table, and trains the head one
Spark job per epoch.  The trained model is written as structure and weights.
Scoring and screening take the path of a saved model; without one they use the
model trained on the same data, which is trained at most once.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulmo import versions
from pulmo.functions import labels
from pulmo.operators import augment as aug
from pulmo.operators import dicom_gate, linking, modeling as mo, pixel_model, pixels as px
from pulmo.plans.common import studies
from pulmo.plans.dicom import dicom_files
from pulmo.plans.files import png_files
from pulmo.plans.pixels import study_images
from pulmo.plans.sampling import SEED, training_sets
from pulmo.session import checkpoint_root, cut_lineage, job_dir
from pulmo.sources import dicom, png, tables

# Device threshold for screening decisions.
SCREEN_THRESHOLD = 0.32


def _images(files: DataFrame) -> DataFrame:
    return png.images(png.decode_png_files(files))


def augment_images(spark: SparkSession, data_dir: str, seed=SEED, epochs: int = 10) -> DataFrame:
    """Random affine copies of each training image with a file, one per epoch."""
    files = png_files(spark, data_dir)
    sets = training_sets(studies(spark, data_dir), files, seed)
    train = cut_lineage(sets.where((F.col("split") == "train") & F.col("path").isNotNull()).select("path"))
    return aug.augment(_images(linking.files_for_paths(files, train)), seed, epochs)


def extract_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backbone features of every decodable image, prepared as the classifier input."""
    imgs = _images(png_files(spark, data_dir)).select("path", "image_index", "height", "width", "pixels")
    return mo.backbone_features(imgs, mo.default_backbone()).select("path", "image_index", "features")


def run_train_classifier(studies_df: DataFrame, files: DataFrame, out_dir: str, seed=SEED,
                         normalization: str = "rescale", augment: bool = False, epochs: int = 10):
    """Whole training job; writes sets/, features/, model/, history/ and val_scores/.

    ``normalization`` is the input scaling ('rescale' divides by 255,
    'standardize' z-scores each image) and is stored with the model.  With
    ``augment``, epoch e trains on that epoch's random affine copies of the
    training images; validation images are never augmented.
    Returns (backbone, head, validation scores read back).
    """
    spark = studies_df.sparkSession
    backbone = mo.default_backbone()
    sets = training_sets(studies_df, files, seed).where(F.col("path").isNotNull())
    sets.write.mode("errorifexists").parquet(f"{out_dir}/sets")
    sets = spark.read.parquet(f"{out_dir}/sets")

    def images(split: str) -> DataFrame:
        wanted = linking.files_for_paths(files, sets.where(F.col("split") == split))
        return _images(wanted).select("path", "image_index", "height", "width", "pixels")

    def plain(split: str) -> DataFrame:
        return mo.backbone_features(images(split), backbone, normalization).select(
            "path", F.lit(None).cast("int").alias("epoch"), "features")

    train = mo.copy_features(images("train"), backbone, seed, epochs, normalization) if augment else plain("train")
    # Only features, never pixels, are joined to the studies.
    feats = sets.select("image_index", "path", "split", F.col("target").alias("label")).join(
        train.unionByName(plain("val")), "path")
    feats.write.mode("errorifexists").parquet(f"{out_dir}/features")
    feats = spark.read.parquet(f"{out_dir}/features")
    head = mo.train_head(feats, backbone.features, seed, epochs=epochs, epoch_col="epoch" if augment else None)
    mo.save_model(spark, backbone, head, f"{out_dir}/model", normalization)
    spark.createDataFrame(head.history, "epoch int, loss double, val_loss double, binary_accuracy double, "
                                        "val_binary_accuracy double, improved boolean").write.mode(
        "errorifexists").parquet(f"{out_dir}/history")
    scores = feats.where(F.col("split") == "val").select("image_index", "label", mo.score_expr(head).alias("score"))
    scores.write.mode("errorifexists").parquet(f"{out_dir}/val_scores")
    return backbone, head, spark.read.parquet(f"{out_dir}/val_scores")


def trained_once(spark: SparkSession, data_dir: str, normalization: str = "rescale") -> str:
    """The folder of the model trained on exactly these studies and images; it is trained if there is none yet.

    Models are kept under ``spark.checkpoint.dir`` by what they were trained on.
    """
    def content(name: str, columns: list[str]) -> str:
        table = tables.read_parquet(spark, tables.table_path(data_dir, name), tables.SCHEMAS[name])
        return str(tuple(table.agg(F.count("*"), F.sum(F.xxhash64(*columns).cast("decimal(20,0)"))).first()))

    trained_on = [str(SEED), normalization, content("study_entries", tables.STUDY_ENTRIES.names),
                  content("png_files", ["path", "length", "modification_time"])]
    home = f"{checkpoint_root(spark)}/pulmo/models/{hashlib.sha256(repr(trained_on).encode()).hexdigest()}"
    folder = versions.latest(spark, home)
    if folder is None:
        version, folder = versions.new_version(home)
        run_train_classifier(studies(spark, data_dir), png_files(spark, data_dir), folder, SEED, normalization, augment=True)
        versions.publish(spark, home, version)
    return f"{folder}/model"


def saved_or_trained(spark: SparkSession, data_dir: str, model_path: str | None, normalization: str = "rescale"):
    """(backbone, head, normalization) of the model saved at ``model_path``; without one, of the data's own model."""
    return mo.load_model(spark, model_path or trained_once(spark, data_dir, normalization))


def train_pneumonia_classifier(spark: SparkSession, data_dir: str, seed=SEED, out_dir: str | None = None) -> DataFrame:
    """Validation studies with their label and the trained classifier's score.

    Training uses a fresh random affine copy of every training image in each
    epoch.  The model is saved in ``out_dir``/model.
    """
    out = out_dir or job_dir(spark, "train_pneumonia_classifier")
    return run_train_classifier(studies(spark, data_dir), png_files(spark, data_dir), out, seed, augment=True)[2]


def score_with(images: DataFrame, backbone, head, normalization: str = "rescale", key: str = "path") -> DataFrame:
    """One probability per image row: backbone features, then the head."""
    rows = images.select(key, "height", "width", "pixels")
    return mo.backbone_features(rows, backbone, normalization).select(key, mo.score_expr(head).alias("score"))


def score_images(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """A probability for every decodable image from the saved or a newly trained classifier."""
    return score_with(_images(png_files(spark, data_dir)), *saved_or_trained(spark, data_dir, model_path))


def export_and_reload_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Scores of every image before and after writing and reloading the model.

    Both models score the same feature rows, computed once per image.
    """
    backbone, head, normalization = saved_or_trained(spark, data_dir, model_path)
    path = job_dir(spark, "export_and_reload_model")
    mo.save_model(spark, backbone, head, path, normalization)
    backbone2, head2, normalization = mo.load_model(spark, path)
    imgs = _images(png_files(spark, data_dir)).select("path", "height", "width", "pixels")
    same_backbone = all(np.array_equal(a, b) for a, b in zip(backbone.kernels, backbone2.kernels)) and \
        all(np.array_equal(a, b) for a, b in zip(backbone.biases, backbone2.biases))
    if not same_backbone:
        raise ValueError("reloaded backbone differs from the saved one")
    feats = mo.backbone_features(imgs, backbone2, normalization)
    return feats.select("path", mo.score_expr(head).alias("score_before"), mo.score_expr(head2).alias("score_after"))


def score_with_saved(images: DataFrame, model_path: str) -> DataFrame:
    """Replaces ``pixels`` by the ``score`` of the model saved at ``model_path``, of either kind."""
    spark = images.sparkSession
    if mo.model_kind(spark, model_path) == pixel_model.KIND:
        return pixel_model.pixel_scores(images, pixel_model.load_pixel_model(spark, model_path))
    backbone, head, normalization = mo.load_model(spark, model_path)
    if normalization != "standardize":
        raise ValueError("screening needs a model of z-scored images")
    return mo.backbone_features(images, backbone, normalization).withColumn("score", mo.score_expr(head)).drop("features")


REPORTED = ["path", "error", "modality", "body_part", "patient_position", "view_position", "reject_reason"]


def run_screen_dicoms(files: DataFrame, model_path: str, out_dir: str, threshold: float = SCREEN_THRESHOLD) -> DataFrame:
    """Gates every DICOM file and scores the accepted ones with a saved model, whose inputs are z-scored.

    Each file is parsed once: its tags, gate outcome, score and decision are
    written to screened/, and the rejected files with their tags to rejected/,
    both in ``out_dir``.  Returns the screened table.
    """
    spark = files.sparkSession
    gated = dicom_gate.gate(dicom.read_dicom_files(files)).select(
        *REPORTED, "accepted", F.col("rows").alias("height"), F.col("columns").alias("width"),
        F.when(F.col("accepted"), F.col("pixels")).alias("pixels"))
    usable = F.col("accepted") & F.col("score").isNotNull() & ~F.isnan("score")
    score_with_saved(gated, model_path).select(
        *REPORTED, "accepted", F.when(usable, F.col("score")).alias("score"),
        F.when(usable, F.when(F.col("score") > threshold, "positive").otherwise("negative")).alias("decision")
    ).write.parquet(f"{out_dir}/screened")
    screened = spark.read.parquet(f"{out_dir}/screened")
    screened.where("not accepted").select(*REPORTED).write.parquet(f"{out_dir}/rejected")
    return screened


def screen_dicoms_saved_model(spark: SparkSession, data_dir: str, model_path: str) -> DataFrame:
    """Whole inference job over the DICOM files with the model saved at ``model_path``; nothing is trained."""
    screened = run_screen_dicoms(dicom_files(spark, data_dir), model_path, job_dir(spark, "screen_dicom_files"))
    return screened.select("path", "accepted", "reject_reason", "score", "decision")


def screen_dicom_files(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Whole inference job with the saved model, or else the classifier trained on the data's z-scored images."""
    return screen_dicoms_saved_model(spark, data_dir, model_path or trained_once(spark, data_dir, "standardize"))


def intensity_features(studies_df: DataFrame, files: DataFrame) -> DataFrame:
    """Per study with a decodable image: y, mean/255, std/255 and in-band share."""
    s = studies_df.where(F.col("finding_labels").isNotNull()).select(
        "image_index", labels.target_flag().alias("y"))
    imgs = study_images(s, files).where(F.col("counts").isNotNull())
    stats = px.image_stats(imgs).join(px.mask_counts(imgs), "path")
    return (s.join(imgs.select("image_index", "path"), "image_index").join(stats, "path")
            .select("image_index", "y", (F.col("mean") / 255).alias("mean"), (F.col("std") / 255).alias("std"),
                    (F.col("kept") / F.col("total")).alias("kept_share")))


def run_fit_intensity_head(studies_df: DataFrame, files: DataFrame, out_dir: str) -> DataFrame:
    """Fits the regularised logistic model and writes the weights table."""
    spark = studies_df.sparkSession
    feats = intensity_features(studies_df, files)
    feats.write.mode("errorifexists").parquet(f"{out_dir}/features")
    feats = spark.read.parquet(f"{out_dir}/features")
    w, b, _ = mo.fit_logistic_newton(feats, ["mean", "std", "kept_share"], "y", l2=0.005)
    rows = [("intercept", float(b))] + [(t, float(v)) for t, v in zip(["mean", "std", "kept_share"], np.asarray(w))]
    spark.createDataFrame(rows, "term string, weight double").write.mode("errorifexists").parquet(f"{out_dir}/weights")
    return spark.read.parquet(f"{out_dir}/weights")


def fit_intensity_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regularised logistic baseline of the target on per-image intensity features."""
    return run_fit_intensity_head(studies(spark, data_dir), png_files(spark, data_dir),
                                  job_dir(spark, "fit_intensity_head"))
