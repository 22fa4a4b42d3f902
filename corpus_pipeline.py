"""From raw documents to packed training sequences, one written table per stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.  All stages
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulmo.llm.jaccard_join import similar_groups
from pulmo.llm.mixing import mix_sources, word_count
from pulmo.llm.packing import number_sequences, split_documents
from pulmo.llm.queries import tokenizer_path
from pulmo.llm.secrets import fit_random_strings, labelled_strings, masked, secret_spans
from pulmo.llm.tables import write_once
from pulmo.llm.toxicity import fit_toxicity, labelled_texts, toxicity_scores


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents whose toxicity score is 0.5 or more; learns from all labels."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    labelled = labelled_texts(docs, labels.withColumnRenamed("toxic", "label"))
    return toxicity_scores(docs, fit_toxicity(labelled), score="_score").where("_score < 0.5").select(docs.columns)


def drop_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one row, with the smallest key, of each group linked by 80 percent of common five-word shingles.

    Rows are told apart by a number of their own, so keys may repeat or be null; a row with a key goes
    before one without.  Documents without words are linked with nothing and stay.
    """
    numbered = write_once(docs.withColumn("_row", F.monotonically_increasing_id()))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    grouped = similar_groups(numbered.select(place.alias("_place"), "text"), words=5, percent=80, key="_place")
    dropped = grouped.where("_place._row != component_id._row").select("_place._row")
    return numbered.join(dropped, "_row", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces secrets in the texts; no document goes."""
    model = fit_random_strings(labelled_strings(docs))
    found = docs.withColumn("_spans", secret_spans(F.col("text"), model))
    changed = F.size("_spans") > 0
    return (found.withColumn("text", masked(F.col("text"), F.col("_spans")))
            .withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars")))
            .select(docs.columns))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes each document as often as the mix of sources, weighing 5, 2 and 1 in turn, wants it."""
    # Whole rows travel as one column, so no column of theirs can clash with those of the mix.
    rows = docs.select("doc_id", "source", word_count("text").alias("size"), F.struct(*docs.columns).alias("row"))
    mixed = mix_sources(rows, "source", "size", ties=["doc_id"])
    times = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")
    return mixed.where("copies > 0").select("row", times).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of power-of-two lengths up to 2048, with their ids."""
    return number_sequences(split_documents(docs, tokenizer_path()))


STAGES = [("toxicity", drop_toxic), ("near duplicates", drop_similar), ("secrets", mask_secrets), ("mix", mix),
          ("packing", pack)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns the packed sequences."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = write_once(stage(spark, docs, data_dir))
    return docs
