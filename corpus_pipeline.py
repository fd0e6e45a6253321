"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir), works on all rows that the stage before it
kept, and returns a DataFrame. All but the last return the columns of documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import language, linear, near_duplicates, personal_data, quality_rules
from tidemark.llm.queries import TEXTS_PER_LABEL, pack_into_sequences
from tidemark.session import new_work_dir

# Workers still hold memory from the earlier stages when texts are encoded, so each keeps the ids of fewer words.
CACHED_WORDS = 250_000


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject. Null texts count as empty and go."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    judge = quality_rules.train_judge(linear.labelled_texts(docs, labels, "quality", TEXTS_PER_LABEL))
    return quality_rules.judge_documents(docs, judge).filter("kept").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told, and set ``lang`` where it is missing."""
    found = language.identify_languages(docs, language.fit_languages(docs)).filter(F.col("lang_pred") != language.UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    found = near_duplicates.near_duplicate_groups(docs, percent=80)
    kept = found.filter("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in texts by its kind, and count characters anew."""
    found = personal_data.mark_personal_data(docs, personal_data.fit_field(docs))
    changed = found.withColumn("text", F.col("masked_text"))
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in training sequences. A null text counts as empty and takes one place."""
    return pack_into_sequences(docs, CACHED_WORDS)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good_quality),
    ("language", keep_known_languages),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is stored before the next stage reads it."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
