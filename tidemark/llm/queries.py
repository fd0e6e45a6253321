"""Corpus jobs over a folder with the tables documents, labels and pages.

Each function takes a session and the folder, reads whole tables and returns one
result. Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe, fingerprints, language, linear, near_duplicates, packing, page_text, personal_data
from tidemark.llm import pieces, quality_net, quality_rules, token_files
from tidemark.llm.subwords import CACHE_UNITS, tokenizer_path
from tidemark.session import new_work_dir

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 2048
# How many labelled texts a classifier is trained on, for each label.
TEXTS_PER_LABEL = 1500


def _fold(folds: int) -> Column:
    """A document's fold, from a checksum of its id, for keeping rows out of training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def documents_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def encode_and_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text that they decode to, to compare vocabularies between systems."""
    found = bpe.encode_and_decode(documents_of(spark, sf_dir), tokenizer_path(WORD_TOKENIZER))
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encode_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's piece ids, begin and end included, and of the text that they decode to."""
    found = pieces.encode_and_decode(documents_of(spark, sf_dir), tokenizer_path(PIECE_TOKENIZER))
    return found.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def predict_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document; one fold is kept out of training to measure accuracy."""
    documents = documents_of(spark, sf_dir)
    model = language.fit_languages(documents.filter(_fold(5) != 0))
    found = language.identify_languages(documents.select("doc_id", "text"), model)
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def group_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document; the one with the smallest id is kept."""
    found = near_duplicates.near_duplicate_groups(documents_of(spark, sf_dir))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def fingerprint_edits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document before and after an edit, and how near they stay."""
    found = fingerprints.compare_with_next(documents_of(spark, sf_dir))
    return found.select(
        "doc_id",
        "n_chars",
        F.sha2("edited_text", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        "near_edited",
        "near_next",
    )


def find_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much personal data of each kind every document holds, and where."""
    documents = documents_of(spark, sf_dir).select("doc_id", "text")
    found = personal_data.mark_personal_data(documents, personal_data.fit_field(documents))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.col("pattern_spans.kind")
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS
    ]
    return found.select("doc_id", *counts, F.sha2(listed("pattern_spans"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def score_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality of every document as the byte network sees it; one fold is kept out of training."""
    documents = documents_of(spark, sf_dir)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(_fold(3) != 1)
    net = quality_net.train_quality_net(linear.labelled_texts(documents, labels, "quality", TEXTS_PER_LABEL))
    found = quality_net.score_quality(documents.select("doc_id", "text"), net)
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def store_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the ids of all documents as compressed planes, and describe each document as read back from the files."""
    folder = new_work_dir(spark, "token-files") + "/ids"
    token_files.write_token_files(documents_of(spark, sf_dir), folder, tokenizer_path(BYTE_TOKENIZER), end_id=2)
    found = token_files.read_token_files(spark, folder)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def extract_page_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The visible text of every page."""
    return page_text.extract_text(spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html"))


def apply_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    documents = documents_of(spark, sf_dir)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    judge = quality_rules.train_judge(linear.labelled_texts(documents, labels, "quality", TEXTS_PER_LABEL))
    found = quality_rules.judge_documents(documents.select("doc_id", "text"), judge)
    return found.select("doc_id", *quality_rules.MEASURES, "base_failed", "kept", "chance")


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document stands in training sequences of 2048 tokens."""
    return pack_into_sequences(documents_of(spark, sf_dir))


def pack_into_sequences(documents: DataFrame, most_cached: int = CACHE_UNITS) -> DataFrame:
    pieces = packing.cut_pieces(documents, tokenizer_path(WORD_TOKENIZER), end_id=0, capacity=SEQUENCE_TOKENS, most_cached=most_cached)
    described = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(described, documents.count(), SEQUENCE_TOKENS)
