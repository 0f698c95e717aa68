"""The operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.language_model import backoff_scores
from candela.llm.licenses import known_licenses, licenses_held
from candela.llm.lines import without_repeated_lines
from candela.llm.minhash import near_duplicates
from candela.llm.packing import packed_sequences
from candela.llm.patterns import benchmark_overlap, matched_words
from candela.llm.quality import MEASURES, quality_verdicts
from candela.llm.repeats import repeated_passages
from candela.llm.search import ranked_documents
from candela.llm.tables import written
from candela.llm.tokenfiles import read_token_files, write_token_files
from candela.llm.toxicity import labelled_sample, toxicity_scores, train
from candela.llm.vector_codes import code_text, codebooks_digest, encoded_vectors, scaled_vectors, train_codebooks
from candela.llm.warc import archived_records, page_records, payload_facts, store_records
from candela.session import run_folder
from candela.sources.tables import read_table

DOCUMENT_TOKENIZER, PACKING_TOKENIZER = "byte_bpe_50k.json", "word_bpe_49k.json"


def tokenizer_file(name: str) -> str:
    """A tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose four-word shingles agree to 80 percent."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=4)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text measures and whether its text and its host are good enough."""
    return quality_verdicts(read_table(spark, folder, "documents")).select("doc_id", *MEASURES, "base_failed", "kept", "host", "host_failure_rate")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token-id files, and list what the files hold of each."""
    target = run_folder(spark, "token_files")
    write_token_files(read_table(spark, folder, "documents"), tokenizer_file(DOCUMENT_TOKENIZER), target)
    return read_token_files(spark, target).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents cut into training sequences of 4,096 tokens."""
    return packed_sequences(read_table(spark, folder, "documents"), tokenizer_file(PACKING_TOKENIZER))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which items."""
    found = benchmark_overlap(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", matched_words().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def document_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How predictable each document is from the runs of up to three words of all the others."""
    return backoff_scores(read_table(spark, folder, "documents"), order=3)


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that another line repeats."""
    return without_repeated_lines(read_table(spark, folder, "documents")).select("doc_id", "text", "n_lines_removed")


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document's text is a passage of 100 bytes or more that stands earlier too."""
    return repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences whose texts or notices documents hold."""
    return licenses_held(read_table(spark, folder, "documents"), known_licenses(spark))


def document_toxicity(spark: SparkSession, folder: str, per_class: int = 1500) -> DataFrame:
    """Every document's toxicity, by a network trained on labelled documents outside the held-out fifth.

    The network learns from at most ``per_class`` toxic and as many clean documents.
    """
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    texts, toxic = labelled_sample(docs, read_table(spark, folder, "labels").where(~held_out), "toxic", per_class)
    return toxicity_scores(docs, train(texts, toxic)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return ranked_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC records, and list what the archive holds of each."""
    pages, target = read_table(spark, folder, "pages"), run_folder(spark, "warc_archive")
    html = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    store_records(page_records(pages), pages.select(html.alias("payload")), target)
    return payload_facts(archived_records(spark, target))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings as codes of four bytes, with the error that this brings, for each vector and each label."""
    vectors = scaled_vectors(read_table(spark, folder, "embeddings"), keep=["label"])
    books = train_codebooks(vectors)
    codes = written(encoded_vectors(vectors, books, keep=["label"]), "vector_codes")
    per_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(per_label, codes["label"].eqNullSafe(per_label["of"])).select(
        "vec_id", code_text().alias("code"), "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256")
    )
