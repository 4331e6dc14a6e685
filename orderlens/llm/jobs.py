"""Jobs over the tables under a folder, one for each corpus operator.

``tokenizers`` is the folder of the vocabulary files; the environment variable
``TOKENIZER_DIR`` names it by default.
"""

from __future__ import annotations

import os
from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import alignment, bpe, decontaminate, divergence, lines, packing, quality, repeats, secrets, simhash, surrogates, token_files, warc
from orderlens.llm.shared import new_folder, read_table

#: Session setting with the secret that surrogates are derived from.
SURROGATE_KEY_CONF = "spark.orderlens.surrogates.key"

#: Closes each document in token files and packed sequences.
END_ID = 1

#: Tokens of a training sequence.
SEQUENCE = 4096


def _vocabulary(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Byte-level tokens of every document, and what they decode to, as hashes."""
    ranks = _vocabulary("byte_bpe_50k.tiktoken", tokenizers)
    tokens = bpe.encode(read_table(spark, root, "documents").select("doc_id", "text"), ranks).select("doc_id", "ids")
    return bpe.decode(tokens, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_surrogates(spark: SparkSession, root: str, key: str | None = None) -> DataFrame:
    """Every document with surrogates in place of personal data.

    The secret ``key`` is the session's ``spark.orderlens.surrogates.key`` by default.
    Without one, a random key serves this run alone, and the next run gives other surrogates.
    """
    key = key or spark.conf.get(SURROGATE_KEY_CONF, None) or token_hex(32)
    return surrogates.replace_personal_data(read_table(spark, root, "documents").select("doc_id", "text"), key)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the bytes covered by passages that occur elsewhere too, and a hash of the rest."""
    return repeats.removal_summary(read_table(spark, root, "documents"))


def token_archive(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents' token ids to compressed files; what the files hold of each document."""
    path = new_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, root, "documents"), path, _vocabulary("word_bpe_49k.json", tokenizers), END_ID)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, with those that only few owners hold marked as live."""
    found = secrets.find_secrets(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans", "n_copied")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and quality verdict of every document."""
    docs = read_table(spark, root, "documents")
    return quality.judge_quality(docs, quality.fit_quality(docs, read_table(spark, root, "labels")))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read_table(spark, root, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def web_archive(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC files; what the files hold of each, with the payloads' own sizes and digests."""
    path = new_folder(spark, "web-archive")
    warc.write_pages(read_table(spark, root, "pages"), path)
    digest = F.substring_index("payload_digest", ":", -1).alias("payload_digest")
    return warc.check_pages(spark, path).select("page_id", "payload_bytes", digest, "record_type", "refers_to", "intact")


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the lines that are similar to earlier ones."""
    return lines.line_summary(read_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontaminate.leaked_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def packed_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Where each document's tokens go when all documents share as few training sequences as possible."""
    docs = read_table(spark, root, "documents")
    pieces = packing.cut_documents(docs, _vocabulary("word_bpe_49k.json", tokenizers), END_ID, SEQUENCE)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), SEQUENCE)


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language are from each other in their words, and the words that set each apart."""
    return divergence.source_divergence(read_table(spark, root, "documents"))


def token_alignment(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How each document's tokens by a byte-level vocabulary and by a piece model match, and how usual these matches are."""
    files = (_vocabulary(name, tokenizers) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    counts = alignment.link_counts(alignment.align(read_table(spark, root, "documents"), *files, digest=True))
    return counts.withColumnRenamed("groups", "groups_sha256")
