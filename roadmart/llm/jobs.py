"""The text operators applied to a folder of tables: each job takes ``(spark, folder)``.

All of them read the whole ``documents`` table: ``doc_id``, ``text``, ``lang``, ``source``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmart.llm.common import ascii_lower, utf8_crc32
from roadmart.llm.countjoin import similarity_groups
from roadmart.llm.fingerprints import fingerprint_with_edits
from roadmart.llm.language import identify_languages, train_language_model
from roadmart.llm.licenses import scan_licenses
from roadmart.llm.lines import drop_recurring_lines
from roadmart.llm.merkle import build_manifest, folded, proof_digest, prove, row_digest
from roadmart.llm.mixing import sample_mixture, topic_of
from roadmart.llm.neardup import near_duplicates
from roadmart.llm.packing import pack_documents
from roadmart.llm.repetition import flag_repetition
from roadmart.llm.search import build_index, search
from roadmart.llm.sharding import assign_shards
from roadmart.llm.tokenfile import read_token_blocks, write_token_blocks

SHARDS = 8


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def pack_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of 1,024 tokens that keep the sources' proportions."""
    return pack_documents(documents(spark, folder), with_ids=False)


def shard_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard of eight, its slot there, and its shard once there are nine."""
    text = F.col("text")
    rows = documents(spark, folder).select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        utf8_crc32(text).alias("text_crc32"), F.lit("key").alias("law"))
    return assign_shards(rows, ["doc_id"], [1.0] * SHARDS).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to the compressed format and list what reading it gives."""

    @F.arrow_udf("struct<n: bigint, crc: bigint>")
    def digest(tokens: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in tokens:
            data = [t.as_buffer() for t in column]
            yield pa.StructArray.from_arrays(
                [pa.array([len(d) // 4 for d in data], pa.int64()), pa.array([zlib.crc32(d) for d in data], pa.int64())],
                ["n", "crc"])

    read = read_token_blocks(*write_token_blocks(documents(spark, folder)))
    read = read.select("id", "start", digest("tokens").alias("d"))
    return read.select(F.col("id").alias("doc_id"), "start", F.col("d.n").alias("n_tokens"), F.col("d.crc").alias("ids_crc32"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names or quotes."""
    return scan_licenses(documents(spark, folder)).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """What each document repeats, and whether it is fit to keep."""
    return flag_repetition(documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "repeated_words", "longest_repeat")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a shingle similarity of 0.85 or more."""
    return near_duplicates(documents(spark, folder), percent=85)


def with_mixture_columns(docs: DataFrame) -> DataFrame:
    """Add the ``topic`` and the ``tokens`` that mixing goes by.

    Tokens are estimated as a quarter of the UTF-8 bytes, which works for scripts without blanks
    too, and one for the text's end.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.withColumns({"topic": topic_of(text), "tokens": (F.ceil(F.octet_length(text) / 4) + 1).cast("long")})


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Weights that even out sources, languages and topics, and the documents drawn by them."""
    docs = with_mixture_columns(documents(spark, folder)).select("doc_id", "source", "lang", "topic", "tokens")
    return sample_mixture(docs)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents, by their id, that language models don't learn from."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language by a model that learned from the other three quarters."""
    docs = documents(spark, folder)
    out = held_out(F.col("doc_id"))
    model = train_language_model(docs.where(~out))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", out.alias("held_out"), "lang_pred", "score", "accepted")


def without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines whose template many documents share."""
    return drop_recurring_lines(documents(spark, folder).select("doc_id", "text"))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of edited versions, with their likeness."""
    return fingerprint_with_edits(documents(spark, folder))


def ranked_benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item's words best, to find leaked test questions."""
    return search(build_index(documents(spark, folder)), spark.read.parquet(f"{folder}/benchmark.parquet"))


def manifest_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Prove each document's membership in the dataset's manifest.

    A third of the documents, chosen by id, are checked with their text in lower case, to show
    that the proofs notice a changed text.
    """
    docs = documents(spark, folder)
    own, text = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")], F.col("text")
    leaf = row_digest(*own, text)
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    now = F.when(altered, row_digest(*own, ascii_lower(text))).otherwise(leaf)
    manifest = build_manifest(docs.select("doc_id", "lang", leaf.alias("leaf"), now.alias("now")), "lang", "doc_id")
    root = F.lit(manifest.root).cast("string")
    return prove(manifest).select(
        "doc_id", "leaf", "subroot", root.alias("root"), proof_digest(F.col("proof")).alias("proof_sha256"),
        folded(F.col("now"), F.col("proof")).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def similar_text_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.9 or more on three-word shingles."""
    return similarity_groups(documents(spark, folder))
