"""From raw documents to packed training sequences, one written stage after the other.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmart.llm.common import staged
from roadmart.llm.jobs import documents, with_mixture_columns
from roadmart.llm.language import identify_languages, train_language_model
from roadmart.llm.lines import drop_recurring_lines
from roadmart.llm.mixing import sample_mixture
from roadmart.llm.neardup import near_duplicates
from roadmart.llm.packing import pack_documents


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter and those whose language the model can't tell."""
    model = train_language_model(docs)
    return identify_languages(docs, model).where("accepted").select(*docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that many documents share, and documents that consist of nothing else."""
    rest = drop_recurring_lines(docs)
    rest = rest.where((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        rest = rest.withColumn(
            "n_chars", F.when(F.col("n_dropped") > 0, F.char_length("text").cast(kind)).otherwise(F.col("n_chars")))
    return rest.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Rows that agree in id and text are one document and stay once. Rows without an id are told
    apart by their texts, and stay only if no document with an id is like them.
    """
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text"))
    rows = docs.withColumn("_row", key)
    kept = near_duplicates(rows, "_row").where("kept").select("_row")
    return rows.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Even out sources, languages and topics a little, giving up a tenth of all tokens."""
    return sample_mixture(with_mixture_columns(docs), power=0.9, draw_share=0.9).where("selected").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sequences of 1,024 tokens, as pieces of documents with their token ids."""
    return pack_documents(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_boilerplate),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is written and read again."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
