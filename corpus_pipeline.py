"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder), where the folder holds the tables `labels`
and `benchmark`, and returns the documents that go on, with the same columns. The
last one returns pieces of documents packed into sequences. `run` writes the result
of each stage once under the session's checkpoint folder and reads it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.llm.boilerplate import drop_boilerplate
from meteoflow.llm.decontaminate import remove_contamination
from meteoflow.llm.minhash import near_duplicates
from meteoflow.llm.packing import pack_documents
from meteoflow.llm.toxicity import labelled_sample, score_toxicity, train_toxicity
from meteoflow.sources.scratch import materialize


def _recounted(docs: DataFrame) -> DataFrame:
    """`n_chars` after a change of texts; NULL for a NULL text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a chance below 0.7 of being toxic, as learned from the labels."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = train_toxicity(*labelled_sample(docs, labels, id="doc_id", text="text", label="toxic"))
    return score_toxicity(docs, model, into="_toxicity").where("_toxicity < 0.7").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines that stand in over 5 % of their source's documents."""
    return _recounted(drop_boilerplate(docs, host="source"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group that shares 80 % of its five-word shingles.

    Documents without an id are kept; rows with the same id stay or go together.
    """
    found = near_duplicates(docs.where("doc_id is not null"))
    return docs.join(found.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def cut_benchmark_phrases(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the phrases of ten words that they share with a benchmark item."""
    return _recounted(remove_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of 2,048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", cut_benchmark_phrases),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's `documents`."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
