"""Each operator applied to a whole table of a folder, as `(spark, folder) -> DataFrame`.

The operators return texts, spans and token ids; the reports here reduce those to
one short row per document, vector or piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoflow.llm.boilerplate import drop_boilerplate
from meteoflow.llm.decontaminate import find_contamination
from meteoflow.llm.embeddings import near_duplicate_vectors
from meteoflow.llm.language import identify_language, labelled_texts, train_language_model
from meteoflow.llm.minhash import near_duplicates
from meteoflow.llm.mixing import count_words, mix_documents, share_targets
from meteoflow.llm.packing import pack_documents
from meteoflow.llm.quality import labelled_sample as quality_sample
from meteoflow.llm.quality import score_quality, train_quality
from meteoflow.llm.substrings import find_repeated_strings, remaining_bytes
from meteoflow.llm.toxicity import labelled_sample as toxicity_sample
from meteoflow.llm.toxicity import score_toxicity, train_toxicity
from meteoflow.sources.scratch import materialize

#: Tags within a line of text; all others end a line.
INLINE = "a|abbr|acronym|b|bdi|bdo|big|cite|code|data|del|dfn|em|font|i|img|ins|kbd|label|mark|q|s|samp|small|span|strike|strong|sub|sup|time|tt|u|var|wbr"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in a phrase of ten benchmark words, and of which items."""
    found = find_contamination(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"), into="c")
    return found.select(
        "doc_id",
        "c.n_words",
        "c.n_hit",
        F.size("c.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("c.items", ","), 256).alias("items_sha256"),
        (F.col("c.n_hit") > 0).alias("contaminated"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2,048 tokens, with a checksum of its ids."""
    pieces = pack_documents(_table(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = _held_out(4, 2)
    model = train_language_model(*labelled_texts(docs.where(~held_out), id="doc_id", text="text", language="lang"))
    found = identify_language(docs.select("doc_id", "text"), model, into="found")
    return found.select("doc_id", held_out.alias("held_out"), F.col("found.language").alias("lang_pred"), "found.score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is toxic, learned from the labels of two thirds of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = _held_out(3, 1)
    labels = _table(spark, folder, "labels").where(~held_out)
    model = train_toxicity(*toxicity_sample(docs, labels, id="doc_id", text="text", label="toxic"))
    scored = score_toxicity(docs, model, into="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is of good quality, learned from the labels of two thirds of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = _held_out(3, 1)
    labels = _table(spark, folder, "labels").where(~held_out)
    model = train_quality(quality_sample(docs, labels, id="doc_id", text="text", label="quality"))
    scored = score_quality(docs, model, into="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles."""
    return near_duplicates(_table(spark, folder, "documents"), percent=85)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors with a cosine of at least 0.9."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"))


def pages_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of each page, a line for each block, without its host's frequent lines."""
    hidden = r"(?is)<(?:!--.*?-->|(script|style|title)\b.*?</\1\s*>)"
    # Possessive, as tags need no second try: the time is linear, however many follow each other.
    shown = F.regexp_replace(F.regexp_replace("html", hidden, ""), rf"(?i)</?(?:{INLINE})(?=[\s/>])[^>]*+>", "")
    blocks = F.regexp_replace(shown, r"(?:\s*+<[^>]*+>)++\s*+", "\n")
    pages = _table(spark, folder, "pages").select("page_id", F.lower(F.parse_url("url", F.lit("HOST"))).alias("host"), blocks.alias("text"))
    return drop_boilerplate(pages)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix of one and a half times all words.

    Sources in order weigh 5, 2, 1, 5, ... and give no more than twice what they have.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "source", count_words(F.col("text")).alias("size"))
    docs = materialize(docs, "document-sizes")
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.when(place % 3 == 0, 5).when(place % 3 == 1, 2).otherwise(1)
    targets = materialize(share_targets(sources.withColumn("weight", weight), size="source_size", share=1.5, limit=2), "source-targets")
    mixed = mix_documents(docs, {"source": targets}, limit=2).withColumnRenamed("source", "_source")
    return mixed.join(targets, F.col("_source").eqNullSafe(F.col("source"))).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats 50 bytes or more of an earlier one, with a checksum of the rest."""
    found = find_repeated_strings(_table(spark, folder, "documents").select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    removed = F.aggregate("repeated", F.lit(0).cast("long"), lambda total, span: total + span.stop - span.start)
    return found.select(
        "doc_id",
        size.alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("repeated").cast("long").alias("n_spans"),
        F.sha2(remaining_bytes("text", "repeated"), 256).alias("kept_sha256"),
    )
