"""From raw documents to token ids, in five stages.

Each stage reads what the one before it wrote: texts that fail the quality rules go; of each
group of near copies one document stays; passages that an earlier document holds are cut;
sources are mixed to their target weights, whole documents at a time; what is left is encoded.
Every stage is written as Parquet under the session's checkpoint folder, so a lost executor
costs work of one stage only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcell.llm.jaccard_join import drop_similar
from smogcell.llm.piece_encoding import encode_pieces
from smogcell.llm.quality_ledger import drop_failing
from smogcell.llm.source_mixing import repeat_to_mix
from smogcell.llm.substring_dedup import remove_repeats
from smogcell.session import fresh_folder, table_path


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the web policy."""
    return drop_failing(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group that shares 0.8 or more of its five-word shingles."""
    return drop_similar(docs, percent=80, size=5)


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without passages of 50 words or more that an earlier document holds; emptied ones go."""
    cut = remove_repeats(docs).where("n_words > n_removed")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as a mix of their sources by weights 1, 2 and 3 takes them."""
    return repeat_to_mix(docs)


def encoding(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document and the bytes of its text that each stands for, by the 32k vocabulary in ``TOKENIZER_DIR``."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(docs, model).select("doc_id", "source", "ids", "spans", F.size("ids").alias("n_tokens"))


STAGES = [("quality", quality), ("near_duplicates", near_duplicates), ("repeated_passages", repeated_passages),
          ("mixing", mixing), ("encoding", encoding)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in a folder of tables."""
    docs, out = spark.read.parquet(table_path(folder, "documents")), fresh_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
