"""From raw documents to packed training sequences.

Each stage takes (spark, docs, root), where root is the folder of input tables,
and returns a DataFrame. It is written as Parquet and read again for the next.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import mixing, packing, quality_rules, secrets, simhash
from tarmac.llm.common import free_name, read_table, stored


def good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    trusted = quality_rules.trusted_documents(read_table(spark, root, "labels"))
    verdict = free_name(docs, "quality")
    return quality_rules.quality_verdicts(docs, trusted, into=verdict).where(F.col(verdict)["kept"]).drop(verdict)


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of every group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def no_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Masks secrets inside the texts."""
    return secrets.mask_secrets(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def target_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeats or leaves out documents until the languages have their target shares of the words."""
    return mixing.mix(docs, mixing.reviewed_languages(spark, root), mixing.LANGUAGE_SHARES)


def sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Assigns every piece of every document to a training sequence."""
    return packing.pack(docs, packing.vocabulary_path())


STAGES = [
    ("quality rules", good_text),
    ("near duplicates", one_of_each),
    ("secrets", no_secrets),
    ("source mix", target_mix),
    ("packing", sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table; returns where every piece of text ends up."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
