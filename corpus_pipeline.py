"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, from Parquet files in the shared work
folder, so a lost executor or a restart costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envseries.llm.language import fit_language, keep_identified
from envseries.llm.mixing import mix
from envseries.llm.near_text import without_near_duplicates
from envseries.llm.packing import pack_texts
from envseries.llm.private import sanitise
from envseries.llm.tables import stored
from envseries.llm.tokens import default_tokenizer
from envseries.session import read_table


def name_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop texts without letters, and name the language where it is missing."""
    return keep_identified(docs, fit_language(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def remove_private_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace personal data, and terms that give it away, in the texts."""
    clean = sanitise(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeat and thin documents so that each source has its share of the words."""
    return mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Place every document's tokens in training sequences, beside its language and source."""
    return pack_texts(docs, default_tokenizer(), ("lang", "source"))


STAGES = [
    ("language", name_languages),
    ("near_duplicates", drop_near_duplicates),
    ("private_data", remove_private_data),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last one's result."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), name)
    return docs
