"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are written to shared storage and read back,
so losing an executor never forces more than one stage to be recomputed. Only the latest stage's output
is retained.

Every stage processes texts of any length without truncation and returns an empty result for empty input.
All stages except the last preserve their input columns, regardless of column names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplycast.llm.batches import limit_arrow_batch_size
from supplycast.llm.jobs import PACKING_TOKENIZER
from supplycast.llm.language import fit_language_filter, filter_by_language
from supplycast.llm.packing import pack_in_place, tokenize_into_pieces
from supplycast.llm.secret_scan import redact_secrets
from supplycast.llm.simhash import drop_near_duplicates
from supplycast.llm.tables import held_out, read_corpus_table
from supplycast.llm.tokenizer_files import tokenizer_path
from supplycast.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity
from supplycast.sources.storage import Storage, new_staging_path, stages_for_one_step


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Filter documents to ``languages``, defaulting to all languages learned from the ``lang`` column.

    A text is dropped if it is null, has no letters, or fits its closest language less than half as well as
    a typical held-out text. If the model learns no languages, every text containing a letter is kept.
    """
    limit_arrow_batch_size(spark)
    model = fit_language_filter(docs.filter(~held_out()))
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return filter_by_language(
        docs, model, docs.filter(held_out() & F.col("lang").isNotNull()), languages
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table in ``sf_dir``.

    Null and empty texts are kept, and duplicate rows are treated alike. With no toxic labels, all rows are kept.
    """
    limit_arrow_batch_size(spark)
    model = fit_toxicity(
        docs, read_corpus_table(spark, sf_dir, "labels").filter(~held_out())
    )
    return docs.filter(score_toxicity(spark, model, "text") < THRESHOLD)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group.

    Null, empty and blank texts count as duplicates of each other. Identical rows are reduced to one.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a redaction marker and update ``n_chars`` for modified texts.

    Requires the ``source`` column, which identifies a document's owner. All rows are kept, including
    duplicates. Null and empty texts are unchanged.
    """
    return redact_secrets(docs, length="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids, their checksum and its position in a sequence.

    Token ids are not shuffled here; ``supplycast.llm.packing.assemble_sequences`` shuffles them once, by sequence.
    A null or empty text yields one chunk containing only the end token. Duplicate rows and rows without an id
    are all packed. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    limit_arrow_batch_size(spark)
    chunks_df = tokenize_into_pieces(docs, tokenizer_path(PACKING_TOKENIZER))
    packed_df = pack_in_place(chunks_df.withColumn("ids_crc32", F.crc32("ids")))
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_of_each),
    ("secret_scan", remove_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input produces an empty result."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    storage = Storage(spark)
    output_path = None
    for name, stage in STAGES:
        previous_path = output_path
        output_path = new_staging_path(spark, name)
        with stages_for_one_step(spark):
            stage(spark, docs, sf_dir).write.parquet(output_path)
        storage.discard_at_exit(output_path)
        if previous_path:
            storage.discard(previous_path)
        docs = spark.read.parquet(output_path)
    return docs
