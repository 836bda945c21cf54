"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
stages but the last return the columns of ``documents`` plus any extra columns, regardless of name.
No stage truncates long texts, and every stage returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from spendloom.llm import languages, packing, queries, simhash, substrings, toxicity
from spendloom.session import build_session, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a lexicon trained on ``labels``.

    Null and empty texts are kept. Documents that score exactly at the threshold are dropped, and
    duplicate rows are treated identically.
    """
    lexicon = toxicity.train_lexicon(docs, queries.read_training_labels(spark, sf_dir))
    return toxicity.drop_toxic(docs, lexicon)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that cannot be identified as one of the corpus languages.

    Texts that are null, empty or contain no letters are dropped. Rows with a null ``lang`` are
    excluded from training but still classified. A tie between languages does not by itself drop a
    document, and duplicate rows are treated identically.
    """
    return languages.filter_by_language(docs, languages.train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of near-duplicates.

    Null and empty texts are duplicates of each other. If rows tie on the smallest id, one is kept.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 13 or more words that also appear in an earlier document.

    All rows are kept, even if their text becomes empty. Null and empty texts and rows with a null
    id are unchanged, and rows that share an id are not deduplicated against each other.
    """
    return substrings.drop_repeated_passages(docs, window_words=13).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents, pack their pieces into 2,048-token sequences and add checksums.

    A null or empty text becomes a single end-of-document token. All rows are packed, including
    duplicates and rows with a null id. Pieces of equal length are ordered by doc_id.
    """
    tokenizer_path = queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER_FILE)
    pieces_df = packing.pack_documents(
        docs, tokenizer_path, queries.END_OF_DOCUMENT, capacity=2048
    )
    return pieces_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = queries.read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the padded sequences")
    parser.add_argument(
        "--pad-id", type=int, default=0, help="the id that fills up a sequence"
    )
    args = parser.parse_args()
    pieces_df = run(build_session(), args.data)
    packing.build_padded_sequences(pieces_df, args.pad_id).write.parquet(args.output)


if __name__ == "__main__":
    main()
