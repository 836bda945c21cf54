"""Queries that run the corpus operators on a data directory and return easily compared reports.

Texts and token ids are reduced to digests. Call the operators directly to get the full values.
"""

import os
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
)

from spendloom.errors import MissingInputError
from spendloom.llm import (
    bpe,
    collocations,
    embeddings,
    languages,
    licenses,
    packing,
    periodic,
    simhash,
    substrings,
    suffixes,
    toxicity,
    urls,
)
from spendloom.sources.tables import table_path

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

URL_RULES = (
    urls.UrlRule(urls.BLOCK, "net"),
    urls.UrlRule(urls.ALLOW, "example.net", "/en/"),
    urls.UrlRule(urls.BLOCK, "example.com", "/de/"),
    urls.UrlRule(urls.ALLOW, "org", "/fr/"),
)

# DuckDB SQL reference implementation of ``top_collocations``, used as a test oracle.
TOP_COLLOCATIONS_SQL = rf"""
WITH pieces AS (
    SELECT lang, row_number() OVER () AS number, regexp_extract_all(piece, '[^ \t]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang,
                 unnest(regexp_split_to_array(
                     translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '[.,;:!?\x0A-\x0D]'
                 )) AS piece
          FROM documents)
),
windows AS (
    SELECT lang, [word, lead(word, 1) OVER along, lead(word, 2) OVER along,
                  lead(word, 3) OVER along, lead(word, 4) OVER along] AS ahead
    FROM (SELECT lang, number, unnest(words) word, generate_subscripts(words, 1) place FROM pieces)
    WINDOW along AS (PARTITION BY number ORDER BY place)
),
counts AS MATERIALIZED (
    SELECT lang, k AS size, array_to_string(ahead[:k], ' ') AS phrase, count(*) AS a
    FROM (SELECT *, unnest(range(1, list_count(ahead) + 1)) AS k FROM windows)
    GROUP BY ALL HAVING a >= 100
),
cuts AS MATERIALIZED (
    SELECT *, array_to_string(words[:k], ' ') AS head, array_to_string(words[k + 1:], ' ') AS tail
    FROM (SELECT *, string_split(phrase, ' ') AS words, unnest(range(1, size)) AS k
          FROM counts c ANTI JOIN counts longer
            ON longer.lang = c.lang AND longer.a = c.a AND longer.size > c.size
           AND contains(' ' || longer.phrase || ' ', ' ' || c.phrase || ' '))
),
scored AS (
    SELECT c.lang, c.phrase, c.a, x.a AS l, y.a AS r, n,
           (1000 * c.a::HUGEINT * n // (x.a::HUGEINT * y.a))::BIGINT AS score
    FROM cuts c
    JOIN counts x ON x.lang = c.lang AND x.phrase = head
    JOIN counts y ON y.lang = c.lang AND y.phrase = tail
    JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY ALL) t ON t.lang = c.lang
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored QUALIFY rank <= 2000
"""


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to ``name`` in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise MissingInputError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(tokenizer_dir, name)


def held_out() -> Column:
    """Flag the 20% of doc_ids that are held out from training for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 5 == 0).alias("held_out")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").where(~held_out())


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count, with digests of its ids and decoded text."""
    vocabulary = bpe.Vocabulary.read(
        resolve_tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir)
    )
    ids = col("ids")
    id_bytes = bpe.concat_pieces(
        ids, [n.to_bytes(4, "little") for n in range(len(vocabulary.tokens))]
    )
    return bpe.encode(read_corpus_table(spark, data_dir), vocabulary).select(
        "doc_id",
        size(ids).cast("long").alias("n_tokens"),
        sha2(id_bytes, 256).alias("ids_sha256"),
        sha2(bpe.decode(ids, vocabulary), 256).alias("decoded_sha256"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document, with their match offsets."""
    return licenses.scan_licenses(read_corpus_table(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon fitted on the training labels."""
    documents = read_corpus_table(spark, data_dir)
    lexicon = toxicity.train_lexicon(documents, read_training_labels(spark, data_dir))
    return toxicity.score_toxicity(documents, lexicon).select(
        "doc_id", held_out(), "score", col("toxic").cast("int").alias("predicted")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, its group and whether it represents the group."""
    return embeddings.find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that duplicate an earlier passage, and hash the remaining text."""
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s\s+|[\t-\r]", " ")
    )
    return substrings.find_repeated_passages(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model fitted on the training split."""
    documents = read_corpus_table(spark, data_dir)
    model = languages.train_language_model(documents.where(~held_out()))
    return languages.identify_languages(documents, model).select(
        "doc_id", held_out(), col("language").alias("lang_pred"), "score", "family"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using ``URL_RULES`` and a model trained from them."""
    verdicts = urls.filter_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's checksum and its placement in 2,048-token sequences."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER_FILE, tokenizer_dir)
    pieces = packing.pack_documents(
        read_corpus_table(spark, data_dir), tokenizer_path, END_OF_DOCUMENT
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 highest-scoring collocations per language, with their underlying counts."""
    return collocations.find_collocations(read_corpus_table(spark, data_dir))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicated 400-byte substrings, and hash the remaining bytes."""
    return suffixes.find_repeated_bytes(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def periodic_run_report(documents: DataFrame) -> DataFrame:
    """Return each document's longest periodic run, with digests of all runs and the collapsed text.

    Ties on length are broken by earliest start, then smallest period.
    """
    run_lines_sql = "transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\\n')"
    longest_run_sql = (
        "get(runs, int(array_position(runs.length, array_max(runs.length))) - 1)"
    )
    return (
        periodic.find_periodic_runs(documents)
        .withColumn("longest", expr(longest_run_sql))
        .selectExpr(
            "doc_id",
            "bigint(size(runs)) AS n_runs",
            "longest.*",
            "1000 * longest.length div longest.period AS exponent_milli",
            f"sha2(array_join({run_lines_sql}, ''), 256) AS runs_sha256",
            "sha2(collapsed, 256) AS collapsed_sha256",
        )
    )
