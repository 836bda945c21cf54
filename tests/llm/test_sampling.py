import pyarrow as pa

from spendloom.llm.sampling import sampling_hash, sample_diverse_texts
from tests.llm.corpus import (
    generate_duplicate_rows,
    generate_text,
    collect_records,
    table,
)


def collect_sample_counts(spark, rows, size):
    docs_df = table(spark, rows, label=pa.string(), text=pa.string())
    sample_df = sample_diverse_texts(
        docs_df, docs_df.select("label", sampling_hash()).distinct(), size
    )
    return {
        (row["label"], row["text"].decode()): row["copies"]
        for row in collect_records(sample_df)
    }


def test_large_duplicate_clusters_are_sampled_once_without_affecting_other_labels(
    cramped_spark,
):
    large_cluster_text = generate_text("large", 30)
    small_cluster_text = generate_text("small", 30)
    unique_rows = [("a", generate_text(n, 30)) for n in range(35)]
    duplicate_rows = [
        ("a", text)
        for text in (
            *generate_duplicate_rows(large_cluster_text, 3_000),
            *generate_duplicate_rows(small_cluster_text, 80),
        )
    ]
    other_label_rows = [("b", large_cluster_text), ("b", f"{large_cluster_text} 1")]
    sample = collect_sample_counts(
        cramped_spark, [*unique_rows, *duplicate_rows, *other_label_rows], size=40
    )
    assert (
        sample.items()
        >= {
            **dict.fromkeys(unique_rows, 1),
            **dict.fromkeys(other_label_rows, 2),
        }.items()
    )
    assert len(sample) == len(unique_rows) + len(other_label_rows) + len(
        [large_cluster_text, small_cluster_text, None]
    )


def test_sample_is_bounded_and_independent_of_order_and_duplicates(spark):
    rows = [("ab"[n % 2], generate_text(n, 10)) for n in range(1_000)]
    sample = collect_sample_counts(spark, rows, size=20)
    assert (
        len(sample) == 40
        and collect_sample_counts(spark, rows[::-1] + rows[:300] * 5, size=20) == sample
    )
