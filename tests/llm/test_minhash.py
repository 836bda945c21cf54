from collections import Counter
from itertools import combinations

from spendloom.llm.minhash import cluster_near_duplicates, compute_signature
from tests.llm.corpus import find_connected_components, generate_text


def test_clusters_match_exact_jaccard_similarity():
    footer = generate_text("footer", 400)
    texts = [
        f"{generate_text(n % 8, 1_200)} {generate_text(f'edit {n}', 60)} {footer}"
        for n in range(30)
    ]
    texts += [
        f"{generate_text(0, 1_200)} {generate_text('ending', 5_000)}",
        "",
        "one",
        "one two",
        "one two",
    ]
    texts += [generate_text(f"chant {n}", 30) + " ka" * 2_000 for n in range(3)]
    tokenized_texts = [text.split() for text in texts]
    shingles = [
        Counter([*zip(words, words[1:], words[2:])] or [tuple(words)])
        for words in tokenized_texts
    ]
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if 2 * (shingles[a] & shingles[b]).total()
        >= (shingles[a] | shingles[b]).total()
    ]
    cluster_ids = cluster_near_duplicates(
        [compute_signature(words) for words in tokenized_texts]
    ).tolist()
    assert find_connected_components(
        range(len(texts)), enumerate(cluster_ids)
    ) == find_connected_components(range(len(texts)), similar_pairs)


def test_empty_input_returns_no_clusters():
    assert cluster_near_duplicates([]).size == 0
