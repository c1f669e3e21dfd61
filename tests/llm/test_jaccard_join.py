import random
import string
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    create_docs_df,
    generate_random_words,
    load_sample_texts,
    split_words,
)
from tests.support import create_df, get_sample_data_dir, collect_sorted_tuples
from wayfare.llm import queries
from wayfare.llm.components import connected_components
from wayfare.llm.count_tree import CountTree, count_vector, is_similar
from wayfare.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_components,
    find_similar_pairs,
)
from wayfare.llm.shingles import JaccardSimilarity
from wayfare.scratch import Steps

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
EDGE_CASE_ROWS = [
    *[
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "two\tWORDS "),
        (5, "two\tWORDS "),
    ],
    *[(6, "É"), (7, "é"), (7, "é"), (None, "two words")],
]


def brute_force_components(rows, width, percent):
    shingles = {}
    for doc_id, text in rows:
        words = tuple(split_words(text.translate(ASCII_LOWER)))
        shingles[doc_id] = {
            words[i : i + width] for i in range(max(len(words) - width, 0) + 1)
        }
    roots = {doc_id: doc_id for doc_id in shingles}
    for (a, shingles_a), (b, shingles_b) in combinations(shingles.items(), 2):
        min_size, max_size = sorted((len(shingles_a), len(shingles_b)))
        if roots[a] != roots[b] and 100 * min_size >= percent * max_size:
            overlap = len(shingles_a & shingles_b)
            if 100 * overlap >= percent * (min_size + max_size - overlap):
                new_root, old_root = sorted((roots[a], roots[b]))
                roots = {
                    n: new_root if root == old_root else root
                    for n, root in roots.items()
                }
    return sorted(
        (doc_id, len(shingles[doc_id]), root) for doc_id, root in roots.items()
    )


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = generate_random_words(rng, rng.randrange(3), vocabulary=30)
    return words


def test_query_matches_brute_force(spark):
    result = queries.near_copy_components(spark, get_sample_data_dir("sf0.01"))
    assert collect_sorted_tuples(result) == brute_force_components(
        load_sample_texts(), 3, 90
    )


@pytest.mark.parametrize(
    ("width", "percent", "page"), [(3, 90, 8), (5, 80, 30), (1, 60, 16)]
)
def test_near_threshold_clusters_across_pages_match_brute_force(
    spark, width, percent, page
):
    rng, texts = random.Random(width), []
    for length, cluster_size, max_edits in ((120, 150, 5), (60, 60, 3), (9000, 4, 200)):
        base = generate_random_words(rng, length)
        texts += [
            apply_random_edits(rng, base, rng.randint(0, max_edits))
            for _ in range(cluster_size)
        ]
    texts.append(generate_random_words(rng, 100))
    for _ in range(60):
        texts.append(apply_random_edits(rng, texts[-1], rng.randint(1, 2)))
    boilerplate = generate_random_words(rng, 50)
    texts += [
        boilerplate + generate_random_words(rng, rng.randrange(12)) for _ in range(60)
    ]
    texts += [
        generate_random_words(rng, rng.randint(1, 30), vocabulary=2) for _ in range(80)
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))
    components = find_similar_components(
        create_docs_df(spark, rows), JaccardSimilarity(width, percent), page
    )
    assert collect_sorted_tuples(components) == brute_force_components(
        rows, width, percent
    )


def test_components_handle_edge_cases_and_exact_threshold(spark):
    threshold_rows = [
        (n, " ".join("abcdefghijkl"[:size])) for n, size in enumerate((12, 11, 9), 10)
    ]
    components = find_similar_components(
        create_docs_df(spark, EDGE_CASE_ROWS + threshold_rows), JaccardSimilarity(3, 90)
    )
    assert collect_sorted_tuples(components) == [
        *[
            (None, 1, None),
            (1, 0, 1),
            (2, 0, 2),
            (3, 0, 3),
            (4, 1, 4),
            (5, 1, 4),
            (5, 1, 4),
        ],
        *[(6, 1, 6), (7, 1, 7), (7, 1, 7), (10, 10, 10), (11, 9, 10), (12, 7, 12)],
    ]


def test_lists_each_similar_pair_of_distinct_sets_once(spark):
    rng = random.Random(0)
    bases = [generate_random_words(rng, 30) for _ in range(3)]
    sets = [
        frozenset(apply_random_edits(rng, rng.choice(bases), rng.randrange(6)))
        for _ in range(120)
    ]
    representative_ids = [sets.index(word_set) for word_set in sets]
    similarities = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sorted(set(representative_ids)), 2)
    }
    pairs, members = find_similar_pairs(
        create_docs_df(spark, enumerate(map(" ".join, sets))), JaccardSimilarity(1), 8
    )
    assert collect_sorted_tuples(members) == list(enumerate(representative_ids))
    assert collect_sorted_tuples(pairs) == [
        (*ids, float(j)) for ids, j in similarities.items() if j >= Fraction(4, 5)
    ]


def test_link_counts_include_own_and_neighbor_duplicates(spark):
    texts = [
        *["a b c d e"] * 3,
        *["a b c d e f"] * 2,
        "a b c d e f g",
        "x y",
        "x y",
        "z",
        "",
    ]
    link_counts = find_similar_pairs(
        create_docs_df(spark, enumerate(texts)), JaccardSimilarity(1)
    ).link_counts()
    assert collect_sorted_tuples(link_counts, "doc_id", "n_links") == list(
        enumerate([4, 4, 4, 5, 5, 2, 1, 1, 0])
    )


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    deduped_df = drop_near_duplicates(create_docs_df(spark, EDGE_CASE_ROWS))
    assert collect_sorted_tuples(deduped_df, "doc_id", "size") == [
        (n, "mine") for n in (None, 1, 2, 3, 4, 6, 7)
    ]


def test_count_tree_search_matches_linear_scan():
    rng = np.random.default_rng(0)
    threshold = Fraction(1, 2)
    token_sets = [
        rng.choice(600, rng.integers(1, 500), replace=False) for _ in range(700)
    ]
    points = np.array([count_vector(tokens.astype(np.uint64)) for tokens in token_sets])
    tree = CountTree(points)
    for point in points[:40]:
        overlap_bounds = np.minimum(points, point).sum(axis=1)
        is_candidate = is_similar(
            overlap_bounds, point.sum(), points.sum(axis=1), threshold
        )
        assert sorted(tree.search(point, threshold)) == list(
            np.flatnonzero(is_candidate)
        )


def test_connected_components_labels_long_chain_with_smallest_node(spark):
    nodes = random.Random(0).sample(range(64), 64)
    edges = create_df(
        spark, [*zip(nodes, nodes[1:]), (70, 71), (80, 80)], "a long, b long"
    )
    with Steps(spark) as steps:
        components = collect_sorted_tuples(connected_components(edges, steps))
    assert components == [*((node, 0) for node in range(1, 64)), (71, 70)]
