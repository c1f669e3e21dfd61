"""Data skew tests: no single task should read all the rows for a hot key.

Exact duplicates, near-duplicates and a single source each account for a third of the rows.
"""

import math
import random

import pytest

from tests.llm.corpus import generate_random_words
from tests.support import create_df
from wayfare.llm.exact_dedup import drop_exact_duplicates, find_duplicates
from wayfare.llm.jaccard_join import find_similar_components
from wayfare.llm.mixing import mix_sources
from wayfare.llm.queries import cycling_weights
from wayfare.llm.shingles import JaccardSimilarity
from wayfare.llm.substring_dedup import remove_duplicate_substrings

ROWS_PER_GROUP = 3000


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(0)
    duplicate_words = generate_random_words(rng, 25)
    base_words = generate_random_words(rng, 120)

    def make_near_duplicate(doc_id):
        edit_positions = rng.sample(range(len(base_words)), 2 if doc_id > 1 else 0)
        return [
            f"v{doc_id}" if i in edit_positions else word
            for i, word in enumerate(base_words)
        ]

    texts = [
        " ".join((duplicate_words, make_near_duplicate(n), [f"own{n}"])[n % 3])
        for n in range(3 * ROWS_PER_GROUP)
    ]
    rows = [(n, text, f"s{n % 30 if n % 3 else 0}") for n, text in enumerate(texts)]
    docs_path = str(tmp_path_factory.mktemp("hot") / "documents")
    docs = create_df(spark, rows, "doc_id long, text string, source string")
    docs.repartition(8).write.parquet(docs_path)
    return docs_path


@pytest.fixture
def docs(large, folder):
    # AQE detects and splits skewed partitions by byte size, and these few identical rows
    # compress to almost nothing.
    large.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100")
    large.conf.set("spark.sql.shuffle.partitions", "64")
    return large.read.parquet(folder)


def test_exact_dedup_avoids_skew_on_large_duplicate_group(docs, rows_per_task):
    assert (
        find_duplicates(docs).filter("kept").count()
        == drop_exact_duplicates(docs).count()
        == 2 * ROWS_PER_GROUP + 1
    )
    assert max(rows_per_task()) < ROWS_PER_GROUP / 2


def test_substring_dedup_avoids_skew_on_frequent_substring(docs, rows_per_task):
    deduped_df = remove_duplicate_substrings(docs.filter("doc_id % 3 != 1"))
    assert deduped_df.filter("n_removed = 25").count() == ROWS_PER_GROUP - 1
    assert max(rows_per_task()) < ROWS_PER_GROUP / 2


def test_mixing_avoids_skew_on_hot_source(docs, rows_per_task):
    assert mix_sources(docs, cycling_weights).pieces.toArrow().num_rows > ROWS_PER_GROUP
    assert max(rows_per_task()) < ROWS_PER_GROUP / 2


def test_near_duplicate_cluster_avoids_all_pairs_shuffle(large, folder, rows_per_task):
    components = find_similar_components(
        large.read.parquet(folder), JaccardSimilarity(3, 90), page_documents=32
    )
    assert components.filter("component_id = 1").count() == ROWS_PER_GROUP
    assert sum(rows_per_task()) < math.comb(ROWS_PER_GROUP, 2) / 10
