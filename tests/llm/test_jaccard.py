import random
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from spokeline.llm import jaccard
from spokeline.llm.components import find_component_roots
from spokeline.llm.jaccard import (
    JoinSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from spokeline.plans.joins import BROADCAST_LIMIT_SETTING
from spokeline.sources.tables import create_inline_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents_df,
    sort_rows,
    generate_text,
    words,
)


def reference_clusters(texts, shingle_size, threshold):
    """Cluster texts by computing the Jaccard similarity of every pair."""
    shingle_sets = []
    for tokens in (words(ascii_lower(text)) for text in texts):
        shingle_sets.append(
            {
                tuple(tokens[i : i + shingle_size])
                for i in range(max(len(tokens) - shingle_size + 1, 1))
            }
            - {()}
        )
    component_ids, n_links, min_similarity = (
        list(range(len(texts))),
        [0] * len(texts),
        Fraction(str(threshold)),
    )
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and overlap >= min_similarity * (len(left) + len(right) - overlap):
            n_links[i] += 1
            n_links[j] += 1
            min_id, max_id = sorted([component_ids[i], component_ids[j]])
            component_ids = [
                min_id if label == max_id else label for label in component_ids
            ]
    return list(zip(range(len(texts)), map(len, shingle_sets), component_ids, n_links))


def make_corpus():
    """Generate groups of edited copies above and below any threshold, plus short texts with few distinct words."""
    rng, texts = random.Random(9), []
    for group_id, (n_words, n_copies) in enumerate(
        [(120, 100), (400, 20), (12, 20), *[(60, 4)] * 15]
    ):
        versions = [words(generate_text(group_id, n_words))]
        for _ in range(n_copies):
            edited = list(rng.choice(versions[:1] * 5 + versions[-5:]))
            for _ in range(rng.randint(0, 3)):
                position = rng.randrange(len(edited))
                edited[position : position + rng.randint(0, 1)] = rng.choice(
                    [[], ["new"], [str(rng.random())]]
                )
            versions.append(edited)
        texts += map(" ".join, versions)
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 25))) for _ in range(60)]
    texts += [*EDGE_CASE_TEXTS * 2, "Two Words", "two\nwords", "É", "é"]
    texts += [" ".join(map(str, range(n))) for n in (8, 9, 11, 12)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("settings", "limit"),
    [
        (JoinSettings(3, 0.9), 64 << 20),
        (JoinSettings(5, 0.8, block_documents=8), 0),
        (JoinSettings(2, 0.5, max_matches=3, block_shingles=500), 64 << 20),
    ],
)
def test_clusters_and_link_counts_match_brute_force(spark, configure, settings, limit):
    configure({BROADCAST_LIMIT_SETTING: limit})
    texts = make_corpus()
    actual = cluster_near_duplicates(
        make_documents_df(spark, enumerate(texts)), settings
    ).collect()
    assert sorted(map(tuple, actual)) == reference_clusters(texts, *settings[:2])


def test_clusters_without_link_counts_match_brute_force(spark):
    texts = make_corpus()
    settings = JoinSettings(5, 0.8, block_documents=6)
    actual = cluster_near_duplicates(
        make_documents_df(spark, enumerate(texts)), settings, count_links=False
    ).collect()
    assert sorted(map(tuple, actual)) == [
        row[:3] for row in reference_clusters(texts, *settings[:2])
    ]


def test_large_cluster_is_complete_with_few_comparisons(spark, monkeypatch):
    base_text = generate_text("crowd", 104)
    n_copies = 1500
    candidate_counts = []
    # The second-to-last text meets the threshold only with the first; the last text matches none.
    texts = [
        base_text,
        *(f"{base_text} own{n}" for n in range(n_copies)),
        f"{generate_text(1, 25)} {base_text}",
        f"{generate_text(2, 26)} {base_text}",
    ]
    original_compare = jaccard._compare_blocks

    def spy_compare_blocks(candidates, settings):
        candidate_counts.append(candidates.selectExpr("explode(partners)").count())
        return original_compare(candidates, settings)

    monkeypatch.setattr(jaccard, "_compare_blocks", spy_compare_blocks)
    documents_df = make_documents_df(spark, enumerate(texts))
    actual = cluster_near_duplicates(
        documents_df, JoinSettings(block_documents=16), count_links=False
    ).collect()
    assert [row.component_id for row in sorted(actual)] == [0] * (n_copies + 2) + [
        n_copies + 2
    ]
    assert sum(candidate_counts) < 5 * n_copies


def test_keeps_first_document_of_each_cluster(spark):
    long_text = generate_text("long", 200_000)
    text_a = generate_text(1, 50)
    text_b = generate_text(2, 50)
    same_prefix_text = long_text[: len(long_text) // 2] + generate_text("rest", 100_000)
    expected_rows = [
        (1, text_a),
        (1, text_a),
        (None, text_a),
        (4, long_text),
        (5, same_prefix_text),
        (7, None),
        (8, None),
    ]
    duplicate_rows = [
        (2, text_a),
        (2, text_b),
        (3, text_b),
        (6, f"Preface. {long_text}"),
    ]
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, expected_rows + duplicate_rows)
    )
    assert sort_rows(deduplicated_df.collect()) == sort_rows(
        make_documents_df(spark, expected_rows).collect()
    )


def test_connected_components_of_long_chain_and_star_graph(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [*pairwise(chain), *((999, leaf) for leaf in range(100, 300)), (500, 500)]
    roots = find_component_roots(
        create_inline_table(spark, edges, "a bigint, b bigint")
    ).collect()
    assert sorted(roots) == [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in [*range(101, 300), 999]
    ]


@pytest.mark.parametrize("count_links", [True, False])
def test_empty_input(spark, count_links):
    assert (
        cluster_near_duplicates(
            make_documents_df(spark, []), count_links=count_links
        ).collect()
        == []
    )
