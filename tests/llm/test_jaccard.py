"""Test that the Jaccard similarity join matches a brute-force all-pairs comparison exactly."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from scorekit.llm.components import connected_components
from scorekit.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from scorekit.sources.tables import create_dataframe
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    generate_text,
    split,
    words,
)


def shingles(text, width):
    tokens = split((text or "").encode().lower().decode())
    starts = range(max(len(tokens) - width + 1, 1) if tokens else 0)
    return frozenset(tuple(tokens[start : start + width]) for start in starts)


def all_links(shingle_sets, threshold):
    min_jaccard = Fraction(str(threshold))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if min(len(left), len(right)) * 2 >= max(len(left), len(right)) * threshold:
            overlap = len(left & right)
            if (
                overlap
                and (jaccard := Fraction(overlap, len(left | right))) >= min_jaccard
            ):
                yield i, j, jaccard


def cluster_brute_force(rows, width, threshold):
    shingle_sets = [shingles(text, width) for _, text in rows]
    groups = list(range(len(rows)))
    for i, j, _ in all_links(shingle_sets, threshold):
        if groups[i] != groups[j]:
            groups = [groups[i] if group == groups[j] else group for group in groups]
    for (doc_id, _), doc_shingles, group in zip(
        rows, shingle_sets, groups, strict=True
    ):
        ids = [
            row[0]
            for row, row_group in zip(rows, groups, strict=True)
            if row_group == group
        ]
        yield doc_id, len(doc_shingles), min(
            (i for i in ids if i is not None), default=None
        )


def generate_near_duplicates():
    """Generate edit chains that fall on both sides of the similarity thresholds and size bands."""
    rng = random.Random(2)
    texts = []
    for size in (2, 5, 9, 12, 18, 33, 35, 66, 70, 130, 260):
        variants = [words(size, size)]
        for _ in range(22):
            edited = list(rng.choice(variants))
            for _ in range(rng.randint(0, 1 + size // 50)):
                index = rng.choice([0, len(edited), rng.randint(0, len(edited))])
                edited[index : index + rng.randint(0, 2)] = words(
                    rng.random(), rng.randint(0, 2)
                )
            variants.append(edited)
        texts += [" ".join(variant) for variant in variants]
    texts += [
        "ONE",
        "ÜNÏ",
        "ünï",
        generate_text(7, 30_000),
        generate_text(7, 29_000) + " " + generate_text(8, 500),
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        *EDGE_CASE_DOCUMENTS,
        (None, generate_text(905, 79)),
        (3, generate_text(9, 50)),
    ]


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(3, 0.9),
        SimilarityConfig(5, 0.8, chunk_bytes=20_000, block_shingles=150),
        SimilarityConfig(1, 0.4, chunk_bytes=100_000),
        SimilarityConfig(2, 1.0),
    ],
)
def test_similar_groups_match_brute_force(spark, similarity):
    rows = generate_near_duplicates()
    expected = cluster_brute_force(rows, similarity.shingle_words, similarity.threshold)
    assert to_multiset(
        find_similar_groups(documents(spark, rows), similarity)
    ) == to_multiset(expected)


@pytest.mark.parametrize("block_shingles", [400, 2**18])
def test_finds_all_similar_pairs_of_distinct_sets(spark, block_shingles):
    texts = [text for _, text in generate_near_duplicates()]
    similarity = SimilarityConfig(3, 0.8, block_shingles=block_shingles)
    pairs_df, members_df = find_similar_pairs(
        documents(spark, enumerate(texts)), similarity
    )
    sets_by_id = {
        row.set_id: shingles(texts[row.doc_id], 3) for row in members_df.collect()
    }
    actual = [
        (frozenset([sets_by_id[a], sets_by_id[b]]), score)
        for a, b, score in pairs_df.collect()
    ]
    sets = list(sets_by_id.values())
    expected = [
        (frozenset([sets[i], sets[j]]), float(score))
        for i, j, score in all_links(sets, 0.8)
    ]
    assert len(expected) > 300
    assert to_multiset(actual) == to_multiset(expected)


def test_similarity_threshold_is_inclusive(spark):
    letters = "a b c d e f g h i j k l".split()
    rows = [
        (1, " ".join(letters)),
        (2, " ".join(letters[:-1])),
        (3, " ".join(letters[2:])),
    ]
    groups_df = find_similar_groups(documents(spark, rows), SimilarityConfig(3, 0.9))
    assert to_multiset(groups_df) == to_multiset([(1, 10, 1), (2, 9, 1), (3, 8, 3)])


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 200)
    duplicates = [(5, text), (3, text + " more"), (3, text + " more"), (None, text)]
    docs_df = documents(
        spark,
        [
            *duplicates,
            (6, generate_text(2, 200)),
            (7, None),
            (8, None),
            (None, "alone"),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(deduped_df.select("doc_id")) == to_multiset(
        [[3], [6], [7], [8], [None]]
    )


def test_empty_table(spark):
    assert find_similar_groups(documents(spark, [])).count() == 0


@pytest.mark.parametrize("links_per_task", [0, 50, 1000])
def test_connected_components_of_path_and_star_graphs(spark, links_per_task):
    edges = [(node, node + 1) for node in range(300)] + [
        (1000, n) for n in range(1000, 1300)
    ]
    edges_df = create_dataframe(spark, edges, "left long, right long")
    actual = connected_components(edges_df, links_per_task).collect()
    assert len(actual) == 601
    assert len({(row.node < 1000, row.component) for row in actual}) == 2
    assert len({row.component for row in actual}) == 2
