"""Tests for the similarity searches against brute-force pairwise comparison."""

from __future__ import annotations

import itertools
import unicodedata
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
import regex

from hustings import schemas
from hustings.operators.neighbours import nearest_neighbours
from hustings.operators.similar_names import candidate_name_pairs, similar_names
from hustings.operators.similar_sets import similar_sets
from hustings.plans import audiences, creatives, funders
from hustings.plans.statements import statement
from tests.awkward_tables import generate_edge_case_tables
from tests.comparison import run_sql
from tests.rows import collect_sorted

ADS = generate_edge_case_tables(seed=1)[schemas.ADS]


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, start=1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def similar_pairs(sets: dict[int, set]) -> set[tuple]:
    pairs = itertools.combinations(sorted(sets), 2)
    scored_pairs = (
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a, b in pairs
    )
    return {pair for pair in scored_pairs if pair[2] >= 0.7}


def assert_nearest(actual: list[tuple], vectors: dict[str, np.ndarray], k: int) -> None:
    """Assert neighbours are distinct, exclude the query point and match its top-k scores in order."""
    for name, vector in vectors.items():
        exact_scores = {
            other: vector @ vectors[other] for other in vectors if other != name
        }
        rows = sorted(row[1:] for row in actual if row[0] == name)
        top_scores = sorted(exact_scores.values(), reverse=True)[:k]
        assert [rank for rank, _, _ in rows] == list(range(1, len(top_scores) + 1))
        assert len({other for _, other, _ in rows}) == len(top_scores)
        assert [exact_scores[other] for _, other, _ in rows] == pytest.approx(
            top_scores, abs=1e-9
        )
        assert [similarity for _, _, similarity in rows] == pytest.approx(
            top_scores, abs=1e-9
        )


@pytest.mark.parametrize("tile", [16, 512])
def test_similar_names_finds_all_pairs_within_edit_distance_two(spark, tile):
    rng = Random(7)

    def generate_names() -> set[str]:
        return {"".join(rng.choices("abé👉", k=rng.randrange(10))) for _ in range(250)}

    names = generate_names()
    known_names = generate_names()
    for name in ("".join(rng.choices("abcdefgh^$", k=size)) for size in range(10, 30)):
        replace_pos, insert_pos = sorted(rng.sample(range(len(name)), 2))
        known_names.add(name)
        names.add(
            f"{name[:replace_pos]}x{name[replace_pos + 1 : insert_pos]}y{name[insert_pos:]}"
        )
    distances = ((a, b, edit_distance(a, b)) for a in names for b in known_names)
    input_dfs = (
        spark.createDataFrame(zip(name_set), "name string")
        for name_set in (names, known_names)
    )
    actual = collect_sorted(similar_names(*input_dfs, tile))
    assert actual == sorted(pair for pair in distances if pair[2] <= 2)


def test_long_common_prefix_does_not_inflate_candidate_pairs(spark):
    rng = Random(7)
    prefix = (
        "Friends of the long and winding road that leads to the old polling station at "
    )
    datasets = [
        [
            (prefix + "".join(rng.choices("abcdefghijklmnop", k=12)),)
            for _ in range(1000)
        ]
        for _ in range(2)
    ]
    names, known_names = (
        spark.createDataFrame(rows, "name string") for rows in datasets
    )
    assert candidate_name_pairs(names, known_names).count() < 1000 * 1000 / 100


@pytest.mark.parametrize("tile", [3, 512])
def test_similar_sets_are_found_among_sets_that_share_boilerplate(spark, tile):
    rng = Random(8)

    def generate_elements(size: int) -> set[int]:
        return {rng.getrandbits(64) - 2**63 for _ in range(size)}

    boilerplate = generate_elements(30)
    large_set = generate_elements(9000)
    element_sets = [
        boilerplate | generate_elements(rng.randrange(16)) for _ in range(80)
    ]
    element_sets += [
        large_set,
        large_set | generate_elements(900),
        *[generate_elements(1)] * 2,
        *(generate_elements(20) for _ in range(20)),
    ]
    sets_by_id = dict(enumerate(element_sets))
    rows = [(set_id, list(elements)) for set_id, elements in sets_by_id.items()]
    input_df = spark.createDataFrame(rows, "id bigint, elements array<bigint>")
    assert collect_sorted(similar_sets(input_df, 0.7, tile)) == sorted(
        similar_pairs(sets_by_id)
    )


def test_reworded_creatives_ignore_case_digits_and_punctuation(spark, awkward_dir):
    first_id_by_body = {
        row["creative_body"]: row["id"] for row in reversed(ADS) if row["creative_body"]
    }
    tokens_by_ad = {
        ad_id: regex.findall(r"\p{L}+", body.lower())
        for body, ad_id in first_id_by_body.items()
    }
    shingles_by_ad = {
        ad_id: set(zip(tokens, tokens[1:], tokens[2:]))
        for ad_id, tokens in tokens_by_ad.items()
        if tokens[2:]
    }
    expected = similar_pairs(shingles_by_ad)
    assert expected
    assert (
        set(collect_sorted(creatives.reworded_creatives(spark, awkward_dir)))
        == expected
    )


def test_reworded_creatives_match_exact_sql_on_sample_data(spark, sample_dirs):
    data_dir = str(sample_dirs / "sf0.01")
    expected_pairs = run_sql(
        data_dir, statement("exact_reworded_creatives")
    ).to_pylist()
    actual = set(collect_sorted(creatives.reworded_creatives(spark, data_dir)))
    assert expected_pairs and actual == {
        tuple(pair.values()) for pair in expected_pairs
    }


def random_points(spark, size: int, equal: int) -> tuple:
    points = np.random.default_rng(9).dirichlet([0.4] * 6, size)
    points[:equal] = points[0]
    vectors = {f"p{n}": point / np.linalg.norm(point) for n, point in enumerate(points)}
    rows = [
        (name, (list(range(6)), vector.tolist())) for name, vector in vectors.items()
    ]
    sparse_vector_type = "struct<indices: array<int>, values: array<double>>"
    return vectors, spark.createDataFrame(
        rows, f"name string, vector {sparse_vector_type}"
    )


@pytest.mark.parametrize("size", [1, 4, 400])
def test_nearest_neighbours_are_exact_with_duplicate_points(spark, size):
    vectors, input_df = random_points(spark, size, equal=size // 3)
    actual = nearest_neighbours(input_df, 5, points_per_task=8)
    assert_nearest(
        collect_sorted(actual, "name", "rank", "neighbour", "similarity"), vectors, 5
    )


def test_nearest_neighbours_keep_high_recall_with_reduced_search_radius(spark):
    vectors, input_df = random_points(spark, 400, equal=0)
    matrix = np.array(list(vectors.values()))
    fifth_best_scores = {
        name: np.sort(matrix @ vector)[-6] for name, vector in vectors.items()
    }
    actual = collect_sorted(
        nearest_neighbours(input_df, 5, reach=0.4), "name", "similarity"
    )
    assert len(actual) == 5 * len(vectors)
    assert (
        np.mean(
            [similarity > fifth_best_scores[name] - 1e-9 for name, similarity in actual]
        )
        > 0.9
    )


def test_funder_similarity_uses_impression_weighted_audiences(spark, awkward_dir):
    weights = run_sql(awkward_dir, statement("funder_audience_weights")).to_pandas()
    profiles = weights.pivot_table(
        "weight", "funding_entity", ["age", "gender"], fill_value=0
    )
    vectors = {
        name: row / np.linalg.norm(row)
        for name, row in profiles.iterrows()
        if row.any()
    }
    actual = audiences.similar_audience_funders(spark, awkward_dir)
    columns = ("funding_entity", "neighbour_rank", "neighbour", "similarity")
    assert_nearest(collect_sorted(actual, *columns), vectors, 5)


def test_name_variants_match_reference_implementation(spark, awkward_dir):
    ad_counts = Counter()
    spend = Counter()
    groups = defaultdict(list)
    for row in ADS:
        ad_counts[row["funding_entity"]] += 1
        spend[row["funding_entity"]] += row["spend_upper"] or 0
    for name in ad_counts.keys() - {None}:
        tokens = regex.findall(
            r"[\p{L}\p{Nd}]+", unicodedata.normalize("NFKC", name).lower()
        )
        groups[
            " ".join(tokens[:-1] if tokens[-1:] in (["ltd"], ["limited"]) else tokens)
        ].append(name)
    expected = []
    for key, names in groups.items():
        canonical_name, group_spend = min(names, key=lambda n: (-ad_counts[n], n)), sum(
            map(spend.get, names)
        )
        only_group_exceeds_threshold = (
            group_spend > 10_000 >= max(map(spend.get, names))
        )
        if key and len(names) > 1:
            expected += [
                (
                    n,
                    key,
                    canonical_name,
                    ad_counts[n],
                    spend[n],
                    group_spend,
                    only_group_exceeds_threshold,
                )
                for n in names
            ]
    assert collect_sorted(funders.funder_name_variants(spark, awkward_dir)) == sorted(
        expected
    )
