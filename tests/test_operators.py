"""Test operators against brute-force results on skewed data (a third or more of rows share a key)."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import product
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last, spark_partition_id

from blotter.operators.components import connected_components
from blotter.operators.grouping import mode_per_group
from blotter.operators.joins import lookup_join
from blotter.operators.numbering import top_n_rows, with_row_number
from blotter.operators.proximity import SITE_COLUMNS, ProximityJoin
from blotter.operators.running import (
    OrderedGroups,
    running_max,
    running_min,
    running_sum,
)
from blotter.operators.sampling import stratified_sample
from blotter.session import create_local_df
from tests.compare import assert_same_rows


def get_max_partition_fraction(df) -> float:
    sizes = Counter(row[0] for row in df.select(spark_partition_id(), "*").collect())
    return max(sizes.values()) / sizes.total()


@pytest.fixture(scope="module")
def skewed(strained):
    """Return 900 rows: 700 with key 0, 100 with a null key, and 100 spread over 50 other keys."""
    key = "CASE WHEN id % 9 < 7 THEN 0 WHEN id % 9 = 7 THEN NULL ELSE 1 + id % 50 END AS key"
    value = "if(id % 5 = 0, NULL, pmod(hash(id), 100)) AS value"
    return strained.range(900, numPartitions=3).selectExpr("id", key, value)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_matches_plain_join_and_reduces_skew(strained, skewed, how):
    lookup_rows = [
        (0, "hot"),
        (0, "hot too"),
        (3, "cold"),
        (None, "never"),
        (999, "unused"),
    ]
    lookup_df = create_local_df(strained, lookup_rows, "key bigint, name string")
    joined_df = lookup_join(skewed, lookup_df, ["key"], how, spread_by=["id"])
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))
    assert (
        get_max_partition_fraction(joined_df)
        < 0.5
        < get_max_partition_fraction(skewed.join(lookup_df, "key", how))
    )


def test_lookup_with_precomputed_counts_reduces_skew_without_extra_scan(skewed):
    counts_df = skewed.groupBy("key").count()
    joined_df = lookup_join(
        skewed, counts_df, ["key"], spread_by=["id"], counted_in="count"
    )
    assert_same_rows(joined_df, skewed.join(counts_df, "key", "left"))
    assert get_max_partition_fraction(joined_df) < 0.5

    failing_df = skewed.where("raise_error('read too early') IS NULL")
    assert (
        lookup_join(failing_df, counts_df, ["key"], counted_in="count").columns
        == joined_df.columns
    )


def test_lookup_rejects_full_join_and_mismatched_key_types(skewed):
    with pytest.raises(ValueError, match="left or an inner"):
        lookup_join(skewed, skewed, ["key"], "full")
    with pytest.raises(TypeError, match="another type"):
        lookup_join(skewed, skewed.selectExpr("CAST(key AS INT) AS key"), ["key"])


def test_row_numbers_match_global_window(skewed):
    order = [desc_nulls_last("key"), "value", "id"]
    numbered_df = with_row_number(skewed, order, "no", start=2**40)
    row_number = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    assert_same_rows(numbered_df, skewed.withColumn("no", row_number + 2**40 - 1))


def test_row_numbering_spreads_identical_rows_across_partitions(strained):
    duplicates_df = strained.range(900, numPartitions=6).selectExpr(
        "id DIV 1000 AS same"
    )
    numbered_df = with_row_number(duplicates_df, ["same"], "no")
    assert sorted(row.no for row in numbered_df.collect()) == list(range(1, 901))
    assert get_max_partition_fraction(numbered_df) < 0.7


def test_row_numbers_are_stable_for_nondeterministic_input(strained):
    random_df = strained.range(300).selectExpr(
        "id", "reflect('java.lang.Math', 'random') AS luck"
    )
    numbered_df = with_row_number(random_df, ["luck"], "no")
    assert_same_rows(
        numbered_df.select("id", "no"), numbered_df.selectExpr("id", "no + 0")
    )


@pytest.mark.parametrize("limit", [1, 150, 850, 5000])
def test_top_n_rows_matches_sort_with_limit(skewed, limit):
    df = skewed.select("key", "value")
    expected = df.orderBy(desc_nulls_last("key"), desc_nulls_last("value")).limit(limit)
    assert_same_rows(top_n_rows(df, limit), expected)


def test_running_aggregates_match_window_and_reduce_skew(skewed):
    actual = (
        OrderedGroups.of(skewed, ["key"], ["id"])
        .before(total=running_sum("value"), highest=running_max("value"))
        .after(lowest=running_min("value"))
        .rows()
    )
    window = Window.partitionBy("key").orderBy("id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected = skewed.withColumns(
        {
            "total": F.sum("value").over(preceding_window),
            "highest": F.max("value").over(preceding_window),
            "lowest": F.min("value").over(
                window.rowsBetween(1, Window.unboundedFollowing)
            ),
        }
    )
    assert_same_rows(actual, expected)
    assert (
        get_max_partition_fraction(actual) < 0.7 < get_max_partition_fraction(expected)
    )


def test_mode_allows_null_but_prefers_non_null_on_ties(spark):
    rows = [(1, None), (1, None), (1, "a"), (2, None), (2, "a"), (2, "B")]
    df = create_local_df(spark, rows, "key int, value string")
    assert_same_rows(mode_per_group(df, ["key"], "value"), [(1, None), (2, "B")])


@pytest.mark.parametrize("kind, name", [("bigint", int), ("string", str)])
def test_connected_components_finds_long_chain_star_and_pairs(strained, kind, name):
    chain = Random(1).sample(range(-150, 150), 300)
    star = list(range(2**60, 2**60 + 300))
    pairs = [(node, node + 1) for node in range(1000, 1040, 2)]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *pairs,
        *pairs,
        (777, 777),
    ]
    typed_edges = [(name(src), name(dst)) for src, dst in edges] + [(name(888), None)]
    edges_df = create_local_df(strained, typed_edges, f"one {kind}, other {kind}")

    components = defaultdict(list)
    for node, component in connected_components(edges_df, chunk_edges=50).collect():
        components[component].append(int(node))
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, [chain, star, *pairs])
    )


@pytest.fixture(scope="module")
def weights():
    """Return site weights for a dense cluster, a sparse one, and a grid with many pairs exactly 50 apart."""
    rng = Random(2)
    return {
        (rng.choice("aab"), rng.randint(-4, 4), *rng.choices(axis, k=2)): weight
        for axis in (range(-6, 7, 3), range(-100, 101, 10), range(30, 64))
        for weight in range(1, 250)
    }


@pytest.fixture(scope="module")
def sites(spark, weights):
    schema = "kind string, day int, x bigint, y bigint, weight bigint"
    return create_local_df(
        spark, [(*site, weight) for site, weight in weights.items()], schema
    )


@pytest.fixture(scope="module")
def close_pairs(weights):
    return [
        (site, neighbor)
        for site, neighbor in product(weights, repeat=2)
        if site[0] == neighbor[0]
        and 0 <= site[1] - neighbor[1] <= 3
        and (site[2] - neighbor[2]) ** 2 + (site[3] - neighbor[3]) ** 2 <= 50**2
    ]


@pytest.mark.parametrize("cell_sites", [4, 1000])
def test_neighbor_weights_match_brute_force(sites, weights, close_pairs, cell_sites):
    expected = Counter()
    for site, neighbor in close_pairs:
        expected[(*site, neighbor[1])] += weights[neighbor]
    neighbors_df = ProximityJoin(radius=50, days=3, cell_sites=cell_sites).neighbors(
        sites
    )
    actual = neighbors_df.groupBy(*SITE_COLUMNS, "near_day").sum("near_weight")
    assert_same_rows(actual, [(*key, weight) for key, weight in expected.items()])


@pytest.mark.parametrize("cell_sites", [4, 1000])
def test_clique_links_match_brute_force(sites, close_pairs, cell_sites):
    proximity = ProximityJoin(radius=50, days=3, cell_sites=cell_sites)
    cliques = {
        row[:-1]: row[-1]
        for row in sites.select(*SITE_COLUMNS, proximity.clique()).collect()
    }
    links = {(cliques[site], cliques[neighbor]) for site, neighbor in close_pairs}
    assert_same_rows(
        proximity.links(sites), [pair for pair in links if pair[0] != pair[1]]
    )


def test_stratified_sample_has_exact_size_and_is_deterministic_per_seed(strained):
    sizes = {None: 1, "a": 20, "b": 21, "hot": 3000}
    rows = [(stratum, id) for stratum, size in sizes.items() for id in range(size)]
    population_df = create_local_df(strained, rows, "stratum string, id int")

    sample = stratified_sample(population_df, ["stratum"], every=20, seed=1).collect()
    quotas = {stratum: math.ceil(size / 20) for stratum, size in sizes.items()}
    assert Counter(row.stratum for row in sample) == quotas
    assert {(row.stratum, row.stratum_units) for row in sample} == set(sizes.items())
    assert len(set(sample)) == len(sample)
    assert 50 < sum(row.stratum == "hot" and row.id < 1500 for row in sample) < 100

    assert_same_rows(
        stratified_sample(population_df.repartition(5), ["stratum"], every=20, seed=1),
        sample,
    )
    assert set(
        stratified_sample(population_df, ["stratum"], every=20, seed=2).collect()
    ) != set(sample)
