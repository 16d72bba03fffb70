"""Tests for skew handling: operators that split hot groups must match a single window over each group."""

import random
from itertools import product

import pytest

from erario import schemas
from erario.operators import crawl, facts, lookup, peers, skew
from erario.operators.components import find_connected_components
from erario.operators.frames import summarize
from erario.operators.ordered import OrderedGroups, lead, group_sum, lag, running_sum
from erario.operators.skew import Lookup
from erario.session import temporary_settings
from erario.sources.dataset import Dataset
from tests.builders import fact, make_df, page, report_row, make_report_url
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture(autouse=True)
def small_partitions_stay_apart(spark):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where the "hot" key and the null key each hold a third of the rows."""
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 200) END"
    return spark.range(3_000).selectExpr(
        f"{key_expr} AS key", "xxhash64(id) AS position", "id % 7 AS value"
    )


@pytest.mark.parametrize("hot_rows", [None, 300, 10**6])
def test_ordered_groups_match_native_window_functions(skewed, hot_rows):
    if hot_rows:
        groups = OrderedGroups.cut_hot(skewed, ["key"], ["position"], hot_rows)
    else:
        groups = OrderedGroups.cut_all(skewed, ["key"], ["position"])
    groups = groups.calculate(
        before=lag("value"), so_far=running_sum("value"), whole=group_sum("value")
    )
    result_df = groups.calculate(after=lead("value")).rows

    window = "OVER (PARTITION BY key ORDER BY position)"
    exprs = [
        f"lag(value) {window}",
        f"sum(value) {window}",
        "sum(value) OVER (PARTITION BY key)",
    ]
    assert_same_rows(
        result_df.drop("slab"),
        collect_rows(skewed.selectExpr("*", *exprs, f"lead(value) {window}")),
    )


def test_only_hot_groups_are_split_into_small_buckets(skewed):
    split_df = OrderedGroups.cut_hot(skewed, ["key"], ["position"], hot_rows=300).rows
    assert_same_rows(
        split_df.where("slab IS NOT NULL").select("key").distinct(), [("hot",), (None,)]
    )
    assert (
        max(
            n
            for *_, n in collect_rows(
                summarize(split_df, ["key", "slab"], n="count(*)")
            )
        )
        < 500
    )


def test_line_history_is_unchanged_by_hot_key_splitting(spark):
    rng = random.Random(1)
    amounts = [
        pim
        for _ in range(40)
        for pim in [rng.choice([None, 0, 5])] * rng.choice([1, 2, 300])
    ]
    rows = [fact(2 * n, pim=pim) for n, pim in enumerate(amounts)] + [
        fact(2 * n + 1, codigo=str(n)) for n in range(50)
    ]
    facts_df = make_df(spark, schemas.FACTS, rows)
    assert_same_rows(
        facts.build_line_history(facts_df, hot_rows=100),
        collect_rows(facts.build_line_history(facts_df)),
    )


def test_page_revisions_are_unchanged_by_hot_key_splitting(spark):
    rng = random.Random(2)
    page_rows = [
        page(
            n,
            make_report_url(rng.choice(["0101"] * 20 + ["0102"])),
            report_row(f"0{n % 3 // 2}", n % 2),
            minute=n % 5,
        )
        for n in range(600)
    ]
    pages_df = make_df(spark, schemas.PAGES, page_rows)
    assert_same_rows(
        crawl.detect_revisions(pages_df, hot_pages=100),
        collect_rows(crawl.detect_revisions(pages_df)),
    )


def test_provincial_peers_are_independent_of_tile_size(spark, data_dir):
    facts_df = Dataset(spark, data_dir).facts
    assert_same_rows(
        peers.find_provincial_peers(facts_df, tile_side=3),
        collect_rows(peers.find_provincial_peers(facts_df)),
    )


def test_connected_components_of_long_chain_and_large_star_graphs(spark):
    chain = random.Random(3).sample(range(1_000), 1_000)
    edges = [
        *zip(chain, chain[1:]),
        *((5_000, leaf) for leaf in range(2_000, 3_000)),
        (7_000, 7_000),
    ]
    expected = [(node, 0) for node in range(1, 1_000)] + [
        (node, 2_000) for node in [*range(2_001, 3_000), 5_000]
    ]
    assert_same_rows(
        find_connected_components(
            make_df(spark, {"one": "BIGINT", "other": "BIGINT"}, edges)
        ),
        expected,
    )


def test_lookup_broadcast_threshold_uses_size_in_bytes(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 5_000)
    small_df, large_df = (
        spark.range(10).selectExpr("id", f"repeat('x', {length}) AS label")
        for length in (10, 500)
    )
    assert Lookup.of(small_df, ["id"]).is_small
    assert not Lookup.of(large_df, ["id"]).is_small
    assert not Lookup.of(spark.range(1_000), ["id"]).is_small


@pytest.mark.usefixtures("everything_is_large")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = make_df(
        spark,
        {"key": "STRING", "entry": "BIGINT"},
        [("hot", 1), ("hot", 2), ("7", 3), (None, 4)],
    )
    joined_df = Lookup.of(lookup_df, ["key"]).join(
        skewed, spread_by="position", how=how
    )
    assert_same_rows(joined_df, collect_rows(skewed.join(lookup_df, "key", how)))


def get_largest_partition_share(df):
    sizes = [
        n
        for _, n in collect_rows(
            summarize(
                df.selectExpr("spark_partition_id() AS task"), ["task"], n="count(*)"
            )
        )
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.usefixtures("everything_is_large")
def test_salted_join_distributes_hot_key_across_partitions(spark, skewed, monkeypatch):
    monkeypatch.setattr(skew, "SALTS", 256)
    hot_key_lookup = Lookup.of(make_df(spark, {"key": "STRING"}, [("hot",)]), ["key"])
    assert (
        get_largest_partition_share(hot_key_lookup.join(skewed, spread_by="position"))
        < 0.25
    )


def test_high_fanout_lookup_calls_are_distributed_across_partitions(spark):
    facts_df = make_df(
        spark, schemas.FACTS, [fact(n, anio=2020, pim=n) for n in range(40)]
    )
    calls_df = make_df(
        spark, schemas.LOOKUP_CALLS, [(n, "010101", "f") for n in range(100)]
    )
    resolved_df = lookup.resolve_calls(facts_df, calls_df, calls_per_share=7)
    assert_same_rows(
        resolved_df.select("call_id", "pim"), product(range(100), range(40))
    )
    assert (
        get_largest_partition_share(resolved_df)
        < 2 / spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize("hot_rows", [50, 10**6])
def test_consecutive_ids_without_source_page_stay_in_one_run(
    spark, monkeypatch, hot_rows
):
    monkeypatch.setattr(skew, "HOT_GROUP_ROWS", hot_rows)
    facts_df = make_df(
        spark,
        schemas.FACTS,
        [*map(fact, [1, 2, 3, *range(10, 910)]), fact(4, ubigeo="02")],
    )
    runs_df = summarize(
        facts.with_origin(facts_df), ["ubigeo", "run"], first_id="min(id)", n="count(*)"
    )
    assert_same_rows(runs_df.select("first_id", "n"), [(1, 3), (4, 1), (10, 900)])
