"""Test the generic operators against brute-force Python reference implementations."""

import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import array, col, desc, explode, floor, greatest, lit

from tests.comparing import assert_same_rows
from tillbook.operators import graphs, joins, ordered, pairs, shaping, text_matching


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, monkeypatch):
    """Run a test with both the broadcast and the salted fan-out join strategies."""
    if request.param == "salted":
        monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)


@pytest.fixture
def many_slices(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.mark.parametrize("slices", ["1", "16", "40"])
@pytest.mark.parametrize("keys", [["key"], []])
def test_running_values_carry_across_partitions(
    spark, many_slices, configure, keys, slices
):
    configure({"spark.sql.shuffle.partitions": slices})
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot"] * 6 + ["a", "z", None, f"k{step}"]),
            step,
            rng.choice([None] * 20 + [-3, 5]),
        )
        for step in range(600)
    ]
    expected = []
    totals = Counter()
    last_non_null = {}
    counts = Counter()
    for key, step, value in reversed(rows):
        group = key if keys else "all"
        totals[group] += value or 0
        counts[group] += 1
        expected.append(
            (key, step, value, totals[group], counts[group], last_non_null.get(group))
        )
        last_non_null[group] = last_non_null.get(group) if value is None else value

    result = ordered.with_running_values(
        spark.createDataFrame(rows, "key string, step int, value int"),
        keys,
        [desc("step")],
        sums={"total": col("value"), "number": lit(1)},
        earlier={"seen": col("value")},
    )
    assert_same_rows(result.collect(), expected)


@pytest.mark.parametrize("keys", [["key"], []])
def test_row_numbers_are_consecutive(spark, many_slices, keys):
    rng = random.Random(2)
    rows = [(rng.choice(["hot"] * 4 + ["a", "z", None]), step) for step in range(500)]
    counters = defaultdict(lambda: itertools.count(1))
    expected = [
        (key, step, next(counters[key if keys else "all"])) for key, step in rows
    ]
    rng.shuffle(rows)
    result = ordered.with_row_number(
        spark.createDataFrame(rows, "key string, step int"), "number", ["step"], keys
    )
    assert_same_rows(result.collect(), expected)


def test_running_values_are_correct_with_coalesced_partitions(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "500",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "20k",
        }
    )
    result = ordered.with_running_values(
        spark.range(0, 3000, numPartitions=8).repartition(8),
        [],
        ["id"],
        sums={"n": lit(1)},
    )
    assert_same_rows(result.collect(), [(i, i + 1) for i in range(3000)])


def test_large_group_is_distributed_across_tasks(spark, many_slices):
    result = ordered.with_running_values(
        spark.range(20_000).withColumn("key", lit(1)),
        ["key"],
        ["id"],
        sums={"n": lit(1)},
    )
    # Each part file name starts with the index of the task that wrote it.
    rows_per_task = Counter()
    for path in result.inputFiles():
        rows_per_task[path.rpartition("/part-")[2][:5]] += spark.read.parquet(
            path
        ).count()
    max_task_rows = max(rows_per_task.values())
    assert max_task_rows < 20_000 / 4


@pytest.mark.parametrize("strictly_before", [False, True])
def test_as_of_join(spark, many_slices, strictly_before):
    rng = random.Random(3)
    rows = [(rng.choice([1, 1, 1, 2, None]), rng.randint(0, 30), n) for n in range(240)]
    probes, events = rows[:200], rows[200:]

    def get_latest_event(key, ts):
        candidates = [
            (event_ts, n)
            for k, event_ts, n in events
            if k == key and key is not None and event_ts <= ts - strictly_before
        ]
        return max(candidates, default=(None, None))[1]

    result = ordered.as_of_join(
        spark.createDataFrame(probes, "key int, ts int, probe int"),
        spark.createDataFrame(events, "key int, ts int, event int"),
        ["key"],
        strictly_before=strictly_before,
    )
    assert_same_rows(
        result.collect(),
        [(key, ts, n, get_latest_event(key, ts)) for key, ts, n in probes],
    )


def test_non_broadcast_join_salts_only_hot_keys_and_still_prefilters(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    hot_key_count = 10 * joins.FAN_OUT_PER_TASK
    fan_out = joins.FanOut.measure(
        spark.range(1 - hot_key_count, 50).select(
            greatest("id", lit(0)).alias("key"), "id"
        )
    )
    df = spark.range(100).toDF("key")
    replicated_rows, salted_rows = (
        side_df.collect() for side_df in fan_out.salted(df, ["key"])
    )
    assert Counter(row.key for row in replicated_rows) == {
        0: 10,
        **dict.fromkeys(range(1, 100), 1),
    }
    assert len(salted_rows) == hot_key_count + 49 == fan_out.join(df, ["key"]).count()
    assert (
        max(Counter(row["_salt"] for row in salted_rows if row.key == 0).values())
        < 2 * joins.FAN_OUT_PER_TASK
    )
    assert fan_out.prefilter(df, ["key"]).count() == 50


def test_small_groups_are_shuffled_once_without_splitting(spark):
    result = ordered.with_row_number(
        spark.range(20_000).withColumn("key", col("id") % 100),
        "number",
        ["id"],
        ["key"],
    )
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "_slice" not in plan


def _random_words(rng: random.Random, count: int, max_length: int) -> list[str]:
    return sorted(
        {
            "".join(rng.choices("ab%🌸", k=rng.randint(0, max_length)))
            for _ in range(count)
        }
    )


def _make_string_df(spark, column_name: str, words: list[str]):
    return spark.createDataFrame([(word,) for word in words], f"{column_name} string")


def test_join_on_prefix(spark):
    rng = random.Random(5)
    texts = _random_words(rng, 100, 8)
    prefixes = _random_words(rng, 40, 5) + ["a" * 50]
    duplicated_prefixes_df = _make_string_df(spark, "prefix", prefixes * 2)
    result = text_matching.join_on_prefix(
        _make_string_df(spark, "text", texts), col("text"), duplicated_prefixes_df
    )
    assert_same_rows(
        result.collect(),
        [(text, p) for text in texts for p in prefixes if p and text.startswith(p)],
    )


def test_join_on_substring(spark, either_join):
    rng = random.Random(6)
    texts = _random_words(rng, 80, 40)
    needles = sorted(
        {"", "zz", *_random_words(rng, 30, 6), *(text[3:-1] for text in texts[::4])}
    )
    result = text_matching.join_on_substring(
        _make_string_df(spark, "text", texts), _make_string_df(spark, "needle", needles)
    )
    expected = [
        (text, needle) for text in texts for needle in needles if needle in text
    ]
    assert_same_rows(result.select("text", "needle").collect(), expected)


def test_finds_pairs_at_edit_distance_one(spark):
    rng = random.Random(7)
    left = _random_words(rng, 80, 4)
    right = _random_words(rng, 80, 4)

    def generate_single_edits(word: str) -> set[str]:
        edits = itertools.product(range(len(word) + 1), ["", *"ab%🌸"], [0, 1])
        return {
            word[:offset] + inserted + word[offset + num_deleted :]
            for offset, inserted, num_deleted in edits
        } - {word}

    result = text_matching.find_single_edit_pairs(
        _make_string_df(spark, "a", left), "a", _make_string_df(spark, "b", right), "b"
    )
    assert_same_rows(
        result.collect(),
        [(a, b) for a in left for b in generate_single_edits(a) & set(right)],
    )


def test_connected_components_of_chain_star_and_pair(spark):
    nodes = random.Random(8).sample(range(1000), 400)
    chain = nodes[:300]
    star = nodes[300:398]
    pair = nodes[398:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star[1:]),
        tuple(pair),
        tuple(reversed(pair)),
    ]
    result = graphs.connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    assert_same_rows(
        result.collect(),
        [
            (node, min(component), len(component))
            for component in (chain, star, pair)
            for node in component
        ],
    )


def test_root_paths_handle_deep_trees_orphans_and_cycles(spark):
    deep_nodes = [(n, n - 1 if n else None, str(n), n == 30) for n in range(70)]
    orphan_nodes = [
        (100, 999, "lost", False),
        (101, 100, "", False),
        (102, 101, "a/b", False),
    ]
    cyclic_nodes = [
        (200, 200, "self", False),
        (201, 202, "x", False),
        (202, 201, "y", True),
        (203, 202, "below", False),
    ]
    nodes_df = spark.createDataFrame(
        deep_nodes + orphan_nodes + cyclic_nodes,
        "id int, parent int, name string, flagged boolean",
    )
    expected = [
        *((n, 0, n, "/".join(map(str, range(n + 1))), n >= 30) for n in range(70)),
        *[
            (100, 100, 0, "lost", False),
            (101, 100, 1, "lost/", False),
            (102, 100, 2, "lost//a/b", False),
        ],
        *((node[0], None, None, None, None) for node in cyclic_nodes),
    ]
    assert_same_rows(graphs.resolve_root_paths(nodes_df).collect(), expected)


@pytest.mark.parametrize("at_least", [1, 3])
def test_frequent_pairs_count_groups_of_every_size(spark, at_least):
    rng = random.Random(9)
    groups = [
        sorted(rng.sample(range(40), size))
        for size in [40, 30, 30, 12, 9, 6, 5] + [1, 2, 3, 4] * 10
    ]
    pair_counts = Counter(
        pair for items in groups for pair in itertools.combinations(items, 2)
    )
    item_counts = Counter(item for items in groups for item in items)
    memberships = [
        (group, item) for group, items in enumerate(groups) for item in items
    ]
    result = pairs.find_frequent_pairs(
        spark.createDataFrame(memberships, "group int, item int"),
        at_least,
        tile_items=4,
    )
    expected = [
        (a, b, item_counts[a], item_counts[b], count)
        for (a, b), count in pair_counts.items()
        if count >= at_least
    ]
    assert_same_rows(
        result.select("a", "b", "groups_a", "groups_b", "together").collect(), expected
    )


def test_frequent_pairs_avoid_materializing_all_pairs_of_large_groups(spark):
    # Every item is frequent, and the two large groups contain five billion pairs each.
    items_df = spark.range(100_000).toDF("item")
    memberships_df = items_df.select(
        explode(array(lit(-1), lit(-2), floor(col("item") / 2))).alias("group"), "item"
    )
    result = pairs.find_frequent_pairs(memberships_df, at_least=3)
    assert result.groupBy(col("b") - col("a"), "together").count().collect() == [
        (1, 3, 50_000)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_uses_skew_join_against_aggregated_table(spark, configure, how):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 60_000, numPartitions=8).withColumn(
        "key", greatest(col("id") - 50_000, lit(0))
    )
    lookup_df = spark.range(10_000).groupBy((col("id") % 5_000).alias("key")).count()
    result = joins.lookup_join(skewed_df, lookup_df, ["key"], how)
    assert_same_rows(
        result.collect(),
        skewed_df.join(lookup_df, "key", how).select(*result.columns).collect(),
    )
    assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()


def test_null_join_keys_do_not_match(spark):
    df = spark.createDataFrame([(None,), (1,)], "key int")
    result = joins.lookup_join(df, df.withColumn("value", lit("x")), ["key"], "left")
    assert_same_rows(result.collect(), [(None, None), (1, "x")])


def test_selects_and_renames_columns(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert shaping.select_columns(df, ["c", "a"]).columns == ["a", "c"]
    assert shaping.select_and_rename(df, {"c": "Total Price", "a": "Qty"}).columns == [
        "Total Price",
        "Qty",
    ]
    with pytest.raises(ValueError, match="lacks the column.* d"):
        shaping.select_columns(df, ["a", "d"])


def test_limit_is_applied_only_when_specified(spark):
    assert [
        row.id for row in shaping.sort_and_limit(spark.range(4), [desc("id")]).collect()
    ] == [3, 2, 1, 0]
    assert [
        row.id
        for row in shaping.sort_and_limit(spark.range(4), [desc("id")], 2).collect()
    ] == [3, 2]
