"""Sharding over virtual slots: balance, places, groups and edits of the stored map."""

from collections import defaultdict

from pyspark.sql import functions as F

from shelfwise.llm.sharding import SPREAD, assign_shards, load_map, rebalance


def shards_of(records, path, shards=4):
    out = assign_shards(records, shards, key="key", record_id="id", size="size", map_path=str(path), slots=256).collect()
    places = defaultdict(list)
    for row in out:
        places[row.shard].append(row.place)
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    return out


def loads(rows, shards=4):
    return [sum(r.size or 0 for r in rows if r.shard == s) for s in range(shards)]


def test_rebalancing_moves_few_slots():
    sizes = {slot: 100 + slot for slot in range(400)}
    first = rebalance(sizes, {}, 8)
    assert rebalance(sizes, first, 8) == first
    grown = rebalance(sizes, first, 9)
    held = [sum(sizes[s] for s in sizes if grown[s] == shard) for shard in range(9)]
    assert max(held) - min(held) < 0.02 * max(held)
    moved = sum(sizes[s] for s in sizes if grown[s] != first[s])
    assert moved < 1.3 * sum(sizes.values()) / 9


def test_shards_are_even_and_keep_groups(spark, tmp_path):
    records = spark.range(3000).select("id", (F.col("id") % 1000).alias("key"), (F.col("id") % 97 + 1).alias("size"),
                                       F.lit("own").alias("shard"))
    rows = shards_of(records, tmp_path / "map")
    assert len(rows) == 3000 and max(loads(rows)) < 1.02 * min(loads(rows))
    homes = defaultdict(set)
    for row in rows:
        homes[row.key].add(row.shard)
    assert all(len(h) == 1 for h in homes.values())
    assert load_map(spark, str(tmp_path / "map"))[0] == 1
    assert {(r.id, r.shard) for r in shards_of(records, tmp_path / "map")} == {(r.id, r.shard) for r in rows}
    assert load_map(spark, str(tmp_path / "map"))[0] == 1, "nothing moved, so the map keeps its version"
    shards_of(records, tmp_path / "map", shards=5)
    assert load_map(spark, str(tmp_path / "map"))[0] == 2
    assert set(load_map(spark, str(tmp_path / "map"), 1)[1].values()) == set(range(4))


def test_a_group_larger_than_a_shard_is_split(spark, tmp_path):
    records = spark.range(4000).select("id", F.when(F.col("id") < 2000, 7).otherwise(F.col("id")).alias("key"), F.lit(10).alias("size"))
    rows = shards_of(records, tmp_path / "map")
    assert max(loads(rows)) < 1.05 * min(loads(rows))
    assert SPREAD in load_map(spark, str(tmp_path / "map"))[1].values()


def test_odd_records(spark, tmp_path):
    rows = [(1, "a", 5), (1, "a", 5), (None, None, None), (2, None, 10_000), (None, "b", 0)]
    table = spark.createDataFrame(rows, "id long, key string, size long")
    assert sorted(map(str, ((r.id, r.key, r.size) for r in shards_of(table, tmp_path / "a")))) == sorted(map(str, rows))
    assert shards_of(table.limit(0), tmp_path / "b") == []
