"""Test shard assignment against the optimal contiguous partitioning."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from offerlens.llm import jobs
from offerlens.llm.sharding import assign_shards, write_shards
from tests.comparison import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    documents,
    with_conflicting_columns,
)


def compute_optimal_max_load(sizes: list[int], n_shards: int) -> int:
    prefix_sums = optimal_loads = [0, *accumulate(sizes)]
    for _ in range(n_shards - 1):
        optimal_loads = [
            min(
                max(optimal_loads[split], total - prefix_sums[split])
                for split in range(i + 1)
            )
            for i, total in enumerate(prefix_sums)
        ]
    return optimal_loads[-1]


def validate_and_get_shard_loads(rows: list, n_shards: int) -> Counter:
    """Return bytes per shard after checking shard order, group co-location, slots and that the max load is optimal."""
    loads = Counter()
    group_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.group_key):
        loads[row.shard] += row.size
        group_sizes[row.group_key, row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert len(group_sizes) == len({row.group_key for row in rows})
    assert [shard for _, shard in group_sizes] == sorted(
        shard for _, shard in group_sizes
    )
    assert list(loads) == list(range(len(loads))) and len(loads) <= n_shards
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert max(loads.values()) == compute_optimal_max_load(
        list(group_sizes.values()), n_shards
    )
    return loads


@pytest.mark.parametrize(
    ("n_shards", "fan_out_bits"), [(1, 10), (7, 1), (12, 3), (40, 10)]
)
def test_minimizes_max_shard_size(n_shards, fan_out_bits):
    rng = random.Random(n_shards)
    docs = documents(["é" * int(rng.lognormvariate(4.5, 1)) for _ in range(400)])
    rows = assign_shards(docs, n_shards, fan_out_bits=fan_out_bits).collect()
    assert (
        len(rows) == 400
        and len(validate_and_get_shard_loads(rows, n_shards)) == n_shards
    )


def test_hot_key_gets_dedicated_shard_and_other_shards_stay_balanced():
    docs = documents(["copy"] * 150 + [f"{i:04}" for i in range(303)])
    loads = sorted(
        validate_and_get_shard_loads(assign_shards(docs, 21).collect(), 21).values()
    )
    assert len(loads) == 21 and loads[-1] == 150 * 20 and loads[-2] <= 17 * 20


def test_equal_size_rows_fill_all_shards_regardless_of_input_partitioning():
    docs = documents([f"{i:03}" for i in range(90)])
    sharded_df = assign_shards(docs, 40)
    assert Counter(validate_and_get_shard_loads(sharded_df.collect(), 40).values()) == {
        2 * 19: 30,
        3 * 19: 10,
    }
    assert collect_sorted(assign_shards(docs.repartition(7), 40)) == collect_sorted(
        sharded_df
    )


def test_computes_sizes_and_checksums_for_edge_case_and_long_texts():
    texts = [*EDGE_CASE_TEXTS, "x" * 2_000_000]
    sharded_df = assign_shards(documents(texts), 40)
    encoded_texts = [(text or "").encode() for text in texts]
    expected = [
        (i, len(data) + 16, zlib.crc32(data)) for i, data in enumerate(encoded_texts)
    ]
    assert collect_sorted(sharded_df, "doc_id", "size", "text_crc32") == expected
    assert len(validate_and_get_shard_loads(sharded_df.collect(), 40)) == len(
        set(encoded_texts)
    )


def test_handles_edge_case_rows_with_custom_groups_and_empty_input():
    rows = assign_shards(
        make_edge_case_documents(), 3, group=col("source"), size=col("n_chars")
    ).collect()
    assert sorted(validate_and_get_shard_loads(rows, 3).values()) == [2, 4]
    assert assign_shards(documents([]), 3).collect() == []


def test_writes_shard_rows_in_slot_order(tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs = with_conflicting_columns(documents([f"text {i % 150}" for i in range(200)]))
    write_shards(docs, f"{tmp_path}/shards", 2)
    files = [
        (shard, file)
        for shard in (0, 1)
        for file in sorted(tmp_path.glob(f"shards/shard={shard}/part-*"))
    ]
    written_rows = [
        (shard, row["doc_id"], row["row"])
        for shard, file in files
        for row in pq.read_table(file).to_pylist()
    ]
    assert len(files) > 2
    assert written_rows == [
        (row.shard, row.doc_id, "row")
        for row in assign_shards(docs, 2).sort("shard", "slot").collect()
    ]


def test_job_produces_forty_balanced_shards(spark, sample_dir):
    sharded_df = jobs.shard_documents(spark, sample_dir)
    loads = dict(sharded_df.groupBy("shard").sum("size").collect())
    assert sorted(loads) == list(range(40))
    assert (
        max(loads.values()) - min(loads.values())
        <= sharded_df.agg(F.max("size")).first()[0]
    )
