from collections import Counter
from hashlib import sha256

import pytest
from xxhash import xxh64_intdigest

from spendline.llm import queries, sharding
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_text_rows
from tests.support import assert_same_rows, get_physical_plan, collect_rows

SHARDS = sharding.shard_names(20)


def expected_shard_table(shards, size):
    digests = [sha256(shard.encode()).hexdigest() for shard in shards]
    next_slots = [int(digest[:16], 16) % size for digest in digests]
    steps = [int(digest[16:32], 16) % (size - 1) + 1 for digest in digests]
    table = [None] * size
    for shard_idx in (i % len(shards) for i in range(size)):
        while table[next_slots[shard_idx]]:
            next_slots[shard_idx] = (next_slots[shard_idx] + steps[shard_idx]) % size
        table[next_slots[shard_idx]] = shards[shard_idx]
    return table


def test_shard_placement_matches_reference_implementation(spark, tmp_path):
    rows = make_text_rows(EDGE_CASE_TEXTS * 20, -50) + [(None, "no id"), (3, "same id")]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    table = expected_shard_table(sharding.shard_names(64), 65_537)
    expected = []
    for doc_id, text in rows:
        data = (text or "").encode()
        key = data if doc_id is None else doc_id.to_bytes(8, "little", signed=True)
        slot = int.from_bytes(xxh64_intdigest(key, 42).to_bytes(8), signed=True) % len(
            table
        )
        expected.append((doc_id, slot, table[slot], len(data)))
    assert_same_rows(
        collect_rows(queries.shard_placement(spark, str(tmp_path))), expected
    )


def test_lookup_table_is_balanced_and_independent_of_shard_order():
    table = sharding.build_lookup_table(SHARDS, 2003)
    assert set(Counter(table).values()) == {100, 101}
    assert table == sharding.build_lookup_table(SHARDS[::-1], 2003)


def test_removing_shard_reassigns_few_slots_of_other_shards():
    before = sharding.build_lookup_table(SHARDS)
    after = sharding.build_lookup_table(SHARDS[1:])
    n_reassigned = sum(old not in (new, SHARDS[0]) for old, new in zip(before, after))
    assert n_reassigned < 0.01 * len(before)


@pytest.mark.parametrize(
    ("shards", "size"), [(SHARDS, 2001), ([], 7), (["a", "a"], 7), (SHARDS, 7)]
)
def test_lookup_table_rejects_invalid_arguments(shards, size):
    with pytest.raises(ValueError):
        sharding.build_lookup_table(shards, size)


def test_write_shards_preserves_all_rows(spark, tmp_path):
    rows = make_text_rows(EDGE_CASE_TEXTS + ["same"] * 300) + [(0, "edited"), (0, None)]
    rows += [(None, f"text {n}") for n in range(100)]
    sharding.write_shards(documents(spark, rows), f"{tmp_path}/shards", SHARDS[:4], 401)
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert_same_rows(collect_rows(written_df.select("doc_id", "text")), rows)
    table = sharding.build_lookup_table(SHARDS[:4], 401)
    written_rows = written_df.collect()
    assert all(row.shard == table[row.slot] for row in written_rows)
    assert len({row.shard for row in written_rows if row.doc_id == 0}) == 1
    assert len({row.shard for row in written_rows if row.doc_id is None}) == 4
    assert max(Counter(row.shard for row in written_rows).values()) < len(rows) / 3


def test_assign_shards_does_not_shuffle(spark, sample_folder):
    docs_df = spark.read.parquet(f"{sample_folder}/documents.parquet")
    assert "Exchange hashpartitioning" not in get_physical_plan(
        sharding.assign_shards(docs_df, SHARDS)
    )
