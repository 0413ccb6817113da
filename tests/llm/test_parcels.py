"""Tests for routing shuffle blocks to their buckets in direct and multistage shuffles."""

import numpy as np
import pyarrow as pa
import pytest

from epipanel.llm.arrays import build_structured_array
from epipanel.llm.parcels import SHUFFLE_BLOCK_SCHEMA, Buckets, Combiner
from tests.support import assert_same_rows


@pytest.mark.parametrize("fan_out", [256, 4])
def test_routes_each_record_to_its_bucket_exactly_once(spark, fan_out):
    buckets = Buckets(37, fan_out)
    dtype = np.dtype([("number", "<i8"), ("odd", "?")])

    def map_batches(batches):
        for batch in batches:
            numbers = batch["id"].to_numpy()
            records = build_structured_array(dtype, number=numbers, odd=numbers % 2)
            blocks = buckets.pack(records, numbers % 37)
            assert len(blocks) <= fan_out
            yield blocks

    def reduce_bucket(bucket_data):
        records = bucket_data.records(dtype)
        return [pa.record_batch({"numbers": [sorted(records["number"].tolist())]})]

    blocks_df = spark.range(0, 5000, numPartitions=3).mapInArrow(
        map_batches, SHUFFLE_BLOCK_SCHEMA
    )
    result_df = buckets.deliver(blocks_df, reduce_bucket, "numbers array<long>")
    assert_same_rows(
        result_df.selectExpr("string(numbers)"),
        [(str(list(range(n, 5000, 37))),) for n in range(37)],
    )


def test_combiner_prevents_bucket_skew_from_hot_key(spark):
    buckets = Buckets(64, fan_out=4)
    dtype = np.dtype([("sender", "<i8")])
    num_senders = 2000

    def forward_first_record(bucket_data):
        return np.split(bucket_data.records(dtype), [1])

    def map_batches(batches):
        for batch in batches:
            for sender in batch["id"].to_pylist():
                yield buckets.pack(
                    build_structured_array(dtype, sender=[sender]), np.array([21])
                )

    def reduce_bucket(bucket_data):
        counts = [
            [len(bucket_data.records(dtype, side_output))]
            for side_output in (False, True)
        ]
        return [pa.record_batch(counts, ["arrived", "aside"])]

    combiner = Combiner(
        dtype, forward_first_record, lambda records: np.full(len(records), 21)
    )
    blocks_df = spark.range(0, num_senders, numPartitions=3).mapInArrow(
        map_batches, SHUFFLE_BLOCK_SCHEMA
    )
    bucket_counts = buckets.deliver(
        blocks_df, reduce_bucket, "arrived long, aside long", combiner
    ).toPandas()
    assert (
        bucket_counts.arrived.sum() <= 4
        and bucket_counts.aside.max() < num_senders / 10
    )
    assert bucket_counts.arrived.sum() + bucket_counts.aside.sum() == num_senders
