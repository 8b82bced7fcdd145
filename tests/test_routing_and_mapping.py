import uuid
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import array, col, lit, nullif, spark_partition_id, struct

from gaugeline.operators import mapping, routing
from gaugeline.sources.tables import READING_SCHEMA
from tests.comparing import assert_same_rows, to_tuples
from tests.made_up import LONG_MAX, NAN, make_shuffled_df

ROWS = [
    ("sensor_1", 1, 1.0),
    ("sensor_1", 1, 1.0),
    ("sensor_10", LONG_MAX, NAN),
    (None, None, None),
]


@pytest.fixture
def readings(spark):
    return make_shuffled_df(spark, ROWS, READING_SCHEMA)


@pytest.mark.parametrize(
    ("tags", "expected"),
    [(["red", "black"], 4), (["red", "blue"], 2), (["black"], 2), (["green"], 0)],
)
def test_filter_by_tags_returns_each_matching_row_once(readings, tags, expected):
    assert (
        routing.filter_by_tags(routing.tag_watched_sensor(readings), *tags).count()
        == expected
    )


def test_tag_rows_applies_first_matching_rule(readings):
    tagged = routing.tag_rows(
        readings, [(col("ts") == 1, ["one"]), (col("ts") > 0, ["many"])]
    )
    assert sorted(tags for (tags,) in to_tuples(tagged.select("tags"))) == [
        [],
        ["many"],
        ["one"],
        ["one"],
    ]


def test_route_sends_rows_to_every_matching_output(readings):
    routed = routing.route(
        routing.tag_watched_sensor(readings),
        {"all": ["red", "black"], "hot": ["red", "blue"]},
    )
    assert Counter(label for (label,) in to_tuples(routed.select("label"))) == {
        "all": 4,
        "hot": 2,
    }


def test_projections_nest_and_flatten(readings):
    keyed = routing.project(readings, key="sensor_id", reading=struct("*"))
    exploded = routing.flat_project(keyed, array("reading", "reading"), keep="key")
    assert_same_rows(exploded, [(row[0], *row) for row in ROWS * 2])


def test_co_map_unions_different_schemas_and_preserves_duplicates(spark, readings):
    merged = routing.co_map(
        readings,
        spark.range(1, 2),
        lambda df: df.select("ts"),
        lambda df: df.toDF("ts"),
    )
    assert_same_rows(merged, [(1,), (1,), (1,), (LONG_MAX,), (None,)])


def test_each_key_maps_to_one_partition_and_one_shard(spark):
    df = spark.range(2000).select(
        nullif(col("id") % 200, lit(0)).cast("string").alias("key")
    )
    sharded = routing.with_shard(routing.key_by(df, "key"), "key", 8).withColumn(
        "p", spark_partition_id()
    )
    assignments = set(to_tuples(sharded))
    keys_per_shard = Counter(shard for _, shard, _ in assignments)
    assert len(assignments) == 200
    assert set(keys_per_shard) == set(range(8)) and max(keys_per_shard.values()) < 50


def test_map_rows_preserves_nan_null_and_int64_values(readings):
    assert_same_rows(
        mapping.map_rows(readings, lambda batch: batch, READING_SCHEMA), ROWS
    )


def test_only_flat_map_may_change_row_count(readings):
    assert (
        mapping.flat_map_rows(
            readings, lambda batch: batch.drop_null(), READING_SCHEMA
        ).count()
        == 3
    )
    with pytest.raises(PythonException, match="a mapping turned"):
        mapping.map_rows(
            readings, lambda batch: batch.drop_null(), READING_SCHEMA
        ).collect()


def test_map_with_params_builds_mapper_once(spark):
    calls = []

    def scale_by(factor):
        calls.append(factor)
        return lambda batch: pa.record_batch({"id": pc.multiply(batch["id"], factor)})

    scaled = mapping.map_with_params(spark.range(0, 4, 1, 4), scale_by, 3, "id BIGINT")
    assert_same_rows(scaled, [(0,), (3,), (6,), (9,)])
    assert calls == [3]


@pytest.mark.parametrize("fails", [False, True])
def test_resource_is_opened_once_per_task_and_always_closed(
    spark, configure, tmp_path, fails
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})

    def map_batch(batch, call_log):
        call_log.append("map")
        if fails:
            raise RuntimeError("the mapping broke")
        return batch

    def close(call_log):
        (tmp_path / uuid.uuid4().hex).write_text(" ".join([*call_log, "close"]))

    one_nonempty_partition_df = spark.range(0, 8, 1, 2).filter("id < 4")
    mapped = mapping.map_with_resource(
        one_nonempty_partition_df, lambda: ["open"], map_batch, close, "id BIGINT"
    )
    if fails:
        with pytest.raises(PythonException, match="the mapping broke"):
            mapped.collect()
    else:
        assert len(mapped.collect()) == 4
    expected = "open map close" if fails else "open map map close"
    assert [file.read_text() for file in tmp_path.iterdir()] == [expected]
