"""Tests for session configuration and concurrent actions."""

from cartlake.session import (
    STREAMING_CONF,
    TUNING_CONF,
    run_concurrently,
    stream_session,
    tuned,
)


def test_tuning_applies_only_to_unset_configs(spark):
    session = spark.newSession()
    overridden_key, unset_key = list(TUNING_CONF)[:2]
    session.conf.set(overridden_key, "false")
    tuned(lambda spark: spark.range(1))(session)
    assert (session.conf.get(overridden_key), session.conf.get(unset_key)) == (
        "false",
        TUNING_CONF[unset_key],
    )


def test_concurrent_actions_return_results_in_input_order(spark):
    assert run_concurrently(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]


def test_stream_session_overrides_shuffle_partitions_and_inherits_other_configs(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    streaming_session = stream_session(session, 2)
    assert streaming_session.conf.get("spark.sql.files.maxPartitionBytes") == "1g"
    assert [
        s.conf.get("spark.sql.shuffle.partitions") for s in (session, streaming_session)
    ] == ["8", "2"]


def test_streaming_configs_do_not_leak_into_caller_session(spark):
    session = spark.newSession()
    streaming_session = tuned(stream_session)(session)
    for key, value in STREAMING_CONF.items():
        assert (session.conf.get(key, None), streaming_session.conf.get(key)) == (
            None,
            value,
        )
