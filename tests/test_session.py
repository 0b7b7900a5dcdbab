import pytest

from strongroom.session import (
    SHUFFLE_PARTITIONS_KEY,
    tune_for_streaming,
    get_shuffle_partitions,
    run_concurrently,
)


def test_explicit_settings_override_defaults(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "America/St_Johns"
    assert "RocksDB" in spark.conf.get("spark.sql.streaming.stateStore.providerClass")


def test_streaming_reduces_shuffle_partitions_only_when_unset(spark):
    assert tune_for_streaming(spark) is spark
    untuned_session = spark.newSession()
    untuned_session.conf.unset(SHUFFLE_PARTITIONS_KEY)
    assert (
        get_shuffle_partitions(tune_for_streaming(untuned_session))
        == spark.sparkContext.defaultParallelism
    )
    assert get_shuffle_partitions(untuned_session) == 200


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: results.append(6 // divisor), [0, 2, 3])
    assert sorted(results) == [2, 3]
