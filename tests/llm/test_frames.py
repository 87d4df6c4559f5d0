"""Tests that session config is set once per job and never modified by operators."""

import pytest

from reelworks.llm.frames import SHUFFLE_CLEANUP_SETTING, job, store
from tests.support import settings


@job
def setting_in_a_job(spark):
    return spark.conf.get(SHUFFLE_CLEANUP_SETTING, None)


def test_store_does_not_modify_session_config(spark, monkeypatch):
    monkeypatch.setattr(
        type(spark.conf),
        "set",
        lambda _, key, value: pytest.fail(f"{key} was set to {value}"),
    )
    assert store(spark.range(5).repartition(2)).count() == 5


def test_job_enables_shuffle_cleanup_and_restores_config_on_failure(spark):
    @job
    def failing_job(spark):
        assert (
            setting_in_a_job(spark) == spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "true"
        )
        raise InterruptedError

    with pytest.raises(InterruptedError):
        failing_job(spark)
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None


def test_job_respects_explicit_session_config(spark):
    with settings(spark, {SHUFFLE_CLEANUP_SETTING: "false"}):
        assert (
            setting_in_a_job(spark)
            == spark.conf.get(SHUFFLE_CLEANUP_SETTING, None)
            == "false"
        )
