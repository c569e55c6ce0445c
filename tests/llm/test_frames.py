import threading

from hearthmill.distributed.concurrency import map_concurrently
from hearthmill.llm import frames

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def test_concurrent_writes_restore_session_config(spark, monkeypatch):
    original_value, early_started, late_started, early_finished = spark.conf.get(
        SHUFFLE_CLEANUP_CONF
    ), *(threading.Event() for _ in range(3))

    def fake_materialize(df, label: str) -> str:
        started, wait_event = (
            (early_started, late_started)
            if label == "early"
            else (late_started, early_finished)
        )
        started.set()
        assert wait_event.wait(30)
        return spark.conf.get(SHUFFLE_CLEANUP_CONF)

    def run_write(label: str) -> str:
        assert label == "early" or early_started.wait(30)
        value_during_write = frames.stored(spark.range(1), label)
        early_finished.set()
        return value_during_write

    monkeypatch.setattr(frames, "materialize", fake_materialize)

    assert map_concurrently(spark, run_write, ["early", "late"]) == ["true", "true"]
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == original_value == "false"
