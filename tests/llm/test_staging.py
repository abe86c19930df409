"""Test that staging restores the session configuration."""

from matchform.llm.staging import SHUFFLE_CLEANUP, _freeing_shuffles


def test_overlapping_writes_restore_config_only_after_last_exit(spark):
    original_value = spark.conf.get(SHUFFLE_CLEANUP)
    contexts = [_freeing_shuffles(spark) for _ in range(2)]
    for context in contexts:
        context.__enter__()
    values_after_exit = [
        context.__exit__(None, None, None) or spark.conf.get(SHUFFLE_CLEANUP)
        for context in contexts
    ]
    assert values_after_exit == ["true", original_value]
