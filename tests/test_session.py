"""Tests that library defaults never override explicit session configuration."""

from contextlib import ExitStack

import pytest

from orderlake.session import create_session, preferring

CHOSEN = "spark.sql.shuffle.partitions"
LEFT_OPEN = "spark.sql.files.maxRecordsPerFile"


def test_preferred_settings_are_unset_on_context_exit(spark):
    with preferring(spark, {CHOSEN: 3, LEFT_OPEN: 5}):
        assert (spark.conf.get(CHOSEN), spark.conf.get(LEFT_OPEN)) == ("8", "5")
    assert spark.conf.get(LEFT_OPEN, None) is None


def test_overlapping_contexts_keep_settings_until_last_exit(spark):
    first_stack = ExitStack()
    second_stack = ExitStack()
    for stack in (first_stack, second_stack):
        stack.enter_context(preferring(spark, {LEFT_OPEN: 5}))
    first_stack.close()
    assert spark.conf.get(LEFT_OPEN, None) == "5"
    second_stack.close()
    assert spark.conf.get(LEFT_OPEN, None) is None


def test_create_session_applies_only_missing_settings(spark, monkeypatch):
    monkeypatch.setattr("orderlake.session.SETTINGS", {CHOSEN: "3", LEFT_OPEN: "5"})
    try:
        assert create_session() is spark
        assert (spark.conf.get(CHOSEN), spark.conf.get(LEFT_OPEN)) == ("8", "5")
    finally:
        spark.conf.unset(LEFT_OPEN)


def test_create_session_rejects_non_string_app_name():
    with pytest.raises(TypeError, match="app_name"):
        create_session(7)
