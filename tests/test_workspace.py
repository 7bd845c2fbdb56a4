from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from rowtide.files import FileSystemClient
from rowtide.session import unless_set
from rowtide.workspace import (
    cached,
    release_materialized,
    discarding_tables,
    materialize,
    new_workspace,
    save,
    get_checkpoint_dir,
)
from tests.support.sessions import create_isolated_session


def test_intermediate_results_are_stored_in_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    df = materialize(spark.range(3))
    assert df.count() == 3 and all(checkpoint_dir in file for file in df.inputFiles())
    first_workspace = new_workspace(spark, "job")
    second_workspace = new_workspace(spark, "job")
    assert first_workspace != second_workspace and first_workspace.startswith(
        checkpoint_dir
    )


def test_cluster_requires_configured_checkpoint_dir():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_outermost_cached_context_unpersists_even_on_error(spark):
    df = spark.range(3)
    with pytest.raises(KeyError), cached(df):
        with cached(df):
            pass
        assert df.is_cached
        raise KeyError
    assert not df.is_cached


def test_unless_set_preserves_user_config_and_unsets_defaults_on_exit(spark):
    session = create_isolated_session(spark, {"example.chosen": "theirs"})
    with unless_set(session, {"example.chosen": "ours", "example.open": "ours"}):
        assert (
            session.conf.get("example.chosen"),
            session.conf.get("example.open"),
        ) == ("theirs", "ours")
    assert (
        session.conf.get("example.chosen"),
        session.conf.get("example.open", None),
    ) == ("theirs", None)


def test_unless_set_keeps_default_until_last_overlapping_context_exits(spark):
    session = create_isolated_session(spark, {})
    with ExitStack() as stack:
        with unless_set(session, {"example.open": "ours"}):
            stack.enter_context(unless_set(session, {"example.open": "ours"}))
        assert session.conf.get("example.open") == "ours"
    assert session.conf.get("example.open", None) is None


def test_release_materialized_deletes_only_materialized_tables(spark, tmp_path):
    materialized_df = materialize(spark.range(3))
    saved_df = save(spark.range(3), f"{tmp_path}/theirs")
    materialized_file = materialized_df.inputFiles()[0]
    release_materialized(materialized_df, saved_df)
    assert (
        not FileSystemClient(spark, materialized_file).exists(materialized_file)
        and saved_df.count() == 3
    )


def test_discarding_tables_deletes_only_tables_in_its_scope_even_on_error(spark):
    def create_materialized_file() -> Path:
        return Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)

    preexisting_file = create_materialized_file()
    with discarding_tables(), ThreadPoolExecutor(1) as pool:
        with pytest.raises(OSError, match="staged"), discarding_tables():
            inner_file = create_materialized_file()
            raise OSError("failure staged by the test")
        outer_file = create_materialized_file()
        other_thread_file = pool.submit(create_materialized_file).result()
        assert outer_file.exists() and not inner_file.exists()
    assert (
        preexisting_file.exists()
        and other_thread_file.exists()
        and not outer_file.exists()
    )
