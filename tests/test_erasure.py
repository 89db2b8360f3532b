"""Erasing closed accounts: complete, repeatable, and without effect if it fails."""

from __future__ import annotations

import os
import uuid

import pytest

from songstar.plans.erasure import erase_closed_accounts, publish_listening
from songstar.sinks import releases
from songstar.sinks.tables import create_namespace
from songstar.sources.tables import read_play_log, read_song_catalog
from tests.conftest import data_dir


def test_erased_from_all_tables_or_from_none(spark, scratch_dir, monkeypatch):
    log, catalog = read_play_log(spark, data_dir("odd")), read_song_catalog(spark, data_dir("odd"))
    user, session = log.where("page = 'NextSong' AND userId <> '' AND sessionId IS NOT NULL").select("userId", "sessionId").first()
    # One listener closes the account here, and a play without a number joins their session.
    log = log.where("page <> 'Cancellation Confirmation' OR page IS NULL")
    extra = log.where(f"userId = '{user}' AND sessionId = {session} AND page = 'NextSong'").limit(1)
    closing = extra.selectExpr(*("'Cancellation Confirmation' AS page" if c == "page" else c for c in log.columns))
    unnamed = extra.selectExpr(*("'' AS userId" if c == "userId" else c for c in log.columns))
    ns = f"e_{uuid.uuid4().hex[:8]}"
    create_namespace(spark, ns, os.path.join(scratch_dir, "_catalog"))
    name = f"{ns}.listening"
    releases.create_release(spark, name, os.path.join(scratch_dir, "listening"))
    counts = lambda: {t: rows.count() for t, rows in releases.read_release(spark, name).items()}
    publish_listening(spark, catalog, log, name, 1)
    assert erase_closed_accounts(spark, name, 2) == 0
    publish_listening(spark, catalog, log.unionByName(closing).unionByName(unnamed), name, 3)
    releases.publish(spark, name, 3, {"songs": catalog}, keep_others=True)
    before = counts()

    def fail(*_):
        raise OSError("no space")

    with monkeypatch.context() as broken:
        broken.setattr(releases, "replace_rows", fail)
        with pytest.raises(OSError):
            erase_closed_accounts(spark, name, 4)
    assert counts() == before
    assert erase_closed_accounts(spark, name, 5) == 1
    after, tables = counts(), releases.read_release(spark, name)
    assert after["songs"] == before["songs"] and after["users"] < before["users"] and after["quarantined_plays"] < before["quarantined_plays"]
    assert not tables["users"].where(f"user_id = {user}").count() and not tables["songplays"].where(f"user_id = {user}").count()
    own = log.where(f"TRY_CAST(userId AS INT) = {user}")
    sessions = own.select("sessionId").distinct()
    nameless = log.where("TRY_CAST(userId AS INT) IS NULL").join(sessions, "sessionId", "left_semi")
    assert after["log"] == log.count() - own.count() - nameless.count()
    assert erase_closed_accounts(spark, name, 6) == 0 and counts() == after
