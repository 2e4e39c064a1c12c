"""Records that wait for a schema move to the topic once, also when a replay breaks off."""

from __future__ import annotations

import pytest

from logstrand.plans.accounts import decode_waiting_changes, publish_changes
from logstrand.sources.registry import load_registry
from logstrand.streaming.replay import DeadLetters
from logstrand.streaming.runner import read_batches
from tests.helpers import account_v1, account_v2, long_bytes, registry_df, topic_df, ts


def test_replay(spark, tmp_path, monkeypatch):
    # Made-up changes: two of schema 1, two of schema 2, a tombstone, a bad magic byte.
    values = [account_v1("a", 1), account_v2("b", 2), None, b"\x01", account_v2("c", 3), account_v1("d", 4)]
    changes = topic_df(spark, [(long_bytes(i), v, "t", 0, i, ts(i)) for i, v in enumerate(values)])
    full = load_registry(registry_df(spark))
    letters = DeadLetters(spark, str(tmp_path / "letters"), str(tmp_path / "topic"))
    published = lambda: sorted(r.offset for r in read_batches(spark, letters.topic_dir).collect())
    waiting = lambda: sorted((r.offset, r.reason) for r in letters.waiting().collect())
    replay = lambda registry: letters.replay(lambda w: decode_waiting_changes(w, registry))

    early = {k: v for k, v in full.items() if k != 2}
    publish_changes(changes, early, letters)
    assert (published(), waiting()) == ([0, 2, 5], [(1, "unknown_schema"), (3, "magic_byte"), (4, "unknown_schema")])
    assert replay(early) == 0
    assert published() == [0, 2, 5]

    def breaks_off(*_):
        raise RuntimeError("made-up crash between the two writes")

    with monkeypatch.context() as m:
        m.setattr(letters, "_write", breaks_off)
        with pytest.raises(RuntimeError):
            replay(full)
    assert replay(full) == 2
    assert (published(), waiting()) == ([0, 1, 2, 4, 5], [(3, "magic_byte")])
    # The job repeats its batch, which puts the same records aside again.
    publish_changes(changes, early, letters)
    assert (published(), waiting()) == ([0, 1, 2, 4, 5], [(3, "magic_byte")])
    assert replay(full) == 0
