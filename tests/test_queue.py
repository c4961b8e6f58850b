"""Queue ingestion against a stand-in broker with made-up messages."""

import json
import os

import pytest

from streamlens.sources.queue import ingest_queue


class Broker:
    """One consumer's connection. Messages wait in a file for each consumer, and
    tags count only on the connection that gave them out."""

    def __init__(self, folder, consumer, fail_at=None):
        self.path, self.fail_at = f"{folder}/{consumer}.json", fail_at
        self.given = {}

    def fetch(self, limit):
        with open(self.path) as f:
            waiting = json.load(f)
        batch = [m for m in waiting if m not in self.given.values()][:limit]
        tags = [len(self.given) + i for i in range(len(batch))]
        self.given.update(zip(tags, batch))
        return [(tag, message, message) for tag, message in zip(tags, batch)]

    def ack(self, tags):
        done = [self.given[t] for t in tags]
        if self.fail_at in done and not os.path.exists(f"{self.path}.failed"):
            open(f"{self.path}.failed", "w").close()
            raise ConnectionError("lost between landing and acknowledging")
        with open(self.path) as f:
            waiting = json.load(f)
        with open(self.path, "w") as f:
            json.dump([m for m in waiting if m not in done], f)

    def close(self):
        self.given = None


def test_messages_land_before_they_are_acknowledged(spark, tmp_path):
    messages = [[f"{c}-{i}" for i in range(25)] for c in range(2)]
    for consumer, waiting in enumerate(messages):
        (tmp_path / f"{consumer}.json").write_text(json.dumps(waiting))
    folder, landing = str(tmp_path), str(tmp_path / "landed")
    with pytest.raises(Exception, match="lost between"):
        ingest_queue(spark, lambda c: Broker(folder, c, "1-12"), landing, 2, batch_size=10)
    rows = ingest_queue(spark, lambda c: Broker(folder, c), landing, 2, batch_size=10).collect()
    landed = {r.body: r.deliveries for r in rows}
    assert len(rows) == len(landed) and set(landed) == {m for waiting in messages for m in waiting}
    assert max(landed.values()) == 2
    assert [m for m, n in landed.items() if n > 1 and not m.startswith("1-1")] == []  # only the lost batch came twice
    assert all(json.loads((tmp_path / f"{c}.json").read_text()) == [] for c in range(2))
    assert ingest_queue(spark, lambda c: Broker(folder, c), landing, 2).count() == len(landed)
