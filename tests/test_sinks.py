"""External writers driven through stand-in clients.

The stand-in client below is made up for the test: it records every call as
a JSON line in a folder, one file per opened connection, so the test can see
what each partition sent.
"""

import glob
import json
import os
import uuid

from pyspark.sql import functions as F

from streamlens.plans import audit, payments
from streamlens.sinks import external


class RecordingClient:
    """Stand-in for a search index / store / queue / topic client."""

    def __init__(self, folder):
        os.makedirs(folder, exist_ok=True)
        self.path = os.path.join(folder, f"conn-{uuid.uuid4().hex}.jsonl")
        self.out = open(self.path, "a")

    def _log(self, kind, items):
        self.out.write(json.dumps({"call": kind, "items": items}) + "\n")

    def bulk_upsert(self, index, docs):
        self._log("upsert:" + index, docs)

    def put(self, table, puts):
        self._log("put:" + table, [(k, f, q, v.decode("utf-8")) for k, f, q, v in puts])

    def lpush_many(self, pairs):
        self._log("lpush", pairs)

    def publish_many(self, messages):
        self._log("publish", messages)

    def send_many(self, topic, records):
        self._log("send:" + topic, records)

    def close(self):
        self.out.close()


def _calls(folder):
    out = []
    for path in glob.glob(os.path.join(folder, "*.jsonl")):
        with open(path) as f:
            out.append([json.loads(line) for line in f])
    return out


def test_document_upserts_converge(spark, sf001, tmp_path):
    folder = str(tmp_path / "index")
    docs = audit.audit_documents(spark, sf001)
    for _ in range(2):
        external.bulk_upsert_documents(docs, lambda: RecordingClient(folder), "auditindex", batch_size=100)
    index = {}
    for conn in _calls(folder):
        for call in conn:
            assert len(call["items"]) <= 100
            index.update({d: s for d, s in call["items"]})
    assert index == {r.doc_id: r.source for r in docs.collect()}


def test_lpush_keeps_order_per_key(spark, sf001, tmp_path):
    folder = str(tmp_path / "kv")
    accepted = payments.read_payments(spark, sf001).select(
        "id", F.col("money").cast("string").alias("amount"), "ingest_ts", "line_id")
    external.push_lists(accepted, lambda: RecordingClient(folder), key="id", value="amount",
                        order=["ingest_ts", "line_id"], batch_size=50)
    lists = {}
    connections_per_key = {}
    for n, conn in enumerate(_calls(folder)):
        for call in conn:
            for key, amount in call["items"]:
                lists.setdefault(key, []).insert(0, amount)
                connections_per_key.setdefault(key, set()).add(n)
    assert all(len(c) == 1 for c in connections_per_key.values())
    want = {r.id: r.amounts for r in payments.payment_lists(spark, sf001).collect()}
    assert lists == want
