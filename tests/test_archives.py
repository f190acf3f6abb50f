"""Streaming ingestion of compressed files. All reviews are made up for the test, and some
files are deliberately damaged."""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import json
import tempfile

import pytest

from revstar.plans.jobs import fingerprint_landed_files_job
from revstar.sources.tables import read_table
from revstar.sources.warehouse import Warehouse
from revstar.streaming.archives import BROKEN, QUARANTINE, run_archive_ingest
from tests.conftest import sf_dir

SCHEMA = "path string, file_name string, fetched_at timestamp, content binary"


def review(user, asin="A", **more):
    return json.dumps({"user_id": user, "asin": asin, "timestamp": 1_700_000_000_000, **more})


def packed(*lines):
    return gzip.compress("\n".join(lines).encode(), mtime=0)


class StoppedStore(Warehouse):
    def publish(self, version, replaced, appended):
        if "reviews_raw" in appended:
            raise InterruptedError
        super().publish(version, replaced, appended)


def test_compressed_files_load_once_and_broken_ones_are_set_aside(spark):
    root = tempfile.mkdtemp(prefix="revstar-archives-")
    gift = packed(review("u1", text="first"), "", review("u2"))
    files = [
        ("Gift_Cards.jsonl.gz", gift),
        ("Gift_Cards.jsonl.gz", gift),
        ("Gift_Cards.jsonl.gz", packed(review("u1", text="later copy"), review("u3"))),
        ("007.jsonl.gz", packed(review("u1")) + packed("", review("u4"))),
        ("Empty.jsonl.gz", packed()),
        ("Cut.jsonl.gz", packed(review("u5"), review("u6"))[:-9]),
        ("Latin.jsonl.gz", gzip.compress(review("u7").encode() + b"\n\xff\xfe")),
        ("Two.jsonl.gz", packed(review("u8"), review("u9") + " " + review("u9"))),
        ("Nobody.jsonl.gz", packed(json.dumps({"asin": "A"}))),
        ("Nothing.jsonl.gz", b""),
    ]

    def land(part, rows):
        start = dt.datetime(2025, 1, 1 + part)
        spark.createDataFrame([(f"{part}/{i:02d}/{name}", name, start + dt.timedelta(minutes=i), content)
                               for i, (name, content) in enumerate(rows)], SCHEMA).write.mode("append").parquet(f"{root}/in")

    land(0, files)
    with pytest.raises(Exception, match="InterruptedError"):
        run_archive_ingest(spark, f"{root}/in", StoppedStore(spark, f"{root}/store"), f"{root}/progress")
    store = Warehouse(spark, f"{root}/store")
    assert store.read("reviews_raw").count() == 0 and store.read("file_ledger") is None
    run_archive_ingest(spark, f"{root}/in", store, f"{root}/progress")

    def loaded():
        return sorted((r.category, r.user_id, r.review_text, r.file_hash) for r in store.read("reviews_raw").collect())

    md5 = {i: hashlib.md5(content).hexdigest() for i, (_, content) in enumerate(files)}
    expected = [("007", "u1", None, md5[3]), ("007", "u4", None, md5[3]), ("gift_cards", "u1", "first", md5[0]),
                ("gift_cards", "u2", None, md5[0]), ("gift_cards", "u3", None, md5[2])]
    assert loaded() == expected
    assert {(r.file_name, r.line_no, r.reason) for r in store.read_appended(QUARANTINE).collect()} == {
        ("Cut.jsonl.gz", 2, BROKEN), ("Latin.jsonl.gz", 1, BROKEN), ("Two.jsonl.gz", 2, "malformed"),
        ("Nobody.jsonl.gz", 1, "missing_user_id"), ("Nothing.jsonl.gz", 1, BROKEN)}
    flags = {(r.file_name, r.file_hash): r.loaded_to_dw for r in store.read("file_ledger").collect()}
    assert len(flags) == 9 and sum(flags.values()) == 4 and flags["Empty.jsonl.gz", md5[4]]

    land(1, [*files[:1], files[7], ("Gift_Cards.jsonl.gz", packed(review("u2"), review("u2", "B")))])
    run_archive_ingest(spark, f"{root}/in", store, f"{root}/progress")
    assert len(loaded()) == 6 and store.read_appended(QUARANTINE).count() == 5
    assert store.read("file_ledger").count() == 10


def test_fingerprints_are_md5_of_the_stored_bytes(spark):
    files = read_table(spark, sf_dir("sf0.001"), "landed_archives").collect()
    found = {r.path: (r.file_hash, r.size_bytes) for r in fingerprint_landed_files_job(spark, sf_dir("sf0.001")).collect()}
    assert found == {r.path: (hashlib.md5(r.content).hexdigest(), len(r.content)) for r in files}
