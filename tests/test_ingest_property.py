"""Ingestion against a plain-Python loader on random landings: several
versions per file, already known or loaded versions, blank, truncated, array
and key-less lines, repeated keys and keys already stored. All landed lines
are made up for the test, some deliberately corrupted."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from revstar.functions.filenames import category_from_filename
from revstar.plans.ingest import ingest_landed_reviews
from revstar.sources.warehouse import Warehouse

NAMES = ["Gift_Cards.jsonl.gz", "Digital_Music.jsonl.gz", "meta_Handmade.jsonl"]
LEDGER = ("file_name string, file_hash string, file_path string, download_time timestamp_ntz, "
          "loaded_to_dw boolean, source_url string")
LANDED = ("path string, filename string, hash string, size_bytes bigint, "
          "fetched_at timestamp_ntz, url string")
RAW = ("review_id string, asin string, parent_asin string, user_id string, reviewer_name string, "
       "review_text string, overall_rating double, summary string, unix_review_time bigint, "
       "review_time timestamp_ntz, helpful_vote int, verified_purchase boolean, images string, "
       "_loaded_at timestamp_ntz, _source_file string, category string")
T0 = dt.datetime(2025, 1, 1)

good_line = st.builds(lambda u, a, t: json.dumps({"user_id": f"u{u}", "asin": f"A{a}", "text": t}),
                      st.integers(0, 4), st.integers(0, 3), st.sampled_from(["x", "y", None]))
bad_line = st.sampled_from(['{"user_id": "u1", "asin', "[1, 2]", "7", json.dumps({"asin": "A1"}),
                            json.dumps({"user_id": None})])
blank_line = st.sampled_from(["", "   ", "\t"])
file_lines = st.lists(st.one_of(good_line, good_line, good_line, blank_line, bad_line),
                      min_size=0, max_size=6)
version = st.tuples(st.integers(0, len(NAMES) - 1), st.integers(0, 3), file_lines,
                    st.sampled_from(["landed", "pending", "loaded"]))


def _category(name: str) -> str:
    stem = name[:-3] if name.endswith(".gz") else name
    stem = stem.rsplit("/", 1)[-1]
    stem = stem.rsplit(".", 1)[0] if "." in stem else stem
    return stem.replace("meta_", "").lower() or "unknown"


def _problem(line: str):
    if line.strip() == "":
        return None
    try:
        obj = json.loads(line)
    except ValueError:
        return "malformed"
    if not isinstance(obj, dict):
        return "malformed"
    return None if obj.get("user_id") is not None else "missing_user_id"


def brute_force(versions, stored_keys):
    """Expected appended (category, key, asin, text, source file) rows and
    the paths of the versions that load."""
    ledger, landed, lines = {}, [], {}
    for i, (n, h, body, state) in enumerate(versions):
        name, digest = NAMES[n], f"{h:032x}"
        path = f"landing/{digest[:8]}_{name}#{i}"
        lines.setdefault(path, body)
        if state == "landed":
            landed.append((name, digest, path, T0 + dt.timedelta(hours=i)))
        elif (name, digest) not in ledger:
            ledger[(name, digest)] = {"path": path, "time": T0 + dt.timedelta(hours=i),
                                      "loaded": state == "loaded"}
    for name, digest, path, fetched in sorted(landed, key=lambda r: (r[3], r[2])):
        if (name, digest) not in ledger:
            ledger[(name, digest)] = {"path": path, "time": T0 + dt.timedelta(days=400),
                                      "loaded": False}
    pending = sorted(((v["time"], k[0], k[1], v["path"]) for k, v in ledger.items()
                      if not v["loaded"]))
    seen, out, loaded_paths = set(stored_keys), [], set()
    for _, name, _, path in pending:
        body = lines.get(path)
        # A file that the landing lists without lines is empty; otherwise it is missing
        # and blocks itself and every later version, like a bad one.
        if not body and path not in {p for _, _, p, _ in landed} or any(_problem(line) for line in body or []):
            break
        loaded_paths.add(path)
        for line in body or []:
            if line.strip() == "":
                continue
            obj = json.loads(line)
            key = (_category(name), obj["user_id"])
            if key not in seen:
                seen.add(key)
                out.append((key[0], key[1], obj.get("asin"), obj.get("text"), name))
    return ledger, landed, lines, sorted(out, key=repr), loaded_paths


@settings(max_examples=8, deadline=None, phases=[Phase.explicit, Phase.reuse, Phase.generate],
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(versions=st.lists(version, min_size=1, max_size=5),
       stored=st.lists(st.tuples(st.integers(0, 2), st.integers(0, 4)), max_size=3))
def test_ingestion_matches_plain_python_loader(spark, versions, stored):
    stored_keys = {(_category(NAMES[n]), f"u{u}") for n, u in stored}
    ledger, landed, lines, expected, loaded_paths = brute_force(versions, stored_keys)
    store = Warehouse(spark, tempfile.mkdtemp(prefix="revstar-prop-"), seeds={})
    ledger_df = spark.createDataFrame(
        [(k[0], k[1], v["path"], v["time"], v["loaded"], None) for k, v in ledger.items()
         if v["time"] < T0 + dt.timedelta(days=400)], LEDGER)
    store.replace(ledger_df, "file_ledger")
    raw = spark.createDataFrame(
        [(u, None, None, u, None, None, None, None, None, None, 0, False, "[]", T0, "old", c)
         for c, u in sorted(stored_keys)], RAW)
    store.append(raw, "reviews_raw", partition_by=["category"])
    landed_df = spark.createDataFrame(
        [(p, n, h, 1, f, "u") for n, h, p, f in landed], LANDED)
    lines_df = spark.createDataFrame(
        [(p, i + 1, line) for p, body in lines.items() for i, line in enumerate(body)],
        "source_path string, line_no bigint, line string")
    result = ingest_landed_reviews(store, landed_df, lines_df, T0 + dt.timedelta(days=400))
    got = sorted(((r.category, r.review_id, r.asin, r.review_text, r._source_file)
                  for r in result.appended.collect()), key=repr)
    assert got == expected
    flags = {r.file_path: r.loaded_to_dw for r in store.read("file_ledger").collect()}
    for (name, digest), v in ledger.items():
        assert flags[v["path"]] == (v["loaded"] or v["path"] in loaded_paths)
    names = spark.createDataFrame([(n,) for n in NAMES], "n string")
    assert [r[0] for r in names.select(category_from_filename("n")).collect()] == \
        [_category(n) for n in NAMES]
