"""The per-key lookup: one answer per key, also over a stop and a rerun."""

import datetime as dt
import os

import pytest

from citepulse.operators.enrich import enrich_with


def calls(folder):
    """Each lookup leaves a file named after its key, so calls in other processes count."""
    return sorted(int(name.split("-")[0]) for name in os.listdir(folder))


def lookup(folder, stop_at=None):
    # Made-up service: it fails for keys that end in 3, knows nothing of those that end in 4, and can break down.
    def fetch(key):
        if key == stop_at:
            os._exit(1)
        open(os.path.join(folder, f"{key}-{os.urandom(4).hex()}"), "w").close()
        if key % 10 == 3:
            raise TimeoutError(f"no answer for {key}")
        return None if key % 10 == 4 else {"key": key, "name": "ü"}

    return fetch


def test_each_key_is_asked_once_and_reruns_ask_for_the_rest(spark, tmp_path):
    folder, log = str(tmp_path / "calls"), str(tmp_path / "log")
    os.mkdir(folder)
    start = dt.datetime(2024, 1, 1)
    rows = spark.createDataFrame([(k,) for k in [*range(40), *range(20), None]], "pmid long")
    found = enrich_with(rows.where("pmid < 30 or pmid is null"), "pmid", lookup(folder), log, clock=lambda: start, portions=4)
    assert calls(folder) == list(range(30))
    assert {r.key: (r.resp, r.err, r.ts) for r in found.collect()} == {
        k: (None if k % 10 in (3, 4) else f'{{"key": {k}, "name": "ü"}}', f"TimeoutError: no answer for {k}" if k % 10 == 3 else None, start)
        for k in range(30)}
    assert enrich_with(rows, "pmid", lookup(folder), log, portions=3).count() == 40
    assert calls(folder) == list(range(40))
    assert enrich_with(rows, "pmid", lookup(folder), log).count() == 40 and len(calls(folder)) == 40


def test_a_stop_keeps_the_answers_of_finished_portions(spark, tmp_path):
    folder, log = str(tmp_path / "calls"), str(tmp_path / "log")
    os.mkdir(folder)
    rows = spark.range(200).withColumnRenamed("id", "pmid")
    with pytest.raises(Exception):
        enrich_with(rows, "pmid", lookup(folder, stop_at=77), log, portions=8)
    logged = {r.key for r in spark.read.parquet(log).collect()}
    before = len(calls(folder))
    assert 0 < len(logged) < 200 and 77 not in logged
    assert enrich_with(rows, "pmid", lookup(folder), log, portions=8).select("key").distinct().count() == 200
    assert spark.read.parquet(log).count() == 200 and len(calls(folder)) - before == 200 - len(logged)


def test_no_keys_give_an_empty_log(spark, tmp_path):
    rows = spark.createDataFrame([(None,)], "pmid long")
    found = enrich_with(rows, "pmid", lambda key: key, str(tmp_path / "log"))
    assert found.count() == 0 and found.columns == ["key", "resp", "err", "ts"]
