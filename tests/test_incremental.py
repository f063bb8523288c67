"""Resumable file ingest: stops anywhere, resumes without losing or doubling rows."""

from __future__ import annotations

from orderlake.plans import incremental

from rows import feed, order, ts


def rows():
    out = []
    for f in range(6):
        for k in range(4):
            seq = f * 10 + k
            out.append(order(seq, 1000 + seq, file=f"file{f}.json", at=ts(f, k)))
    out.append(order(12, 1012, file="file5.json", at=ts(1, 2)))   # copy in another file
    out.append(order(3, 1003, file="file0.json", at=ts(0, 3)))    # copy in the same file
    return out


def snapshot(spark, target):
    return sorted(tuple(r) for r in incremental.read_ingested(spark, target).collect())


def test_interrupted_runs_equal_one_run(spark, workdir):
    df = feed(spark, rows())
    whole = f"{workdir}/whole"
    incremental.catch_up(spark, df, whole, files_per_run=100)
    expected = snapshot(spark, whole)
    assert len(expected) == 24

    parts = f"{workdir}/parts"
    assert incremental.ingest_next_files(spark, df, parts, max_files=2) == 1
    # A run that stops after writing but before recording its files.
    assert incremental.write_run(spark, df, parts, max_files=3) is not None
    assert len(snapshot(spark, parts)) == 8
    incremental.catch_up(spark, df, parts, files_per_run=1)
    assert snapshot(spark, parts) == expected
    # Nothing new: another run changes nothing.
    assert incremental.ingest_next_files(spark, df, parts, max_files=5) == 0
    assert snapshot(spark, parts) == expected
    log = incremental.read_progress(spark, parts).collect()
    assert sorted(r["source_file"] for r in log) == [f"file{i}.json" for i in range(6)]
