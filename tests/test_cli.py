"""The command-line entry point lists every job with its one-line description."""

from __future__ import annotations

import inspect

from songlab.__main__ import jobs, main


def test_jobs_take_spark_and_folder():
    found = jobs()
    for name in ("assemble_song_catalog", "merge_song_corpora", "train_and_evaluate",
                 "predict_requests_batch", "predict_requests_stream"):
        assert name in found
    assert all(list(inspect.signature(fn).parameters) == ["spark", "folder"] for fn in found.values())
    assert all(fn.__doc__ for fn in found.values())


def test_list_prints_every_job(capsys):
    main(["--list"])
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == len(jobs())
