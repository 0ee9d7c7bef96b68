"""The command line runs a preparation job end to end."""

from __future__ import annotations

import tempfile

from sojourn.__main__ import main


def test_prep_job_prints_counts(spark, small_dir, capsys, monkeypatch):
    monkeypatch.setattr(spark, "stop", lambda: None)   # keep the shared test session alive
    work = tempfile.mkdtemp(prefix="cli-")
    main(["prep", small_dir, "--work-dir", work])
    out = capsys.readouterr().out
    for name in ("nest_intervals", "chick_intervals", "nest_intervals_clean",
                 "chick_intervals_clean", "broods"):
        assert name in out
