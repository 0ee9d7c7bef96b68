"""Structured Streaming jobs that keep the model tables current as visit records arrive.

Records arrive in keying order, so a record can be months late for its visit
date and copies of one record can arrive far apart. Every job processes each
micro-batch with ``foreachBatch`` against the versioned store:

* the raw batch is appended to a log as a part tagged with the batch id, so a
  replayed batch (after a restart from the checkpoint) adds nothing twice;
* the nests of the batch are built again from all their log rows, because a
  nest's rows depend on its own visits alone; other nests are not touched;
* the maintained table gets these rows as a part tagged with the batch id, with
  a list of the nests whose earlier rows they replace; a replay changes nothing.

Nothing is dropped for lateness: there is no watermark, because a late record
must still change its entity's rows.
"""

from sojourn.streaming.maintain import (
    maintain_broods,
    maintain_intervals,
    maintain_site_year_counts,
    pass_first_copies,
)

__all__ = ["maintain_intervals", "maintain_broods", "maintain_site_year_counts",
           "pass_first_copies"]
