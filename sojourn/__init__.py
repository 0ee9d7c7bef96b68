"""sojourn: event-history preparation for large visit logs on Apache Spark.

A visit log records repeated visits to tracked entities (here: shorebird nests).
The library turns it into analysis-ready tables for survival and
before-after-control-impact studies:

* interval tables, one row per visit and life stage, with days at risk,
  a terminal competing-risk outcome and site-year covariates;
* a brood table, one row per successful brood with a bounded success proportion;
* cleaned interval tables and an audit of their terminal events;
* diagnostics, survival rates and model fits over those tables.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so Catalyst plans the work and whole-stage codegen runs it.
"""

from sojourn.spec import StudySpec, DEFAULT_SPEC

__all__ = ["StudySpec", "DEFAULT_SPEC"]
