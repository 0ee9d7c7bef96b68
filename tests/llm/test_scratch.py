"""Intermediate tables of the text operators."""

from sojourn.llm.scratch import saved


def test_saved_table_is_written_with_the_given_codec(spark):
    rows = saved(spark.range(5), compression="zstd")
    assert rows.count() == 5
    assert rows.inputFiles() and all(name.endswith(".zstd.parquet") for name in rows.inputFiles())
