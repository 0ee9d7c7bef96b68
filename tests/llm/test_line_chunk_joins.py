"""Repeated passages are found without sending tables through the driver."""

from sojourn.llm.line_chunks import remove_repeated_passages


def test_repeated_passages_are_found_without_broadcasts(spark):
    passage = "\n".join(f"line {i} of a passage that two texts share" for i in range(6))
    own = ["\n".join(f"text {d} says its own thing number {i} here" for i in range(20)) for d in range(2)]
    docs = spark.createDataFrame([(d, f"{own[d]}\n{passage}") for d in range(2)], "doc_id long, text string")
    # With this limit any broadcast fails, as one of many documents does for lack of memory.
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1")
    try:
        rows = {r["doc_id"]: r["text"] for r in remove_repeated_passages(docs).collect()}
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert rows == {0: f"{own[0]}\n{passage}", 1: own[1]}
