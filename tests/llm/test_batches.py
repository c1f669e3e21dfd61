import pyarrow as pa

from wayfare.llm.batches import (
    ARROW_BATCH_BYTES,
    ARROW_BATCH_CONF_KEY,
    limit_arrow_batch_size,
    slice_by_bytes,
)


def test_slice_by_bytes_covers_all_texts_without_splitting_any():
    texts = pa.array(["ab", None, "c" * 20, "", "de", "f"])
    batches = [
        texts[batch_slice].to_pylist() for batch_slice in slice_by_bytes(texts, 4)
    ]
    assert batches == [["ab", None, "c" * 20], ["", "de"], ["f"]]
    assert list(slice_by_bytes(texts[:0])) == []


def test_limits_arrow_batch_size_for_long_texts(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    session = spark.newSession()
    limit_arrow_batch_size(session)
    texts = session.range(0, 100, 1, 1).selectExpr("repeat('x', 100000) AS text")
    assert (
        max(texts.mapInArrow(get_batch_sizes, "size long").collect()).size
        < 1.1 * ARROW_BATCH_BYTES
    )


def test_preserves_configured_arrow_batch_size(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_CONF_KEY, "5m")
    limit_arrow_batch_size(session)
    assert session.conf.get(ARROW_BATCH_CONF_KEY) == "5m"
