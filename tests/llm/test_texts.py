import pyarrow as pa
import pytest

from cobiota.llm.texts import (
    BATCH_BYTES,
    BATCH_BYTES_CONFIG_KEY,
    configure_arrow_batch_size,
)


@pytest.mark.parametrize("chosen", [None, BATCH_BYTES // 4])
def test_arrow_batches_respect_default_or_configured_size(spark, chosen):
    def measure_batches(batches):
        return (
            pa.record_batch({"bytes": [batch.nbytes], "rows": [len(batch)]})
            for batch in batches
        )

    session = spark.newSession()
    if chosen:
        session.conf.set(BATCH_BYTES_CONFIG_KEY, str(chosen))
    configure_arrow_batch_size(session)
    texts = session.range(1000, numPartitions=1).selectExpr(
        "repeat('x', 10000) AS text"
    )
    batch_stats = texts.mapInArrow(
        measure_batches, "bytes bigint, rows bigint"
    ).collect()
    assert sum(batch.rows for batch in batch_stats) == 1000
    assert max(batch.bytes for batch in batch_stats) < 1.1 * (chosen or BATCH_BYTES)
