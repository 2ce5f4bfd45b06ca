import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf, lit, repeat

from rxgap.llm.batches import BATCH_BYTES, limit_arrow_batch_size


@pytest.mark.parametrize("own_bound", [None, 500_000])
def test_limits_arrow_batch_size_for_long_texts(spark, own_bound):
    session = spark.newSession()
    if own_bound:
        session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(own_bound))
    limit_arrow_batch_size(session)
    texts = session.range(0, 200, 1, 1).select(repeat(lit("x"), 100_000).alias("text"))
    map_sizes = texts.mapInArrow(
        lambda batches: (pa.record_batch({"n": [batch.nbytes]}) for batch in batches),
        "n bigint",
    )
    udf_sizes = texts.select(
        arrow_udf(lambda values: pa.repeat(values.nbytes, len(values)), "bigint")(
            "text"
        )
    )
    assert (
        max(size for (size,) in map_sizes.union(udf_sizes).collect())
        < (own_bound or BATCH_BYTES) + 110_000
    )
