"""Results do not change when shuffle output is lost, as it is with an executor."""

import pytest

from outlay.llm import exact_dedup, mixing, packing, queries, simhash
from outlay.runtime import materialise
from tests.support import assert_same_rows

OPERATORS = {
    queries.exact_dedup: exact_dedup,
    queries.source_mixture: mixing,
    queries.packed_pieces: packing,
    queries.simhash_components: simhash,
}


@pytest.mark.parametrize("query", OPERATORS, ids=lambda query: query.__name__)
def test_every_checkpoint_may_lose_its_shuffles_first(
    spark, sample_tables, monkeypatch, query
):
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()

    def materialise_after_loss(table):
        table._jdf.queryExecution().toRdd().count()
        tracker.removeOutputsOnExecutor(spark.conf.get("spark.executor.id"))
        return materialise(table)

    folder = str(sample_tables / "sf0.001")
    expected = materialise(query(spark, folder))
    monkeypatch.setattr(OPERATORS[query], "materialise", materialise_after_loss)
    assert_same_rows(query(spark, folder), expected)
