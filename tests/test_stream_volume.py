"""Per-request streaming overhead: requests share a state key, and only conflicts emit a decision row."""

from dataclasses import replace

from innledger.sources.output import OutputFolder
from innledger.streaming import admission
from innledger.streaming.runner import Inbox
from tests.support.datasets import assert_same_rows
from tests.support.small_hotel import make_cleaning_shift


def test_properties_share_daily_state_key_and_only_conflicts_emit_decisions(
    hotel_with, tmp_path
):
    shifts = [
        {**make_cleaning_shift(1, 101, "E3"), "property_id": property_id}
        for property_id in (*range(2, 302), 2)
    ]
    source = hotel_with(cleaning_shift=shifts).source
    inbox = Inbox(source.spark, str(tmp_path))
    for name in ("reception_shift", "cleaning_shift"):
        source[name].where("property_id > 1").write.parquet(f"{inbox.path}/{name}")
    flow = admission.shift_admission(
        inbox["reception_shift"], inbox["cleaning_shift"], OutputFolder(source.spark)
    )
    decision_counts = []

    def write_batch(batch_df, batch_id):
        decision_counts.append(batch_df.where("seq IS NULL").count())
        flow.write(batch_df, batch_id)

    query = replace(flow, write=write_batch).start(availableNow=True)
    query.awaitTermination()
    assert_same_rows(
        flow.result().groupBy("outcome").count(), [("admitted", 300), ("duplicate", 1)]
    )
    assert (
        decision_counts == [1]
        and query.lastProgress.stateOperators[0].numRowsTotal == 1
    )
