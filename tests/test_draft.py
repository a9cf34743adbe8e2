"""Test the draft estimator's held-out accuracy and its handling of little or no training data."""

import numpy as np

from tests.feeds import INF, NAN, create_messages_df, make_message
from tests.support import get_test_data_dir, collect_sorted_tuples
from vesselflow.models.draft import predict_drafts
from vesselflow.queries.fleet import draft_imputation

HELD_OUT_MMSI = "000000005"


def test_held_out_mae_beats_median_baseline(spark):
    vessels = draft_imputation(spark, get_test_data_dir("sf0.01")).collect()
    training_drafts = [
        row.reported_draft for row in vessels if row.reported_draft and not row.held_out
    ]
    held_out = [row for row in vessels if row.reported_draft and row.held_out]
    model_mae = np.mean(
        [abs(row.predicted_draft - row.reported_draft) for row in held_out]
    )
    baseline_mae = np.mean(
        [abs(np.median(training_drafts) - row.reported_draft) for row in held_out]
    )
    assert len(held_out) >= 10
    assert model_mae <= 0.8 * baseline_mae
    for row in vessels:
        assert row.held_out == (sum(map(int, row.mmsi)) % 5 == 0)
        assert min(training_drafts) <= row.predicted_draft <= max(training_drafts)


def test_predicts_for_every_vessel_without_leaking_held_out_drafts(spark):
    training_messages = [
        make_message(f"00000000{i}", length_m=20.0 * i, draft_m=1.5 * i)
        for i in (1, 2, 3, 4, 6)
    ]
    null_features = dict.fromkeys(["width_m", "vessel_type", "transceiver_class"])
    edge_case_messages = [
        make_message("000000007", length_m=NAN, draft_m=INF, **null_features),
        make_message("bad id", draft_m=99.0),
    ]
    shallow_predictions, deep_predictions = (
        collect_sorted_tuples(
            predict_drafts(
                create_messages_df(
                    spark, [*training_messages, *edge_case_messages, held_out]
                )
            ),
            "mmsi",
            "predicted_draft",
        )
        for held_out in (
            make_message(HELD_OUT_MMSI, draft_m=0.1),
            make_message(HELD_OUT_MMSI, draft_m=25.0),
        )
    )
    assert shallow_predictions == deep_predictions
    assert len(deep_predictions) == 7
    assert all(1.5 <= draft <= 9 for _, draft in deep_predictions)


def test_predicts_null_with_no_training_vessels_and_constant_with_one(spark):
    held_out = make_message(HELD_OUT_MMSI, draft_m=9.0)
    assert collect_sorted_tuples(
        predict_drafts(create_messages_df(spark, [held_out])), "predicted_draft"
    ) == [(None,)]
    messages_df = create_messages_df(
        spark, [held_out, make_message("000000001", draft_m=2.0)]
    )
    assert collect_sorted_tuples(predict_drafts(messages_df), "predicted_draft") == [
        (2.0,),
        (2.0,),
    ]
