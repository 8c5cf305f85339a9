"""Tests that compare the moment-based linear model jobs with least squares fitted directly on the rows."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from hazecast.models.moments import Moments
from hazecast.models.screening import CANDIDATE_FEATURES
from hazecast.plans import features
from tests import brute_force as slow
from tests.support import hour


def table(records) -> pa.Table:
    return pa.Table.from_pandas(pd.DataFrame(records), preserve_index=False)


def load_complete_splits(data_dir: str, horizon: int) -> list[pd.DataFrame]:
    return slow.splits(slow.examples(data_dir, horizon).query("is_complete"))


def load_study_splits(data_dir: str, horizon: int) -> list[pd.DataFrame]:
    examples = slow.examples(data_dir, horizon)
    imputed = examples.fillna(examples[list(CANDIDATE_FEATURES)].mean().fillna(0))
    is_train = (
        imputed.groupby("city").cumcount()
        < imputed.groupby("city").ts.transform("size") * 8 // 10
    )
    return [imputed[is_train], imputed[~is_train]]


@given(arrays(float, (12, 3), elements=st.floats(-1e4, 1e4)), st.integers(1, 11))
def test_merged_moments_match_full_dataset_moments(x, split_index):
    merged = Moments.of(x[:split_index]) + Moments.of(x[split_index:])
    expected = Moments.of(x)
    np.testing.assert_allclose(
        Moments.unpack(merged.pack(), 3).pack(), expected.pack(), rtol=1e-9, atol=1e-5
    )
