"""Test that ID assignment stays deterministic when shuffle output is lost mid-job."""

import pytest

from tests.comparing import sample_export_path
from tests.losing import MULTI_WAVE_CONF, assert_recovers_from_shuffle_loss
from tierwise.jobs import JOBS


@pytest.mark.parametrize("name", ["assign_ids"])
def test_ids_are_stable_after_shuffle_loss(spark, configure, name):
    configure(MULTI_WAVE_CONF)
    assert_recovers_from_shuffle_loss(
        spark, lambda: JOBS[name](spark, sample_export_path("sf0.001"))
    )
