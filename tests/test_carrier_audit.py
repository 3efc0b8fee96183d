"""Which countries' logs reach a carrier."""

import pytest

from sessionlens.plans import logs


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_routed_lines_are_those_with_a_carrier(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    rows = logs.carrier_audit(spark, data_dir).collect()
    assert sum(r.lines for r in rows if r.status == "routed") == logs.attach_carrier(spark, data_dir).count()
