"""Every job that has reference SQL, compared with DuckDB over the same
tables: the small sample and the copy with nulls, repeats and odd values."""

import pytest

from footfall.plans import reports
from oracle import assert_same, duck


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def sample(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, duck(folder)


def test_flagship_at_larger_scale(spark, data_root):
    folder = f"{data_root}/sf0.01"
    assert assert_same(reports.top_locations_by_day(spark, folder), duck(folder),
                       reports.TOP_LOCATIONS_BY_DAY_SQL) == 70
