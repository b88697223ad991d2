"""Every job that has reference SQL returns the same rows as the SQL, on two samples."""

import pytest

from martwright.plans import warehouse
from martwright.plans.reference_sql import all_reference_sql
from tables import data_dir, duckdb_rows, same_rows

SQL = all_reference_sql()


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name, sample):
    folder = data_dir(sample)
    df = getattr(warehouse, name)(spark, folder)
    cols, expected = duckdb_rows(folder, SQL[name])
    assert df.columns == cols
    ok, message = same_rows([tuple(r) for r in df.collect()], expected)
    assert ok, message
