"""Every job with a SQL statement of its result matches DuckDB on the stored tables."""

import pytest

from gmpflow.plans import catalog
from gmpflow.plans.oracles import oracle_queries
from tests.compare import duck, same_rows
from tests.conftest import data_dir

ORACLES = oracle_queries()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_oracle(spark, name, folder):
    root = data_dir(folder)
    df = getattr(catalog, name)(spark, root)
    cols, expected = duck(root, ORACLES[name])
    assert list(df.columns) == list(cols)
    got = [tuple(r) for r in df.collect()]
    ok, why = same_rows(got, expected)
    assert ok, why
