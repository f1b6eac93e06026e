from importlib import resources

import pytest

from chargeline.operators.history import build_connector_history
from chargeline.sources.tables import Tables
from frames import assert_same_rows
from conftest import duck


def sql_statement(name: str) -> str:
    return resources.files("chargeline.sql").joinpath(f"{name}.sql").read_text()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_connector_history_matches_sql_statement(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    t = Tables(spark, data_dir)
    got = build_connector_history(t.connector_snapshots, t.collector_polls).toPandas()
    want = duck(data_dir).execute(sql_statement("connector_history")).df()
    assert_same_rows(got, want, ["network", "connector_id", "started_at"])
