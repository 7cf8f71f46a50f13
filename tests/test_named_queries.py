"""Tests for the results, query plans and empty-input handling of every named query."""

import re

import pytest

from fleetsentry.catalog import read_equivalent_sql, discover_queries
from fleetsentry.schemas import TABLES
from tests.awkward_tables import EdgeCaseTableGenerator
from tests.builders import write_input_file
from tests.comparison import assert_same_rows, collect_rows, query_duckdb

QUERIES = discover_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if read_equivalent_sql(query)
]


def get_query_plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module", params=["given", "awkward"])
def tables(request, spark, data_dir, tmp_path_factory):
    if request.param == "given":
        return data_dir
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    EdgeCaseTableGenerator(seed=1).write(edge_case_dir)
    return str(edge_case_dir)


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan of each DataFrame written, since jobs do their work in writes."""
    plans, dataframe_class = [], type(spark.range(0))
    original_write_getter = dataframe_class.write.fget

    def record_plan_and_get_writer(df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return original_write_getter(df)

    monkeypatch.setattr(dataframe_class, "write", property(record_plan_and_get_writer))
    return plans


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_result_matches_equivalent_sql_and_plan_is_scalable(
    spark, data_dir, tables, name, capsys, written_plans
):
    result_df = QUERIES[name](spark, tables).drop("alert_time")

    plan = "\n".join([*written_plans, get_query_plan(result_df, capsys)])
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InArrow|InPandas", plan
    )
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|[^,]* (ASC|DESC) )", plan
    )
    expected = query_duckdb(tables, read_equivalent_sql(QUERIES[name]))
    assert (
        expected or tables != data_dir
    ), "The given tables must give the query something to find."
    assert_same_rows(collect_rows(result_df), expected)


@pytest.fixture(scope="module")
def empty_data_dir(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("empty")
    for table_name in TABLES:
        write_input_file(input_dir, table_name, [])
    return str(input_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_no_rows(spark, empty_data_dir, name):
    assert collect_rows(QUERIES[name](spark, empty_data_dir)) == []


@pytest.mark.parametrize(
    ("name", "pushed_filter", "unread_column"),
    [
        ("brute_force", "EqualTo(event_type,auth_failure)", "command"),
        ("high_cpu", "GreaterThan(cpu_p,50.0)", "remote_address"),
        ("process_snapshots", "EqualTo(tag,ps)", "file_path"),
        ("cpu_spikes", "IsNotNull(cpu_p)", "cores"),
        ("busy_host_culprits", "GreaterThan(cpu_p,80.0)", "cores"),
    ],
)
def test_scans_push_down_filters_and_prune_columns(
    spark, data_dir, name, pushed_filter, unread_column, capsys
):
    plan = get_query_plan(QUERIES[name](spark, data_dir), capsys)
    assert any(pushed_filter in line for line in re.findall("PushedFilters: .*", plan))
    assert all(unread_column not in line for line in re.findall("ReadSchema: .*", plan))
