"""Helpers to validate a catalogue job against its SQL definition, brute-force implementation or expected bounds."""

import tomllib
from pathlib import Path

from tests.support import bounds, brute_force
from tests.support.compare import assert_same_rows
from tests.support.shop import to_tuples
from tillstream.definitions import read_sql_definition

RESULT_COLUMNS = tomllib.loads(
    Path(__file__).with_name("result_columns.toml").read_text()
)
LINE_DDL = (
    "invoice_no string, stock_code string, description string, quantity int, invoice_date bigint, "
    "unit_price double, customer_id string, country string"
)


def has_sql_definition(job):
    return not hasattr(brute_force, job.__name__) and not hasattr(bounds, job.__name__)


def check_result(job, dataset, result):
    if has_sql_definition(job):
        expected = dataset.sql(read_sql_definition(job))
        assert result.column_names == expected.column_names
        assert_same_rows(to_tuples(result), to_tuples(expected))
    elif hasattr(brute_force, job.__name__):
        assert_same_rows(to_tuples(result), getattr(brute_force, job.__name__)(dataset))
    else:
        getattr(bounds, job.__name__)(dataset, to_tuples(result))


def check_job(spark, job, dataset):
    result_df = job(spark, dataset.folder)
    assert ", ".join(
        f"{name} {dtype}" for name, dtype in result_df.dtypes
    ) == RESULT_COLUMNS[job.__name__].format(line=LINE_DDL)
    check_result(job, dataset, result_df.toArrow())
