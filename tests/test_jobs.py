import threading
import tomllib
from datetime import date, datetime

import pytest

import tableferry as ferry
from tableferry.__main__ import main
from tableferry.errors import OptionError
from tableferry.functions.sqltext import bind, split_statements
from tests.helpers import ids


def failing_action(parameters):
    raise RuntimeError("out of order")


def test_scripts_are_split_outside_quotes_and_comments():
    script = "A ';' \"x;\" `y;`; -- it's; a note\nB /* ; */ 'it\\'s;';;\n-- the end"
    assert split_statements(script) == [
        "A ';' \"x;\" `y;`",
        "-- it's; a note\nB /* ; */ 'it\\'s;'",
    ]
    assert split_statements("A 'c:\\'; B ''", backslash_escapes=False) == [
        "A 'c:\\'",
        "B ''",
    ]


def test_custom_terminator_keeps_sql_block_intact():
    block = "BEGIN delete from t where a = b /\n 2 or c = '\n/\n'; commit; END;"
    assert split_statements(f"{block}\n /\r\nB\n/", False, terminator="/") == [
        block,
        "B",
    ]


def test_bound_values_round_trip(spark):
    strings = ["O'RBIT \\ ${x} :a", "'", "", "\\'"]
    for value in [*strings, -3, True, None, date(2024, 2, 29), datetime(2024, 1, 2, 3)]:
        query = bind("SELECT :a, ':a', 1::int -- :unknown", {"a": value})
        assert spark.sql(query).first() == (value, ":a", 1)
    with pytest.raises(OptionError):
        bind("x = :b", {"a": 1})


ROUND_TRIP_JOB = """
name = "there_and_back"
stop_on_error = true

[parameters]
least = 0
cap = 0

[databases.reporting]
url = "${REPORTING_URL}"

[[steps]]
name = "fill"
action = "run_script"
sql = "CREATE TABLE ${schema}.source USING parquet AS SELECT id FROM range(10)"

[[steps]]
name = "export"
action = "export_table"
source = "${schema}.source"
folder = "${folder}/out"
record_format = { separator = "#|" }
where = "id >= :least"
order_by = ["id desc"]
cap = "${cap}"
parameters = { cap = 3, least = 9 }

[[steps]]
name = "publish"
action = "copy_table"
source = { export = "${folder}/out" }
target = { database = "reporting", table = "published" }
mode = "create"

[[steps]]
name = "fetch"
action = "copy_table"
source = { database = "reporting", query = 'SELECT "id" FROM published' }
target = "${schema}.copy"
mode = "create"

[[steps]]
name = "trim"
action = "delete_rows"
table = "${schema}.copy"
where = "id = 9"
"""


def test_job_file_runs_from_command_line(spark, table, tmp_path, monkeypatch, capsys):
    (tmp_path / "job.toml").write_text(ROUND_TRIP_JOB)
    settings = [
        f"schema={table('t').name.split('.')[0]}",
        f"folder={tmp_path}",
        "least=2",
    ]
    args = [f"{tmp_path}/job.toml", f"--audit={tmp_path}/audit", "--env=REPORTING_URL"]
    args += [f"--set={setting}" for setting in settings]
    with ferry.embedded_database(spark) as database:
        monkeypatch.setenv("REPORTING_URL", database.url)
        assert main(args) == 0
        assert ids(table("copy")) == [7, 8]
        assert main(args) == 1
    assert "fill: ERROR" in capsys.readouterr().out
    status_counts_df = spark.read.parquet(f"{tmp_path}/audit").groupBy("status").count()
    assert dict(status_counts_df.collect()) == {"OK": 5, "ERROR": 1, "SKIPPED": 4}


DATABASE_JOB = """
name = "refresh_qa"

[databases]
prod = { url = "${prod}" }
qa = { url = "${qa}", connections = 2 }

[[steps]]
name = "copy"
action = "copy_by_name"
tables = ["bank.deals", "bank.fees"]
from_database = "prod"
to_database = "qa"
to_schema = "trial"
partition = "RECENT"
mode = "replace_partitions"

[steps.partitioning]
rule = "range"
column = "booked"
last_days = { ARCHIVE = 2023-12-31, RECENT = 9999-12-31 }

[[steps]]
name = "verify"
action = "verify_counts"
source = { database = "prod", table = "bank.deals" }
target = { database = "qa", table = "trial.deals" }

[[steps]]
name = "purge"
action = "run_script"
database = "qa"
sql = "DELETE FROM trial.fees WHERE id = 3; DELETE FROM trial.fees WHERE id < 0"

[[steps]]
name = "count"
action = "run_query"
database = "qa"
sql = "SELECT COUNT(*) AS count_star FROM trial.fees"

[[steps]]
name = "verify_purged"
action = "verify_counts"
source = { database = "prod", table = "bank.fees" }
target = { database = "qa", table = "trial.fees" }
"""


FILE_JOB = """
name = "organisation"
stop_on_error = true

[[steps]]
name = "prepare"
action = "create_table"
target = "${units}"
schema = "unit STRING NOT NULL, boss STRING, founded DATE"
partitioning = { rule = "month", column = "founded" }

[[steps]]
name = "load"
action = "load_files"
path = "${folder}/units.dat"
target = "${units}"
record_format = { terminator = "\\n", date_masks = ["DD-MON-RR"] }
rejects = { folder = "${folder}/rejects", limit = 1 }

[[steps]]
name = "number"
action = "load_nested_sets"
source = "${units}"
target = "${units}_nested"
mode = "create"
root = "top"
child = "unit"
parent = "boss"

[[steps]]
name = "newest"
action = "copy_table"
source = "${units}"
target = "${units}_newest"
mode = "create"
recent = { as_of = 2024-02-10, span = 5 }
"""


@pytest.mark.parametrize(
    "step",
    [
        {"name": "s", "action": "fly"},
        {"action": "run_query", "sql": "SELECT 1"},
    ],
)
def test_invalid_step_is_rejected_before_job_runs(spark, step):
    with pytest.raises(OptionError):
        ferry.job_from_description(spark, {"name": "j", "steps": [step]})


def test_unreadable_job_file_is_usage_error(tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        main([f"{tmp_path}/absent.toml", "--audit=unused"])
    assert "absent.toml" in capsys.readouterr().err
