import uuid
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from ratehouse.cli import main, get_snapshot_queries
from ratehouse.schemas import INVOICES
from tests.builders import make_arrow_table, to_multiset, june, make_quote_line
from tests.random_tables import write_snapshot


def test_end_to_end_from_fetch_to_report(spark, tmp_path, capsys):
    mirror = tmp_path / "mirror"
    mirror.mkdir()
    for day, rate in ((2, "5,0"), (3, "5,5"), (5, "4,4")):
        (mirror / f"{june(day):%Y%m%d}.csv").write_text(
            make_quote_line(june(day), 220, "USD", rate)
        )
    base_url_arg = f"--base-url={mirror.as_uri()}/"
    landing_arg = f"--landing={tmp_path / 'landing'}"
    warehouse_args = [
        f"--warehouse={tmp_path / 'tables'}",
        f"--schema-prefix=test_{uuid.uuid4().hex}_",
    ]
    snapshot_arg = f"--snapshot={tmp_path / 'snapshot'}"
    commands = [
        ["fetch", landing_arg, base_url_arg, "--first=2025-06-01", "--last=2025-06-05"],
        [
            "arrivals",
            landing_arg,
            "--first=2024-01-01",
            "--last=2025-12-31",
            f"--output={tmp_path}/days",
        ],
        [
            "backfill",
            landing_arg,
            *warehouse_args,
            "--first=2025-06-01",
            "--last=2025-06-03",
        ],
        ["daily", landing_arg, *warehouse_args, "--day=2025-06-05"],
        ["stream", landing_arg, *warehouse_args],
        ["load-staged", *warehouse_args, "--first=2025-06-02"],
        ["rebuild-dimension", *warehouse_args],
        ["repair-dimension", *warehouse_args],
        ["check", *warehouse_args, f"--output={tmp_path}/views"],
        ["snapshot", *warehouse_args, snapshot_arg],
        [
            "query",
            "daily_rate_change",
            snapshot_arg,
            f"--output={tmp_path / 'changes'}",
        ],
    ]
    assert [main(command) for command in commands] == [0] * len(commands)

    assert "fact_rows_per_day" in capsys.readouterr().out
    assert pq.read_table(tmp_path / "days").num_rows == 731
    assert pq.read_table(tmp_path / "views" / "fact_rows_per_day").num_rows == 3
    changes = spark.read.parquet(str(tmp_path / "changes"))
    assert to_multiset(
        changes.selectExpr("close_date", "round(relative_change, 9) AS change")
    ) == to_multiset([(june(2), None), (june(3), 0.1), (june(5), -0.2)])


def test_end_to_end_from_json_payloads_to_streamed_costs(spark, warehouse, tmp_path):
    payload = '[{"close_date": "2025-06-02", "currency_code": 220, "sell_rate": 5.5}]'
    write_snapshot(
        tmp_path, {"quote_payloads": [(1, june(2), datetime(2025, 6, 2), payload)]}
    )
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    pq.write_table(
        make_arrow_table(INVOICES, [(1, 1, 220, june(7), None, 1, 10)]),
        inbox / "1.parquet",
    )
    warehouse_args = [
        f"--warehouse={warehouse.root}",
        f"--schema-prefix={warehouse.prefix}",
    ]

    assert main(["load-payloads", *warehouse_args, f"--snapshot={tmp_path}"]) == 0
    assert (
        main(["stream-rows", "import_costs", *warehouse_args, f"--inbox={inbox}"]) == 0
    )
    assert to_multiset(
        spark.table(warehouse.qualified("daily_import_costs"))
    ) == to_multiset([(june(7), 1, 0, 55)])


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        query.__doc__.splitlines()[0] in help_text
        for query in get_snapshot_queries().values()
    )
