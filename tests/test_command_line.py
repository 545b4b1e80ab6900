from __future__ import annotations

import pytest

from curbside.cli import main
from tests.builders import (
    LOOKUP_TABLES,
    make_order_header,
    make_order_line,
    make_weather_reading,
    write_export,
)
from tests.compare import collect_sorted_rows


@pytest.fixture(autouse=True)
def same_session(spark, monkeypatch):
    """Pin the CLI to the test session; other tests leave a cloned session active with its own file listing cache."""
    monkeypatch.setattr("curbside.cli._session", lambda: spark)


def test_warehouse_lifecycle_end_to_end(spark, tmp_path, capsys):
    stage_args = ["--stage", str(tmp_path / "stage")]

    def run_cli(*args: str, weather: str = "first") -> str:
        path_args = [
            "--warehouse",
            str(tmp_path / "warehouse"),
            "--weather",
            str(tmp_path / weather),
        ]
        main([*args, *path_args, "--prefix", "cli_"])
        return capsys.readouterr().out

    def collect_metrics():
        metric_columns = ("daily_sales", "avg_temperature_celsius")
        return collect_sorted_rows(
            spark.table("cli_analytics.daily_city_metrics"), *metric_columns
        )

    lines = [
        make_order_line(1, 1),
        make_order_line(2, 1, "2022-01-01"),
        make_order_line(3, 1, menu_item_id=2),
        make_order_line(4, 2),
    ]
    orders = {
        "order_detail": lines,
        "order_header": [make_order_header(1), make_order_header(2, location_id=2)],
    }
    main(
        [
            "stage",
            "--data",
            write_export(tmp_path / "first", **LOOKUP_TABLES, **orders),
            *stage_args,
        ]
    )
    assert "orders updated successfully" in run_cli(
        "refresh", *stage_args, "--years", "2021"
    )
    assert collect_metrics() == [(10, None)]

    assert "order_detail: 1 rows added" in run_cli("load", *stage_args)
    assert "2021-05-01" in run_cli("pending")
    run_cli("refresh", *stage_args)
    assert collect_metrics() == [(20, None)]

    late_dimensions = {
        "menu": [{"menu_item_id": 2}],
        "truck_location": [{"location_id": 2}],
    }
    second_export = write_export(tmp_path / "second", **late_dimensions)
    main(["stage", "--data", second_export, *stage_args])
    run_cli("refresh", *stage_args)
    assert collect_metrics() == [(40, None)]
    assert run_cli("refresh", *stage_args).count("nothing was pending") == 2

    write_export(
        tmp_path / "third", **LOOKUP_TABLES, history_day=[make_weather_reading()]
    )
    assert "1 city days changed" in run_cli("refresh-weather", weather="third")
    assert collect_metrics() == [(40, 10)]
    assert "|       4|" in run_cli("sql", "SELECT count(*) FROM cli_harmonized.orders")
    assert "|       4|" in run_cli(
        "sql", "SELECT count(*) FROM order_detail", "--namespace", "raw_pos"
    )
    assert run_cli("reconcile", *stage_args).count("same") == 3
    assert spark.table("cli_ops.task_history").count() == 8
    assert "Alby|     Norland|          2|  20.00|" in run_cli("follow", "city_takings")
    assert "50.00|" in run_cli("follow", "city_weather", weather="third")
    assert "orders_update_task" not in run_cli("follow", "task_failures")

    corrections = {
        "truck": [{**LOOKUP_TABLES["truck"][0], "primary_city": "Brin"}],
        "franchise": [{**LOOKUP_TABLES["franchise"][0], "last_name": "Renamed"}] * 2,
        "order_detail": [make_order_line(5, 1), make_order_line(6, 99)],
    }
    main(
        [
            "stage",
            "--data",
            write_export(tmp_path / "fourth", **corrections),
            *stage_args,
        ]
    )
    run_cli("refresh", *stage_args, weather="third")
    assert "5 rows rewritten" in run_cli("compact")
    assert collect_metrics() == [(50, None)]
    assert "1 city days written" in run_cli(
        "rebuild-metrics"
    ) and collect_metrics() == [(50, None)]
    dimension_columns = ("primary_city", "franchisee_last_name")
    assert (
        collect_sorted_rows(spark.table("cli_harmonized.orders"), *dimension_columns)
        == [("Brin", "Renamed")] * 5
    )
    assert "|no_header|        1| 10.00|" in run_cli("quarantine")


def test_reports_can_be_listed_and_written(spark, tmp_path, small_dir, capsys):
    main(["list"])
    assert "weather_daily" in capsys.readouterr().out
    main(
        ["run", "weather_daily", "--data", small_dir, "--output", str(tmp_path / "out")]
    )
    assert not spark.read.parquet(str(tmp_path / "out")).isEmpty()
