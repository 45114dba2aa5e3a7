from datetime import date

import pytest
from pyspark.sql import functions as F

from gamesift.operators.cohorts import onboarding
from gamesift.operators.cohorts.cube import COHORT_KEY, HORIZONS, MEASURES
from gamesift.operators.filters import Selection
from gamesift.plans.cohorts import jobs
from gamesift.plans.cohorts.queries import build_cohort_cube
from gamesift.plans.expected import load_expected_sql
from tests.builders import at, event, player, purchase, collect_tuples, values
from tests.compare import assert_rows_equal, collect_dicts, run_sql

TODAY = date(2026, 1, 20)


@pytest.fixture
def inputs(make_inputs):
    """Build cohorts aged exactly 7, 6 and 0 days, each with one player who makes a purchase on day 1."""
    install_dates = {
        "mature": "2026-01-13",
        "young": "2026-01-14",
        "today": "2026-01-20",
    }
    cost_fields = {
        "platform": "Apple",
        "country": "US",
        "net_share": "fixed_15",
        "cost": 10.0,
        "rt_cost": 7.0,
    }
    return make_inputs(
        players=[
            player(source, day, first_mediasource=source)
            for source, day in install_dates.items()
        ],
        game_events=[
            purchase(source, at(day, days=1), 10.0)
            for source, day in install_dates.items()
        ],
        marketing_costs=[
            {
                "cost_id": id_,
                "cost_date": at(day).date(),
                "mediasource": source,
                **cost_fields,
            }
            for id_, (source, day) in enumerate(install_dates.items())
        ],
    )


def test_cube_columns_match_expected_outcomes_for_each_horizon(spark, odd_dir):
    unpivoted_rows = [
        {
            **{name: row[name] for name in COHORT_KEY},
            "day": day,
            **{measure: row[f"d{day}_{measure}"] for measure in MEASURES},
        }
        for row in collect_dicts(build_cohort_cube(spark, odd_dir))
        for day in HORIZONS
    ]
    expected_sql = f"""
        SELECT {", ".join(COHORT_KEY)}, day, round(0.7 * bought + ads, 6) AS total_net_revenue,
               round(0.85 * bought + ads, 6) AS total_net_revenue_15_pct, ftds, retained AS retention,
               retained_payers AS payers_retention
        FROM ({load_expected_sql("cohort_outcomes")}) WHERE day IS NOT NULL"""
    assert_rows_equal(unpivoted_rows, run_sql(expected_sql, odd_dir))


def test_acquisition_report_supports_options_filters_and_custom_dimensions(
    spark, inputs, warehouse
):
    def run_d7_report(*args, **kwargs) -> list[tuple]:
        jobs.report_acquisition(inputs, warehouse, TODAY, *args, **kwargs)
        return collect_tuples(
            warehouse["acquisition_report"].read().where("horizon = 'd7'"),
            "installs",
            "cost",
            "net_revenue",
        )

    jobs.refresh_cohort_cube(inputs, warehouse, TODAY)
    assert run_d7_report((), Selection(values={"platform": []})) == [(2, 20, 14)]
    assert run_d7_report(add_retargeting=True, fixed_net_share=True) == [(2, 34, 17)]
    assert run_d7_report(
        ["install_year"],
        Selection(last_day=date(2026, 1, 13), flags={"is_test_campaign": False}),
    ) == [(1, 10, 7)]
    with pytest.raises(ValueError, match="unknown dimensions"):
        run_d7_report(["shoe_size"])


def test_exported_total_includes_only_mature_groups(spark, inputs, warehouse):
    export_path = jobs.report_acquisition(inputs, warehouse, TODAY, ["mediasource"])[
        "export"
    ]
    totals_df = spark.read.csv(export_path, header=True).where(
        "is_total = 'true' AND horizon IN ('d3', 'd7', 'd14')"
    )
    assert collect_tuples(totals_df, "horizon", "mature_groups", "roas") == [
        ("d14", "0", "0.0"),
        ("d3", "2", "0.7"),
        ("d7", "1", "0.7"),
    ]


def test_cohort_chart_masks_immature_values_and_keeps_trailing_periods(
    inputs, warehouse
):
    for trailing_periods, expected in ((7, [0.7, None]), (6, [None])):
        jobs.chart_cohorts(inputs, warehouse, TODAY, ["day"], [7], trailing_periods)
        series = collect_tuples(
            warehouse["cohort_time_series"].read().where("horizon = 'd7'"),
            "period_start",
            "roas",
        )
        assert [roas for _, roas in series] == expected


@pytest.mark.parametrize(("flag", "users"), [(True, 1), (False, 2), (None, 4)])
def test_onboarding_report_filters_by_flag_and_includes_custom_step_columns(
    make_inputs, warehouse, flag, users
):
    players = [
        player(str(id_), is_low_payers_country=value)
        for id_, value in enumerate([True, False, False, None])
    ]
    inputs = make_inputs(
        players=players,
        game_events=[event(str(id_), "opened", at("2025-06-01")) for id_ in range(4)],
    )
    jobs.refresh_onboarding_cube(inputs, warehouse, ["opened"])
    cube = warehouse["onboarding_cube"]
    cube.replace(cube.read().withColumn("ratio_custom", F.lit(0.5)))
    jobs.report_onboarding(
        inputs, warehouse, Selection(flags={"is_low_payers_country": flag})
    )
    total_df = warehouse["onboarding_report"].read().where("breakdown = 'total'")
    assert collect_tuples(total_df, "users", "pct_1", "ratio_custom") == [
        (users, 1, 0.5)
    ]


def test_onboarding_chart_filters_by_install_week(make_inputs, warehouse):
    inputs = make_inputs(
        players=[player(day, day) for day in ("2026-01-10", "2026-01-11", "2026-01-17")]
    )
    jobs.chart_onboarding(
        inputs,
        warehouse,
        ["month"],
        Selection(values={"install_week": [date(2026, 1, 11)]}),
    )
    assert set(values(warehouse["onboarding_trend"].read(), "users")) == {2}


def test_default_version_is_numerically_highest_above_user_threshold(make_inputs):
    versions = [9.0] * 3 + [10.0] * 3 + [11.0] * 2
    players_df = make_inputs(
        players=[
            player(str(id_), first_app_version=v) for id_, v in enumerate(versions)
        ]
    ).players
    shares_df = onboarding.compute_install_shares(
        onboarding.installs(players_df), major_version_users=2
    )
    assert collect_tuples(shares_df.where("is_default"), "dimension", "label") == [
        ("version", "10")
    ]


def test_horizon_beyond_last_cube_refresh_is_immature(inputs, warehouse):
    jobs.refresh_cohort_cube(inputs, warehouse, TODAY)
    jobs.chart_cohorts(inputs, warehouse, date(2026, 3, 1), ["day"], [7])
    series = collect_tuples(
        warehouse["cohort_time_series"].read().where("horizon = 'd7'"),
        "period_start",
        "roas",
    )
    assert series == [(date(2026, 1, 13), 0.7), (date(2026, 1, 14), None)]
