"""Tests for batch configuration, the CLI, and resuming and publishing releases."""

import json
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shoplens.__main__ import main
from shoplens.batch import datasets
from shoplens.batch.config import BatchConfig, Parameters
from shoplens.batch.datasets import DATASETS
from shoplens.batch.run import build_release, publish_release, run_batch
from shoplens.plans import batch_sql
from shoplens.plans.catalog import all_jobs
from shoplens.plans.shop import REPORTING_DAY
from shoplens.sources.files import Location
from shoplens.sources.releases import read_published
from shoplens.sources.schemas import MAIN_TABLES, SchemaError
from tests.comparing import assert_matches_sql, collect_rows
from tests.shops import arrow_table, write_shop

PARAMS = Parameters(REPORTING_DAY)

# Synthetic CSV rows for each feed, excluding the header.
FEEDS = {
    "customers": ["1,Ida,24,Ulm,2024-01-01", "2,Bo,,Ulm,2024-01-01"],
    "products": ["7,saw,tools,10.10", "8,awl,tools,2.00", "9,axe,tools,"],
    "purchases": [
        "1,1,7,2024-03-01,3",
        "1,1,7,2024-03-01,3",
        "1,1,8,2024-03-01,1",
        "2,2,8,,1",
        "2,2,9,,1",
    ],
    "browsing": [
        "1,1,7,2024-03-10T09:00:00",
        "2,1,7,2024-03-09T09:00:00",
        "3,1,7,2024-03-08T09:00:00",
    ],
}


@pytest.fixture
def settings(tmp_path):
    for table, lines in FEEDS.items():
        (tmp_path / f"{table}.csv").write_text("\n".join(["header", *lines]))
    return {
        "data": {f"{table}_csv": str(tmp_path / f"{table}.csv") for table in FEEDS},
        "output": {dataset: str(tmp_path / "out" / dataset) for dataset in DATASETS},
        "params": {
            "as_of": "2024-03-10",
            "trending_days": 1,
            "top_n_per_category": 2,
            "top_k_pairs": 1,
        },
    }


def test_batch_command_applies_parameters_and_overwrites_output(
    spark, settings, tmp_path, capsys
):
    spark.range(50).write.parquet(settings["output"]["top10_products"])
    (tmp_path / "batch.json").write_text(json.dumps(settings))
    main(["batch", str(tmp_path / "batch.json")])

    outputs = {
        name: sorted(collect_rows(spark.read.parquet(path)))
        for name, path in settings["output"].items()
    }
    assert outputs["purchases_per_segment"] == [
        ("Ulm", "18-25", 16.15, 4, 1),
        ("Ulm", "unclassified", 1.0, 2, 1),
    ]
    assert outputs["top10_products"] == [(7, "saw", 3), (8, "awl", 2)]
    assert outputs["top10_per_category"] == [
        ("tools", 7, "saw", 3, 1),
        ("tools", 8, "awl", 2, 2),
    ]
    assert [row[:3] for row in outputs["trending_products"]] == [(7, 1, 1)]
    assert outputs["revenue_per_customer"] == [(1, "Ida", 32.3), (2, "Bo", 2.0)]
    assert outputs["top5perc_clv"] == [(1, "Ida", 32.3, 1)]
    assert outputs["rec_freq_together"] == [(2, 7, "saw", "tools", 1)]
    assert outputs["rec_browsing"] == [(1, 9, "axe", "tools", 1)]
    assert "3430" in capsys.readouterr().out


def test_writes_only_configured_datasets(spark, settings, tmp_path):
    settings["output"] = {"top10_products": settings["output"]["top10_products"]}
    assert collect_rows(run_batch(spark, BatchConfig.from_mapping(settings))) == [
        ("top10_products", 2, 5)
    ]
    assert [folder.name for folder in (tmp_path / "out").iterdir()] == [
        "top10_products"
    ]


@pytest.mark.parametrize(
    ("section", "content", "complaint"),
    [
        ("params", {"top_k": 3}, "unknown parameters: top_k"),
        ("params", {"trending_days": 0}, "at least 1"),
        ("data", {"customers_csv": "a"}, "the inputs must be"),
        (
            "output",
            {"top10_products": "a", "rec_browsing": "a/"},
            "a folder of its own",
        ),
        (
            "output",
            {"top10_products": "a", "rec_browsing": "a/b"},
            "a folder of its own",
        ),
        ("output", {"top11_products": "a"}, "choose datasets among"),
    ],
)
def test_rejects_invalid_config(spark, settings, section, content, complaint):
    with pytest.raises(ValueError, match=complaint):
        run_batch(spark, BatchConfig.from_mapping({**settings, section: content}))


def test_rejects_output_path_that_would_overwrite_inputs(settings, tmp_path):
    with pytest.raises(ValueError, match="a folder of its own"):
        BatchConfig.from_mapping(
            {**settings, "output": {"top10_products": str(tmp_path)}}
        )


def test_example_config_lists_all_inputs_and_datasets():
    pytest.importorskip("yaml")
    config = BatchConfig.from_file(
        str(Path(__file__).parents[1] / "examples" / "batch.yaml")
    )
    assert (set(config.inputs), set(config.outputs)) == (
        set(MAIN_TABLES),
        set(DATASETS),
    )


def test_interrupted_release_resumes_and_previous_release_stays_readable(
    spark, odd_dir, empty_dir, tmp_path, monkeypatch
):
    path = str(tmp_path)
    publish_release(spark, empty_dir, path, "old", PARAMS)
    original_create_json = Location.create_json

    def fail_on_rec_browsing_marker(location, content):
        if location.name == "rec_browsing.json":
            raise OSError("stopped")
        original_create_json(location, content)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Location, "create_json", fail_on_rec_browsing_marker)
        publish_release(spark, odd_dir, path, "new", PARAMS)
    published = read_published(spark, path)
    assert set(published) == set(DATASETS) and all(
        df.isEmpty() for df in published.values()
    )

    for file in tmp_path.glob("new/rec_browsing-*/part-*"):
        file.write_bytes(file.read_bytes()[:40])
    monkeypatch.setattr(
        datasets,
        "top_products",
        lambda *_: pytest.fail("a finished dataset was built again"),
    )
    totals_df = publish_release(spark, odd_dir, path, "new", PARAMS)
    assert_matches_sql(totals_df, batch_sql.BATCH_RESUME_AND_PUBLISH, odd_dir)
    attempt_counts = {
        dataset: len(list(tmp_path.glob(f"new/{dataset}-*"))) for dataset in DATASETS
    }
    assert attempt_counts == {**dict.fromkeys(DATASETS, 1), "rec_browsing": 2}


def test_incomplete_release_cannot_be_published_or_resumed_with_different_parameters(
    spark, empty_dir, tmp_path
):
    release = build_release(
        spark, empty_dir, str(tmp_path), "first", PARAMS, ["top10_products"]
    )
    with pytest.raises(RuntimeError, match="still lacks"):
        release.publish(DATASETS)
    with pytest.raises(ValueError, match="other settings"):
        publish_release(
            spark, empty_dir, str(tmp_path), "first", Parameters(date(2024, 1, 1))
        )
    assert read_published(spark, str(tmp_path)) == {}


def test_schema_mismatch_fails_release_and_job_before_writing(spark, tmp_path):
    data_dir = write_shop(tmp_path / "data")
    pq.write_table(
        arrow_table("product_id bigint, category string, price double", []),
        f"{data_dir}/products.parquet",
    )
    with pytest.raises(
        SchemaError,
        match="product_name should be string but is missing; price should be decimal",
    ):
        publish_release(spark, data_dir, str(tmp_path / "out"), "first", PARAMS)
    with pytest.raises(SchemaError, match="product_name"):
        main(
            [
                "run",
                "top_products",
                "--data",
                data_dir,
                "--output",
                str(tmp_path / "out"),
            ]
        )
    assert not (tmp_path / "out").exists()


def test_run_command_writes_result_for_job_without_sink(spark, tmp_path):
    data_dir = write_shop(
        tmp_path / "data",
        browsing=[(1, 1, 7, datetime(2020, 5, day)) for day in (1, 9, 10)],
    )
    main(
        [
            "run",
            "product_views_in_window",
            "--data",
            data_dir,
            "--output",
            f"{tmp_path}/out",
            "--as-of",
            "2020-05-10",
        ]
    )
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/out/product_views_in_window")
    ) == [(7, 2)]


def test_run_command_forwards_parameters(spark, odd_dir, tmp_path, capsys):
    command = [
        "run",
        "top_products",
        "--data",
        odd_dir,
        "--output",
        str(tmp_path),
        "--set",
    ]
    main([*command, "top_n=3"])
    assert spark.read.parquet(f"{tmp_path}/top10_products").count() == 3
    with pytest.raises(SystemExit):
        main([*command, "size=3"])
    assert "has no parameter size; it has top_n" in capsys.readouterr().err


def test_readme_lists_all_jobs():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in all_jobs() if f"| `{name}` |" not in readme] == []


def test_cli_lists_jobs_and_reports_unknown_job(capsys):
    main(["list"])
    assert "top_products " in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["run", "top_produce", "--data", "a", "--output", "b"])
    assert "there is no job top_produce" in capsys.readouterr().err
