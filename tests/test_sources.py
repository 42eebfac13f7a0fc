"""Tests for feed ingestion, dataset writes and the checkpoint directory. All names and corrupt records are synthetic."""

from collections import Counter
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from shoplens.plans import (
    batch,
    batch_sql,
    customers,
    loading,
    products,
    quality,
    segments,
    segments_sql,
)
from shoplens.plans.shop import Shop
from shoplens.sources.csv_feeds import (
    RESTORED_OPTIONS,
    read_feed,
    restore_feed,
    validate_lines,
)
from shoplens.sources.deliveries import ReplayBatches
from shoplens.sources.parquet import read_table, write_parquet
from shoplens.sources.schemas import MAIN_TABLES
from shoplens.sources.store import Snapshot, TableSpec, updating
from shoplens.sources.workspace import (
    materialize_and_cleanup,
    materialize,
    materialize_concurrently,
    rolling,
    get_checkpoint_folder,
)
from tests.comparing import (
    assert_matches_sql,
    collect_multiset,
    final_plan,
    collect_rows,
)
from tests.shops import arrow_table, odd_shop, write_shop

NUMBERS_TABLE = TableSpec("numbers", "key int, value int", "key")


def test_read_feed_maps_columns_by_position_and_keeps_malformed_rows(spark, tmp_path):
    lines = [
        "a,b,c,d,e",
        '1,"Ek, ""Bo""",30, Ulm ,2024-01-02,extra',
        "",
        'x,"",3.5,back\\slash,2024-02-30',
        "#3",
    ]
    (tmp_path / "feed.csv").write_bytes("\r\n".join(lines).encode())
    assert collect_rows(read_feed(spark, str(tmp_path), "customers")) == [
        (1, 'Ek, "Bo"', 30, " Ulm ", date(2024, 1, 2)),
        (None, None, None, "back\\slash", None),
        (None, None, None, None, None),
    ]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_feed(spark, str(tmp_path), "customers", {"mode": "FAILFAST"}).collect()


def test_read_feed_preserves_timestamps_in_dst_gap(spark, tmp_path):
    (tmp_path / "feed.csv").write_text(
        "header\n1,,,2024-09-29T02:30:00\n2,,,2024-09-29T02:30:00.5\n"
    )
    timestamps = [
        ts for *_, ts in collect_rows(read_feed(spark, str(tmp_path), "browsing"))
    ]
    assert timestamps == [
        datetime(2024, 9, 29, 2, 30),
        datetime(2024, 9, 29, 2, 30, 0, 500_000),
    ]


def test_restored_feed_returns_same_rows_regardless_of_file_count(
    spark, odd_dir, tmp_path
):
    lines = read_table(spark, odd_dir, "export_lines").repartition(7)
    restored_dir = restore_feed(lines, "customers", str(tmp_path / "feed"))
    assert len(list(Path(restored_dir).glob("part-*"))) == 7
    assert collect_multiset(
        read_feed(spark, restored_dir, "customers", RESTORED_OPTIONS)
    ) == collect_multiset(loading.scan_customers_csv(spark, odd_dir))


def test_long_quoted_field_is_validated_without_truncation(frame):
    name = 'a,"b' * 50_000
    line = '1,"' + name.replace('"', '""') + '",toys,1.50'
    validated = validate_lines(
        frame("export_lines", [(1, "products", "f", 2, line)]), "products"
    )
    assert collect_rows(validated.select("reason", "parsed.product_name")) == [
        (None, name)
    ]


def test_every_validated_line_is_either_accepted_or_quarantined(
    spark, odd_dir, tmp_path
):
    quarantined_counts = Counter(
        feed
        for _, feed, *_ in collect_rows(
            quality.csv_quarantine(spark, odd_dir, str(tmp_path))
        )
    )
    input_counts = Counter(
        feed
        for _, feed, _, line_number, text in odd_shop()["export_lines"]
        if line_number > 1 and text.strip()
    )
    for feed in MAIN_TABLES:
        assert (
            read_table(spark, f"{tmp_path}/parsed", feed).count()
            == input_counts[feed] - quarantined_counts[feed]
        )


def test_every_distinct_purchase_is_either_accepted_or_quarantined(
    spark, odd_dir, tmp_path
):
    quarantined = quality.purchase_quarantine(spark, odd_dir, str(tmp_path)).drop(
        "copies", "reasons"
    )
    accepted = read_table(spark, f"{tmp_path}/audited", "purchases")
    assert collect_multiset(quarantined) + collect_multiset(accepted) == Counter(
        set(odd_shop()["purchases"])
    )


def test_materialized_clean_tables_skip_cleaning_and_return_same_results(
    spark, odd_dir, tmp_path
):
    clean_dir = str(tmp_path)
    loading.clean_shop_tables(spark, odd_dir, clean_dir)
    assert "Exchange" not in final_plan(Shop(spark, clean_dir).clean("purchases"))
    assert_matches_sql(
        segments.purchase_line_values(spark, clean_dir),
        segments_sql.PURCHASE_LINE_VALUES,
        odd_dir,
    )
    assert_matches_sql(
        batch.batch_resume_and_publish(spark, clean_dir),
        batch_sql.BATCH_RESUME_AND_PUBLISH,
        odd_dir,
    )


@pytest.mark.parametrize(
    "job", [loading.clean_shop_tables, loading.load_customers_csv, loading.export_table]
)
def test_clean_tables_never_overwrite_raw_tables(spark, tmp_path, job):
    data_dir = write_shop(tmp_path)
    with pytest.raises(ValueError, match="would replace its raw tables"):
        job(spark, data_dir, f"file://{data_dir}/")


def test_rows_appended_to_clean_table_are_deduplicated(spark, odd_dir, tmp_path):
    loading.clean_shop_tables(spark, odd_dir, str(tmp_path))
    loading.export_table(spark, odd_dir, str(tmp_path), mode="append")
    assert collect_multiset(
        products.top_products(spark, str(tmp_path))
    ) == collect_multiset(products.top_products(spark, odd_dir))


def test_save_modes(spark, tmp_path):
    path = str(tmp_path / "numbers")
    assert write_parquet(spark.range(5), path).count() == 5
    assert write_parquet(spark.range(2), path).count() == 2
    assert write_parquet(spark.range(1), path, "append").count() == 3
    assert write_parquet(spark.range(9), path, "ignore").count() == 3
    with pytest.raises(AnalysisException):
        write_parquet(spark.range(1), path, "error")


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_rolling_keeps_latest_checkpoint_and_cleanup_keeps_only_final_result(spark):
    def exists_on_disk(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    def build():
        checkpoints.extend(
            materialize_concurrently(
                spark, lambda: spark.range(2), lambda: spark.range(3)
            )
        )
        return checkpoints[-1]

    with rolling(spark) as save_checkpoint:
        checkpoints = [save_checkpoint(spark.range(3))]
        checkpoints.append(save_checkpoint(checkpoints[0]))
        assert list(map(exists_on_disk, checkpoints)) == [False, True]
    assert materialize_and_cleanup(spark, build).count() == 3 and not any(
        map(exists_on_disk, checkpoints)
    )


def test_result_survives_loss_of_executor_state(spark, odd_dir, as_if_large):
    ranked = customers.clv_rank(spark, odd_dir)
    expected = Counter(ranked.collect())
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert not spark._jsc.getPersistentRDDs()
    assert Counter(ranked.collect()) == expected


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_session)


def test_replay_batches_contain_all_rows_in_arrival_order(spark, odd_dir):
    batches = [
        collect_multiset(batch)
        for batch in ReplayBatches(spark, odd_dir, "purchases", 4).batches()
    ]
    rows = iter(odd_shop()["purchases"])
    assert len(batches) == 4
    assert all(
        batch == Counter(next(rows) for _ in range(batch.total())) for batch in batches
    )
    assert next(rows, None) is None


def test_replay_batches_read_files_in_name_order(spark, tmp_path):
    (tmp_path / "browsing.parquet").mkdir()
    for file_name, session_ids in (
        ("a 1", range(2)),
        ("b", ()),
        ("c", range(2, 9)),
        ("d", range(9, 12)),
    ):
        views = arrow_table(
            "browsing", [(session_id, None, None, None) for session_id in session_ids]
        )
        pq.write_table(views, tmp_path / "browsing.parquet" / file_name)
    batches = ReplayBatches(spark, str(tmp_path), "browsing", 4).batches()
    assert [sorted(row[0] for row in collect_rows(batch)) for batch in batches] == [
        [n, n + 1, n + 2] for n in (0, 3, 6, 9)
    ]


def test_small_appends_are_compacted(spark, tmp_path):
    for value in range(20):
        with updating(spark, str(tmp_path)) as tables:
            tables.append(
                NUMBERS_TABLE,
                spark.range(1).selectExpr("1 AS key", f"{value} AS value"),
            )
    assert sorted(collect_rows(tables.read(NUMBERS_TABLE))) == [
        (1, value) for value in range(20)
    ]
    assert len(tables.partitions(NUMBERS_TABLE)["1"]) < 6


def test_replace_is_isolated_until_commit_and_overwrites_only_specified_partitions(
    spark, frame, tmp_path
):
    with updating(spark, str(tmp_path)) as tables:
        tables.append(
            NUMBERS_TABLE,
            frame(NUMBERS_TABLE.schema, [(1, 1), (2, 2), (3, 3), (None, 4)]),
        )
    before = Snapshot(spark, str(tmp_path))
    with updating(spark, str(tmp_path)) as tables:
        tables.replace(
            NUMBERS_TABLE, ["1", "2"], frame(NUMBERS_TABLE.schema, [(1, 10)])
        )
        assert Snapshot(spark, str(tmp_path)).read(NUMBERS_TABLE).count() == 4
    after = Snapshot(spark, str(tmp_path))
    assert set(collect_rows(after.read(NUMBERS_TABLE))) == {(1, 10), (3, 3), (None, 4)}
    assert after.partitions(NUMBERS_TABLE)["3"] == before.partitions(NUMBERS_TABLE)["3"]
    assert before.read(NUMBERS_TABLE).count() == 4
    assert sorted(Path(folder).name for folder in after.unused_folders()) == [
        "part=1",
        "part=2",
    ]


def test_snapshot_rejects_conflicting_commit_and_mismatched_partitioning(
    spark, frame, tmp_path
):
    stale_snapshot = Snapshot(spark, str(tmp_path))
    with updating(spark, str(tmp_path)) as tables:
        tables.append(NUMBERS_TABLE, frame(NUMBERS_TABLE.schema, [(1, 1)]))
    with pytest.raises(FileExistsError):
        stale_snapshot.commit()
    with pytest.raises(ValueError, match="partitioned by"):
        Snapshot(spark, str(tmp_path)).read(
            TableSpec(NUMBERS_TABLE.name, NUMBERS_TABLE.schema, "key % 4")
        )
