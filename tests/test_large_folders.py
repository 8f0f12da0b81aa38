"""Test that ingesting a large landing folder avoids collecting archive names to the driver."""

from hashlib import sha512

import pytest

from landonce import LandingFolder
from landonce.cluster.scratch import materialize
from landonce.operators.joins import semi_join_unselective
from landonce.settings import BROADCAST_BYTES_KEY
from landonce.streaming import folder_ingest
from tests.event_log import watch_shuffles
from tests.support import make_document
from tests.test_folder_ingest import MONDAY, TUESDAY, TUESDAY_MALFORMED, LandingFixture


@pytest.fixture
def site(spark, tmp_path):
    return LandingFixture(spark, tmp_path)


def test_file_source_tracks_listings_instead_of_archives(site):
    for n in range(200):
        site.drop(f"sender={n % 40}/{n}.zip", {"a.json": make_document("a")})
    for hidden_path in ("_upload.zip", ".upload.zip", "_staging/day.zip"):
        site.drop(hidden_path, MONDAY)

    assert site.run().check().batch_ids == (0,)
    assert site.ids() == "a" * 200
    assert (site.folder / "checkpoint/sources/0/0").read_text().count('"path"') < 10


def test_file_deleted_before_processing_is_ignored(site):
    site.drop("tuesday.zip", TUESDAY_MALFORMED)
    site.run()
    site.drop("monday.zip", MONDAY)
    assert site.run().batch_ids == (0,)
    (site.landing / "monday.zip").unlink()
    site.drop("tuesday.zip", TUESDAY)
    assert site.run().check().batch_ids == (0,)


def test_resumes_from_plain_file_source_checkpoint(site, monkeypatch):
    site.drop("tuesday.zip", TUESDAY_MALFORMED)
    with monkeypatch.context() as patch:
        patch.setattr(
            folder_ingest, "open_landing", lambda *_: LandingFolder(site.landing)
        )
        site.run()
    site.drop("tuesday.zip", TUESDAY)
    site.drop("monday.zip", MONDAY)
    assert site.run().check().batch_ids == (0, 1)
    assert site.ids() == "abcdef"


def test_restart_task_result_size_grows_slowly_with_archive_count(
    spark, tmp_path_factory
):
    result_sizes = []
    for archive_count in (100, 2100):
        site = LandingFixture(spark, tmp_path_factory.mktemp("site"))
        for n in range(archive_count):
            site.drop(f"sender={n % 40}/{n}.zip", {"a.json": make_document("a")})
        site.drop("tuesday.zip", TUESDAY_MALFORMED)
        with watch_shuffles(spark, tmp_path_factory.mktemp("events")) as metrics:
            assert site.run().status == "failed"
            site.drop("tuesday.zip", TUESDAY)
            site.run().check()
        assert site.ids() == "a" * archive_count + "def"
        result_sizes.append(metrics.result_bytes)
    # Allow some growth because small joins broadcast archive names. The file source's own
    # listings returned many times more bytes per archive.
    assert result_sizes[1] - result_sizes[0] < 2000 * 300


def test_restart_does_not_collect_valid_archive_names(
    spark, settings, tmp_path_factory
):
    settings(BROADCAST_BYTES_KEY, "20000")
    result_sizes = []
    for archive_count in (200, 1200):
        site = LandingFixture(spark, tmp_path_factory.mktemp("site"))
        for n in range(archive_count):
            # Use synthetic 128-character names that compress poorly.
            site.drop(
                f"{sha512(bytes(n)).hexdigest()}.zip", {"a.json": make_document("a")}
            )
        site.drop("tuesday.zip", TUESDAY_MALFORMED)
        site.drop("withdrawn.zip", {"a.json": "["})
        with watch_shuffles(spark, tmp_path_factory.mktemp("events")) as metrics:
            assert site.run().status == "failed"
            site.drop("tuesday.zip", TUESDAY)
            (site.landing / "withdrawn.zip").unlink()
            site.run().check()
        assert site.ids() == "a" * archive_count + "def"
        result_sizes.append(metrics.result_bytes)
    assert result_sizes[1] - result_sizes[0] < 1000 * 128


@pytest.mark.parametrize("n_wanted", [10, 19_990])
def test_semi_join_collects_only_smaller_of_matched_and_unmatched_key_sets(
    spark, settings, tmp_path, n_wanted
):
    settings(BROADCAST_BYTES_KEY, "1000000")
    names_df = spark.range(20_001).selectExpr(
        "id", "sha2(string(nullif(id, 20000)), 512) AS name"
    )
    input_df = materialize(names_df)
    with watch_shuffles(spark, tmp_path) as metrics:
        matched_df = semi_join_unselective(
            input_df, input_df.filter(f"id < {n_wanted}"), ["name"]
        )
        assert matched_df.selectExpr("count(*)", "max(id)").first() == (
            n_wanted,
            n_wanted - 1,
        )
    assert metrics.result_bytes < 20_000 * 128 / 5
