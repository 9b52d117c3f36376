"""Output folders: one per dataset and package version, whatever the spelling of the path."""

from impressionist import __version__
from impressionist.sources import storage


def test_dataset_root_is_stable_and_versioned(spark):
    a = storage.dataset_root(spark, "/data/ads")
    assert a == storage.dataset_root(spark, "/data/ads/")
    assert a != storage.dataset_root(spark, "/data/other")
    assert f"/v{__version__}/ads-" in a
    assert a.startswith(storage.output_root(spark))


def test_checkpoint_folder_comes_from_the_session(spark):
    folder = storage.checkpoint_dir(spark)
    assert folder and folder == spark.sparkContext.getCheckpointDir()
