import pytest


@pytest.fixture(autouse=True)
def shared_folder(spark, tmp_path_factory):
    """Checkpoints need a folder; a cluster names its own."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
