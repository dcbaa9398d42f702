from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tableferry import storage
from tableferry.errors import OptionError
from tableferry.session import setting


def test_materialized_writes_under_shared_root_and_cleans_up(spark):
    root = Path(urlparse(storage.get_shared_root(spark)).path)
    with storage.materialized(spark.range(5)) as df:
        files = [Path(urlparse(path).path) for path in df.inputFiles()]
        assert df.count() == 5 and all(path.is_relative_to(root) for path in files)
    assert files and not any(path.exists() for path in files)


def test_removing_managed_folder_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "theirs").write_text("kept")
    folder = storage.ManagedFolder(spark, str(tmp_path), "ours")
    storage.write_bytes(spark, f"{folder.path}/note", b"\0gone")
    assert storage.read_bytes(spark, f"{folder.path}/note") == b"\0gone"
    folder.remove()
    assert storage.list_names(spark, str(tmp_path)) == ["theirs"]


def test_cluster_requires_configured_shared_root():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(OptionError):
        storage.get_shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_overlapping_config_overrides_restore_original_value(spark):
    conf_key = "spark.sql.shuffle.partitions"
    first, second = ExitStack(), ExitStack()
    first.enter_context(setting(spark, conf_key, "1"))
    second.enter_context(setting(spark, conf_key, "2"))
    first.close()
    assert spark.conf.get(conf_key) == "2"
    second.close()
    assert spark.conf.get(conf_key) == "8"
