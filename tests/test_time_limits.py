"""Test that daily and triggered transforms are cancelled at their time limit and can be retried."""

import pytest
from pyspark.errors import StreamingQueryException

from barlake.cli import main
from barlake.storage.fencing import TimeLimitError


def test_timed_out_transform_preserves_commit_for_next_refresh(lake, awkward_dir):
    common_args = [
        "--lake",
        lake.root,
        "--database",
        lake.database,
        "--reader-seconds",
        "0",
    ]
    day_args = ["--inputs", awkward_dir, "--run-date", "20240702", "--announce"]
    with pytest.raises(TimeLimitError):
        main(["day", *common_args, *day_args, "--transform-limit", "0"])
    with pytest.raises(StreamingQueryException, match="time limit"):
        main(["watch", *common_args, "--time-limit", "0"])
    assert (list(lake.commits()), lake.refined.partitions()) == ([20240702], [])

    main(["watch", *common_args, "--time-limit", "600"])
    assert lake.scan_refined().count() == lake.scan_raw().count() > 0
