import hashlib
import math

import pytest

from snagmill import cli
from snagmill.plans import batch, text
from snagmill.sources.store import Store


def test_cli_passes_parameters_and_writes_result(spark, tiny, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        [
            "live_feed_page",
            "--data",
            tiny,
            "--output",
            str(tmp_path),
            "--set",
            "limit=3",
            "--set",
            "scope=admin",
        ]
    )
    page_df = Store(spark, tmp_path).read("results/live_feed_page")
    assert page_df.count() == 3 and "image_sha256" in page_df.columns
    with pytest.raises(SystemExit):
        cli.main(["live_feed_page", "--data", tiny, "--set", "colour=red"])
