"""The measured cost of micro-batches against a count by hand."""

from datetime import datetime, timedelta

import pytest

from tidemark.sources.tables import read_feed
from tidemark.streaming.cost import reprocessing_cost

EPOCH, SPAN = datetime(1970, 1, 1), timedelta(days=12)


def test_a_batch_reads_its_own_changes_and_no_earlier_detail(spark, sf0001, tmp_path):
    feeds = [read_feed(spark, sf0001, name) for name in ("power_users", "user_changes", "meter_readings")]
    reprocessing_cost(*feeds, str(tmp_path), SPAN)
    spans = [path.name for path in (tmp_path / "_arrived" / "meter_readings").glob("_span=*")]
    assert len(spans) > 1
    assert not (tmp_path / "_work" / "old_detail").exists()
