"""Jobs store what they promise in a new folder of their own, and their results equal the stored tables."""

import json

import pytest

from marquee.plans import  features, feedback


def test_accepted_and_rejected_events_add_up(spark, tiny_root):
    checked = feedback.validate_app_events(spark, tiny_root)
    assert checked.count() == spark.read.parquet(f"{tiny_root}/app_events.parquet").count()
    assert checked.where("accepted = (reason is not null)").isEmpty()
