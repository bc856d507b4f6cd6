"""What stored tables leave on disk."""

from __future__ import annotations

import time
from pathlib import Path

import pytest

from cohortlift.llm.storage import briefly_stored, stored


def test_shuffles_go_once_a_table_is_stored(spark):
    disk = spark._jsc.sc().env().blockManager().diskBlockManager()
    shuffles = lambda: {f for f in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in f}
    before = shuffles()
    wide = spark.range(5000).repartition(3, "id")
    table = stored(wide, "numbers")
    until = time.time() + 20
    while shuffles() - before and time.time() < until:
        time.sleep(0.1)
    assert not shuffles() - before
    assert table.count() == wide.count() == 5000


def test_only_the_brief_table_goes(spark):
    kept = stored(spark.range(3), "kept")
    with briefly_stored(spark.range(5), "brief") as brief:
        folder = Path(brief.inputFiles()[0].removeprefix("file:")).parents[1]
        assert brief.count() == 5 and folder.exists()
    assert not folder.exists() and folder.parent.exists()
    with pytest.raises(ZeroDivisionError), briefly_stored(spark.range(5), "brief") as brief:
        folder = Path(brief.inputFiles()[0].removeprefix("file:")).parents[1]
        1 / 0
    assert not folder.exists()
    assert kept.count() == 3
