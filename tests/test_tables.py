"""Named tables and the run log across sessions."""

from __future__ import annotations

import sys

from pyspark.sql import functions as F
from basketry.operators.baskets import normalized_item


def test_case_folding_of_every_character(spark):
    characters = [chr(i) for i in (*range(1, 0xD800), *range(0xE000, sys.maxunicode + 1)) if chr(i).strip() and not chr(i).isspace()]
    texts = ["x" + "".join(characters[i : i + 1000]) + "x" for i in range(0, len(characters), 1000)]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", normalized_item(F.col("t")).alias("folded")).collect()
    assert [row.t for row in found if row.folded != row.t.casefold()] == []
