"""Test that feature blocks are packed into a few columns for joining when the total column count is large."""

from __future__ import annotations

from pyspark.sql import functions as F

from natalytics.operators.assembly import assemble_features
from natalytics.operators.staging import stage
from tests.comparing import assert_same_rows, collect_rows


def test_wide_blocks_are_packed_and_match_plain_left_joins(spark):
    def make_block(step):
        columns = {
            f"of_{step}_{index}": F.nullif("id", F.lit(index)) for index in range(40)
        }
        return stage(spark.range(0, 30, step, 1).withColumns(columns), "block")

    spine = make_block(1)
    blocks = [spark.range(5), make_block(2), make_block(3).union(make_block(3))]
    wide_df = assemble_features(spine, "id", blocks)
    last_join = wide_df._jdf.queryExecution().optimizedPlan().child()
    assert last_join.nodeName() == "Join" and last_join.output().size() <= 6

    for block in blocks:
        spine = spine.join(block, "id", "left")
    assert wide_df.schema == spine.schema
    assert_same_rows(collect_rows(wide_df), collect_rows(spine))
