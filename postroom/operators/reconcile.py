"""Compare and merge the thread sync (v1) and message sync (v2) tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postroom.operators.enrich import enrich_addresses
from postroom.schemas import RAW_COLUMNS


def combine_versions(v2_emails: DataFrame, v1_emails: DataFrame) -> DataFrame:
    """Merge on `msg_id`, preferring v2 rows, and enrich. `found_in` records the source tables."""
    v1_ids = v1_emails.selectExpr("msg_id", "'both' AS found_in")
    v2_with_source = v2_emails.join(v1_ids, "msg_id", "left").fillna({"found_in": "v2"})
    v1_only = v1_emails.join(v2_emails, "msg_id", "left_anti").withColumn(
        "found_in", F.lit("v1")
    )
    return enrich_addresses(
        v2_with_source.unionByName(v1_only, allowMissingColumns=True)
    )


def dataset_diff(v2_emails: DataFrame, v1_emails: DataFrame) -> DataFrame:
    """Return messages that exist in only one table or whose raw columns differ between the two."""
    compare_cols = [name for name in RAW_COLUMNS if name != "msg_id"]
    diff_exprs = ", ".join(
        f"if(v2.{name} <=> v1.{name}, NULL, '{name}')" for name in compare_cols
    )
    return (
        v2_emails.alias("v2")
        .join(v1_emails.alias("v1"), F.expr("v2.msg_id = v1.msg_id"), "full")
        .selectExpr(
            "coalesce(v2.msg_id, v1.msg_id) AS msg_id",
            "CASE WHEN v1.msg_id IS NULL THEN 'only_v2'"
            " WHEN v2.msg_id IS NULL THEN 'only_v1' ELSE 'changed' END AS status",
            f"if(v2.msg_id = v1.msg_id, concat_ws(',', {diff_exprs}), '') AS changed_columns",
        )
        .filter("status != 'changed' OR changed_columns != ''")
    )
