"""Change data capture over full snapshots (cuts), for any table with a key and a row digest.

Multi-snapshot operators expect a `cut_no` column that numbers the snapshots without gaps, and at
most one row per key and snapshot. A key's window is therefore bounded by the number of snapshots.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cutbook.operators.rows import duplicate_matching_rows
from cutbook.schemas import CORRECTED, DELETED, NEW, UNCHANGED
from cutbook.scratch import materialize


def diff_snapshots(
    before_df: DataFrame,
    after_df: DataFrame,
    keys: Sequence[str],
    digest_col: str,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key in either snapshot, with its `outcome` and `old` and `new` structs."""
    values = F.struct(digest_col, *extra_cols)
    old_df = before_df.select(*keys, values.alias("old"))
    new_df = after_df.select(*keys, values.alias("new"))
    return old_df.join(new_df, list(keys), "full").withColumn(
        "outcome", _classify_change(digest_col)
    )


def diff_consecutive_snapshots(
    df: DataFrame,
    key: str,
    digest_col: str,
    last_cut_no: int,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Diff each snapshot against the previous one in a single pass.

    The output is that of `diff_snapshots`, plus `cut_no`. A deleted key has no row in the snapshot
    that shows the deletion, so its last row is copied there.
    """
    cut_no = F.col("cut_no")
    values = F.struct(digest_col, *extra_cols)
    is_deleted = F.col("_gone")
    key_window = Window.partitionBy(key).orderBy(cut_no)
    compared_df = df.select(
        key,
        cut_no,
        values.alias("_values"),
        F.when(
            F.lag(cut_no).over(key_window) == cut_no - 1, F.lag(values).over(key_window)
        ).alias("_before"),
        (F.lead(cut_no, default=last_cut_no + 1).over(key_window) > cut_no + 1).alias(
            "_leaves"
        ),
    )
    return (
        duplicate_matching_rows(compared_df, F.col("_leaves"), "_gone")
        .select(
            key,
            (cut_no + is_deleted.cast("int")).alias("cut_no"),
            F.when(is_deleted, F.col("_values"))
            .otherwise(F.col("_before"))
            .alias("old"),
            F.when(~is_deleted, F.col("_values")).alias("new"),
        )
        .withColumn("outcome", _classify_change(digest_col))
    )


def flatten_diff_columns(*names: str) -> list[Column]:
    """Flatten the `old` and `new` structs of a diff into old_NAME and new_NAME columns."""
    sides = ("old", "new")
    return [
        F.col(f"{side}.{name}").alias(f"{side}_{name}")
        for name in names
        for side in sides
    ]


def find_version_runs(df: DataFrame, key: str, digest_col: str) -> DataFrame:
    """Return the first row of each run of consecutive snapshots where a key's digest is unchanged.

    `end_cut` is the number of the snapshot after the run, which may not exist yet. A run ends at
    the row preceding the next run, or at the key's final row if there is no next run.
    """
    cut_no = F.col("cut_no")
    key_window = Window.partitionBy(key).orderBy(cut_no)
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    helper_cols = {
        "_cut_before": F.lag(cut_no).over(key_window),
        "_digest_before": F.lag(digest_col).over(key_window),
        "_final_cut": F.max(cut_no).over(unbounded_window),
    }
    continues_run = (F.col("_cut_before") == cut_no - 1) & (
        F.col("_digest_before") == F.col(digest_col)
    )
    run_starts = df.withColumns(helper_cols).where(
        ~F.coalesce(continues_run, F.lit(False))
    )
    last_cut_no = F.coalesce(F.lead("_cut_before").over(key_window), "_final_cut")
    return run_starts.withColumn("end_cut", last_cut_no + 1).drop(*helper_cols)


def merge_versions(
    open_versions: DataFrame,
    incoming_versions: DataFrame,
    key: str,
    digest_col: str,
    first_cut_at: Column,
    hot_keys: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Merge into an SCD Type 2 history, closing open versions as needed and adding new ones.

    `incoming_versions` is the history built from the new snapshots alone, with the `cut_no` at
    which each version starts. A version starting at snapshot 1 is not added if it is already open;
    the stored version is kept instead and takes the incoming `valid_to`. All other stored versions
    are closed at snapshot 1.

    The merge is a single full outer join on the key, so a side already partitioned by that key is
    not shuffled. Spark cannot split skewed partitions in such a join, so the stored versions of the
    few `hot_keys` are merged with a broadcast join instead and returned as the second DataFrame.
    """
    columns = open_versions.columns
    old_df = open_versions.select(key, F.struct(*columns).alias("old"))
    new_df = incoming_versions.select(
        F.col(key).alias("_key"), "cut_no", F.struct(*columns).alias("new")
    )
    # Use a range predicate so the digest does not become a join key that both sides shuffle on.
    same_digest = F.col("old")[digest_col].between(
        F.col("new")[digest_col], F.col("new")[digest_col]
    )
    join_condition = (
        (F.col(key) == F.col("_key")) & same_digest & (F.col("cut_no") == 1)
    )
    valid_to = F.when(F.isnull("_key"), first_cut_at).otherwise(F.col("new.valid_to"))
    version = F.coalesce(F.col("old").withField("valid_to", valid_to), "new").alias(
        "version"
    )

    def join_versions(
        stored_df: DataFrame, incoming_df: DataFrame, how: str
    ) -> DataFrame:
        return (
            stored_df.join(incoming_df, join_condition, how)
            .select(version)
            .select("version.*")
        )

    if not hot_keys:
        return join_versions(old_df, new_df, "full"), open_versions.limit(0)
    hot_old_df = old_df.where(F.col(key).isin(*hot_keys))
    other_old_df = old_df.where(~F.col(key).isin(*hot_keys))
    hot_new_df = F.broadcast(
        materialize(
            new_df.where(F.col("_key").isin(*hot_keys) & (F.col("cut_no") == 1))
        )
    )
    matched_keys = (
        hot_old_df.join(hot_new_df, join_condition).select("_key", "cut_no").distinct()
    )
    new_df = new_df.join(F.broadcast(matched_keys), matched_keys.columns, "left_anti")
    return join_versions(other_old_df, new_df, "full"), join_versions(
        hot_old_df, hot_new_df, "left"
    )


def _classify_change(digest_col: str) -> Column:
    old, new = F.col("old"), F.col("new")
    return (
        F.when(old.isNull(), NEW)
        .when(new.isNull(), DELETED)
        .when(old[digest_col] == new[digest_col], UNCHANGED)
        .otherwise(CORRECTED)
    )
