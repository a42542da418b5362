"""Size-aware joins that broadcast one side when it is small enough, to avoid shuffling the other."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quadrel.operators.skew import find_skewed_keys, salted_left_join
from quadrel.workspace import materialize

MAX_BROADCAST_BYTES = 32 << 20


class SizedJoinSide:
    """A join input whose ``rows`` are materialized and sized once.

    Join against ``hinted``, which has a broadcast hint if the input is small and a sort-merge hint otherwise.
    """

    def __init__(self, df: DataFrame, max_bytes: int | None = None):
        self.rows = materialize(df)
        n_bytes = self.rows.selectExpr(
            "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
        ).first()[0]
        self.is_small = n_bytes <= (
            MAX_BROADCAST_BYTES if max_bytes is None else max_bytes
        )
        self.hinted = self.rows.hint("broadcast" if self.is_small else "merge")

    def matching(self, df: DataFrame) -> DataFrame:
        """Left semi join ``df`` to this side, using all of this side's columns as join keys."""
        return df.join(self.hinted, self.rows.columns, "left_semi")

    def prefilter(self, df: DataFrame) -> DataFrame:
        """Apply :meth:`matching` if this side can be broadcast; otherwise return ``df`` unchanged.

        Use this only before a step that ignores unmatched rows.
        """
        return self.matching(df) if self.is_small else df

    def attach_to(
        self, facts_df: DataFrame, keys: Sequence[str], row_id: str
    ) -> DataFrame:
        """Left join ``facts_df`` to this side, salting skewed keys by ``row_id`` if the join needs a shuffle."""
        skewed_keys = {} if self.is_small else find_skewed_keys(facts_df, keys)
        return salted_left_join(facts_df, self.hinted, keys, row_id, skewed_keys)


def anti_join_by_key(df: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``existing_df``.

    Keys are compared first, so full rows are not shuffled when only a few keys are missing.
    """
    return SizedJoinSide(
        df.select(key).join(existing_df.select(key).distinct(), key, "left_anti")
    ).matching(df)
