"""Salted joins that distribute hot keys across tasks."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    try_element_at,
)

ROWS_PER_TASK = 250_000
# A key outside the 1,000 most frequent accounts for under 0.1% of the rows, so it needs no salting.
MOST_SALTED_KEYS = 1000
_SAMPLED_ROWS_PER_TASK = 1000
_SALT = "_salt"


class SaltingPlan:
    """The number of salt buckets for each hot key in ``facts``: one per ``rows_per_task`` rows.

    Hot keys are detected by sampling. The sample affects only the plan; every row still takes part in the join.
    No salt is added if there are no hot keys. Pass a known upper bound on rows per key as ``most_rows``
    to skip sampling when it does not exceed ``rows_per_task``.
    """

    def __init__(
        self,
        facts: DataFrame,
        key: str,
        rows_per_task: int | None = None,
        most_rows: float = math.inf,
    ):
        rows_per_task = rows_per_task or ROWS_PER_TASK
        sampled_per_task, hot_keys = min(rows_per_task, _SAMPLED_ROWS_PER_TASK), []
        if most_rows > rows_per_task:
            sample_counts = (
                facts.select(key)
                .dropna()
                .sample(sampled_per_task / rows_per_task, seed=0)
                .groupBy(key)
                .count()
            )
            hot_keys = (
                sample_counts.filter(col("count") > sampled_per_task)
                .orderBy(desc("count"))
                .take(MOST_SALTED_KEYS)
            )

        self.columns = [key, _SALT] if hot_keys else [key]
        self._parts: Column | None = None
        if hot_keys:
            key_values = lit([value for value, _ in hot_keys]).cast(
                f"array<{facts.schema[key].dataType.simpleString()}>"
            )
            bucket_counts = lit(
                [math.ceil(count / sampled_per_task) for _, count in hot_keys]
            )
            self._parts = coalesce(
                try_element_at(map_from_arrays(key_values, bucket_counts), key), lit(1)
            )

    @property
    def is_hot(self) -> Column:
        """Whether a row's key is split across multiple salt buckets."""
        return lit(False) if self._parts is None else self._parts > 1

    def deal(self, facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Assign each fact row to a salt bucket using a row hash, which is deterministic across task retries.

        ``by`` selects the columns to hash. For repeated joins, partition the result by ``columns`` and cache it.
        """
        if self._parts is None:
            return facts
        return facts.withColumn(
            _SALT, pmod(F.hash(*(by or facts.columns)), self._parts)
        )

    def join(
        self,
        salted_facts: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Join ``salted_facts`` to ``lookup``, replicating each lookup row across its key's salt buckets."""
        if how not in ("inner", "left"):
            raise ValueError(f"a salted join is 'inner' or 'left', not {how!r}")
        if self._parts is not None:
            lookup = lookup.withColumn(
                _SALT, explode(sequence(lit(0), self._parts - 1))
            )
        return salted_facts.join(lookup, [*self.columns, *also_on], how).drop(_SALT)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    rows_per_task: int | None = None,
    most_rows: float = math.inf,
) -> DataFrame:
    """Perform a salted inner or left join of ``facts``, which may have hot keys, to an unskewed ``lookup``.

    ``facts`` is read twice, so it should be cheap to compute.
    """
    plan = SaltingPlan(facts, key, rows_per_task, most_rows)
    return plan.join(plan.deal(facts), lookup, how)
