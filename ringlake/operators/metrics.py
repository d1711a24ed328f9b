"""Reusable measure definitions, queried by name for any combination of dimensions."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, expr, grouping, when

TOTAL_GRAIN = "total"


@dataclass(frozen=True)
class MetricView:
    """Named dimensions and measures over data that may have multiple rows per `entity`.

    `facts` are SQL aggregates per entity within a group, and `measures` are SQL aggregates over
    those facts. This two-stage aggregation gives exact entity counts at every grain without
    distinct aggregates, each of which would make Spark replicate the input again.
    """

    entity: str
    dimensions: tuple[str, ...]
    facts: Mapping[str, str]
    measures: Mapping[str, str]

    def query(
        self, df: DataFrame, measures: Sequence[str] = (), by: Sequence[str] = ()
    ) -> DataFrame:
        """Compute the given measures (all by default), grouped by the dimensions in `by`."""
        _validate_names("dimension", by, self.dimensions)
        entity_facts = df.groupBy(self.entity, *by).agg(*self._facts())
        return entity_facts.groupBy(*by).agg(*self._measures(measures))

    def cube(
        self, df: DataFrame, measures: Sequence[str] = (), by: Sequence[str] = ()
    ) -> DataFrame:
        """Compute measures for every subset of `by`, labeled by `grain`, always with a total row."""
        _validate_names("dimension", by, self.dimensions)
        subsets = [
            subset for size in range(len(by) + 1) for subset in combinations(by, size)
        ]
        grouped_by = concat_ws(",", *(when(grouping(name) == 0, name) for name in by))
        grain = when(grouped_by == "", TOTAL_GRAIN).otherwise(grouped_by).alias("grain")
        entity_facts = df.groupingSets(
            [[self.entity, *subset] for subset in subsets], self.entity, *by
        ).agg(grain, *self._facts())
        empty_total = df.sparkSession.sql(
            "SELECT :grain AS grain", {"grain": TOTAL_GRAIN}
        )
        return (
            entity_facts.unionByName(empty_total, allowMissingColumns=True)
            .groupBy("grain", *by)
            .agg(*self._measures(measures))
        )

    def _facts(self) -> list[Column]:
        return [expr(sql).alias(name) for name, sql in self.facts.items()]

    def _measures(self, names: Sequence[str]) -> list[Column]:
        _validate_names("measure", names, self.measures)
        return [
            expr(self.measures[name]).alias(name) for name in names or self.measures
        ]


def _validate_names(
    kind: str, names: Sequence[str], valid_names: Collection[str]
) -> None:
    for name in names:
        if name not in valid_names:
            raise ValueError(
                f"Unknown {kind} {name!r}; choose from {', '.join(valid_names)}"
            )
