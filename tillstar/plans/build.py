"""One consistent build of staging, dimensions, fact and star from the raw inputs.

Each piece is built at most once per ``StarBuild``: dimensions are materialised
when their dense keys are assigned, so the fact and the star always point at the
dimension rows that were actually produced.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from tillstar.operators import star as star_ops

DIMENSIONS = ("customer", "seller", "product", "store", "supplier")


class StarBuild:
    """Lazily built warehouse pieces over one staging table."""

    def __init__(self, staging: DataFrame | None = None):
        self._staging = staging
        self._dims: dict[str, DataFrame] = {}
        self._cached: list[DataFrame] = []

    @cached_property
    def staging(self) -> DataFrame:
        return self._staging

    def dim(self, entity: str) -> DataFrame:
        if entity not in self._dims:
            if entity == "date":
                self._dims[entity] = star_ops.build_dim_date(self.staging)
            else:
                self._dims[entity] = star_ops.build_dimension(self.staging, entity, self._cached)
        return self._dims[entity]

    @property
    def dims(self) -> dict[str, DataFrame]:
        return {e: self.dim(e) for e in (*DIMENSIONS, "date")}

    @cached_property
    def keyed(self) -> DataFrame:
        return star_ops.keyed_sales(self.staging, {e: self.dim(e) for e in DIMENSIONS})

    @cached_property
    def fact(self) -> DataFrame:
        return star_ops.fact_from_keyed(self.keyed)

    @cached_property
    def star(self) -> DataFrame:
        return star_ops.star_from_keyed(self.keyed)

    def release(self) -> None:
        """Unpersist everything this build cached; later use recomputes."""
        for df in self._cached:
            df.unpersist()
        self._cached.clear()

    def table(self, name: str) -> DataFrame:
        """A warehouse table by its name (dim_customer ... dim_date, fact_sales, staging)."""
        if name == "staging":
            return self.staging
        if name == "fact_sales":
            return self.fact
        if name == "star_sales":
            return self.star
        return self.dim(name.removeprefix("dim_"))
