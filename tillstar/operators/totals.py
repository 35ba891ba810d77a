"""Sales totals that merge, and the marts built from them.

Every mart adds up sales by customer, product, store, supplier or month. So the totals by
these keys are all that has to be kept of past sales: those of new files are added to them,
and those of withdrawn files are taken off. Attributes are not part of the totals, as a new
line may change which line names a customer or product; the lines that may do so are kept
beside them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.marts import MARTS
from tillstar.operators.star import ENTITIES, STORE_KEY, valid_sales
from tillstar.schemas import FILE_ID_STRIDE

#: The keys that totals are kept by.
GRAINS = {"customer": ["customer_id"], "product": ["product_id"], "store": STORE_KEY,
          "supplier": ["supplier_name"], "month": ["year", "month"]}
KEYS = [k for keys in GRAINS.values() for k in keys]
MEASURES = ["sale_rows", "sale_quantity", "sale_quantity_squared", "sale_total_price", "product_price"]

#: The totals that each mart reports on.
MART_GRAINS = {"mart_product_sales": "product", "mart_customer_sales": "customer", "mart_time_sales": "month",
               "mart_store_sales": "store", "mart_supplier_sales": "supplier", "mart_product_quality": "product"}
#: Entities whose attributes the marts report.
NAMED = ("customer", "product", "supplier")


def sales_totals(staged: DataFrame) -> DataFrame:
    """Totals of the valid sales among staging rows by every grain, in one pass and shuffle.

    Columns: ``grain``, the keys of all grains (NULL where another grain's) and exact sums.
    """
    sales = valid_sales(staged).withColumns({
        "year": F.year("sale_date"), "month": F.month("sale_date"), "sale_rows": F.lit(1),
        "product_price": F.col("sale_product_price"),
        "sale_quantity_squared": F.col("sale_quantity").cast("decimal(20,0)") * F.col("sale_quantity")})
    grain = F.when(F.lit(False), "")
    for name, keys in GRAINS.items():
        grain = grain.when(F.grouping(keys[0]) == 0, name)
    grouped = sales.groupingSets([[F.col(k) for k in keys] for keys in GRAINS.values()], *KEYS)
    return _wide(grouped.agg(grain.alias("grain"), *(F.sum(m).alias(m) for m in MEASURES)))


def _wide(totals: DataFrame) -> DataFrame:
    """Types that hold sums of any number of files."""
    types = {"sale_rows": "long", "sale_quantity": "long", "sale_quantity_squared": "decimal(38,0)"}
    return totals.select("grain", *KEYS, *(F.col(m).cast(types.get(m, "decimal(38,2)")).alias(m) for m in MEASURES))


def add_totals(totals: DataFrame, more: DataFrame) -> DataFrame:
    """Both totals together."""
    both = totals.unionByName(more).groupBy("grain", *KEYS)
    return _wide(both.agg(*(F.sum(m).alias(m) for m in MEASURES))).where("sale_rows <> 0")


def subtract_totals(totals: DataFrame, less: DataFrame) -> DataFrame:
    """``totals`` without the sales of ``less``; keys left without sales disappear."""
    return add_totals(totals, less.select("grain", *KEYS, *((-F.col(m)).alias(m) for m in MEASURES)))


def naming_lines(staged: DataFrame, entity: str, stride: int = FILE_ID_STRIDE) -> DataFrame:
    """The lines that may name each customer, product or supplier, whatever files come later.

    The line with the lowest id names it, and ids follow the file's place among all files. So
    of lines numbered up to ``stride`` the first in file order stays first. A line beyond may
    be overtaken as files come in between; there the first line of each file is kept.
    ``staged`` has staging columns, source_file and line_id.
    """
    keys, sources, attributes, _ = ENTITIES[entity]
    rows = staged.where(F.col(sources[0]).isNotNull()).select(
        *(F.col(s).alias(k) for s, k in zip(sources, keys)), "source_file", "line_id", *attributes)
    return first_lines(rows, entity, stride)


def first_lines(lines: DataFrame, entity: str, stride: int = FILE_ID_STRIDE) -> DataFrame:
    """``naming_lines`` of lines that are already some: so they merge by union."""
    keys, _, attributes, _ = ENTITIES[entity]
    beyond = F.when(~F.col("line_id").between(1, stride), F.col("source_file"))
    first = F.min(F.struct("source_file", "line_id", *attributes)).alias("first")
    return lines.groupBy(*keys, beyond.alias("beyond")).agg(first).select(*keys, "first.*")


def named(lines: DataFrame, files: DataFrame, entity: str, stride: int = FILE_ID_STRIDE) -> DataFrame:
    """One row per key with the attributes of its lowest id, given the current files' places."""
    keys, _, attributes, _ = ENTITIES[entity]
    placed = lines.join(files.withColumnRenamed("file_name", "source_file"), "source_file")
    number = F.col("line_id") + F.lit(stride) * F.col("file_index")
    return placed.groupBy(*keys).agg(F.min(F.struct(number.alias("id"), *attributes)).alias("first")).select(
        *keys, *(F.col("first." + a).alias(a) for a in attributes))


def marts_from_totals(totals: DataFrame, names: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The six marts; ``names`` has the ``named`` rows of each entity in NAMED."""
    sales = {}
    for grain, keys in GRAINS.items():
        own = totals.where(F.col("grain") == grain).select(*keys, *MEASURES)
        if grain in NAMED:
            own = own.join(names[grain].drop("product_price"), keys)
        sales[grain] = own
    return {mart: build(sales[MART_GRAINS[mart]]) for mart, build in MARTS.items()}
