"""Missing keys of sales, known from other sales that tell the same email or description."""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.unicode import nfc
from tillstar.operators.checks import failed_rules
from tillstar.operators.star import ENTITIES, STORE_KEY
from tillstar.sources.staging import STAGING_CTES

#: The text of a sale that identifies each of its partners and goods.
IDENTIFYING_TEXTS = {"customer": "customer_email", "seller": "seller_email", "product": "product_description",
                     "store": "store_email", "supplier": "supplier_email"}


def _comparable(text: str) -> Column:
    """Emails without surrounding spaces, in NFC and lower case; descriptions as they are."""
    return F.lower(nfc(F.trim(F.col(text)))) if text.endswith("_email") else F.col(text)


def known_keys(staging: DataFrame, entity: str) -> DataFrame:
    """(text, known): the key of each identifying text whose complete keys are all the same.

    Only the lowest and the highest key of a text are kept, so a text that very many sales
    share is reduced before it is shuffled.
    """
    sources, text = ENTITIES[entity][1], IDENTIFYING_TEXTS[entity]
    complete = reduce(and_, (F.col(c).isNotNull() for c in sources))
    key = F.struct(*sources)
    given = staging.where(complete & F.col(text).isNotNull()).groupBy(text).agg(F.min(key).alias("low"), F.max(key).alias("high"))
    return given.select(_comparable(text).alias("text"), "low", "high").where("text != ''").groupBy("text").agg(
        F.min("low").alias("known"), F.max("high").alias("high")).where("known = high").select("text", "known")


def rejected_sales(staging: DataFrame) -> DataFrame:
    """Staging rows that can't enter the fact, with their missing keys filled where other sales
    tell them: the staging columns, ``reasons`` (rules failed before) and ``recovered``.

    A key that is complete stays. A store's key is filled only if it agrees with the parts that the row has.
    """
    rows = staging.withColumn("reasons", failed_rules()).where(F.size("reasons") > 0)
    for entity, text in IDENTIFYING_TEXTS.items():
        sources = ENTITIES[entity][1]
        missing = reduce(or_, (F.col(c).isNull() for c in sources))
        fits = reduce(and_, (F.col(c).isNull() | (F.col(c) == F.col("known")[c]) for c in sources))
        asked = F.when(missing, _comparable(text))
        # rows that ask for nothing are joined by their id, so that they don't meet in one task
        rows = rows.withColumns({"asks": asked.isNotNull(), "text": F.coalesce(asked, F.col("id").cast("string"))}).join(
            known_keys(staging, entity).withColumn("asks", F.lit(True)), ["asks", "text"], "left").withColumns(
            {c: F.when(missing & fits, F.col("known")[c]).otherwise(F.col(c)) for c in sources}).drop("asks", "text", "known")
    return rows.withColumn("recovered", F.size(failed_rules()) == 0)


RECOVERED_COLUMNS = ["id", "sale_customer_id", "sale_seller_id", "sale_product_id", *STORE_KEY, "supplier_name", "sale_total_price"]


# ---- reference SQL (DuckDB dialect) ------------------------------------------------

def _sql_known(entity: str) -> str:
    sources, text = ENTITIES[entity][1], IDENTIFYING_TEXTS[entity]
    shown = f"lower(nfc_normalize(trim({text})))" if text.endswith("_email") else text
    return f"""known_{entity} AS (
  SELECT {shown} AS text, {", ".join(f"min({c}) AS {c}" for c in sources)}
  FROM staged WHERE {" AND ".join(f"{c} IS NOT NULL" for c in sources)} AND {shown} <> ''
  GROUP BY 1 HAVING count(DISTINCT ({", ".join(sources)}, 0)) = 1
)"""


def _sql_join(entity: str) -> str:
    sources, text = ENTITIES[entity][1], IDENTIFYING_TEXTS[entity]
    shown = f"lower(nfc_normalize(trim(s.{text})))" if text.endswith("_email") else f"s.{text}"
    fits = " AND ".join(f"(s.{c} IS NULL OR s.{c} = known_{entity}.{c})" for c in sources)
    return f"LEFT JOIN known_{entity} ON known_{entity}.text = {shown} AND {fits}"


_SQL_FILLED = ", ".join(f"coalesce(s.{c}, known_{e}.{c}) AS {c}" for e in IDENTIFYING_TEXTS for c in ENTITIES[e][1])
_SQL_KEYS = [c for e in IDENTIFYING_TEXTS for c in ENTITIES[e][1]]

RECOVERED_SALES_SQL = STAGING_CTES + ",\n" + ",\n".join(map(_sql_known, IDENTIFYING_TEXTS)) + f""",
filled AS (
  SELECT s.id, {_SQL_FILLED}, s.sale_total_price
  FROM staged s {" ".join(map(_sql_join, IDENTIFYING_TEXTS))}
  WHERE s.sale_date_parsed IS NOT NULL AND s.sale_quantity IS NOT NULL AND s.sale_total_price IS NOT NULL
    AND s.product_price IS NOT NULL AND ({" OR ".join(f"s.{c} IS NULL" for c in _SQL_KEYS)})
)
SELECT {", ".join(RECOVERED_COLUMNS)} FROM filled WHERE {" AND ".join(f"{c} IS NOT NULL" for c in _SQL_KEYS)}
"""
