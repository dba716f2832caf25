"""Scoring landed export documents, whose fields vary in shape.

The same seven rules as for typed documents, read through the VARIANT views:
a text field that is a string is one element; in a list, strings are searched
as given and other values as compact JSON text (so [{"pneumonia": false}]
matches 'pneumonia'); an object-valued field is never searched. Note content
and components may each be an object or a list, and an order field holding a
list contributes each element. A lab attribute counts for thresholds only
when it is an object; urine ketones count when the attribute is a non-empty
object or text, a non-zero number, or true. An unparseable report time ranks
lowest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedside.functions import variants as V
from bedside.operators.features import scored_flags


def export_flags(documents: DataFrame) -> DataFrame:
    """_id and the seven flags for each landed export document."""
    return scored_flags(documents)


def export_vitals(documents: DataFrame) -> DataFrame:
    """Verified readings of landed export documents, in the eleven history columns.

    A reading counts as verified when ``isVerified`` holds anything but null, false,
    zero or an empty value, and needs a heart or respiratory rate that isn't null.
    Rates are text: strings as they are, numbers as written in JSON.
    """
    reading = F.col("_v")

    def rate(name: str):
        return V.element_text(V.member(reading, name))

    rows = documents.select("CPMRN", "encounters", "hospitalName", "unitName", "bedNo", "ICUAdmitDate",
                            F.explode(V.as_list(F.col("vitals"))).alias("_v"))
    rows = rows.where(V.is_object(reading) & V.truthy(V.member(reading, "isVerified"))
                      & (rate("daysHR").isNotNull() | rate("daysRR").isNotNull()))
    return rows.select(
        F.col("CPMRN").alias("cpmrn"), F.col("encounters").alias("encounter"), "hospitalName", "unitName", "bedNo",
        rate("daysHR").alias("HR"), rate("daysRR").alias("RR"),
        V.timestamp(V.member(reading, "timestamp")).alias("vitalTimestamp"), F.col("ICUAdmitDate").alias("admissionTime"),
        F.lit(False).alias("isChosenForExperiment"), F.lit(False).alias("isDischarged"))
