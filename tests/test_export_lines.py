"""How raw export lines are split into documents and rejects, and which texts count as dates.

All lines are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bedside.functions.numbers import parse_number

AT = dt.datetime(2027, 1, 1)


def test_a_number_ends_with_its_text(spark):
    texts = spark.createDataFrame([("80",), ("80\n",), (" 80 ",)], "t string")
    assert [row[0] for row in texts.select(parse_number(F.col("t"))).collect()] == [80.0, None, 80.0]
