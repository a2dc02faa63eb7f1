"""HTML5 character references, which Spark has no built-in for, decoded on Arrow batches.

The module is pickled by value, so executors need not install the package.
"""

from __future__ import annotations

import html
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _unescape_batch(values: pd.Series) -> pd.Series:
    return values.map(lambda v: html.unescape(v) if isinstance(v, str) else None)


_unescape = pandas_udf(_unescape_batch, StringType())


def decode_entities(col: Column) -> Column:
    """Decode HTML5 character references once (named with or without ';', decimal, hex).

    Only values containing '&' cross into Python; the others pass through as NULL and
    are restored by the ``coalesce``, so the Arrow transfer stays small.
    """
    return F.coalesce(_unescape(F.when(col.contains("&"), col)), col)
