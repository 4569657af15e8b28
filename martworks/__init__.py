"""martworks: warehouse loading, data quality and analytical marts on Spark.

Every public function takes and returns DataFrames (or Columns); reading and
writing stay at the edges in :mod:`martworks.sources`.  The marts in
:mod:`martworks.plans` are built from the operators in
:mod:`martworks.operators` and the column helpers in
:mod:`martworks.functions`; streaming variants live in
:mod:`martworks.streaming`.
"""

__version__ = "0.1.0"
