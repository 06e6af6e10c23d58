"""tabulon: validate, load, clean, profile, test and model tables on Spark.

Every operator is a function from DataFrames (and column names or parameters)
to a lazy DataFrame.  Jobs in ``tabulon.plans`` bind operators to tables read
from a base folder; ``tabulon.streaming`` runs the same jobs incrementally.
"""

__version__ = "0.1.0"
