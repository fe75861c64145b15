"""prepkit: machine-learning data preparation, feature engineering and model jobs on Spark.

Every job is a DataFrame plan: scans, filters, projections, joins, aggregates and
windows that Catalyst optimises and the cluster runs.  Python only builds plans,
except in the few fitted stages that run NumPy inside Spark tasks.
"""

__version__ = "0.1.0"
