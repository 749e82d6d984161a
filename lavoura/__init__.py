"""lavoura: agricultural, weather and economic analytics on Spark.

The package loads weather-station archives, rural-credit records, rate
and dollar series and nested statistics documents, rolls them up by day,
month and year, correlates each crop's yield with weather and economic
indicators, and builds the feature tables that train, evaluate and apply
yield and production models.

Every public function takes and returns Spark DataFrames; work runs on
the cluster through the DataFrame API, with Python on executors only
where the built-in expressions cannot express the computation (archive
unzipping and the neural-network fits).
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
