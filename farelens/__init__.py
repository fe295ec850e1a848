"""farelens: cross-country airfare analytics on Apache Spark.

The same flight search is run from many vantage countries; this library turns the
saved responses into quote tables, cleans and converts them, measures how much each
country pays above the cheapest price, and trains Spark ML models that advise a
traveller which country to book from.

Every operator is a ``DataFrame -> DataFrame`` function (or a job that reads tables
by path and returns a DataFrame), so the pieces compose with ``DataFrame.transform``
and Catalyst plans the whole chain.
"""

SENTINEL = "No Significant Difference Found"
