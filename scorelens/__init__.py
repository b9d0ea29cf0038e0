"""Transaction score and rule analytics on Spark.

The package cleans scored card/payment transactions as they land from upstream
gateways, explores them, judges the fraud score and measures detection rules.
Every job is a plain ``DataFrame -> DataFrame`` plan that Catalyst optimises;
the sub-packages are:

``functions``  column expressions (flag and time parsing, score bands, rule tokens)
``operators``  DataFrame operators (cleaning, fills, exploration, evaluation, rules)
``sources``    readers for delivered text files, archives and landing listings
``plans``      whole jobs (loads, reports, dashboard sessions)
``streaming``  Structured Streaming twins of the incremental jobs
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
