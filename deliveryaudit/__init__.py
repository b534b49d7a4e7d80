"""Failed-delivery audit analytics on Spark.

The package lands daily attempt exports, cleans them, excuses attempts covered
by disputes, outages and incident reports, publishes driver, hub, reason and
sales-channel scorecards, trains a Gaussian naive Bayes model on decided
attempts and draws a reproducible, risk-weighted sample for manual review.

Layout:

* ``functions``  column expressions (driver type, channel, reason codes, ...)
* ``sources``    table readers, the export landing store and file sinks
* ``operators``  DataFrame -> DataFrame steps (cleaning, flags, scorecards, ...)
* ``plans``      end-to-end jobs (report, training, review sample, ...)
* ``streaming``  Structured Streaming forms of the landing and refresh jobs
* ``catalog``    every job as a function of (spark, tables_dir)
"""

__version__ = "0.1.0"
