"""Customer segmentation and lift attribution without a control group, on Spark.

From a ride log and a roster of targeted customers the package derives
behaviour features, removes outliers, segments the population with k-means,
matches each targeted customer to the nearest segment using their history
before joining, and splits their later daily rides into an organic part and
the excess over their segment's daily baseline.

Subpackages:

* ``functions``: column expressions (status rules, calendar arithmetic, JSON
  payload fields).
* ``sources``: table readers with declared schemas, windowed scans, the ride
  feed parser and the versioned table store used as sink.
* ``operators``: DataFrame-to-DataFrame building blocks (features, outliers,
  scaling, clustering, attribution, reports, data quality).
* ``plans``: the daily jobs and reports, composed from the operators.
* ``streaming``: Structured Streaming versions of the jobs that must stay
  current as rows arrive.
"""

__version__ = "0.1.0"
