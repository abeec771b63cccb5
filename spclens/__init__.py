"""spclens: statistical process control analytics for particle monitors, on Spark.

The library turns raw monitor readings and track chamber history into the
tables behind a control-chart dashboard:

* the measurement table: readings joined to their chart point, control limits
  and lot, with control zone, validity flag and a spread-out plot time;
* the route table: each wafer run's chamber visits folded into one wide row;
* chart datasets: plotted points with labels, panel titles and guide lines,
  and the routes run with each chart's recipes.

Every step is a lazy DataFrame transformation built from Spark SQL
expressions, so Catalyst plans the joins, pushes filters into the scans and
keeps the work on the executors.
"""

__version__ = "0.1.0"
