"""chargeline: PySpark analytics for electric-vehicle charging networks.

Collector polls become current-state tables, change-only status history and
charging sessions; from those come utilization, coverage, energy and revenue
ceilings, time-of-use revenue, battery statistics, rankings, map cells and
network portfolios, plus outage repair and CSV exports. Jobs live in
``chargeline.plans`` and streams in ``chargeline.streaming``.
"""
