"""Software-delivery analytics on Apache Spark.

Tasks, code, builds, deployments and incidents are loaded from raw feeds into one canonical model
and turned into dashboards and delivery metrics. The jobs are in `shiptally.plans` and
`shiptally.streaming`; the other packages provide their building blocks.
"""
