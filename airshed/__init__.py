"""airshed: hourly air-quality and weather readings from station networks, on Spark.

Landed JSON responses and long reading tables become staged hours, daily figures,
station summaries, dust episodes, traffic contrasts, quality checks and chart datasets,
all as DataFrame operators (see ``airshed.operators``) and runnable jobs
(``airshed.plans.jobs``).
"""

__version__ = "0.1.0"
